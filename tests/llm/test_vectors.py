"""Hard negatives and whitening against brute force over whole small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from derrick.llm import hard_negatives, queries, whitening
from derrick.llm.common import load, usable_vectors
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _table(spark, vectors, labels, extra=()):
    rows = [(i, [float(c) for c in v], int(label), "given") for i, (v, label) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame([*rows, *extra], SCHEMA).repartition(3)


def _negatives(ids, x, labels, anchors):
    out = set()
    for a in anchors:
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        positives = [i for i in order if i != a and labels[i] == labels[a]][:5]
        for p in positives:
            inside = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out |= {(int(ids[a]), int(ids[p]), rank + 1, int(ids[i]), int(score[p]), int(score[i])) for rank, i in enumerate(inside)}
    return out


@pytest.mark.parametrize("block_rows, group_rows, maps", [(8192, 1024, 1024), (50, 3, 4)])
def test_hard_negatives_against_brute_force(spark, monkeypatch, block_rows, group_rows, maps):
    for name, value in (("BLOCK_ROWS", block_rows), ("GROUP_ROWS", group_rows), ("MAPS", maps)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(8, 12))[rng.integers(0, 8, 1500)] + 0.3 * rng.normal(size=(1500, 12))).astype(np.float32)
    vectors[200:700] = vectors[0]  # a common vector: many ties
    labels = rng.integers(0, 4, 1500)
    labels[7] = 99  # no other row has this label
    odd = [(None, [1.0] * 12, 1, "x"), (5001, None, 1, "x"), (5002, [1.0] * 11 + [None], 1, "x"), (5003, [1.0] * 12, None, "x"), (5004, [float("inf")] * 12, 1, "x"), (5005, [1.0] * 3, 1, "x")]
    x = np.floor(256 * vectors.astype(float)).astype(int)
    table = _table(spark, vectors, labels, odd + [(3, [float(c) for c in vectors[3]], int(labels[3]), "repeated")])
    found = hard_negatives.mine(table, "vec_id % 50 = 0 or vec_id = 7")
    assert {tuple(r) for r in found.collect()} == _negatives(np.arange(1500), x, labels, [7, *range(0, 1500, 50)])
    assert found.count() == found.distinct().count()


def test_groups_read_only_blocks_within_their_bounds(spark):
    """Vectors in tight groups: an anchor's positives are all in the blocks of its own group."""
    rng = np.random.default_rng(6)
    x = 1000 * np.repeat(np.eye(6, dtype=int), 200, axis=0) + rng.integers(0, 5, (1200, 6))
    rows = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(x)], "vec_id long, label long, x array<long>")
    rows = hard_negatives.along_curve(rows, "rows").withColumn("block", F.floor(F.col("place") / 200))
    zones = hard_negatives.zone_maps(rows, "block")
    anchors = rows.where("vec_id = 0").withColumns({"anchor_group": F.lit(0).cast("long"), "low": F.lit(900_000), "high": F.lit(2 ** 40)})
    assert hard_negatives.blocks_to_read(anchors, zones, same_label=True).count() == 1
    assert sorted(r.place for r in rows.collect()) == list(range(1200))


def test_curve_visits_neighbours_in_turn():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = [k.tobytes() for k in hard_negatives.curve_keys(grid, 3)]
    assert len(set(keys)) == len(grid)
    path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, "true").count() == 0
    assert hard_negatives.mine(_table(spark, np.eye(3), [0, 1, 2]), "true").count() == 0
    assert whitening.whiten(empty).count() == 0
    assert usable_vectors(empty).count() == 0


def _whitened(vectors, k=16):
    x = np.floor(64 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, components = np.linalg.eigh(centred.T @ centred / len(fit))
    values, components = values[::-1][:k], components[:, ::-1][:, :k]
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    return len(fit), deviation, (x - fit.mean(0)) @ components / np.sqrt(values), values / centred.var(0).sum()


@pytest.mark.parametrize("dimensions", [3, 40, 90])
def test_whitened_vectors_equal_those_of_the_whole_matrix(spark, dimensions):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(600, dimensions)).astype(np.float32) @ np.diag(np.linspace(1, 2, dimensions)).astype(np.float32)
    vectors[100:300] = vectors[0]  # a common vector counts once
    n, deviation, expected, explained = _whitened(vectors)
    odd = [(None, [float(c) for c in vectors[5]], 1, "no id"), (5001, None, 1, "x"), (5002, [None] * dimensions, 1, "x"), (5003, [float("nan")] * dimensions, 1, "x")]
    rows = whitening.whiten(_table(spark, vectors, np.zeros(600), odd)).toPandas()
    assert len(rows) == 601 * len(explained) and set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-9
    rows = rows.dropna(subset=["vec_id"]).sort_values(["component", "vec_id"])
    got = rows["whitened"].to_numpy().reshape(-1, 600).T
    signs = np.sign((got * expected).sum(0))
    assert np.allclose(got * signs, expected, atol=1e-8)
    assert (rows["deviation"].to_numpy()[:600] == deviation).all()
    assert np.allclose(rows["explained"].to_numpy()[::600], explained)


def test_vectors_without_variance_have_no_coordinates(spark):
    assert whitening.whiten(_table(spark, np.ones((5, 4)), np.zeros(5))).count() == 0
    line = np.outer(np.arange(6), [1, 2, 0])  # all variance lies along one direction
    assert {r.component for r in whitening.whiten(_table(spark, line, np.zeros(6))).collect()} == {1}


def test_queries_cover_the_whole_table(spark):
    directory = data_dir("odd")
    usable = usable_vectors(load(spark, directory, "embeddings"))
    assert queries.whitened_vectors(spark, directory).count() == 16 * usable.count() > 0
    table = usable.where("label is not null").toPandas()
    labels = np.where(table["vec_id"] % 7 == 0, (table["label"] + 1) % 10, table["label"]).astype(int)
    x = np.floor(256 * np.stack(table["embedding"]).astype(float)).astype(int)
    anchors = np.flatnonzero(table["vec_id"] % 100 == 0)
    assert {tuple(r) for r in queries.hard_negatives(spark, directory).collect()} == _negatives(table["vec_id"].to_numpy(), x, labels, anchors)
