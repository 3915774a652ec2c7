"""Hard negatives: for each anchor, rows of other labels that score almost as high as its positives.

Candidates lie along a Hilbert curve, so that a block of the stored table holds vectors close to each
other, and its zone map, the least and greatest value in each dimension, is tight.  Interval arithmetic on a
zone map and on the same map of a group of anchors bounds every score between the two.  A group reads only the
blocks whose scores can fall into its windows; what it reads, it compares exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from derrick.llm.common import add_columns, stored, usable_vectors

POSITIVES, NEGATIVES = 5, 10
#: Negatives score at least and at most these hundredths of the positive's score.
WINDOW = (30, 90)
#: Entries become whole numbers of so many steps to one.
STEPS = 256
#: Rows in a block, anchors in a group, and zone maps that one task compares with as many groups.
BLOCK_ROWS, GROUP_ROWS, MAPS = 8192, 1024, 1024
#: Bits of each dimension that the place on the curve depends on.
CURVE_BITS = 4


def curve_keys(places: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Hilbert indices, as rows of bytes that sort like them, of points with whole coordinates under 2 ** ``bits``."""
    x = places.astype(np.int64).T.copy()
    for q in (1 << np.arange(bits - 1, 0, -1)):
        for i in range(len(x)):
            inverted = (x[i] & q) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(inverted, q - 1, swapped)
            x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.int64)
    for q in (1 << np.arange(bits - 1, 0, -1)):
        turned ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turned
    levels = [(x >> b) & 1 for b in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(levels).T.astype(np.uint8), axis=1)


def _matrix(lists) -> np.ndarray:
    return np.stack(lists.to_numpy())


def along_curve(rows: DataFrame, purpose: str) -> DataFrame:
    """Stores ``rows`` by label and place on the curve, and adds ``place``: their number in that order, from 0."""
    low, high = rows.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    width = max(1, ((high or 0) - (low or 0)) // 2 ** CURVE_BITS + 1)

    def key(batch: pa.RecordBatch) -> list:
        x = batch.column("x")
        places = (x.flatten().to_numpy().reshape(len(x), -1) - low) // width if len(x) else np.zeros((0, 1))
        return [pa.array([k.tobytes() for k in curve_keys(places)], pa.binary())]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            added = [pa.array(np.full(len(batch), part, np.int32)), pa.array(np.arange(seen, seen + len(batch)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "_part", "_in_part"])
            seen += len(batch)

    order = ["label", "_curve", "vec_id"]
    sorted_rows = add_columns(rows, "_curve binary", key).repartitionByRange(*order).sortWithinPartitions(*order).drop("_curve")
    schema = sorted_rows.withColumns({"_part": F.lit(0), "_in_part": F.lit(0).cast("long")}).schema
    written = stored(sorted_rows.mapInArrow(number, schema), purpose)
    sizes = written.groupBy("_part").agg(F.count("*").alias("_rows"))  # a row for each file
    ahead = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    starts = sizes.select("_part", ahead.alias("_ahead"))
    return written.join(F.broadcast(starts), "_part").withColumn("place", F.col("_ahead") + F.col("_in_part")).drop("_part", "_in_part", "_ahead")


def zone_maps(rows: DataFrame, group: str, low: str | None = None, high: str | None = None) -> DataFrame:
    """The least and greatest value in each dimension, and label, of each ``group``; for anchors also of their windows.

    A group that lies in several Arrow batches has several maps, each for a part of it.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for name, part in frame.groupby(group):
                x = _matrix(part["x"])
                yield pd.DataFrame({group: [name], "least": [x.min(0)], "most": [x.max(0)], "first_label": [part["label"].min()], "last_label": [part["label"].max()],
                                    "low": [part[low].min() if low else 0], "high": [part[high].max() if high else 0]})

    return rows.select(group, "x", "label", *filter(None, (low, high))).mapInPandas(
        compute, f"{group} long, least array<long>, most array<long>, first_label long, last_label long, low long, high long")


def blocks_to_read(anchors: DataFrame, zones: DataFrame, same_label: bool) -> DataFrame:
    """Distinct pairs (anchor_group, block) with scores that can fall between the group's ``low`` and ``high``.

    Maps and groups are compared in chunks of fixed size.
    """
    def compare(groups: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"anchor_group": np.zeros(0, int), "block": np.zeros(0, int)})]
        if len(blocks):
            least, most = _matrix(blocks["least"]).astype(float), _matrix(blocks["most"]).astype(float)
            first, last = blocks["first_label"].to_numpy(), blocks["last_label"].to_numpy()
            for g in groups.itertuples():
                corners = [np.asarray(a, float) * b for a in (g.least, g.most) for b in (least, most)]
                slack = 1e-9 * np.abs(corners).max(0).sum(1) + 1
                reach = (np.minimum.reduce(corners).sum(1) - slack <= g.high) & (np.maximum.reduce(corners).sum(1) + slack >= g.low)
                if same_label:
                    reach &= (first <= g.last_label) & (last >= g.first_label)
                else:
                    reach &= ~((first == last) & (first == g.first_label) & (first == g.last_label))
                out.append(pd.DataFrame({"anchor_group": g.anchor_group, "block": blocks["block"].to_numpy()[reach]}))
        return pd.concat(out)

    groups = stored(zone_maps(anchors, "anchor_group", "low", "high"), "anchor-maps")
    n_groups, n_zones = (1 + maps.count() // MAPS for maps in (groups, zones))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    chunk = lambda name, n: F.pmod(F.xxhash64(name, "least"), F.lit(n)).cast("int")
    left = groups.withColumn("_g", chunk("anchor_group", n_groups)).withColumn("_z", every(n_zones))
    right = zones.withColumn("_z", chunk("block", n_zones)).withColumn("_g", every(n_groups))
    return left.groupBy("_g", "_z").cogroup(right.groupBy("_g", "_z")).applyInPandas(compare, "anchor_group long, block long").distinct()


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whole-number inner products; as floats where these are exact, which is faster."""
    if float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1] < 2 ** 53:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors @ rows.T


def _best(score: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` of the places ``at`` with the highest scores, ties in their order."""
    if len(at) > n:
        at = at[score[at] >= np.partition(score[at], len(at) - n)[len(at) - n]]
    return at[np.argsort(-score[at], kind="stable")][:n]


def _read(anchors: DataFrame, rows: DataFrame, pairs: DataFrame, pick: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """What ``pick`` makes of each anchor, the rows of a block in order of their ids, and the anchor's scores with them."""
    names = [field.split()[0] for field in schema.split(", ")]

    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(anchors) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor, score in zip(anchors.itertuples(), _scores(_matrix(anchors["x"]), _matrix(rows["x"]))):
                found += pick(anchor, ids, labels, score)
        return pd.DataFrame(found, columns=names)

    pairs = stored(pairs, "blocks-to-read")
    left, right = anchors.join(pairs, "anchor_group"), rows.select("vec_id", "label", "x", "block").join(pairs, "block")
    return left.groupBy("anchor_group", "block").cogroup(right.groupBy("anchor_group", "block")).applyInPandas(compare, schema)


def _ranked(found: DataFrame, group: list[str], n: int) -> DataFrame:
    """The first ``n`` of each group by falling score, ties by smaller vec_id."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _pick_positives(anchor, ids, labels, score) -> Iterator[tuple]:
    for i in _best(score, np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id)), POSITIVES):
        yield anchor.vec_id, int(ids[i]), int(score[i])


def _pick_negatives(anchor, ids, labels, score) -> Iterator[tuple]:
    other = labels != anchor.label
    for positive in anchor.positives:
        hundredths = [share * int(positive["score"]) for share in WINDOW]
        inside = np.flatnonzero(other & (score >= -(-hundredths[0] // 100)) & (score <= hundredths[1] // 100))
        for i in _best(score, inside, NEGATIVES):
            yield anchor.vec_id, int(positive["vec_id"]), int(positive["score"]), int(ids[i]), int(score[i])


def mine(vectors: DataFrame, is_anchor: str) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) that the condition ``is_anchor`` picks.

    Entries count as floor(STEPS * entry), and the score of two rows is their inner product.  An anchor's positives
    are the POSITIVES other rows of its label with the highest scores; the negatives of each are the first NEGATIVES
    rows of other labels inside WINDOW.  Higher scores come first, ties by smaller vec_id.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id, a label or a usable vector (see :func:`derrick.llm.common.usable_vectors`) take no part.  Of
    rows with equal ids the one with the smallest label and vector counts.  A positive with a negative score has no window,
    so neither it nor an anchor without others of its label gives a row.
    """
    spark = vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(1e6)), F.lit(-1e6)) * STEPS).cast("long")
    whole = (usable_vectors(vectors.where("vec_id is not null and label is not null").select("vec_id", "label", "embedding"))
             .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.transform("embedding", step).alias("x"))).alias("_row"))
             .select("vec_id", "_row.label", "_row.x"))
    rows = along_curve(stored(whole, "whole-vectors"), "candidates").withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))
    anchors = rows.where(is_anchor).drop("place")
    if anchors.isEmpty():
        return spark.createDataFrame([], schema)
    anchors = along_curve(anchors, "anchors").withColumn("anchor_group", F.floor(F.col("place") / GROUP_ROWS)).drop("place")
    zones = stored(zone_maps(rows, "block"), "zone-maps")

    # The block that an anchor lies in shows how high its last positive scores at least.
    positive, own = "anchor_id long, vec_id long, score long", anchors.select("anchor_group", "block").distinct()
    near = _ranked(_read(anchors.withColumnRenamed("block", "_own"), rows, own, _pick_positives, positive), ["anchor_id"], POSITIVES)
    least = near.groupBy("anchor_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).where(F.col("n") == POSITIVES)
    lowest, highest = F.lit(-2 ** 62), F.lit(2 ** 62)
    anchors = anchors.drop("block")
    bounded = stored(anchors.join(least.select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("low")), "vec_id", "left")
                     .withColumns({"low": F.coalesce("low", lowest), "high": highest}), "bounded")
    found = _read(bounded, rows, blocks_to_read(bounded, zones, same_label=True), _pick_positives, positive)
    best = _ranked(found, ["anchor_id"], POSITIVES).where("score >= 0")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"), F.floor(F.min("score") * WINDOW[0] / 100).alias("low"), F.ceil(F.max("score") * WINDOW[1] / 100).alias("high"))
    anchors = stored(anchors.join(windows, "vec_id"), "windows")
    found = _read(anchors, rows, blocks_to_read(anchors, zones, same_label=False), _pick_negatives,
                  "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return _ranked(found, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
