"""Approximate nearest neighbours with an inverted multi-index.

Each vector is cut into halves, and each half has centroids of its own.  A pair of
centroids names a cell, so few centroids make many small cells.  A query visits
cells in order of the summed distance of its halves to the two centroids, taken
from a heap, until it has met enough entries, and ranks these by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from derrick.llm.common import stored, usable_vectors

#: Vectors that the centroids are fitted on at most.
SAMPLE_ROWS = 20_000
#: Entries that one task compares with the queries, about.
BLOCK_ROWS = 5_000
#: Queries that one task compares with its entries, about.
QUERY_ROWS = 1_000
#: Centroids of each half.
CENTROIDS = 64
#: A query visits cells until they hold this share of the distinct vectors.  Of vectors without any structure, this
#: share holds about 19 in 20 neighbours; grouped ones need far less.
VISITED_SHARE = 0.5


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that isn't zero (see :func:`derrick.llm.common.usable_vectors`)."""
    return usable_vectors(vectors.where("vec_id is not null and exists(embedding, x -> x <> 0)"))


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1)


def fit_centroids(rows: np.ndarray, n: int, rounds: int = 15) -> np.ndarray:
    """Plain k-means."""
    distinct = np.unique(rows, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:n]]
    for _ in range(rounds):
        nearest = _distances(rows, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in rows.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def cells_to_visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in order of ``first[i] + second[j]`` until they hold ``wanted`` entries."""
    by_first, by_second = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, found, out = [(first[by_first[0]] + second[by_second[0]], 0, 0)], 0, []
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(by_first[i] * len(second) + by_second[j])
        if sizes[cell]:
            out.append(cell)
            found += sizes[cell]
        if j + 1 < len(second):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
    return out


def nearest(vectors: DataFrame, is_query: str, k: int = 10, share: float = VISITED_SHARE) -> DataFrame:
    """The ``k`` nearest other rows found for each row that the condition ``is_query`` picks.

    A query visits ``share`` of the distinct vectors; with a share of 1 the search is exact.
    Returns query_id, rank (from 1), vec_id and score (Euclidean distance); ties go to the
    smaller vec_id.  Rows without a usable vector take no part.  Of equal vectors
    only the k + 1 rows with the smallest ids can be among the nearest, so the
    index holds no more of them.  Rows with equal vec_id are kept apart as entries, and
    as queries count once for each distinct vector.
    """
    spark = vectors.sparkSession
    own = usable(vectors.select("vec_id", "embedding"))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = own.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
    sample = own.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).toPandas()["embedding"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = np.stack(sample.to_numpy()).astype(float)
    width = fitted.shape[1]
    halves = slice(0, width // 2), slice(width // 2, width)
    centres = [fit_centroids(fitted[:, half], CENTROIDS) for half in halves]

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = np.stack(frame["embedding"].to_numpy()).astype(float)
            i, j = (_distances(rows[:, half], c).argmin(1) for half, c in zip(halves, centres))
            yield frame.assign(cell=(i * len(centres[1]) + j).astype(np.int32))

    index = stored(entries.select("vec_id", "embedding", "_copy").mapInPandas(assign, "vec_id long, embedding array<float>, _copy int, cell int"), "index")
    sizes = np.zeros(len(centres[0]) * len(centres[1]), np.int64)
    for cell, n in index.where("_copy = 1").groupBy("cell").count().collect():  # a row for each cell
        sizes[cell] = n
    wanted, parts = int(np.ceil(share * sizes.sum())), 1 + index.count() // BLOCK_ROWS

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = np.stack(frame["embedding"].to_numpy()).astype(float)
            first, second = (_distances(rows[:, half], c) for half, c in zip(halves, centres))
            yield frame.assign(cells=[cells_to_visit(a, b, sizes, wanted) for a, b in zip(first, second)])

    queries = own.where(is_query).dropDuplicates(["vec_id", "embedding"]).withColumnRenamed("vec_id", "query_id")
    query_parts = 1 + queries.count() // QUERY_ROWS
    block = lambda row_id, n: F.pmod(F.xxhash64(row_id, "embedding"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    routed = (queries.mapInPandas(route, "query_id long, embedding array<float>, cells array<int>")
              .withColumn("query_part", block("query_id", query_parts)).withColumn("part", every(parts)))
    placed = index.withColumn("part", block("vec_id", parts)).withColumn("query_part", every(query_parts))

    def compare(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(entries):
            rows, ids, cells = np.stack(entries["embedding"].to_numpy()).astype(float), entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
            for query, vector, visited in zip(queries["query_id"], queries["embedding"], queries["cells"]):
                listed = np.zeros(len(sizes), bool)
                listed[visited] = True
                met = np.flatnonzero(listed[cells] & (ids != query))
                if len(met):
                    score = np.sqrt(((rows[met] - np.asarray(vector, float)) ** 2).sum(1))
                    best = _first(ids[met], score, min(k, len(met)))
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[met][best], "score": score[best]}))
        return pd.concat(out[1:] or out)

    found = placed.groupBy("part", "query_part").cogroup(routed.groupBy("part", "query_part")).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _first(ids: np.ndarray, score: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` lowest scores, ties by id."""
    bound = np.partition(score, n - 1)[n - 1]
    near = np.flatnonzero(score <= bound)
    return near[np.lexsort((ids[near], score[near]))][:n]
