"""A uniform shuffle of all documents into shards of exactly even sizes.

The rows are first put in random order within each partition.  A random matrix
then says how many rows of each partition go to each shard: it is drawn from the
exact distribution that a shuffle of all rows would give (multivariate
hypergeometric), so only these counts pass through the driver.  The rows move to their
shards and are put in random order once more.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from derrick.llm.common import stored

#: Rows that one task puts in order within a shard, about.
BLOCK_ROWS = 20_000


def _hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls out of an urn are good: ratio of uniforms, for urns of any size."""
    total = good + bad
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low

    def log_chance(k: int) -> float:
        return -sum(math.lgamma(n + 1) for n in (k, good - k, drawn - k, bad - drawn + k))

    top = log_chance(min(high, max(low, (drawn + 1) * (good + 1) // (total + 2))))
    mean = drawn * good / total
    spread = mean * (bad / total) * (total - drawn) / (total - 1)
    width = 2 * math.sqrt(2 / math.e) * math.sqrt(spread + 0.5) + 3 - 2 * math.sqrt(3 / math.e)
    while True:
        u, v = 1 - rng.random(), rng.random()
        k = math.floor(mean + 0.5 + width * (v - 0.5) / u)
        if low <= k <= high and 2 * math.log(u) <= log_chance(k) - top:
            return k


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Random counts of rows from each partition to each shard, whose sums are the given ones."""
    rng, left, matrix = random.Random(seed), list(shard_rows), []
    for rows in partition_rows:
        counts, to_place, pool = [], rows, sum(left)
        for shard in left:
            pool -= shard
            counts.append(_hypergeometric(rng, shard, pool, to_place))
            to_place -= counts[-1]
        left = [a - b for a, b in zip(left, counts)]
        matrix.append(counts)
    return matrix


def shuffle_to_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to n_shards - 1) and ``slot`` (the row's place in its shard, from 0 without gaps).

    Shards differ by one row at most.  Every row counts for itself, whatever its
    values: nulls, repeated rows and equal texts are spread like any others.
    Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("shard", "slot")
    place = F.monotonically_increasing_id()  # the partition's number and, in the lower 33 bits, the row's place in it
    mixed = stored(docs.withColumn("_key", F.rand(seed)).sortWithinPartitions("_key").withColumn("_key", place), "mixed")
    mixed = mixed.withColumns({"_from": F.shiftright("_key", 33), "_rank": F.col("_key").bitwiseAND((1 << 33) - 1)})
    sizes = sorted(mixed.groupBy("_from").count().collect())  # a row for each partition
    total = sum(n for _, n in sizes)
    matrix = communication_matrix([n for _, n in sizes], [(total + s) // n_shards for s in range(n_shards)], seed)
    ends = [(part, [sum(counts[:s + 1]) for s in range(n_shards)]) for (part, _), counts in zip(sizes, matrix)]
    bounds = docs.sparkSession.createDataFrame(ends, "_from long, _ends array<long>")
    blocks = max(1, total // n_shards // BLOCK_ROWS)
    moved = mixed.join(bounds, "_from").withColumns({
        "shard": F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))),
        "_order": F.xxhash64(F.lit(seed), "_key"),
    }).withColumn("_block", F.pmod(F.shiftrightunsigned("_order", 20), F.lit(blocks)))
    per_block = moved.groupBy("shard", "_block").count()
    ahead = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.select("shard", "_block", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_order", "_key"))
    return (moved.withColumn("_within", within).join(starts, ["shard", "_block"])
            .withColumn("slot", F.col("_start") + F.col("_within") - 1)
            .select(*docs.columns, "shard", "slot"))
