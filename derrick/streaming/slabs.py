"""Tables cut into time slabs, for streams whose late rows change what was already written.

A stream lands its raw rows by slab (:func:`land`).  For every micro-batch it then works
out anew the slabs that the batch changed, from the landed rows of these slabs and a short
look-back, and replaces them in its result tables (:class:`SlabTable`).  So the result never
depends on the order in which rows arrive or on how they are cut into batches, and old
slabs are neither read nor written unless rows arrive for them.

Every batch writes to folders of its own, named after its number.  A batch that is repeated
after a failure replaces its own output, and a slab counts as replaced only once all of its
new rows are stored.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

US = 1_000_000
SLAB_S = 900


def slab_of(time_col: str | Column) -> Column:
    """The number of the slab that a timestamp lies in."""
    return F.floor(F.unix_micros(time_col) / F.lit(SLAB_S * US)).cast("long")


def slabs_back(seconds: int) -> int:
    """Slabs before its own that a value at any time of a slab can depend on."""
    return -(-seconds // SLAB_S)


def adjoining(slabs: Iterable[int]) -> list[tuple[int, int]]:
    """Slabs as ranges (first, last) without gaps."""
    out: list[tuple[int, int]] = []
    for slab in sorted(slabs):
        if out and slab == out[-1][1] + 1:
            out[-1] = out[-1][0], slab
        else:
            out.append((slab, slab))
    return out


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches under ``path``; none yet reads as an empty table."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(os.path.join(path, "batch=*"))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _batch(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch={batch_id:012d}")


_PLACE = [T.StructField("batch", T.LongType()), T.StructField("slab", T.LongType())]


def _within(df: DataFrame, first: int | None, last: int | None) -> DataFrame:
    if first is not None:
        df = df.where(F.col("slab") >= first)
    return df if last is None else df.where(F.col("slab") <= last)


def land(rows: DataFrame, path: str, batch_id: int, time_col: str = "ts") -> list[int]:
    """Stores the rows of a micro-batch by slab and returns the slabs; rows without a time are left out."""
    target = _batch(path, batch_id)
    timed = rows.where(F.col(time_col).isNotNull()).withColumn("slab", slab_of(time_col))
    timed.write.mode("overwrite").partitionBy("slab").parquet(target)
    landed = rows.sparkSession.read.schema(T.StructType(_PLACE[1:])).parquet(target)
    return sorted(r.slab for r in landed.distinct().collect())  # a row for each slab of the batch


def landed(spark: SparkSession, path: str, schema: T.StructType, first: int | None = None, last: int | None = None) -> DataFrame:
    """The raw rows that have arrived so far for slabs ``first`` to ``last``."""
    return _within(read_batches(spark, path, T.StructType([*schema, *_PLACE])), first, last).select(*schema.fieldNames())


def newest_time(spark: SparkSession, path: str, schema: T.StructType, time_col: str = "ts"):
    """The latest time among all landed rows; only the last slab is read for it."""
    slab = read_batches(spark, path, T.StructType([*schema, *_PLACE])).agg(F.max("slab")).first()[0]
    return None if slab is None else landed(spark, path, schema, slab).agg(F.max(time_col)).first()[0]


@dataclass(frozen=True)
class SlabTable:
    """A result table of which each slab is replaced as a whole; ``schema`` is in DDL."""

    path: str
    schema: str
    time_col: str = "t"

    def replace(self, rows: DataFrame, first: int, last: int, batch_id: int, part: int = 0) -> None:
        """Makes ``rows`` the content of slabs ``first`` to ``last``, also of those that it has no row for.

        A batch that replaces several ranges gives each its own ``part``.
        """
        spark, columns = rows.sparkSession, T.StructType.fromDDL(self.schema).fieldNames()
        new = _within(rows.select(*columns, slab_of(self.time_col).alias("slab")), first, last)
        new.write.mode("overwrite").partitionBy("slab").parquet(os.path.join(_batch(os.path.join(self.path, "rows"), batch_id), f"part={part}"))
        (spark.range(first, last + 1, 1, 1).select(F.col("id").alias("slab"))
         .write.mode("overwrite").parquet(os.path.join(_batch(os.path.join(self.path, "versions"), batch_id), f"part={part}")))

    def newest(self, spark: SparkSession) -> int | None:
        """The last slab that has been written."""
        return read_batches(spark, os.path.join(self.path, "versions"), T.StructType(_PLACE)).agg(F.max("slab")).first()[0]

    def read(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> DataFrame:
        """The current content of slabs ``first`` to ``last``."""
        schema, part = T.StructType.fromDDL(self.schema), T.StructField("part", T.IntegerType())
        versions = _within(read_batches(spark, os.path.join(self.path, "versions"), T.StructType([*_PLACE, part])), first, last)
        newest = versions.groupBy("slab").agg(F.max(F.struct("batch", "part")).alias("_v")).select("slab", "_v.*")  # a row for each slab
        rows = _within(read_batches(spark, os.path.join(self.path, "rows"), T.StructType([*schema, *_PLACE, part])), first, last)
        return rows.join(F.broadcast(newest), ["slab", "batch", "part"]).select(*schema.fieldNames())
