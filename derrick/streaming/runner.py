"""Running micro-batch jobs to completion with exactly-once table sinks.

Sinks written from ``foreachBatch`` put each micro-batch in its own folder
``batch=<id>`` and overwrite it, so a batch replayed after a failure or a
restart replaces its own output instead of adding to it.  Progress (offsets
and operator state) lives in the query's checkpoint folder, which must be on
shared storage.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from derrick.session import checkpoint_root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source: same inputs, same checkpoint.

    A URI names the same source from any working directory; a relative path doesn't.
    """
    place = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "derrick-streams", f"{job}-{digest}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Writes one micro-batch's rows to its own folder, replacing a replay."""
    df.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id:012d}"))


def run_to_end(stream: DataFrame, checkpoint: str,
               on_batch: Callable[[DataFrame, int], None],
               output_mode: str = "append") -> None:
    """Processes everything available in the source, then stops."""
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .outputMode(output_mode)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All micro-batch outputs of a sink (with their ``batch`` column).

    A sink that has no batch yet reads as an empty table of ``schema``.
    """
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
