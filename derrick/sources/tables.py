"""Explicit schemas of the raw tables and their batch and streaming readers.

Each table is one Parquet file or folder ``<name>.parquet`` inside a data
folder.  Reading with an explicit schema keeps types stable across files and
lets a streaming reader start before any file exists.  Timestamps are
instants (``TimestampType``); all time arithmetic in this package works on
epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WELLS = T.StructType([
    T.StructField("id_well", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("active_from", T.StringType()),
    T.StructField("active_to", T.StringType()),
    T.StructField("base_prod", T.DoubleType()),
    T.StructField("daily_decline", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("authorized", T.BooleanType()),
    T.StructField("id_well", T.StringType()),
    T.StructField("date_start", T.StringType()),
    T.StructField("date_end", T.StringType()),
])

WELL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("authorized", T.BooleanType()),
    T.StructField("date_query", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("handler", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("duration_s", T.DoubleType()),
])

PROBES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("ok", T.BooleanType()),
])

CONTAINER_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("interface", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "wells": WELLS,
    "forecast_requests": FORECAST_REQUESTS,
    "well_requests": WELL_REQUESTS,
    "request_log": REQUEST_LOG,
    "probes": PROBES,
    "container_samples": CONTAINER_SAMPLES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir, name: str) -> DataFrame:
    """Batch read of a raw table with its explicit schema.

    ``data_dir`` is a folder of ``<name>.parquet`` tables, or a mapping of
    table names to DataFrames already loaded (such as rows landed by a
    stream), so that every query runs unchanged on either.
    """
    if isinstance(data_dir, Mapping):
        return data_dir[name].select(*SCHEMAS[name].fieldNames())
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, source: str, name: str,
                max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Streaming read of a raw table.

    ``source`` is a folder that receives Parquet files of table ``name`` as
    they land; ``file_glob`` restricts the files taken from it.  New files are
    picked up in the order the file source lists them.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The ``source`` and ``file_glob`` with which :func:`read_stream` reads a table of a data folder.

    A table that is a folder of part files is a source of its own.  A table
    of one file is picked from the data folder by name, as a stream can't start from a file.
    """
    path = table_path(data_dir, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return data_dir, f"{name}.parquet"
    return path, None
