"""Streaming jobs over request and log files as they land.

Stateless answers (triage, forecasts) are incremental: each micro-batch is
processed by the same operators as the batch queries, and the ids already
answered live in the query checkpoint.  The tumbling request counts are redone
for the hours that a micro-batch has rows of.  Counters, rates, panels, alerts and
messages are in :mod:`derrick.streaming.monitoring`.

Every job takes the folder the files land in, a ``file_glob`` selecting the
table's files, and an output folder; it runs until the available files are
processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from derrick.operators import catalog, forecast, observations, requests
from derrick.sources.tables import SCHEMAS, read_stream
from derrick.streaming.runner import read_batches, run_to_end, write_batch

FORECAST_ROWS = "request_id bigint, id_well string, date date, prod double"
OUTCOMES = "request_id bigint, status int, reason string, detail string"


def forecast_stream(spark: SparkSession, source: str, wells: DataFrame, out_dir: str,
                    file_glob: str | None = None) -> None:
    """Answers forecast requests as files land: outcomes and daily forecast rows.

    Repeated deliveries are dropped by request id with state kept in the
    checkpoint, so a repeat in a later batch or after a restart adds nothing.
    """
    current = catalog.current_catalog(wells).cache()
    stream = (read_stream(spark, source, "forecast_requests", file_glob=file_glob)
              .dropDuplicates(["request_id"]))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        triaged = requests.triage_forecast(batch, current).cache()
        write_batch(requests.forecast_outcomes(triaged), os.path.join(out_dir, "outcomes"),
                    batch_id)
        write_batch(forecast.daily_forecast(requests.accepted_forecasts(triaged)),
                    os.path.join(out_dir, "forecast"), batch_id)
        triaged.unpersist()

    run_to_end(stream, os.path.join(out_dir, "_checkpoint"), on_batch)


def triage_streams(spark: SparkSession, wells: DataFrame, out_dir: str,
                   forecasts: tuple[str, str | None], as_of: tuple[str, str | None]) -> None:
    """Statuses of both request streams (source and file_glob of each), once per request id."""
    current = catalog.current_catalog(wells).cache()
    fstream = (read_stream(spark, forecasts[0], "forecast_requests", file_glob=forecasts[1])
               .dropDuplicates(["request_id"]))
    wstream = (read_stream(spark, as_of[0], "well_requests", file_glob=as_of[1])
               .dropDuplicates(["request_id"]))

    def on_forecast(batch: DataFrame, batch_id: int) -> None:
        out = requests.forecast_outcomes(requests.triage_forecast(batch, current))
        write_batch(out.withColumn("kind", F.lit("forecast")),
                    os.path.join(out_dir, "kind=forecast"), batch_id)

    def on_wells(batch: DataFrame, batch_id: int) -> None:
        out = requests.well_outcomes(requests.triage_well_requests(batch)).drop("query_date")
        write_batch(out.withColumn("kind", F.lit("wells")),
                    os.path.join(out_dir, "kind=wells"), batch_id)

    run_to_end(fstream, os.path.join(out_dir, "_checkpoint_forecast"), on_forecast)
    run_to_end(wstream, os.path.join(out_dir, "_checkpoint_wells"), on_wells)


def request_metric_stream(spark: SparkSession, source: str, out_dir: str,
                          file_glob: str | None = None) -> None:
    """Tumbling 15-second request counts and bucket counts, right however late a row lands.

    Each micro-batch lands its rows by hour, then counts the hours it touched
    anew from all their rows.  No hour is read again unless rows arrive for it.
    """
    landing = os.path.join(out_dir, "landed")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "ts").cast("long").alias("hour")
        rows = batch.where("ts is not null").select("*", hour)
        target = os.path.join(landing, f"batch={batch_id:012d}")
        rows.write.mode("overwrite").partitionBy("hour").parquet(target)
        touched = [r.hour for r in spark.read.schema("hour long").parquet(target).distinct().collect()]
        landed_rows = (spark.read.option("basePath", landing)
                       .schema(T.StructType([*SCHEMAS["request_log"], T.StructField("hour", T.LongType())]))
                       .parquet(landing).where(F.col("hour").isin(touched)))
        counted = _window_counts(landed_rows.select(*SCHEMAS["request_log"].fieldNames()))
        write_batch(counted.withColumn("hour", F.date_trunc("hour", "window_start").cast("long")),
                    os.path.join(out_dir, "windows"), batch_id)

    run_to_end(read_stream(spark, source, "request_log", file_glob=file_glob),
               os.path.join(out_dir, "_checkpoint"), on_batch)


def _window_counts(log: DataFrame) -> DataFrame:
    counted = (observations.observations(log)
               .groupBy(F.window("ts", "15 seconds").alias("w"), "instance", "handler_label",
                        "method", "status")
               .agg(F.count(F.lit(1)).alias("requests"),
                    *observations.bucket_counts(),
                    F.sum("duration_s").alias("total_s")))
    buckets = F.array(*[F.col(f"b{i}") for i in range(len(observations.FINITE_BOUNDS) + 1)])
    return counted.select(F.col("w.start").alias("window_start"), "instance", "handler_label",
                          "method", "status", "requests", buckets.alias("buckets"), "total_s")


def read_request_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The windows of each hour as its latest batch counted them."""
    windows = read_batches(spark, os.path.join(out_dir, "windows"))
    latest = windows.groupBy("hour").agg(F.max("batch").alias("batch"))
    return windows.join(latest, ["hour", "batch"]).drop("hour", "batch")
