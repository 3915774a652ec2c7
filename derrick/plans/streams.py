"""Named streaming queries, each a function of (spark, data_dir).

Each runs its stream over the files of ``data_dir`` until they are
processed, with its checkpoint and sinks in a folder derived from the
session's checkpoint folder and the data folder (so a rerun resumes and adds
nothing), and returns the final sink contents as a DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.plans import service
from derrick.sources.tables import read_table, stream_location
from derrick.streaming import jobs
from derrick.streaming.monitoring import Monitor
from derrick.streaming.runner import job_folder, read_batches

SERVICE = ("request_log", "probes")


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows produced by answering the request stream."""
    out = job_folder(spark, "stream_forecast", data_dir)
    source, glob = stream_location(spark, data_dir, "forecast_requests")
    jobs.forecast_stream(spark, source, read_table(spark, data_dir, "wells"), out, glob)
    return read_batches(spark, os.path.join(out, "forecast"), jobs.FORECAST_ROWS).drop("batch")


def stream_request_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of both request streams, one row per request id and kind."""
    out = job_folder(spark, "stream_request_triage", data_dir)
    jobs.triage_streams(spark, read_table(spark, data_dir, "wells"), out,
                        stream_location(spark, data_dir, "forecast_requests"),
                        stream_location(spark, data_dir, "well_requests"))
    cols = ["kind", "request_id", "status", "reason", "detail"]
    return (spark.read.parquet(os.path.join(out, "kind=forecast")).select(*cols)
            .unionByName(spark.read.parquet(os.path.join(out, "kind=wells")).select(*cols)))


def stream_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling 15-second request and bucket counts from the log stream."""
    out = job_folder(spark, "stream_request_metrics", data_dir)
    source, glob = stream_location(spark, data_dir, "request_log")
    jobs.request_metric_stream(spark, source, out, glob)
    return jobs.read_request_metrics(spark, out)


def _monitored(spark: SparkSession, data_dir: str, name: str, tables: tuple[str, ...],
               step: Callable[[Monitor], Callable]) -> Monitor:
    monitor = Monitor(spark, job_folder(spark, name, data_dir))
    monitor.run({t: stream_location(spark, data_dir, t) for t in tables}, step(monitor))
    return monitor


def stream_scrape_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter samples at every successful scrape, from the log and probe streams."""
    monitor = _monitored(spark, data_dir, "stream_scrape_counters", SERVICE, lambda m: m.count)
    return service.long_samples(monitor.samples.read(spark))


def stream_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error ratio and overall P95 at every tick, from the log and probe streams."""
    rates = _monitored(spark, data_dir, "stream_rates", SERVICE, lambda m: m.rate).rates.read(spark)
    ratio = rates.where("has_5xx").select(F.lit("error_ratio").alias("series"), "t", F.col("ratio").alias("value"))
    return ratio.unionByName(rates.select(F.lit("latency_p95").alias("series"), "t", F.col("p95").alias("value")))


def stream_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instance and tick: current up value and the 30-minute was-down flag, from the probe stream."""
    return _monitored(spark, data_dir, "stream_availability", ("probes",), lambda m: m.watch).availability.read(spark)


def stream_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert history of the four rules, from the log and probe streams."""
    return _monitored(spark, data_dir, "stream_alert_states", SERVICE, lambda m: m.alert).history.read(spark)


def stream_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox messages, each written once, from the log and probe streams."""
    return _monitored(spark, data_dir, "stream_notifications", SERVICE, lambda m: m.notify).messages()


def stream_container_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The container CPU, memory and network panels, from the container-agent stream."""
    return _monitored(spark, data_dir, "stream_container_panels", ("container_samples",),
                      lambda m: m.draw_containers).panels.read(spark)
