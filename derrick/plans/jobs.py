"""Jobs that publish query results as tables, safe to rerun.

Each job reads a folder of raw tables and writes under an output folder it
is given.  Reruns are idempotent: keyed tables are replaced as a whole,
append-only tables add only keys they do not hold yet, and the catalog is
upserted (newest export wins per well).  Where a job reads the table it
replaces, the merged result is checkpointed first, which cuts the lineage
to the old files before they are overwritten.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.operators import alerts, catalog, forecast, notify, requests
from derrick.operators.series import Grid
from derrick.plans import alerting, service, wells
from derrick.session import checkpointed
from derrick.sources.tables import read_table


#: Files that one load adds to a year of the forecast table at most.
FILES_PER_YEAR = 16


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _append_unseen(df: DataFrame, path: str, keys: list[str],
                   partition_by: list[str] | None = None) -> None:
    existing = _read_or_none(df.sparkSession, path)
    if existing is not None:
        df = df.join(existing.select(*keys).distinct(), keys, "left_anti")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_catalog(spark: SparkSession, data_dir, out_dir: str) -> None:
    """Merges a feed into the stored well versions, then rewrites catalog, quarantine and duplicate report.

    The newest version of every well is stored, valid or not.  So a well whose newest version
    is invalid stays in quarantine until a newer one arrives.
    """
    feed = read_table(spark, data_dir, "wells")
    path = os.path.join(out_dir, "versions")
    stored = _read_or_none(spark, path)
    newest = catalog.newest_versions(feed if stored is None else stored.unionByName(feed))
    newest = checkpointed(newest.select(*feed.columns))  # before the table it comes from is replaced
    newest.write.mode("overwrite").parquet(path)
    catalog.current_catalog(newest).write.mode("overwrite").parquet(os.path.join(out_dir, "catalog"))
    catalog.quarantine(newest).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    catalog.duplicate_ids(feed).write.mode("overwrite").parquet(
        os.path.join(out_dir, "duplicates"))


def publish_outcomes(spark: SparkSession, data_dir, out_dir: str) -> None:
    """Writes the outcome tables of both request kinds; a rerun replaces them."""
    wells.triage_forecast_requests(spark, data_dir).write.mode("overwrite").parquet(
        os.path.join(out_dir, "forecast_outcomes"))
    wells.triage_well_requests(spark, data_dir).write.mode("overwrite").parquet(
        os.path.join(out_dir, "well_outcomes"))


def publish_forecast(spark: SparkSession, data_dir, out_dir: str) -> None:
    """Appends the forecast rows of requests not answered before, partitioned by year.

    Long ranges spread over many year partitions; requests already in the
    table are skipped, so a rerun adds no rows.  The outcomes are written next
    to the forecast.
    """
    triaged = wells.forecast_triage(spark, data_dir)
    accepted = requests.accepted_forecasts(triaged)
    path = os.path.join(out_dir, "forecast")
    existing = _read_or_none(spark, path)
    if existing is not None:
        accepted = accepted.join(existing.select("request_id").distinct(), "request_id",
                                 "left_anti")
    # A year's rows come together in a few tasks, or each task would write a file for each year.
    rows = forecast.daily_forecast(accepted).withColumn("year", F.year("date"))
    rows = rows.repartition("year", F.pmod("request_id", F.lit(FILES_PER_YEAR)))
    rows.write.mode("append").partitionBy("year").parquet(path)
    requests.forecast_outcomes(triaged).write.mode("overwrite").parquet(
        os.path.join(out_dir, "forecast_outcomes"))


def publish_forecast_documents(spark: SparkSession, data_dir, out_dir: str) -> None:
    """Writes one JSON document per accepted request (JSON Lines): its request_id and the answer."""
    line = F.format_string('{"request_id":%d,"answer":%s}', "request_id", "body")
    wells.forecast_documents(spark, data_dir).select(line).write.mode("overwrite").text(
        os.path.join(out_dir, "forecast_documents"))


def publish_scrape_samples(spark: SparkSession, data_dir, out_dir: str) -> None:
    """Writes the service's counter samples partitioned by hour; a rerun replaces them."""
    samples = service.scrape_request_counters(spark, data_dir)
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).cast("long")
    samples.withColumn("hour", hour).write.mode("overwrite").partitionBy("hour").parquet(
        os.path.join(out_dir, "samples"))


def publish_container_samples(spark: SparkSession, data_dir, out_dir: str) -> None:
    """Appends container samples not stored yet, partitioned by metric and hour."""
    samples = service.load_container_samples(spark, data_dir)
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).cast("long")
    _append_unseen(samples.withColumn("hour", hour), os.path.join(out_dir, "container_samples"),
                   ["metric", "instance", "id", "interface", "ts"], ["metric", "hour"])


def extend_alert_history(spark: SparkSession, data_dir, path: str, window: Grid) -> None:
    """Adds the alert rows of a window of ticks to the history at ``path``; a rerun replaces the window's part.

    Runs that are open at the tick before the window go on in it, so adjoining
    windows, added in order, give the history of one long window.
    """
    stored, open_rows = _read_or_none(spark, path), None
    if stored is not None:
        before = F.timestamp_micros(F.lit(window.start_us - window.step_us))
        open_rows = stored.filter((F.col("window_start") < window.start_us) & (F.col("t") == before)
                                  & (F.col("state") != "resolved"))
    history = alerts.annotate(alerting.alert_history(spark, data_dir, window, open_rows))
    history = history.withColumn("window_end", F.timestamp_micros(F.lit(window.end_us)))
    history.write.mode("overwrite").parquet(os.path.join(path, f"window_start={window.start_us}"))


def publish_alerts(spark: SparkSession, data_dir, out_dir: str, window: Grid = service.SPAN) -> None:
    """Adds a window to the alert history, and appends the outbox messages up to its end that weren't sent before."""
    path = os.path.join(out_dir, "alert_history")
    extend_alert_history(spark, data_dir, path, window)
    runs = alerts.episodes(spark.read.parquet(path).filter(F.col("window_start") <= window.start_us))
    messages = notify.outbox(notify.message_members(alerts.annotate(runs), window.end_us))
    _append_unseen(messages, os.path.join(out_dir, "outbox"), ["alertname", "sent_at"])


def publish_report(spark: SparkSession, data_dir, out_dir: str, query: Callable[..., DataFrame]) -> None:
    """Writes the result of a named query under its name; a rerun replaces it as a whole."""
    query(spark, data_dir).write.mode("overwrite").parquet(os.path.join(out_dir, query.__name__))


def publish_hours(spark: SparkSession, data_dir, out_dir: str, query: Callable[..., DataFrame]) -> None:
    """Writes the result of an hourly query, by hour: hours that the tables hold replace those stored, all others stay."""
    hours = query(spark, data_dir).withColumn("hour", F.date_format("hour_start", "yyyy-MM-dd-HH"))
    (hours.repartition("hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour").parquet(os.path.join(out_dir, query.__name__)))
