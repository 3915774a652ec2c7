"""Named reports for operators of the service, each a function of (spark, data_dir)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derrick.functions.labels import CONTAINER_ID_PATTERN, full_match
from derrick.operators import alerts, notify, reports, scrape, series
from derrick.operators.series import Grid
from derrick.plans import alerting, jobs, service
from derrick.session import checkpointed
from derrick.streaming.runner import job_folder

#: The dashboard's default view for a rendered report.
VIEW = Grid(dt.datetime(2026, 3, 15, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 15, 5, tzinfo=dt.timezone.utc), 20)
SERIES = ("metric", "job", "instance", "handler", "method", "status", "le", "id", "interface")
#: Settings that a replay of the alert rules tries.
THRESHOLDS = {alerts.HIGH_ERROR_RATE.name: (0.01, 0.03, 0.05, 0.08, 0.15), alerts.HIGH_LATENCY.name: (0.5, 1.0, 2.0)}
HOLDS = (0, 60, 120, 300, 600)
#: Ends of the windows that the alert history is extended by.
WINDOW_ENDS = tuple(dt.datetime(2026, 3, 15, h, m, tzinfo=dt.timezone.utc) for h, m in ((1, 50), (2, 32), (6, 0)))
#: An alert without an end counts as over so long after its last refresh.
EXPIRY_S = 300


def _service_only(df: DataFrame) -> DataFrame:
    return df.filter(F.col("job") == scrape.SERVICE_JOB)


def render_dashboard(spark: SparkSession, data_dir: str, view: Grid = VIEW) -> DataFrame:
    """All panels of the service dashboard on the ticks of ``view``, as one table of named series.

    The counters are built once, and their rates are summed once per route and
    status; every rate panel follows from these sums.
    """
    until = lambda table: service.read_table(spark, data_dir, table).filter(F.col("ts") <= F.lit(view.end))
    tables = {t: until(t) for t in ("request_log", "probes", "container_samples")}
    samples, keys = service.samples_for(spark, tables, grid=view), service.HIST_KEYS[1:]
    rates = series.counter_rates(samples, keys, scrape.VALUE_COLS, view, service.RATE_RANGE_S)
    rates = checkpointed(rates.groupBy("handler", "status", "t").agg(*[F.sum(c).alias(c) for c in scrape.VALUE_COLS]))
    counters = series.instant_values(samples, keys, ("requests",), view, service.LOOKBACK_S, end_col="next_fail_pt")
    handler, named, panel = F.col("handler"), F.col("series"), service.panel
    parts = [
        panel(counters.groupBy("t").agg(F.sum("requests").alias("value")), "total_requests", "Total"),
        panel(service.error_ratio_from(rates), "error_ratio", "Error Rate"),
        panel(service.latency_p95_from(rates), "latency_p95", "P95"),
        panel(service._service_status(spark, tables, view), "service_status", "Status", F.col("instance")),
        panel(service.request_rate_from(rates), "request_rate_by_handler", handler),
        panel(service.latency_p95_by_handler_from(rates), "latency_p95_by_handler", handler),
        panel(service.error_rate_from(rates), "error_rate_by_handler", named),
        panel(service.forecast_latency_from(rates), "forecast_latency_quantiles", named),
        service.container_panels(spark, tables, view),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the bad requests of each fired error or latency alert came from."""
    holds = alerting.per_tick_conditions(service.service_wide_series(service._rates_wide(spark, data_dir, sum_by=["status"])))
    fired = alerts.episodes(alerts.alert_states(holds, service.SPAN))
    return reports.incident_shares(service.request_observations(spark, data_dir), fired, alerts.HIGH_ERROR_RATE.name)


def service_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly availability, requests, error share and P95 latency, per instance and for the fleet."""
    return reports.service_levels(_service_only(service.request_observations(spark, data_dir)),
                                  _service_only(service.target_up(spark, data_dir)))


def compare_service_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restarted service process next to the one before it, route by route."""
    return reports.compare_runs(_service_only(service.request_observations(spark, data_dir)))


def archive_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monitoring samples condensed to one row per series and hour."""
    counters = scrape.to_long(reports.hourly_samples(service.scrape_samples(spark, data_dir), service.HIST_KEYS, scrape.VALUE_COLS),
                              service.HIST_KEYS, "hour_start")
    up = reports.hourly_samples(service.target_up(spark, data_dir), ["metric", "job", "instance"], ["value"])
    boxes = service.load_container_samples(spark, data_dir).filter(~F.col("is_end"))
    boxes = reports.hourly_samples(boxes, ["metric", "job", "instance", "id", "interface"], ["value"])
    padded = [df.select("hour_start", *[F.col(c) if c in df.columns else F.lit("").alias(c) for c in SERIES], "value")
              for df in (counters, up, boxes)]
    return reports.with_increase(padded[0].unionByName(padded[1]).unionByName(padded[2]), SERIES)


def backtest_alert_rules(spark: SparkSession, data_dir: str, thresholds: dict[str, Sequence[float]] | None = None,
                         holds: Sequence[int] = HOLDS) -> DataFrame:
    """How often the error and latency rules would have fired with other thresholds and hold times."""
    tried = spark.createDataFrame([(name, float(t)) for name, ts in (thresholds or THRESHOLDS).items() for t in ts],
                                  "alertname string, threshold double")
    values = service.service_wide_series(service._rates_wide(spark, data_dir, sum_by=["status"])).select("t", F.stack(
        F.lit(2), F.lit(alerts.HIGH_ERROR_RATE.name), F.col("ratio"), F.lit(alerts.HIGH_LATENCY.name), F.col("p95")).alias("alertname", "value"))
    met = values.join(F.broadcast(tried), "alertname").filter(F.round("value", 9) > F.col("threshold"))  # settings: a few rows
    tick = F.unix_micros("t") / F.lit(service.SPAN.step_us)
    keys = ["alertname", "threshold"]
    island = tick - F.row_number().over(Window.partitionBy(*keys).orderBy("t"))  # a row for each tick
    runs = met.withColumn("_run", island).groupBy(*keys, "_run").agg(F.min("t").alias("began"), F.max("t").alias("ended"))
    held = F.unix_micros("ended") - F.unix_micros("began") - F.col("hold_s") * F.lit(series.US)
    per_hold = F.explode(F.array(*[F.lit(h) for h in holds])).alias("hold_s")
    tried = tried.select("*", per_hold)
    runs = runs.select("*", per_hold).withColumn("_ticks", F.when(held >= 0, F.floor(held / F.lit(service.SPAN.step_us)) + 1).otherwise(0))
    fired = F.col("_ticks") > 0
    counted = runs.groupBy(*keys, "hold_s").agg(
        F.count_if(fired).alias("episodes"), F.count_if(~fired).alias("near_misses"), F.sum("_ticks").alias("firing_ticks"),
        F.min(F.when(fired, F.timestamp_micros(F.unix_micros("began") + F.col("hold_s") * F.lit(series.US)))).alias("first_fired_at"))
    return tried.join(counted, [*keys, "hold_s"], "left").select(
        *keys, "hold_s", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("episodes", "near_misses", "firing_ticks")], "first_fired_at")


def failing_route_alerts(spark: SparkSession, data_dir: str, expiry_s: int = EXPIRY_S) -> DataFrame:
    """Alerts for failing routes, refreshed by every 5xx answer and over ``expiry_s`` after the last one.

    Nothing reports their end, so sessions of failures do.  All alerts are one group of messages.
    """
    failures = _service_only(service.request_observations(spark, data_dir)).filter(F.col("status") == "5xx")
    # Spark joins sessions that touch; an answer at the very end of an alert starts a new one.
    sessions = F.session_window("ts", f"{expiry_s * series.US - 1} microseconds")
    found = (failures.groupBy("instance", "handler_label", sessions.alias("_w"))
             .agg(F.max("ts").alias("last_refresh"), F.count(F.lit(1)).alias("refreshes"))
             .select("instance", "handler_label", F.col("_w.start").alias("starts_at"), "last_refresh",
                     (F.col("last_refresh") + F.make_dt_interval(secs=F.lit(expiry_s))).alias("ended_at"), "refreshes"))
    found = checkpointed(found)
    members = found.select(F.lit("").alias("alertname"), F.col("starts_at").alias("fired_at"), F.col("ended_at").alias("resolved_at"))
    sends = notify.flushes(members, 2 ** 62).filter("sent_us is not null").select("sent_us")
    # Every start and end is followed by a flush within the longer of both waits.
    block, wait = 600 * series.US, max(notify.WAIT_S, notify.INTERVAL_S) * series.US
    sends = checkpointed(sends.withColumn("_block", F.explode(F.sequence(
        F.floor((F.col("sent_us") - F.lit(wait)) / F.lit(block)), F.floor(F.col("sent_us") / F.lit(block))))))
    key = ["instance", "handler_label", "starts_at"]
    for time_col, name in (("starts_at", "notified_at"), ("ended_at", "resolved_at")):
        us = F.unix_micros(time_col)
        first = (found.select(*key, us.alias("_us"), F.floor(us / F.lit(block)).alias("_block")).join(sends, "_block")
                 .filter(F.col("sent_us") >= F.col("_us")).groupBy(*key).agg(F.timestamp_micros(F.min("sent_us")).alias(name)))
        found = found.join(first, key)
    return found.select(*key, "last_refresh", "ended_at", "refreshes", "notified_at", "resolved_at")


def alert_history_continuation(spark: SparkSession, data_dir: str, ends: Sequence[dt.datetime] = WINDOW_ENDS) -> DataFrame:
    """The alert history extended window by window, with each row's window and whether its run began before that.

    The history is stored in a folder of its own for this data, where a rerun replaces each window.
    """
    path, start, step = job_folder(spark, "alert-history", data_dir), service.SPAN.start, dt.timedelta(seconds=service.SPAN.step_s)
    for end in ends:
        jobs.extend_alert_history(spark, data_dir, path, Grid(start, end, service.SPAN.step_s))
        start = end + step
    return spark.read.parquet(path).select(*alerts.HISTORY_COLUMNS, "window_end", (F.unix_micros("active_at") < F.col("window_start")).alias("continued"))


def container_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application container: its life, CPU seconds, resets, share of the host's CPU seconds, and peak memory."""
    samples = service.load_container_samples(spark, data_dir).filter(~F.col("is_end"))
    return reports.container_usage(samples, full_match("id", CONTAINER_ID_PATTERN),
                                   "container_cpu_usage_seconds_total", "container_memory_usage_bytes")
