"""Named queries of the service's metrics and dashboard, each a function of (spark, data_dir).

The evaluation grid defaults to the span the tables cover: every 15 s from
2026-03-15 00:00:00 to 06:00:00 UTC, both included.  Rates use a five-minute
window, instant values a five-minute look-back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derrick.functions import bands
from derrick.functions.labels import (CONTAINER_ID_PATTERN, EXCLUDED_INTERFACES, LATENCY_BOUNDS,
                                      container_short_id, full_match)
from derrick.operators import observations as obs_ops
from derrick.operators import scrape, series
from derrick.sources.tables import read_table

UTC = dt.timezone.utc
SPAN = series.Grid(dt.datetime(2026, 3, 15, 0, 0, tzinfo=UTC),
                   dt.datetime(2026, 3, 15, 6, 0, tzinfo=UTC), 15)
RATE_RANGE_S = 300
LOOKBACK_S = 300
DOWNTIME_RANGE_S = 1800
FINITE_BOUNDS = tuple(float(b) for b in LATENCY_BOUNDS if b != "+Inf")
BUCKET_COLS = tuple(f"b{i}" for i in range(len(LATENCY_BOUNDS)))
HIST_KEYS = ("job", "instance", "handler", "method", "status")
FORECAST_ROUTE = "/api/v1/forecast"


# --- request log -----------------------------------------------------------

def request_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned request log: one labelled observation per served request."""
    return obs_ops.observations(read_table(spark, data_dir, "request_log"))


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per instance, route, method and status class over the whole log."""
    return obs_ops.request_counts(request_observations(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative latency buckets per instance, route and method, with sum and count."""
    return obs_ops.latency_histogram(request_observations(spark, data_dir))


def latency_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank latency quantiles per route over the whole span."""
    return obs_ops.exact_quantiles(request_observations(spark, data_dir), ["handler_label"])


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency quantiles per instance and route within a 1/10,000 rank error."""
    return obs_ops.approx_quantiles(request_observations(spark, data_dir),
                                    ["instance", "handler_label"])


def target_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The up series of every scrape target."""
    return scrape.target_up(read_table(spark, data_dir, "probes"))


# --- service counters --------------------------------------------------------

def scrape_samples(spark: SparkSession, data_dir: str, value_cols=scrape.VALUE_COLS) -> DataFrame:
    """Wide counter and bucket samples of the service at every successful scrape."""
    return scrape.scrape_samples_wide(read_table(spark, data_dir, "request_log"),
                                      read_table(spark, data_dir, "probes"), value_cols=value_cols)


def samples_for(spark: SparkSession, data_dir: str, value_cols=scrape.VALUE_COLS, grid: series.Grid = SPAN, then=None) -> DataFrame:
    """The samples that rates and instant values on ``grid`` need, as lists for each series and slab, or what ``then`` makes of them."""
    back_s = max(RATE_RANGE_S, LOOKBACK_S)
    return scrape.listed_samples(read_table(spark, data_dir, "request_log"), read_table(spark, data_dir, "probes"),
                                 value_cols=value_cols, between=(grid.start_us - back_s * series.US, grid.end_us), back_s=back_s,
                                 then=then)


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of failed scrapes per service instance, and restarts across them."""
    return scrape.scrape_gaps(read_table(spark, data_dir, "request_log"),
                              read_table(spark, data_dir, "probes"))


def scrape_request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter and latency-bucket samples, one row per series and scrape."""
    return long_samples(scrape_samples(spark, data_dir))


def long_samples(samples: DataFrame) -> DataFrame:
    """Wide samples as one row per series and scrape."""
    return scrape.to_long(samples, HIST_KEYS).select(
        "metric", "job", "instance", "handler", "method", "status", "le", "ts", "value")


def _instant_wide(spark: SparkSession, data_dir: str, value_cols=scrape.VALUE_COLS, sum_by=None) -> DataFrame:
    return samples_for(spark, data_dir, value_cols, then=lambda lists: series.values_of_lists(
        lists, HIST_KEYS[1:], value_cols, SPAN, LOOKBACK_S, end_col="next_fail_pt", sum_by=sum_by))


def _rates_wide(spark: SparkSession, data_dir: str, value_cols=scrape.VALUE_COLS,
                grid: series.Grid = SPAN, sum_by=None) -> DataFrame:
    """Rates of the named value columns only: the others are never counted or shuffled.

    With ``sum_by``, rates that are equal in these labels are summed up as far as they are evaluated together.
    """
    return samples_for(spark, data_dir, value_cols, grid, lambda lists: series.rates_of_lists(
        lists, HIST_KEYS[1:], value_cols, grid, RATE_RANGE_S, sum_by=sum_by))


def instant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every request-counter series at every tick (5-minute look-back)."""
    return scrape.to_long(_instant_wide(spark, data_dir), HIST_KEYS[1:], "t").select(
        "metric", "instance", "handler", "method", "status", "le", "t", "value")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second five-minute rate of every request-counter series at every tick."""
    return scrape.to_long(_rates_wide(spark, data_dir), HIST_KEYS[1:], "t").select(
        "metric", "instance", "handler", "method", "status", "le", "t", "value")


def _bucket_sums(rates: DataFrame, by: list[str]) -> DataFrame:
    return rates.groupBy(*by).agg(*[F.sum(c).alias(c) for c in BUCKET_COLS])


def _with_quantile(df: DataFrame, q, out: str = "value") -> DataFrame:
    return series.with_bucket_quantile(df, FINITE_BOUNDS, BUCKET_COLS, q, out)


def histogram_quantile(spark: SparkSession, data_dir: str,
                       qs=(0.5, 0.9, 0.95, 0.99)) -> DataFrame:
    """Latency quantiles per route and tick from the five-minute bucket rates."""
    sums = _bucket_sums(_rates_wide(spark, data_dir, BUCKET_COLS, sum_by=["handler"]), ["handler", "t"])
    per_q = sums.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
    return _with_quantile(per_q, F.col("q")).select("handler", "t", "q", "value")


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all current request counters at each tick."""
    return (_instant_wide(spark, data_dir, ("requests",), sum_by=[]).groupBy("t")
            .agg(F.sum("requests").alias("value")))


def _error_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_ratio_from(_rates_wide(spark, data_dir, ("requests",), sum_by=["status"]))


def error_ratio_from(rates: DataFrame) -> DataFrame:
    """Per tick: 5xx rate over total rate; no row without a 5xx series, NULL for 0/0."""
    is5 = full_match("status", "5..")
    g = rates.groupBy("t").agg(F.sum(F.when(is5, F.col("requests"))).alias("a"),
                               F.sum("requests").alias("b"),
                               F.count(F.when(is5, F.lit(1))).alias("n5"))
    value = F.when(F.col("b") != 0, F.col("a") / F.col("b"))
    return g.filter(F.col("n5") > 0).select("t", value.alias("value"))


def error_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of 5xx in the five-minute request rate at each tick, with its colour band."""
    return _error_ratio(spark, data_dir).withColumn(
        "band", bands.threshold_band("value", bands.ERROR_RATIO_STEPS))


def _latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_p95_from(_rates_wide(spark, data_dir, BUCKET_COLS, sum_by=[]))


def latency_p95_from(rates: DataFrame) -> DataFrame:
    """Per tick: the overall 0.95 quantile of the summed bucket rates."""
    return _with_quantile(_bucket_sums(rates, ["t"]), 0.95).select("t", "value")


def service_wide_series(rates: DataFrame) -> DataFrame:
    """Per tick, from one aggregation: the 5xx ratio (NULL without 5xx series), the P95, and whether there are 5xx series."""
    is5 = full_match("status", "5..")
    g = rates.groupBy("t").agg(F.sum(F.when(is5, F.col("requests"))).alias("_a"),
                               F.sum("requests").alias("_b"),
                               F.count(F.when(is5, F.lit(1))).alias("_n5"),
                               *[F.sum(c).alias(c) for c in BUCKET_COLS])
    g = g.withColumn("ratio", F.when((F.col("_n5") > 0) & (F.col("_b") != 0),
                                     F.col("_a") / F.col("_b")))
    return _with_quantile(g, 0.95, "p95").select("t", "ratio", "p95", (F.col("_n5") > 0).alias("has_5xx"))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall five-minute 95th-percentile latency at each tick, with its colour band."""
    return _latency_p95(spark, data_dir).withColumn(
        "band", bands.threshold_band("value", bands.LATENCY_P95_STEPS))


def request_rate_by_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per second per route at each tick."""
    return request_rate_from(_rates_wide(spark, data_dir, ("requests",), sum_by=["handler"]))


def request_rate_from(rates: DataFrame) -> DataFrame:
    """Per route and tick: the summed request rate."""
    return rates.groupBy("handler", "t").agg(F.sum("requests").alias("value"))


def latency_p95_by_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """95th-percentile latency per route at each tick."""
    return latency_p95_by_handler_from(_rates_wide(spark, data_dir, BUCKET_COLS, sum_by=["handler"]))


def latency_p95_by_handler_from(rates: DataFrame) -> DataFrame:
    """Per route and tick: the 0.95 quantile of the summed bucket rates."""
    return _with_quantile(_bucket_sums(rates, ["handler", "t"]), 0.95).select("handler", "t", "value")


def error_rate_by_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """4xx and 5xx requests per second per route, as named series."""
    return error_rate_from(_rates_wide(spark, data_dir, ("requests",), sum_by=["handler", "status"]))


def error_rate_from(rates: DataFrame) -> DataFrame:
    """Per route, class of failure and tick: the summed request rate."""
    cls = (F.when(full_match("status", "4.."), F.lit("4xx"))
           .when(full_match("status", "5.."), F.lit("5xx")))
    g = (rates.withColumn("class", cls).filter(F.col("class").isNotNull())
         .groupBy("class", "handler", "t").agg(F.sum("requests").alias("value")))
    return g.select(F.concat_ws(" - ", "class", "handler").alias("series"),
                    "class", "handler", "t", "value")


def forecast_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """P50, P95 and P99 latency of the forecast route at each tick."""
    return forecast_latency_from(_rates_wide(spark, data_dir, BUCKET_COLS, sum_by=["handler"]))


def forecast_latency_from(rates: DataFrame) -> DataFrame:
    """Per tick: three quantiles of the forecast route's summed bucket rates."""
    sums = _bucket_sums(rates.filter(F.col("handler") == FORECAST_ROUTE), ["t"])
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("series"), F.lit(q).alias("q"))
                                for n, q in (("P50", 0.5), ("P95", 0.95), ("P99", 0.99))]))
    per_q = sums.withColumn("_s", named)
    return _with_quantile(per_q, F.col("_s.q")).select(
        F.col("_s.series").alias("series"), "t", "value")


def dashboard_trailing_hour(spark: SparkSession, data_dir: str,
                            span_s: int = 3600) -> DataFrame:
    """Per-route request rates of the trailing hour before the span's end."""
    end = SPAN.end
    start = end - dt.timedelta(seconds=span_s)
    trailing = series.Grid(start, end, SPAN.step_s)
    return (_rates_wide(spark, data_dir, ("requests",), trailing, ["handler"])
            .groupBy("handler", "t").agg(F.sum("requests").alias("value")))


# --- availability ------------------------------------------------------------

def _up_samples(spark: SparkSession, data_dir: str, job: str = scrape.SERVICE_JOB) -> DataFrame:
    probes = read_table(spark, data_dir, "probes").repartition(_up_tasks(spark, data_dir), "instance")
    return scrape.target_up(probes).filter(F.col("job") == job)


def _service_status(spark: SparkSession, data_dir: str, grid: series.Grid = SPAN) -> DataFrame:
    return series.instant_values(_up_samples(spark, data_dir), ["instance"], ["value"],
                                 grid, LOOKBACK_S, partitions=_up_tasks(spark, data_dir))


def _up_tasks(spark: SparkSession, data_dir: str) -> int:
    return scrape.tasks_for_up(read_table(spark, data_dir, "probes"))


def service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each service instance is up at each tick, as UP or DOWN."""
    return _service_status(spark, data_dir).withColumn("text", bands.up_down("value"))


def availability(spark: SparkSession, data_dir: str, grid: series.Grid = SPAN) -> DataFrame:
    """Per instance and tick: its current up value, and whether it was down in the last 30 minutes."""
    status = _service_status(spark, data_dir, grid).select("instance", "t", F.col("value").alias("up"))
    return series.with_recent_down(status, _up_samples(spark, data_dir), grid, "was_down", DOWNTIME_RANGE_S, LOOKBACK_S,
                                   partitions=_up_tasks(spark, data_dir))


def recent_downtime_flag(spark: SparkSession, data_dir: str, range_s: int = DOWNTIME_RANGE_S,
                         grid: series.Grid = SPAN) -> DataFrame:
    """Per instance and tick: 1 when the instance was seen down at a 15 s step of the last 30 minutes."""
    return series.recent_down(_up_samples(spark, data_dir), grid, range_s, LOOKBACK_S, partitions=_up_tasks(spark, data_dir))


# --- containers --------------------------------------------------------------

def load_container_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container-agent samples with normalised labels and end-of-series markers."""
    raw = read_table(spark, data_dir, "container_samples")
    return (raw.dropDuplicates(["metric", "instance", "id", "interface", "ts"])
            .select("metric", "job", "instance", "id",
                    F.coalesce(F.col("interface"), F.lit("")).alias("interface"), "ts",
                    "value", F.col("value").isNull().alias("is_end")))


def container_cpu(spark: SparkSession, data_dir: str, grid: series.Grid = SPAN) -> DataFrame:
    """CPU seconds per second of each application container at each tick."""
    s = (load_container_samples(spark, data_dir)
         .filter((F.col("metric") == "container_cpu_usage_seconds_total")
                 & full_match("id", CONTAINER_ID_PATTERN) & ~F.col("is_end")))
    r = series.counter_rates(s, ["instance", "id"], ["value"], grid, RATE_RANGE_S)
    return r.select("instance", "id", container_short_id("id").alias("short_id"), "t", "value")


def container_memory(spark: SparkSession, data_dir: str, grid: series.Grid = SPAN) -> DataFrame:
    """Current memory bytes of each application container at each tick."""
    s = (load_container_samples(spark, data_dir)
         .filter((F.col("metric") == "container_memory_usage_bytes")
                 & full_match("id", CONTAINER_ID_PATTERN)))
    v = series.instant_values(s, ["instance", "id"], ["value"], grid, LOOKBACK_S,
                              carry=["is_end"])
    return v.filter(~F.col("is_end")).select(
        "instance", "id", container_short_id("id").alias("short_id"), "t", "value")


NETWORK_METRICS = (("container_network_receive_bytes_total", "rx"),
                   ("container_network_transmit_bytes_total", "tx"))


def network_io(spark: SparkSession, data_dir: str, grid: series.Grid = SPAN) -> DataFrame:
    """Received and sent bytes per second of the host per interface at each tick."""
    direction = F.when(F.col("metric") == NETWORK_METRICS[0][0], F.lit("rx")).when(
        F.col("metric") == NETWORK_METRICS[1][0], F.lit("tx"))
    s = (load_container_samples(spark, data_dir)
         .filter((F.col("id") == "/") & F.col("metric").isin(*[m for m, _ in NETWORK_METRICS])
                 & ~full_match("interface", EXCLUDED_INTERFACES) & ~F.col("is_end")))
    r = series.counter_rates(s, ["metric", "instance", "interface"], ["value"], grid,
                             RATE_RANGE_S)
    return r.select(F.concat_ws(" - ", direction, F.col("interface")).alias("series"),
                    direction.alias("direction"), "instance", "interface", "t", "value")


def panel(df: DataFrame, name: str, legend, instance="", row_id="") -> DataFrame:
    """Rows of one dashboard panel: its name, and the legend, instance and id of each series as texts or columns."""
    text = lambda c: F.lit(c) if isinstance(c, str) else c
    return df.select(F.lit(name).alias("panel"), text(legend).alias("series"), text(instance).alias("instance"),
                     text(row_id).alias("id"), "t", F.col("value").cast("double").alias("value"))


def container_panels(spark: SparkSession, data_dir: str, grid: series.Grid = SPAN) -> DataFrame:
    """The container CPU, memory and network panels as one table of named series."""
    short, instance = F.col("short_id"), F.col("instance")
    return (panel(container_cpu(spark, data_dir, grid), "container_cpu", short, instance, F.col("id"))
            .unionByName(panel(container_memory(spark, data_dir, grid), "container_memory", short, instance, F.col("id")))
            .unionByName(panel(network_io(spark, data_dir, grid), "network_io", F.col("series"), instance)))


# --- single-value panels -----------------------------------------------------

def dashboard_stat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four single-value panels at their latest non-NULL value, with colour band."""
    wide = service_wide_series(_rates_wide(spark, data_dir, sum_by=["status"]))  # both rate panels from one pass
    steps = {"total_requests": bands.TOTAL_REQUESTS_STEPS, "error_ratio": bands.ERROR_RATIO_STEPS,
             "latency_p95": bands.LATENCY_P95_STEPS}
    rated = wide.select("t", F.stack(F.lit(2), F.lit("error_ratio"), F.col("ratio"),
                                     F.lit("latency_p95"), F.col("p95")).alias("panel", "value"))
    total = total_requests(spark, data_dir).select("t", F.lit("total_requests").alias("panel"), "value")
    last = series.last_values(total.unionByName(rated), ["panel"])
    band = F.coalesce(*[F.when(F.col("panel") == name, bands.threshold_band("value", s))
                        for name, s in steps.items()])
    fleet = last.select("panel", F.lit("").alias("instance"), "t", "value", band.alias("band"),
                        F.format_number("value", 4).alias("text"))
    status = series.last_values(_service_status(spark, data_dir), ["instance"]).select(
        F.lit("service_status").alias("panel"), "instance", "t", "value",
        bands.threshold_band("value", bands.SERVICE_STATUS_STEPS).alias("band"),
        F.coalesce(bands.up_down("value"), F.format_number("value", 4)).alias("text"))
    return fleet.unionByName(status)
