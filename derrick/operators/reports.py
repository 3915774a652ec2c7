"""Reports over service observations, scrapes and metric samples: incidents, service levels, releases, history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from derrick.operators.observations import exact_quantiles

US = 1_000_000
HOUR_US = 3600 * US
BLOCK_US = 300 * US


def during(rows: DataFrame, spans: DataFrame, time_col: str = "ts") -> DataFrame:
    """Every row with each span that holds its time, ends included; ``spans`` has from_us and to_us.

    Both sides meet by time block, and only pairs of a block are compared with the ends.  Few
    spans are broadcast by Spark; otherwise adaptive execution splits a busy block.
    """
    block = lambda us: F.floor(us / F.lit(BLOCK_US))
    cut = spans.withColumn("_block", F.explode(F.sequence(block(F.col("from_us")), block(F.col("to_us")))))
    us = F.unix_micros(time_col)
    return (rows.withColumn("_block", block(us)).join(cut, "_block")
            .filter(us.between(F.col("from_us"), F.col("to_us"))).drop("_block", "from_us", "to_us"))


def incident_shares(observations: DataFrame, episodes: DataFrame, error_alert: str, range_s: int = 300,
                    slow_s: float = 1.0) -> DataFrame:
    """For each alert episode, instance and route: requests, bad ones, and their share of all bad ones of the episode.

    An episode covers what its rule looked at while it held: from ``range_s`` before
    active_at to last_firing.  Bad are 5xx answers for ``error_alert`` and
    answers slower than ``slow_s`` for other alerts.
    """
    spans = episodes.select("alertname", "active_at",
                            (F.unix_micros("active_at") - F.lit(range_s * US)).alias("from_us"),
                            F.unix_micros("last_firing").alias("to_us"))
    bad = F.when(F.col("alertname") == error_alert, F.col("status") == "5xx").otherwise(F.col("duration_s") > slow_s)
    found = (during(observations.select("ts", "instance", "handler_label", "status", "duration_s"), spans)
             .groupBy("alertname", "active_at", "instance", "handler_label")
             .agg(F.count(F.lit(1)).alias("requests"), F.count_if(bad).alias("bad"), F.min(F.when(bad, F.col("ts"))).alias("first_bad")))
    total = F.sum("bad").over(Window.partitionBy("alertname", "active_at"))
    return found.select("alertname", "active_at", "instance", "handler_label", "requests", "bad",
                        F.when(total > 0, F.col("bad") / total).alias("bad_share"), "first_bad")


def _rated(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Requests, share of 5xx answers, and nearest-rank P95 latency of each group."""
    counts = observations.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"), (F.count_if(F.col("status") == "5xx") / F.count(F.lit(1))).alias("error_share"))
    p95 = exact_quantiles(observations, keys, (0.95,)).select(*keys, F.col("value").alias("p95_s"))
    return counts.join(p95, list(keys), "left")


def service_levels(observations: DataFrame, up: DataFrame) -> DataFrame:
    """Per hour and instance, and per hour for the fleet (instance ''): availability, requests, error share and P95.

    Fleet rows are computed from all probes and observations, not from the instances' values.
    """
    scopes = F.explode(F.array(F.struct(F.lit("instance").alias("scope"), F.col("instance")),
                               F.struct(F.lit("fleet").alias("scope"), F.lit("").alias("instance"))))
    keys = ["hour_start", "scope", "instance"]
    per_scope = lambda df, *cols: df.select(F.date_trunc("hour", "ts").alias("hour_start"), scopes.alias("_s"), *cols).select(
        "hour_start", "_s.*", *cols)
    probed = per_scope(up, "value").groupBy(*keys).agg(F.count(F.lit(1)).alias("probes"), F.avg("value").alias("availability"))
    both = probed.join(_rated(per_scope(observations, "status", "duration_s"), keys), keys, "full")
    none = F.lit(0).cast("long")
    return both.select(*keys, F.coalesce("probes", none).alias("probes"), "availability",
                       F.coalesce("requests", none).alias("requests"), "error_share", "p95_s")


def compare_runs(observations: DataFrame) -> DataFrame:
    """Each process run next to the one before it on its instance, for every route that either served.

    Runs follow each other by their first observation, ties by run_id.
    """
    keys = ["instance", "run_id", "handler_label"]
    starts = observations.groupBy("instance", "run_id").agg(F.min("ts").alias("started_at"))
    order = Window.partitionBy("instance").orderBy("started_at", "run_id")  # a row for each run
    runs = starts.withColumns({"previous_run_id": F.lag("run_id").over(order), "_next": F.lead("run_id").over(order)})
    rated = _rated(observations, keys).join(runs.select("instance", "run_id", "_next"), ["instance", "run_id"])
    values = ["requests", "error_share", "p95_s"]
    before = rated.filter(F.col("_next").isNotNull()).select(
        "instance", F.col("_next").alias("run_id"), "handler_label", *[F.col(v).alias(f"{v}_before") for v in values])
    followed = runs.filter(F.col("previous_run_id").isNotNull()).drop("_next")
    none = F.lit(0).cast("long")
    return (rated.drop("_next").join(before, keys, "full").join(followed, ["instance", "run_id"])
            .select(*keys, "previous_run_id", "started_at", F.coalesce("requests", none).alias("requests"),
                    F.coalesce("requests_before", none).alias("requests_before"), "error_share", "error_share_before",
                    "p95_s", "p95_s_before"))


def _gain(value: Column, before: Column) -> Column:
    """What a counter adds after ``before``: a value below it is a restart and adds itself; a first value adds nothing."""
    return F.when(before.isNull(), 0.0).when(value < before, value).otherwise(value - before)


def hourly_samples(samples: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Samples condensed per series and clock hour: each value column becomes a struct of their number, ends and gain.

    The gain is what a counter added between samples of the hour; what it added since the hour
    before is worked out by :func:`with_increase`.  So no window holds more than an hour of a series.
    """
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(HOUR_US)) * F.lit(HOUR_US))
    s = samples.select(*keys, hour.alias("hour_start"), "ts", *value_cols)
    w = Window.partitionBy(*keys, "hour_start").orderBy("ts")
    s = s.withColumns({f"_g_{c}": _gain(F.col(c), F.lag(c).over(w)) for c in value_cols})
    # Spark's unqualified first and last depend on the order of rows; by time they don't.
    g = s.groupBy(*keys, "hour_start").agg(*[f(c).alias(f"_{n}_{c}") for c in value_cols for n, f in (
        ("n", F.count), ("min", F.min), ("max", F.max), ("first", lambda c: F.min_by(c, "ts")), ("last", lambda c: F.max_by(c, "ts")))],
        *[F.sum(f"_g_{c}").alias(f"_gain_{c}") for c in value_cols])
    parts = ("n", "min", "max", "first", "last", "gain")
    return g.select(*keys, "hour_start", *[F.struct(*[F.col(f"_{p}_{c}").alias(p) for p in parts]).alias(c) for c in value_cols])


def with_increase(hours: DataFrame, series: Sequence[str]) -> DataFrame:
    """Flattens the struct ``value`` of hourly samples; counters get their increase, which adds up over the hours.

    Counters are the metrics named _total or _bucket.  An hour's increase includes the step from the
    last value before it, however long ago.
    """
    last = F.lag("value.last").over(Window.partitionBy(*series).orderBy("hour_start"))  # a row for each hour
    grown = F.col("value.gain") + _gain(F.col("value.first"), last)
    counter = F.col("metric").endswith("_total") | F.col("metric").endswith("_bucket")
    return hours.select("hour_start", *series, F.col("value.n").alias("samples"), F.col("value.min").alias("min_value"),
                        F.col("value.max").alias("max_value"), F.col("value.last").alias("last_value"),
                        F.when(counter, grown).alias("increase"))


def _grown(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Increase and resets of counters over their ``pieces``: stretches with from_ts, first, last, gain and resets."""
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("from_ts"))
    return (pieces.select(*keys, (F.col("gain") + _gain(F.col("first"), before)).alias("gain"),
                          (F.col("resets") + F.coalesce(F.col("first") < before, F.lit(False)).cast("long")).alias("resets"))
            .groupBy(*keys).agg(F.sum("gain").alias("increase"), F.sum("resets").alias("resets")))


def container_usage(samples: DataFrame, is_container: Column, cpu: str, memory: str, host_id: str = "/") -> DataFrame:
    """What each container used from its first to its last sample, next to what its host used in that time.

    ``samples`` has no end markers.  Counters are summed up by hour, so no window holds more
    than an hour of samples.  A container meets the hours of its host that it lived through as one row
    each, and single samples of the host only in its first and last hour.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(HOUR_US))
    of_cpu = F.col("metric") == cpu
    known = samples.filter(is_container | (F.col("id") == host_id)).withColumn("hour", hour)
    w = Window.partitionBy("instance", "id", "hour").orderBy("metric", "ts")
    known = known.withColumn("_before", F.when(of_cpu & (F.lag("metric").over(w) == cpu), F.lag("value").over(w)))
    cpu_only = lambda c: F.when(of_cpu, F.col(c))
    hours = known.groupBy("instance", "id", "hour").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.max(F.when(F.col("metric") == memory, F.struct("value", (-F.unix_micros("ts")).alias("minus_us")))).alias("peak"),
        F.min(cpu_only("ts")).alias("from_ts"), F.min_by(cpu_only("value"), cpu_only("ts")).alias("first"),
        F.max_by(cpu_only("value"), cpu_only("ts")).alias("last"),
        F.sum(F.when(of_cpu, _gain(F.col("value"), F.col("_before")))).alias("gain"),
        F.count_if(of_cpu & (F.col("value") < F.col("_before"))).alias("resets"))
    piece = ["from_ts", "first", "last", "gain", "resets"]
    keys = ["instance", "id"]

    own = hours.filter(is_container)
    lives = own.groupBy(*keys).agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.max("peak").alias("peak"))
    used = _grown(own.filter("from_ts is not null"), keys)

    start, end = F.unix_micros("first_seen"), F.unix_micros("last_seen")
    lived = lives.select(*keys, "first_seen", "last_seen", F.explode(F.sequence(F.floor(start / HOUR_US), F.floor(end / HOUR_US))).alias("hour"))
    lived = lived.withColumn("whole", (start <= F.col("hour") * HOUR_US) & (end >= (F.col("hour") + 1) * HOUR_US - 1))
    whole = hours.filter((F.col("id") == host_id) & F.col("from_ts").isNotNull()).select("instance", "hour", F.lit(True).alias("whole"), *piece)
    single = samples.filter((F.col("id") == host_id) & of_cpu).select(
        "instance", hour.alias("hour"), F.lit(False).alias("whole"), F.col("ts").alias("from_ts"), F.col("value").alias("first"),
        F.col("value").alias("last"), F.lit(0.0).alias("gain"), F.lit(0).cast("long").alias("resets"))
    beside = (lived.join(whole.unionByName(single), ["instance", "hour", "whole"])
              .filter(F.col("whole") | F.col("from_ts").between(F.col("first_seen"), F.col("last_seen"))))
    host = _grown(beside, keys).select(*keys, F.col("increase").alias("host_cpu_s"))

    none = F.lit(0.0)
    report = lives.join(used, keys, "left").join(host, keys, "left").withColumns({
        "cpu_s": F.coalesce("increase", none), "resets": F.coalesce("resets", F.lit(0).cast("long")), "host_cpu_s": F.coalesce("host_cpu_s", none)})
    return report.select(*keys, "first_seen", "last_seen", "cpu_s", "resets", "host_cpu_s",
                         F.when(F.col("host_cpu_s") != 0, F.col("cpu_s") / F.col("host_cpu_s")).alias("cpu_share"),
                         F.col("peak.value").alias("memory_peak"), F.timestamp_micros(-F.col("peak.minus_us")).alias("peak_at"))
