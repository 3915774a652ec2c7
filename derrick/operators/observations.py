"""The HTTP request log as counted observations, and statistics over whole spans.

Every served request is one log row.  The scrape endpoint is excluded from
the service's own request metrics, and a row without a status (the client
went away) is not an observation.  Unmatched paths are labelled 'none' so
that scanner traffic cannot blow up the number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from derrick.functions.labels import EXCLUDED_HANDLERS, LATENCY_BOUNDS, handler_label, status_class

# Numeric upper bounds of the finite latency buckets, in label order.
FINITE_BOUNDS = tuple(float(b) for b in LATENCY_BOUNDS if b != "+Inf")


def observations(log: DataFrame, excluded: Sequence[str] = EXCLUDED_HANDLERS) -> DataFrame:
    """Cleans the raw log: exact repeats once, excluded handlers and NULL statuses dropped.

    Returns ts, job, instance, run_id, handler_label, method, status, duration_s.
    """
    clean = log.dropDuplicates().filter(
        ~F.col("handler").isin(*excluded) & F.col("status_code").isNotNull())
    return clean.select("ts", "job", "instance", "run_id",
                        handler_label("handler").alias("handler_label"), "method",
                        status_class("status_code").alias("status"), "duration_s")


def request_counts(obs: DataFrame) -> DataFrame:
    """Requests per instance, route, method and status class."""
    return (obs.groupBy("instance", "handler_label", "method", "status")
            .agg(F.count(F.lit(1)).alias("requests")))


def bucket_counts(duration: str = "duration_s",
                  bounds: Sequence[float] = FINITE_BOUNDS) -> list:
    """Cumulative bucket count aggregates: one per finite bound, then +Inf (non-NULL)."""
    d = F.col(duration)
    return ([F.count_if(d <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]
            + [F.count(d).alias(f"b{len(bounds)}")])


def latency_histogram(obs: DataFrame) -> DataFrame:
    """Cumulative latency buckets per instance, route and method, with sum and count.

    One aggregation computes all 13 buckets (map-side combined), then the
    bucket columns are unpivoted to one row per bound.
    """
    timed = obs.filter(F.col("duration_s").isNotNull())
    wide = (timed.groupBy("instance", "handler_label", "method")
            .agg(*bucket_counts(), F.count(F.lit(1)).alias("n"),
                 F.sum("duration_s").alias("total_s")))
    buckets = F.explode(F.arrays_zip(
        F.array(*[F.lit(b) for b in LATENCY_BOUNDS]).alias("le"),
        F.array(*[F.col(f"b{i}") for i in range(len(LATENCY_BOUNDS))]).alias("bucket")))
    return (wide.select("instance", "handler_label", "method", buckets.alias("z"), "n", "total_s")
            .select("instance", "handler_label", "method", F.col("z.le").alias("le"),
                    F.col("z.bucket").alias("bucket"), "n", "total_s"))


def approx_quantiles(obs: DataFrame, group_cols: Sequence[str],
                     qs: Sequence[float] = (0.5, 0.95, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles within a rank error of 1/accuracy, from a mergeable sketch per group.

    The sketch is combined map-side, so memory per group is bounded no matter
    how many rows a hot route has.  Each value is one of the group's values.
    """
    timed = obs.filter(F.col("duration_s").isNotNull())
    agg = timed.groupBy(*group_cols).agg(
        F.percentile_approx("duration_s", list(qs), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"))
    pairs = F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                   F.col("_v").alias("value")))
    return agg.select(*group_cols, pairs.alias("z"), "n").select(
        *group_cols, F.col("z.q").alias("q"), F.col("z.value").alias("value"), "n")


def exact_quantiles(obs: DataFrame, group_cols: Sequence[str],
                    qs: Sequence[float] = (0.5, 0.95, 0.99),
                    value_col: str = "duration_s", range_width: float = 0.01) -> DataFrame:
    """Nearest-rank quantiles: the smallest v with at least ceil(q*n) values <= v.

    Rows are first counted per distinct value and per range of
    ``range_width`` (combined map-side, so a hot route's raw rows never meet
    in one task).  Running counts over a group's ranges tell which range holds each
    rank, and only the distinct values of that range are put in order.
    """
    base = (obs.select(*group_cols, F.col(value_col).alias("_v"))
            .filter(F.col("_v").isNotNull()))
    counted = base.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    counted = counted.withColumn("_range", F.when(F.isnan("_v"), F.lit(2 ** 63 - 1)).otherwise(
        F.floor(F.col("_v") / F.lit(range_width))))
    whole = Window.partitionBy(*group_cols)
    upto = F.sum("_in").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    ranges = (counted.groupBy(*group_cols, "_range").agg(F.sum("_c").alias("_in"))
              .withColumns({"_before": upto - F.col("_in"), "n": F.sum("_in").over(whole)})
              .withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
              .withColumn("_k", F.greatest(F.ceil(F.col("q") * F.col("n")), F.lit(1))
                          - F.col("_before"))
              .filter(F.col("_k").between(F.lit(1), F.col("_in"))))
    keys = [*group_cols, "_range"]
    ranges = ranges.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "q", "_k", "n")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    inside = Window.partitionBy(*keys, "q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = counted.join(ranges, same).withColumn("_cum", F.sum("_c").over(inside))
    hit = (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))
    return cum.filter(hit).select(*group_cols, "q", F.col("_v").alias("value"), "n")
