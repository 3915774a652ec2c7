"""Daily linear-decline forecasts for accepted requests.

A request for well w from start to end gets one value per calendar day d,
both ends included:

    prod(d) = max(base_prod - (d - start) * daily_decline, 0), rounded half
    away from zero to 2 decimals, on the exact decimal values.

Decline counts from the request's own start, so day 0 is always base_prod
and overlapping requests give different values for the same date.  The
well's activity interval is ignored and days at zero are still emitted.

Scale: a request may span millions of days.  Ranges are cut into chunks of
``chunk_days``; the chunk descriptors (one small row each) are spread over
the cluster before the day rows are generated, so one long request becomes
many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from derrick.functions.dates import iso_date

# Fixed-point scale of the decline arithmetic: values are exact integers of
# millionths, so rounding ties are decided on the decimal values, not on
# their binary approximations.
MICROS_SCALE = 1_000_000
CENT = MICROS_SCALE // 100
DEFAULT_CHUNK_DAYS = 4096


def _fixed(value: Column) -> Column:
    return F.round(value * F.lit(float(MICROS_SCALE))).cast("long")


def production_cents(base_prod: Column, daily_decline: Column, day_index: Column) -> Column:
    """Production in hundredths, floored at zero and rounded half away from zero."""
    remaining = _fixed(base_prod) - day_index.cast("long") * _fixed(daily_decline)
    floored = F.greatest(remaining, F.lit(0).cast("long"))
    return F.floor((floored + F.lit(CENT // 2)) / F.lit(CENT)).cast("long")


def linear_decline(base_prod: Column, daily_decline: Column, day_index: Column) -> Column:
    """The forecast value of one day as a double with 2 decimals."""
    return production_cents(base_prod, daily_decline, day_index) / F.lit(100.0)


def days_until_dry(base_prod: Column, daily_decline: Column) -> Column:
    """Index of the first day that rounds to no production; NULL for a well that never gets there."""
    left = _fixed(base_prod) - F.lit(CENT // 2)
    return F.when(left < 0, F.lit(0).cast("long")).when(
        _fixed(daily_decline) > 0, F.call_function("div", left, _fixed(daily_decline)) + 1)


def cents_of_first_days(base_prod: Column, daily_decline: Column, n_days: Column) -> Column:
    """Sum of the production of ``n_days`` days, each rounded, none after the well is dry; makes no day rows.

    After a period of days the decline is a whole number of hundredths, and every day of the
    next period rounds as the one before did.  For declines of two decimals it is one day, at most CENT.
    """
    divisors = F.array(*[F.lit(d).cast("long") for d in range(1, CENT + 1) if CENT % d == 0])
    period = F.filter(divisors, lambda d: d * _fixed(daily_decline) % CENT == 0)[0]
    drop = F.call_function("div", _fixed(daily_decline) * period, F.lit(CENT).cast("long"))

    def with_day(total: Column, day: Column) -> Column:
        times = F.call_function("div", n_days - day - 1, period) + 1
        lost = drop * F.call_function("div", times * (times - 1), F.lit(2).cast("long"))
        return total + times * production_cents(base_prod, daily_decline, day) - lost

    zero = F.lit(0).cast("long")
    return F.when(n_days > 0, F.aggregate(F.sequence(zero, F.least(n_days, period) - 1), zero, with_day)).when(n_days <= 0, zero)


def _spread(df: DataFrame) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # An explicit partition count keeps adaptive execution from merging the
    # small descriptor rows back into a single task.
    return df.repartition(max(parallelism, 1))


def day_rows(accepted: DataFrame, chunk_days: int = DEFAULT_CHUNK_DAYS) -> DataFrame:
    """One row per accepted request and day: the request columns plus day_index and date.

    ``accepted`` needs request_id, start and end (dates, start <= end).
    """
    n_days = F.datediff(F.col("end"), F.col("start")) + F.lit(1)
    chunks = (accepted
              .withColumn("_n", n_days)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.col("_n") - 1,
                                                         F.lit(chunk_days)))))
    days = (_spread(chunks)
            .withColumn("day_index", F.explode(F.sequence(
                F.col("_chunk"), F.least(F.col("_chunk") + chunk_days, F.col("_n")) - 1)))
            .withColumn("date", F.date_add(F.col("start"), F.col("day_index")))
            .drop("_n", "_chunk"))
    return days


def date_spine(accepted: DataFrame, chunk_days: int = DEFAULT_CHUNK_DAYS) -> DataFrame:
    """request_id, date, day_index for every day of every accepted request."""
    return day_rows(accepted.select("request_id", "start", "end"), chunk_days).select(
        "request_id", "date", F.col("day_index").cast("int").alias("day_index"))


def daily_forecast(accepted: DataFrame, chunk_days: int = DEFAULT_CHUNK_DAYS,
                   keep_cents: bool = False) -> DataFrame:
    """request_id, id_well, date, prod for every day of every accepted request."""
    days = day_rows(accepted, chunk_days)
    cents = production_cents(F.col("base_prod"), F.col("daily_decline"), F.col("day_index"))
    out = days.withColumn("cents", cents).withColumn("prod", F.col("cents") / F.lit(100.0))
    cols = ["request_id", "id_well", "date", "prod"] + (["cents"] if keep_cents else [])
    return out.select(*cols)


def forecast_points(accepted: DataFrame) -> DataFrame:
    """One row per accepted request with its points as an array in date order.

    The array is built from the request row itself (a sequence of day offsets
    mapped to structs), so no shuffle or sort of day rows is needed.
    """
    n_days = F.datediff(F.col("end"), F.col("start"))
    points = F.transform(
        F.sequence(F.lit(0), n_days),
        lambda i: F.struct(
            iso_date(F.date_add(F.col("start"), i)).alias("date"),
            linear_decline(F.col("base_prod"), F.col("daily_decline"), i).alias("prod")))
    return accepted.select("request_id", "id_well", points.alias("data"))


def forecast_json(nested: DataFrame) -> DataFrame:
    """The service's JSON answer per request: {"id_well": ..., "data": [{date, prod}, ...]}."""
    body = F.to_json(F.struct(F.col("id_well"), F.col("data")))
    return nested.select("request_id", body.alias("body"))


def demand_by_well(forecast: DataFrame) -> DataFrame:
    """Per well: accepted requests, forecast days and total production.

    Aggregates per request first (day rows of one request sit together), then
    per well; both steps combine map-side, so hot wells do not skew a task.
    Production is summed in exact hundredths.
    """
    per_request = (forecast.groupBy("request_id", "id_well")
                   .agg(F.count(F.lit(1)).alias("days"), F.sum("cents").alias("cents")))
    return (per_request.groupBy("id_well")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("days").alias("days"),
                 (F.sum("cents") / F.lit(100.0)).alias("total_prod")))
