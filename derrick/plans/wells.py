"""Named queries of the well side of the service, each a function of (spark, data_dir).

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Each
function returns a DataFrame; nothing is collected.  The jobs that write
these results as tables are in :mod:`derrick.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.functions.dates import parse_ymd
from derrick.operators import activity, catalog, forecast, requests
from derrick.sources.tables import read_table

# The as-of date the dashboard's well list shows by default.
DEFAULT_ACTIVE_ON = dt.date(2026, 3, 15)


def well_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current valid catalog: newest version per id, typed dates."""
    return catalog.current_catalog(read_table(spark, data_dir, "wells"))


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest versions that fail validation, with the first failing check."""
    return catalog.quarantine(read_table(spark, data_dir, "wells"))


def catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with more than one raw row in the feed."""
    return catalog.duplicate_ids(read_table(spark, data_dir, "wells"))


def forecast_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests with their outcome and the fields the forecast needs."""
    return requests.triage_forecast(read_table(spark, data_dir, "forecast_requests"),
                                    well_catalog(spark, data_dir))


def triage_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, status, reason, detail of every forecast request."""
    return requests.forecast_outcomes(forecast_triage(spark, data_dir))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.accepted_forecasts(forecast_triage(spark, data_dir))


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One production value per accepted request and calendar day of its range."""
    return forecast.daily_forecast(_accepted(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of every accepted request's range, with its day offset."""
    return forecast.date_spine(_accepted(spark, data_dir))


def forecast_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted request with its daily points in date order."""
    return forecast.forecast_points(_accepted(spark, data_dir))


def forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON answer of every accepted request."""
    return forecast.forecast_json(forecast_nested(spark, data_dir))


def forecast_rows_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per well: accepted requests, days produced, total production."""
    return forecast.demand_by_well(forecast.daily_forecast(_accepted(spark, data_dir),
                                                           keep_cents=True))


def well_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.triage_well_requests(read_table(spark, data_dir, "well_requests"))


def triage_well_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, status, reason, detail, query_date of every as-of request."""
    return requests.well_outcomes(well_triage(spark, data_dir))


def _accepted_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_triage(spark, data_dir).filter(F.col("status") == 200).select(
        "request_id", "query_date")


def active_wells(spark: SparkSession, data_dir: str,
                 on: dt.date = DEFAULT_ACTIVE_ON) -> DataFrame:
    """The wells active on one date."""
    return activity.active_on(well_catalog(spark, data_dir), on)


def active_wells_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted as-of request with each well active on its date."""
    return activity.answers_by_request(_accepted_as_of(spark, data_dir),
                                       well_catalog(spark, data_dir))


def active_well_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asked date: accepted requests and active wells."""
    return activity.active_counts(_accepted_as_of(spark, data_dir),
                                  well_catalog(spark, data_dir))


def unknown_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested well ids that the catalog lacks, as typed."""
    return requests.unknown_well_ids(read_table(spark, data_dir, "forecast_requests"),
                                     well_catalog(spark, data_dir))


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request mix: count and share of each status and reason per kind."""
    return requests.outcome_mix(triage_forecast_requests(spark, data_dir),
                                triage_well_requests(spark, data_dir))


# (table, column) pairs that hold year-month-day texts.
DATE_TEXT_COLUMNS = (
    ("wells", "active_from"),
    ("wells", "active_to"),
    ("forecast_requests", "date_start"),
    ("forecast_requests", "date_end"),
    ("well_requests", "date_query"),
)


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct date text per source column: raw row count, validity and parsed date.

    Texts are counted map-side before the shuffle, so repeated texts (most
    dates) cost one row per task, not one per raw row.
    """
    parts = None
    for table, column in DATE_TEXT_COLUMNS:
        part = (read_table(spark, data_dir, table)
                .select(F.lit(f"{table}.{column}").alias("source"), F.col(column).alias("text"))
                .filter(F.col("text").isNotNull()))
        parts = part if parts is None else parts.unionByName(part)
    counted = parts.groupBy("source", "text").agg(F.count(F.lit(1)).alias("rows"))
    parsed = parse_ymd("text")
    return counted.select("source", "text", parsed.isNotNull().alias("valid"),
                          parsed.alias("parsed"), "rows")


def restate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast answers that later catalog versions changed: status and production as answered, and as they would be now.

    Day rows are made only for requests whose status or well parameters differ.
    """
    feed = read_table(spark, data_dir, "wells")
    calls = requests.once_per_request(read_table(spark, data_dir, "forecast_requests"))
    then = (requests.forecast_triage_columns(requests.attach_versions(calls, catalog.dated_versions(feed)))
            .withColumnsRenamed({"status": "status_then", "_base_prod": "base_then", "_daily_decline": "decline_then"})
            .drop("_well_id", "start", "end", "reason", "detail"))
    both = requests.forecast_triage_columns(requests.attach_wells(then, catalog.current_catalog(feed)))
    changed = both.filter((F.col("status_then") != F.col("status")) | (F.col("status") == 200) & (
        (F.col("base_then") != F.col("_base_prod")) | (F.col("decline_then") != F.col("_daily_decline"))))
    answered = (F.col("status") == 200) | (F.col("status_then") == 200)
    keys = ["request_id", "id_well", "status_then", F.col("status").alias("status_now")]
    cents = lambda status, base, decline: F.when(F.col(status) == 200, forecast.production_cents(
        F.col(base), F.col(decline), F.col("day_index")))
    days = forecast.day_rows(changed.filter(answered)).select(
        *keys, cents("status_then", "base_then", "decline_then").alias("c_then"), cents("status", "_base_prod", "_daily_decline").alias("c_now"))
    totals = days.groupBy("request_id", "id_well", "status_then", "status_now").agg(
        (F.sum("c_then") / 100).alias("total_then"), (F.sum("c_now") / 100).alias("total_now"),
        F.count_if(~F.col("c_then").eqNullSafe(F.col("c_now"))).alias("days_changed"))
    none = F.lit(None).cast("double")
    silent = changed.filter(~answered).select(*keys, none.alias("total_then"), none.alias("total_now"), F.lit(0).cast("long").alias("days_changed"))
    return totals.filter("days_changed > 0").unionByName(silent)


def field_production_outlook(spark: SparkSession, data_dir: str, first: dt.date = DEFAULT_ACTIVE_ON,
                             last: dt.date = dt.date(2027, 3, 14)) -> DataFrame:
    """Production of all wells active on ``first``, by field and month up to ``last``.

    Days are first summed per well and month, in exact hundredths.
    """
    wells = well_catalog(spark, data_dir).filter(activity.is_active_on(first))
    spans = wells.withColumns({"start": F.lit(first), "end": F.least(F.col("active_to"), F.lit(last))})
    cents = forecast.production_cents(F.col("base_prod"), F.col("daily_decline"), F.col("day_index"))
    per_well = (forecast.day_rows(spans).groupBy("id_well", "field", F.trunc("date", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("days"), F.sum(cents).alias("cents")))
    return per_well.groupBy("field", "month").agg(F.count(F.lit(1)).alias("wells"), F.sum("days").alias("well_days"),
                                                  (F.sum("cents") / 100).alias("prod"))


def remaining_production(spark: SparkSession, data_dir: str, first: dt.date = DEFAULT_ACTIVE_ON) -> DataFrame:
    """When each well active on ``first`` runs dry, what it produces until it closes, and what closing leaves behind."""
    wells = well_catalog(spark, data_dir).filter(activity.is_active_on(first))
    base, decline, start = F.col("base_prod"), F.col("daily_decline"), F.lit(first)
    dry, still_open = forecast.days_until_dry(base, decline), F.col("active_to").isNull()
    wells = wells.withColumn("_dry", F.when(dry <= F.datediff(F.lit(dt.date.max), start), dry))
    open_days = F.datediff("active_to", start).cast("long") + 1
    wells = wells.withColumns({  # least passes over NULL: a well closes, runs dry, or does neither
        "_until_closed": forecast.cents_of_first_days(base, decline, F.least(open_days, dry)),
        "_until_dry": forecast.cents_of_first_days(base, decline, F.col("_dry"))})
    return wells.select(
        "id_well", "field", "active_to", F.date_add(start, F.col("_dry").cast("int")).alias("dry_on"),
        F.when(~(still_open & F.col("_dry").isNull()), F.col("_until_closed") / 100).alias("remaining"),
        ((F.col("_until_dry") - F.col("_until_closed")) / 100).alias("left_behind"))


def forecasts_outside_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted forecasts with days on which their well isn't active: how many, and the production promised for them."""
    dates = well_catalog(spark, data_dir).select("id_well", "active_from", "active_to")
    known = _accepted(spark, data_dir).join(dates, "id_well")
    outside = lambda first, last: (first < F.col("active_from")) | F.coalesce(last > F.col("active_to"), F.lit(False))
    days = forecast.day_rows(known.filter(outside(F.col("start"), F.col("end"))).withColumn(
        "days", F.datediff("end", "start").cast("long") + 1)).filter(outside(F.col("date"), F.col("date")))
    cents = forecast.production_cents(F.col("base_prod"), F.col("daily_decline"), F.col("day_index"))
    return days.groupBy("request_id", "id_well", "days").agg(
        F.count(F.lit(1)).alias("outside_days"), (F.sum(cents) / 100).alias("outside_prod"))
