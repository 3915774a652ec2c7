"""The well catalog: from a raw change feed to the current, typed catalog.

The raw feed holds one row per exported version of a well.  Exact repeats
and older versions are noise; the newest version of each id is the truth.
A newest version that fails validation is quarantined rather than silently
dropped or repaired, so every id ends up in exactly one of the catalog and
the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from derrick.functions.dates import parse_ymd

RAW_COLUMNS = ("id_well", "name", "field", "active_from", "active_to",
               "base_prod", "daily_decline", "updated_at")


def newest_versions(raw: DataFrame) -> DataFrame:
    """One row per id_well: the version with the greatest updated_at.

    Rows equal in (id_well, updated_at) are copies of each other, so the pick
    is deterministic.  One aggregation with map-side combining; no sort.
    """
    row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    return (raw.groupBy("id_well")
            .agg(F.max_by(row, F.col("updated_at")).alias("r"))
            .select("r.*"))


def with_validation(versions: DataFrame) -> DataFrame:
    """Adds typed dates and the first failing check ('reason', NULL when valid)."""
    frm = parse_ymd("active_from")
    to_text = F.col("active_to")
    to_open = to_text.isNull() | (to_text == F.lit(""))
    to = F.when(~to_open, parse_ymd(to_text))
    reason = (F.when(frm.isNull(), F.lit("bad_active_from"))
              .when(~to_open & to.isNull(), F.lit("bad_active_to"))
              .when(F.col("base_prod").isNull(), F.lit("missing_base_prod"))
              .when(F.col("daily_decline").isNull(), F.lit("missing_daily_decline")))
    return versions.withColumns({"from_date": frm, "to_date": to, "reason": reason})


def current_catalog(raw: DataFrame) -> DataFrame:
    """The current valid catalog, keyed by id_well.

    Dates are typed; an empty or NULL active_to means still active.  A well
    that ends before it starts is kept (it is simply never active).
    """
    checked = with_validation(newest_versions(raw))
    return (checked.filter(F.col("reason").isNull())
            .select("id_well", "name", "field",
                    F.col("from_date").alias("active_from"),
                    F.col("to_date").alias("active_to"),
                    "base_prod", "daily_decline", "updated_at"))


def dated_versions(raw: DataFrame) -> DataFrame:
    """Every valid version of every well with the time it was in force: valid_from up to, but not at, valid_to.

    An invalid version ends the one before it, so the well is unknown while it lasts.  A
    well has few versions, so its window partition is small.
    """
    once = raw.dropDuplicates(["id_well", "updated_at"])
    until = F.lead("updated_at").over(Window.partitionBy("id_well").orderBy("updated_at"))
    return (with_validation(once.withColumn("valid_to", until)).filter(F.col("reason").isNull())
            .select("id_well", "base_prod", "daily_decline", F.col("updated_at").alias("valid_from"), "valid_to"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Newest versions that fail validation, with the first reason, raw texts as given."""
    checked = with_validation(newest_versions(raw))
    return (checked.filter(F.col("reason").isNotNull())
            .select("id_well", "reason", "active_from", "active_to",
                    "base_prod", "daily_decline", "updated_at"))


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids with more than one raw row: row and version counts, latest export, exact repeats."""
    whole_row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    return (raw.groupBy("id_well")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("updated_at").alias("versions"),
                 F.max("updated_at").alias("latest"),
                 F.count_distinct(whole_row).alias("distinct_rows"))
            .filter(F.col("rows") > 1)
            .select("id_well", "rows", "versions", "latest",
                    (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats")))
