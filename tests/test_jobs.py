"""Published tables: reruns add nothing, the catalog upserts by newest export."""

import datetime as dt
import os

from pyspark.sql import functions as F

from derrick.operators.series import Grid
from derrick.plans import alerting, jobs, reports, service
from derrick.sources.tables import read_table
from tests.conftest import data_dir


def test_forecast_rerun_adds_no_rows(spark, scratch):
    d = data_dir("sf0.001")
    jobs.publish_forecast(spark, d, scratch)
    first = spark.read.parquet(os.path.join(scratch, "forecast")).count()
    jobs.publish_forecast(spark, d, scratch)
    assert spark.read.parquet(os.path.join(scratch, "forecast")).count() == first > 0


def test_container_samples_append_only_unseen(spark, scratch):
    d = data_dir("sf0.001")
    jobs.publish_container_samples(spark, d, scratch)
    first = spark.read.parquet(os.path.join(scratch, "container_samples")).count()
    jobs.publish_container_samples(spark, d, scratch)
    assert spark.read.parquet(os.path.join(scratch, "container_samples")).count() == first > 0


def test_catalog_upsert_newest_wins(spark, scratch):
    d = data_dir("sf0.001")
    jobs.publish_catalog(spark, d, scratch)
    stored = spark.read.parquet(os.path.join(scratch, "catalog"))
    one = stored.orderBy("id_well").first()
    stored_count = stored.count()
    # A made-up newer export of one well changes its base production.
    newer = (read_table(spark, d, "wells").filter(F.col("id_well") == one["id_well"]).limit(1)
             .withColumns({"base_prod": F.lit(1.5), "active_from": F.lit("2020-01-01"),
                           "active_to": F.lit(None).cast("string"),
                           "daily_decline": F.lit(0.1),
                           "updated_at": F.lit(dt.datetime(2030, 1, 1))}))
    jobs.publish_catalog(spark, {"wells": newer}, scratch)
    after = spark.read.parquet(os.path.join(scratch, "catalog"))
    assert after.count() == stored_count
    assert after.filter(F.col("id_well") == one["id_well"]).first()["base_prod"] == 1.5


def test_quarantined_wells_stay_across_feeds(spark, scratch):
    feed = read_table(spark, data_dir("sf0.001"), "wells")
    # Made-up versions of one well: valid, then invalid, then the valid one delivered again.
    valid = feed.limit(1).withColumns({
        "id_well": F.lit("W"), "active_from": F.lit("2020-01-01"), "active_to": F.lit(""), "base_prod": F.lit(1.0),
        "daily_decline": F.lit(0.1), "updated_at": F.lit(dt.datetime(2026, 1, 1))})
    invalid = valid.withColumns({"active_from": F.lit("soon"), "updated_at": F.lit(dt.datetime(2026, 1, 2))})
    for rows in (valid, invalid, valid):
        jobs.publish_catalog(spark, {"wells": rows}, scratch)
    assert spark.read.parquet(os.path.join(scratch, "catalog")).count() == 0
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == 1


def test_documents_name_their_request(spark, scratch):
    d = data_dir("sf0.001")
    jobs.publish_forecast_documents(spark, d, scratch)
    lines = spark.read.json(os.path.join(scratch, "forecast_documents"))
    assert lines.where("request_id is null or answer.id_well is null").isEmpty() and not lines.isEmpty()


def test_alerts_of_two_windows_equal_those_of_one(spark, scratch):
    d, span = data_dir("sf0.001"), service.SPAN
    cut = span.start + dt.timedelta(hours=3)
    jobs.publish_alerts(spark, d, scratch, Grid(span.start, cut))
    for _ in range(2):  # a rerun changes nothing
        jobs.publish_alerts(spark, d, scratch, Grid(cut + dt.timedelta(seconds=15), span.end))
    keys = ["alertname", "instance", "t", "state", "active_at"]
    got = spark.read.parquet(os.path.join(scratch, "alert_history")).select(keys)
    assert sorted(map(str, got.collect())) == sorted(map(str, alerting.alert_history(spark, d).select(keys).collect()))
    sent = spark.read.parquet(os.path.join(scratch, "outbox"))
    assert sorted(map(str, sent.collect())) == sorted(map(str, alerting.notification_outbox(spark, d).select(sent.columns).collect()))


def test_hours_are_replaced_when_late_rows_change_them(spark, scratch):
    """All hours are stored first; a later load of two hours, with one more row, replaces only these."""
    d, hour = data_dir("odd"), F.date_trunc("hour", "ts")
    tables = {t: read_table(spark, d, t) for t in ("request_log", "probes")}
    jobs.publish_hours(spark, tables, scratch, reports.service_level_report)
    late = tables["request_log"].filter(F.hour("ts") == 3).limit(1).withColumns({"duration_s": F.lit(7.5), "handler": F.lit("/"), "status_code": F.lit(200)})
    tables["request_log"] = tables["request_log"].unionByName(late)
    recent = {t: df.filter(F.hour(hour).isin(3, 4)) for t, df in tables.items()}
    jobs.publish_hours(spark, recent, scratch, reports.service_level_report)
    stored = spark.read.parquet(os.path.join(scratch, "service_level_report")).drop("hour")
    wanted = reports.service_level_report(spark, tables).select(*stored.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, wanted.collect())) != []


def test_history_in_windows_equals_that_of_one(spark):
    d = data_dir("sf0.001")
    got = reports.alert_history_continuation(spark, d)
    whole = alerting.alert_history(spark, d).select(*got.columns[:7])
    assert sorted(map(str, got.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))
    marked = got.filter("continued")
    assert marked.filter(F.col("active_at") > F.col("window_end") - F.expr("interval 42 minutes")).isEmpty() and not marked.isEmpty()
