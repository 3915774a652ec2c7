"""Work is dealt out by what it produces or takes in memory, not by the stored size of its input."""

import datetime as dt

from pyspark.sql import functions as F

from derrick.operators import  scrape, series
from derrick.plans import service
from derrick.sources.tables import SCHEMAS

DAY = dt.date(2026, 3, 15)


def test_tasks_for_rates_grow_with_the_scrapes(spark, monkeypatch):
    monkeypatch.setattr(scrape, "SCRAPES_PER_TASK", 5)
    start = service.SPAN.start
    hosts, times = [f"api-{i}" for i in range(40)], [start + dt.timedelta(seconds=15 * k) for k in range(1, 6)]
    tables = {
        "probes": spark.createDataFrame([(t, scrape.SERVICE_JOB, h, True) for h in hosts for t in times], SCHEMAS["probes"]),
        "request_log": spark.createDataFrame([(t, scrape.SERVICE_JOB, h, 1, "/health", "GET", 200, 0.01) for h in hosts for t in times],
                                             SCHEMAS["request_log"])}
    rates = service._rates_wide(spark, tables, ("requests",)).withColumn("task", F.spark_partition_id()).cache()
    assert rates.select("instance").distinct().count() == 40
    assert rates.select("task").distinct().count() > 16


def test_only_samples_that_the_ticks_look_back_on_are_kept(spark):
    start = service.SPAN.start
    samples = spark.createDataFrame([(start + dt.timedelta(hours=h),) for h in range(6)], "ts timestamp")
    grid = series.Grid(start + dt.timedelta(hours=2), start + dt.timedelta(hours=3))
    assert series._needed(samples, "ts", grid, 300 * series.US).count() == 2


def test_samples_in_lists_give_the_same_values_as_rows_across_slabs_and_restarts(spark):
    at = lambda s: service.SPAN.start + dt.timedelta(seconds=s)
    served = [(100, 1, 200, 0.01), (3590, 1, 200, 0.3), (3650, 1, 500, None), (7300, 2, 200, 2.0), (7400, 2, 200, 0.02)]
    failed = {3660, 7200, 7260}
    tables = {
        "probes": spark.createDataFrame([(at(s), scrape.SERVICE_JOB, "api-1", s not in failed) for s in range(60, 11000, 60)], SCHEMAS["probes"]),
        "request_log": spark.createDataFrame([(at(s), scrape.SERVICE_JOB, "api-1", run, "/health", "GET", status, took)
                                              for s, run, status, took in served], SCHEMAS["request_log"])}
    keys, columns = service.HIST_KEYS[1:], scrape.VALUE_COLS
    lists, rows = service.samples_for(spark, tables), service.scrape_samples(spark, tables)
    # One row per counter and hour, not per scrape: the 5xx counter begins in the second hour and ends with its run,
    # which the third hour looks back on; the fourth hour has the new run only.
    assert [n for _, n in sorted(lists.groupBy("_slab").count().collect())] == [1, 2, 2, 1]
    for of in (lambda s: series.counter_rates(s, keys, columns, service.SPAN),
               lambda s: series.instant_values(s, keys, columns, service.SPAN, end_col="next_fail_pt")):
        found, expected = sorted(of(lists).collect()), sorted(of(rows).collect())
        assert found == expected and len(found) > 500


def test_rates_are_summed_up_where_they_are_worked_out(spark):
    at = lambda s: service.SPAN.start + dt.timedelta(seconds=s)
    tables = {
        "probes": spark.createDataFrame([(at(s), scrape.SERVICE_JOB, "api-1", True) for s in range(60, 1000, 60)], SCHEMAS["probes"]),
        "request_log": spark.createDataFrame([(at(s), scrape.SERVICE_JOB, "api-1", 1, path, "GET", status, 0.01) for s in range(50, 900, 100)
                                              for path in ("/health", "/docs", "/") for status in (200, 500)], SCHEMAS["request_log"])}
    total = lambda rates: {(r.status, r.t): round(r.value, 9) for r in rates.groupBy("status", "t").agg(F.sum("requests").alias("value")).collect()}
    series_rates = service._rates_wide(spark, tables, ("requests",)).cache()
    summed = service._rates_wide(spark, tables, ("requests",), sum_by=["status"]).cache()
    assert summed.columns == ["status", "t", "requests"]
    assert total(summed) == total(series_rates) and summed.count() * 3 == series_rates.count() > 0


def test_repeated_log_rows_count_once_and_rows_that_differ_in_anything_count_each(spark):
    at = lambda s: service.SPAN.start + dt.timedelta(seconds=s)
    row = (at(50), scrape.SERVICE_JOB, "api-1", 1, "/made-up/a", "GET", 404, 0.01)  # paths made up for the test
    rows = [row, row, row, (*row[:4], "/made-up/b", *row[5:]), (*row[:6], 405, 0.01), (*row[:7], 0.02), (*row[:7], None), (*row[:7], None)]
    tables = {"probes": spark.createDataFrame([(at(60), scrape.SERVICE_JOB, "api-1", True)], SCHEMAS["probes"]),
              "request_log": spark.createDataFrame(rows, SCHEMAS["request_log"])}
    [found] = service.scrape_samples(spark, tables).collect()
    assert (found.handler, found.status, found.requests, found.b0, found.b1, found.b2, found.b12) == ("none", "4xx", 5, 0, 3, 4, 4)


def test_availability_is_worked_out_in_tasks_that_grow_in_number_with_the_scrapes(spark, monkeypatch):
    monkeypatch.setattr(scrape, "UP_SAMPLES_PER_TASK", 5)
    at = lambda s: service.SPAN.start + dt.timedelta(seconds=s)
    hosts = [f"api-{i}" for i in range(40)]
    tables = {"probes": spark.createDataFrame([(at(s), scrape.SERVICE_JOB, h, (h, s) != ("api-7", 30)) for h in hosts for s in range(15, 90, 15)],
                                              SCHEMAS["probes"])}
    found = service.availability(spark, tables).withColumn("task", F.spark_partition_id()).cache()
    assert found.select("task").distinct().count() > 16
    assert found.count() == 40 * 25  # from the first scrape to the look-back of the last one
    down = found.filter("instance = 'api-7'").orderBy("t").select("up", "was_down").collect()
    assert [tuple(r) for r in down[:3]] == [(1.0, 0.0), (0.0, 1.0), (1.0, 1.0)]
    assert found.filter("instance != 'api-7' and (up = 0 or was_down > 0)").count() == 0
