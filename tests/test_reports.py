"""Reports against SQL over the results they build on, and against plain Python where SQL can't say it simply."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from derrick.functions.dates import parse_ymd
from derrick.operators import catalog, forecast, reports
from derrick.operators.series import Grid
from derrick.plans import reference_sql, service, wells
from derrick.plans import reports as R
from derrick.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same

QUERIES = {
    "service_level_report": R.service_level_report, "compare_service_runs": R.compare_service_runs,
    
    "container_usage_report": R.container_usage_report, "remaining_production": wells.remaining_production,
    "field_production_outlook": wells.field_production_outlook, "forecasts_outside_activity": wells.forecasts_outside_activity,
}
INPUTS = {
    "request_observations": service.request_observations, "target_up": service.target_up,
    "load_container_samples": service.load_container_samples,
     "load_well_catalog": wells.well_catalog,
    "daily_forecast": wells.daily_forecast,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_over_results(spark, name):
    d = data_dir("odd")
    views = {v: INPUTS[v](spark, d) for v in reference_sql.FROM_RESULTS[name][1]}
    assert_same(QUERIES[name](spark, d), reference_sql.statement(name), d, views)


def test_restated_forecasts_equal_those_of_each_catalog(spark):
    """Every call answered twice by looking through all versions of its well."""
    # The feed of the tests is older than all calls: here each well's last export comes during them.
    d = data_dir("odd")
    feed = read_table(spark, d, "wells")
    late = F.max("updated_at").over(Window.partitionBy("id_well")) == F.col("updated_at")
    moved = F.when(late, F.timestamp_micros(F.lit(1773532800000000) + F.pmod(F.xxhash64("id_well"), F.lit(21600)) * 1_000_000))
    feed = feed.withColumns({"_at": F.coalesce(moved, F.col("updated_at")), "base_prod": F.when(late, F.col("base_prod") + 1).otherwise(F.col("base_prod"))})
    feed = feed.withColumn("updated_at", F.col("_at")).drop("_at")
    calls = read_table(spark, d, "forecast_requests")
    got = {tuple(r) for r in wells.restate_forecasts(spark, {"wells": feed, "forecast_requests": calls}).collect()}

    versions = defaultdict(dict)
    for v in catalog.with_validation(feed).collect():
        versions[v.id_well][v.updated_at] = v

    def answer(call, until):
        known = [at for at in versions.get(call.id_well, {}) if at <= until]
        well = versions[call.id_well][max(known)] if known else None
        if call.id_well is None or call.date_start is None or call.date_end is None:
            return 422, {}
        if well is None or well.reason is not None:
            return 404, {}
        if call.start is None or call.end is None or call.start > call.end:
            return 400, {}
        cents = lambda k: (max(round(well.base_prod * 1e6) - k * round(well.daily_decline * 1e6), 0) + 5000) // 10000
        return 200, {k: cents(k) for k in range((call.end - call.start).days + 1)}

    expected = set()
    for call in calls.dropDuplicates(["request_id"]).filter("authorized").withColumns({"start": parse_ymd("date_start"), "end": parse_ymd("date_end")}).collect():
        (then, a), (now, b) = answer(call, call.received_at), answer(call, dt.datetime.max)
        changed = sum(a.get(k) != b.get(k) for k in {*a, *b})
        if then != now or changed:
            total = lambda status, points: sum(points.values()) / 100 if status == 200 else None
            expected.add((call.request_id, call.id_well, then, now, total(then, a), total(now, b), changed))
    assert got == expected and {r[2:4] for r in got} >= {(404, 200), (200, 200)}


def test_alerts_without_an_end_expire(spark):
    """Made-up failures of two routes, in seconds: an answer 300 s after the last one starts a new alert."""
    base = dt.datetime(2026, 3, 15)
    at = lambda s: base + dt.timedelta(seconds=s)
    log = [(at(s), "forecast-api", "api:1", 1, route, "GET", 500, 0.1)
           for route, times in (("/health", [0, 299, 599, 2000]), ("/", [100])) for s in times]
    log.append((at(50), "forecast-api", "api:1", 1, "/health", "GET", 200, 0.1))
    table = spark.createDataFrame(log, read_table(spark, data_dir("odd"), "request_log").schema)
    got = sorted(tuple((v - base).total_seconds() if isinstance(v, dt.datetime) else v for v in r[1:])
                 for r in R.failing_route_alerts(spark, {"request_log": table}).collect())
    # The group opens at 0 and flushes at 30, 330, 630 and 930, when nothing runs any more; it opens again at 2000.
    assert got == [("/", 100, 100, 400, 1, 330, 630), ("/health", 0, 299, 599, 2, 30, 630), ("/health", 599, 599, 899, 1, 630, 930),
                   ("/health", 2000, 2000, 2300, 1, 2030, 2330)]


def test_increases_add_up_over_hours(spark):
    base = dt.datetime(2026, 3, 15)
    values = [5, 8, 2, 2, 9, 1]  # made-up counter values, one every 40 minutes, with two restarts
    rows = [("x_total", base + dt.timedelta(minutes=40 * i), float(v)) for i, v in enumerate(values)]
    hours = reports.hourly_samples(spark.createDataFrame(rows, "metric string, ts timestamp, value double"), ["metric"], ["value"])
    got = [(r.hour_start.hour, r.samples, r.last_value, r.increase) for r in reports.with_increase(hours, ["metric"]).orderBy("hour_start").collect()]
    assert got == [(0, 2, 8.0, 3.0), (1, 1, 2.0, 2.0), (2, 2, 9.0, 7.0), (3, 1, 1.0, 1.0)]


def test_production_left_of_slow_and_uneven_wells(spark):
    """Sums without day rows against sums over days, for declines that do and don't fall on whole hundredths."""
    cases = [(180.0, 0.15), (10.0, 0.0), (0.004, 0.0), (-3.0, 0.1), (7.123456, 0.0037), (0.9, 0.000125), (5.005, 1.0), (3.0, 0.333333)]
    rows = [(b, d, n) for b, d in cases for n in (0, 1, 2, 19, 1000)]
    table = spark.createDataFrame(rows, "base double, decline double, n long")
    base, decline = F.col("base"), F.col("decline")
    dry = forecast.days_until_dry(base, decline)
    got = table.select("*", dry.alias("dry"), forecast.cents_of_first_days(base, decline, F.least("n", dry)).alias("cents")).collect()
    for r in got:
        b, d = round(r.base * 1e6), round(r.decline * 1e6)
        cents = lambda k: (max(b - k * d, 0) + 5000) // 10000
        assert r.cents == sum(map(cents, range(r.n))), r
        if r.dry is None:
            assert d == 0 and cents(0) > 0
        else:
            assert cents(r.dry) == 0 and (r.dry == 0 or cents(r.dry - 1) > 0)


def test_usage_of_containers_over_hours(spark):
    """Made-up counters over three hours, with a restart; the host counts only while the container lives."""
    base, c = dt.datetime(2026, 3, 15), "/docker/" + "a" * 12
    cpu, memory = "container_cpu_usage_seconds_total", "container_memory_usage_bytes"
    rows = [(cpu, c, m, v) for m, v in ((50, 10.0), (70, 15.0), (130, 4.0), (140, 5.0))]
    rows += [(cpu, "/", m, v) for m, v in ((40, 0.0), (50, 100.0), (61, 110.0), (119, 130.0), (125, 2.0), (150, 90.0))]
    rows += [(memory, c, m, v) for m, v in ((55, 7.0), (65, 9.0), (75, 9.0))] + [(memory, "/docker/" + "b" * 12, 5, 1.0)]
    table = spark.createDataFrame([(m, "node", "agent:1", i, None, base + dt.timedelta(minutes=t), v) for m, i, t, v in rows],
                                  read_table(spark, data_dir("odd"), "container_samples").select("metric", "job", "instance", "id", "interface", "ts", "value").schema)
    got = {r.id[8]: r for r in R.container_usage_report(spark, {"container_samples": table}).collect()}
    at = lambda minutes: base + dt.timedelta(minutes=minutes)
    assert tuple(got["a"])[2:] == (at(50), at(140), 10.0, 1, 32.0, 10 / 32, 9.0, at(65))
    assert tuple(got["b"])[2:] == (at(5), at(5), 0.0, 0, 0.0, None, 1.0, at(5))
