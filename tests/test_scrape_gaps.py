"""Stretches of failed scrapes and the restarts seen across them, on hand-worked rows."""

import datetime as dt

from derrick.operators import scrape

BASE = dt.datetime(2026, 3, 15, 0, 0)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_gaps_and_restarts(spark):
    # Made-up scrapes of one instance: two failures, one, then two at the end;
    # one row repeated and one listed out of time order.
    ok = {0: True, 15: True, 30: False, 45: False, 60: True, 75: False, 90: True,
          105: False, 120: False}
    probes = [("forecast-api", "h:1", at(s), v) for s, v in ok.items()]
    probes += [("forecast-api", "h:1", at(45), False), ("node-containers", "n:1", at(30), False)]
    probes = probes[::-1]
    # Made-up requests: process run 1 until a restart during the second gap,
    # run 2 afterwards; a row without status does not decide the run.
    log = [(at(5), "forecast-api", "h:1", 1, "/api/v1/wells", "GET", 200, 0.01),
           (at(20), "forecast-api", "h:1", 1, "/api/v1/wells", "GET", 200, 0.01),
           (at(70), "forecast-api", "h:1", 1, "/api/v1/wells", "GET", None, 0.01),
           (at(85), "forecast-api", "h:1", 2, "/api/v1/wells", "GET", 500, 0.01)]
    p = spark.createDataFrame(probes, "job string, instance string, ts timestamp, ok boolean")
    lg = spark.createDataFrame(log, "ts timestamp, job string, instance string, run_id long, "
                                    "handler string, method string, status_code int, "
                                    "duration_s double")
    got = sorted(tuple(r) for r in scrape.scrape_gaps(lg, p).collect())
    assert got == [
        ("forecast-api", "h:1", at(30), at(45), 2, at(15), at(60), 1, 1, False),
        ("forecast-api", "h:1", at(75), at(75), 1, at(60), at(90), 1, 2, True),
        ("forecast-api", "h:1", at(105), at(120), 2, at(90), None, 2, None, False),
    ]
