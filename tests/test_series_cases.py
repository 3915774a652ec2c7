"""Hand-derived cases of the rate, instant-value and bucket-quantile rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from derrick.operators import series

BASE = dt.datetime(2026, 3, 15, 0, 0, tzinfo=dt.timezone.utc)


def _samples(spark, points, key="s"):
    rows = [(key, BASE + dt.timedelta(seconds=t), float(v)) for t, v in points]
    return spark.createDataFrame(rows, "k string, ts timestamp, value double")


def _rate_at_300(spark, points):
    grid = series.Grid(BASE + dt.timedelta(seconds=300), BASE + dt.timedelta(seconds=300))
    out = series.counter_rates(_samples(spark, points), ["k"], ["value"], grid, 300).collect()
    return None if not out else out[0]["value"]


RATE_CASES = [
    ("steady", [(15 * i, 100 + 30 * i) for i in range(21)], 2.0),
    ("off the grid", [(5 + 15 * i, 100 + 30 * i) for i in range(20)], 2.0),
    ("reset", [(255, 10), (270, 20), (285, 5), (300, 15)], 0.097222),
    ("starts near zero", [(270, 1), (285, 11), (300, 21)], 0.07),
    ("closed left edge", [(0, 100), (300, 400)], 1.0),
    ("reset before the window", [(-15, 900), (0, 100), (300, 400)], 1.0),
    ("one sample", [(300, 7)], None),
]


@pytest.mark.parametrize("name,points,expected", RATE_CASES, ids=[c[0] for c in RATE_CASES])
def test_counter_rate_cases(spark, name, points, expected):
    got = _rate_at_300(spark, points)
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-6)


def test_rates_are_never_negative_across_resets(spark):
    points = [(15 * i, (i % 7) * 10.0) for i in range(40)]
    grid = series.Grid(BASE, BASE + dt.timedelta(seconds=600))
    out = series.counter_rates(_samples(spark, points), ["k"], ["value"], grid, 300)
    assert out.filter(F.col("value") < 0).count() == 0
    assert out.count() > 0


def test_instant_value_lookback_and_end(spark):
    points = [(0, 1), (15, 2), (30, 3)]
    df = _samples(spark, points).withColumn("end_us", F.lit(None).cast("long"))
    grid = series.Grid(BASE, BASE + dt.timedelta(seconds=400))
    got = {r["t"]: r["value"] for r in
           series.instant_values(df, ["k"], ["value"], grid, 300, end_col="end_us").collect()}
    # The last sample (t=30) is current until 330 s, then the series is stale.
    assert got[BASE.replace(tzinfo=None) + dt.timedelta(seconds=330)] == 3.0
    assert BASE.replace(tzinfo=None) + dt.timedelta(seconds=345) not in got
    ended = df.withColumn("end_us", F.lit(series._micros(BASE + dt.timedelta(seconds=60))))
    got2 = series.instant_values(ended, ["k"], ["value"], grid, 300, end_col="end_us")
    assert got2.agg(F.max("t")).first()[0] == BASE.replace(tzinfo=None) + dt.timedelta(seconds=45)


BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0)
COUNTS = (0, 0, 10, 20, 30, 40, 60, 80, 90, 94, 98, 99, 100)


@pytest.mark.parametrize("q,expected", [(0.5, 0.175), (0.95, 1.375), (0.99, 5.0), (0.995, 5.0)])
def test_bucket_quantile_cases(spark, q, expected):
    cols = [f"c{i}" for i in range(len(COUNTS))]
    df = spark.createDataFrame([tuple(float(c) for c in COUNTS)], ", ".join(f"{c} double" for c in cols))
    got = series.with_bucket_quantile(df, BOUNDS, cols, q).first()["value"]
    assert got == pytest.approx(expected, abs=1e-9)


def test_bucket_quantile_undefined_and_monotone(spark):
    cols = [f"c{i}" for i in range(len(COUNTS))]
    zero = spark.createDataFrame([tuple(0.0 for _ in COUNTS)], ", ".join(f"{c} double" for c in cols))
    assert series.with_bucket_quantile(zero, BOUNDS, cols, 0.5).first()["value"] is None
    # Counts that decrease are forced non-decreasing by a running maximum.
    bumpy = list(COUNTS)
    bumpy[8] = 70.0
    df = spark.createDataFrame([tuple(float(c) for c in bumpy)], ", ".join(f"{c} double" for c in cols))
    qs = [series.with_bucket_quantile(df, BOUNDS, cols, q).first()["value"] for q in (0.5, 0.95, 0.99)]
    assert qs == sorted(qs)
