"""Exact and approximate latency quantiles against a brute-force computation."""

import math
import random

from derrick.operators import observations


def _brute(values, q):
    s = sorted(values)
    return s[max(math.ceil(q * len(s)), 1) - 1]


def test_exact_quantiles_match_nearest_rank(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 997), ("b", 50), ("c", 1)):
        for _ in range(n):
            rows.append((g, round(rng.lognormvariate(-2, 1.5), 4)))
    rows += [("a", -0.5), ("a", 1e6), ("b", 0.25), ("b", 0.25), ("a", None)]
    df = spark.createDataFrame(rows, "handler_label string, duration_s double")
    got = {(r["handler_label"], r["q"]): (r["value"], r["n"]) for r in
           observations.exact_quantiles(df, ["handler_label"]).collect()}
    for g in ("a", "b", "c"):
        vals = [v for h, v in rows if h == g and v is not None]
        for q in (0.5, 0.95, 0.99):
            assert got[(g, q)] == (_brute(vals, q), len(vals))


def test_approx_quantiles_within_rank_band(spark):
    rng = random.Random(3)
    rows = [("i", "h", rng.random()) for _ in range(5000)]
    df = spark.createDataFrame(rows, "instance string, handler_label string, duration_s double")
    vals = sorted(v for _, _, v in rows)
    for r in observations.approx_quantiles(df, ["instance", "handler_label"]).collect():
        n = r["n"]
        assert n == len(vals)
        assert sum(v <= r["value"] for v in vals) >= (r["q"] - 0.01) * n
        assert sum(v < r["value"] for v in vals) <= (r["q"] + 0.01) * n
