"""A hand-worked outage timeline: alert states, episodes, inhibition and notifications."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from derrick.operators import alerts, notify, series

BASE = dt.datetime(2026, 3, 15, 0, 0, tzinfo=dt.timezone.utc)
NAIVE = BASE.replace(tzinfo=None)
GRID = series.Grid(BASE, BASE + dt.timedelta(seconds=3000))


def at(seconds):
    return NAIVE + dt.timedelta(seconds=seconds)


def _history(spark, down_from=600, down_to=885):
    rows = [("api", "i1", BASE + dt.timedelta(seconds=s), not (down_from <= s <= down_to))
            for s in range(0, 3001, 15)]
    up = (spark.createDataFrame(rows, "job string, instance string, ts timestamp, ok boolean")
          .select("instance", "ts", F.when(F.col("ok"), 1.0).otherwise(0.0).alias("value")))
    status = series.instant_values(up, ["instance"], ["value"], GRID, 300)
    flag = series.recent_down(up, GRID, 1800, 300)
    down = alerts.rule_rows(status.filter(F.col("value") == 0.0), alerts.SERVICE_DOWN)
    rec = status.filter(F.col("value") == 1.0).join(
        flag.filter(F.col("value") > 0).select("instance", "t"), ["instance", "t"])
    rec = alerts.rule_rows(rec.select("instance", "t", F.lit(1.0).alias("value")),
                           alerts.SERVICE_RECOVERED)
    return alerts.alert_states(down.unionByName(rec), GRID)


def test_outage_alert_timeline(spark):
    runs = {r["alertname"]: r for r in alerts.episodes(_history(spark)).collect()}
    assert runs["APIDown"]["active_at"] == at(600)
    assert runs["APIDown"]["fired_at"] == at(660)
    assert runs["APIDown"]["last_firing"] == at(885)
    assert runs["APIDown"]["resolved_at"] == at(900)
    assert runs["APIRecovered"]["active_at"] == at(900)
    assert runs["APIRecovered"]["fired_at"] == at(1200)
    assert runs["APIRecovered"]["last_firing"] == at(2685)
    assert runs["APIRecovered"]["resolved_at"] == at(2700)


def test_single_failed_probe_fires_only_recovery(spark):
    runs = {r["alertname"] for r in alerts.episodes(_history(spark, 600, 600)).collect()}
    assert runs == {"APIRecovered"}


def test_outage_notifications(spark):
    history = alerts.annotate(_history(spark))
    runs = alerts.episodes(history)
    described = history.select("alertname", "instance", "active_at", "description").distinct()
    members = notify.message_members(runs.join(described, ["alertname", "instance", "active_at"]),
                                     GRID.end_us)
    sends = {(r["alertname"], r["sent_at"], r["status"])
             for r in notify.schedule(runs, GRID.end_us).collect()}
    assert sends == {("APIDown", at(690), "firing"), ("APIDown", at(990), "resolved"),
                     ("APIRecovered", at(1230), "firing"),
                     ("APIRecovered", at(2730), "resolved")}
    reported = {r["alertname"]: r["reported_at"]
                for r in notify.resolved_reports(runs, members).collect()}
    assert reported == {"APIDown": at(990), "APIRecovered": at(2730)}
    texts = {r["title"]: r["text"] for r in notify.outbox(members).collect()}
    assert texts["[FIRING] APIDown"].startswith("i1: ")


def test_inhibition_needs_equal_labels(spark):
    rows = [("APIDown", "critical", "i1", at(0), "firing", at(0), 0.0),
            ("HighLatency", "warning", "i1", at(0), "firing", at(0), 2.0)]
    h = spark.createDataFrame(rows, "alertname string, severity string, instance string, "
                                    "t timestamp, state string, active_at timestamp, value double")
    assert [r["muted"] for r in alerts.inhibit(h, ["alertname"]).collect()] == [False]
    assert [r["muted"] for r in alerts.inhibit(h, ["instance"]).collect()] == [True]


def test_reminders_repeat_hourly(spark):
    # Made-up member that fires for the whole span: first send after the wait,
    # then a reminder every 12 flushes (3600 s at a 300 s interval).
    m = spark.createDataFrame(
        [("X", "i1", BASE, BASE, None, "d")],
        "alertname string, instance string, active_at timestamp, fired_at timestamp, "
        "resolved_at timestamp, description string")
    end = series._micros(BASE + dt.timedelta(hours=3))
    sends = sorted(r["sent_at"] for r in notify.schedule(m, end).collect())
    assert sends == [at(30), at(30 + 3600), at(30 + 7200)]


def _messages(runs, end, wait=30, interval=300, repeat=3600):
    """The messages of one group, followed alert by alert: (sent, instance, active, state, n_firing, n_resolved)."""
    waiting, inside, told, out = sorted(runs, key=lambda r: r["fired"]), [], set(), []
    while waiting:
        flush, last = waiting[0]["fired"] + wait, None
        while flush <= end:
            inside += [r for r in waiting if r["fired"] <= flush]
            waiting = [r for r in waiting if r["fired"] > flush]
            over = [r for r in inside if r["resolved"] is not None and r["resolved"] <= flush]
            inside = [r for r in inside if r not in over]
            if over or any(r["text"] not in told for r in inside) or flush - last >= repeat:
                out += [(flush, r["instance"], r["active"], "resolved" if r in over else "firing", len(inside), len(over), r["text"])
                        for r in inside + over]
                told |= {r["text"] for r in inside}
                last = flush
            if not inside:
                break
            flush += interval
        else:
            break
    return out


def _made_up_runs(n, names, hours):
    """Alert runs made up for the test: many overlap across hours, some never end."""
    rnd = random.Random(7)
    runs = []
    for k in range(n):
        fired = rnd.randrange(0, hours * 3600, 15)
        length = rnd.choice([15, 300, 900, 2400, None] if k % 3 == 0 else [15, 45, 300, 900])
        runs.append({"name": names[k % len(names)], "instance": f"i{k % 7}", "active": fired - rnd.choice([0, 60, 120]),
                     "fired": fired, "resolved": None if length is None else fired + length, "text": f"{k};"})
    return runs


def _run_table(spark, runs):
    rows = [(r["name"], r["instance"], at(r["active"]), at(r["fired"]), None if r["resolved"] is None else at(r["resolved"]), r["text"]) for r in runs]
    return spark.createDataFrame(rows, "alertname string, instance string, active_at timestamp, fired_at timestamp, "
                                       "resolved_at timestamp, description string")


@pytest.mark.parametrize("n, names, hours", [(80, "AB", 5), (12, "ABC", 5), (2000, "A", 2)])
def test_messages_equal_those_followed_alert_by_alert(spark, n, names, hours):
    runs = _made_up_runs(n, names, hours)
    end = series._micros(BASE + dt.timedelta(hours=6))
    got = notify.message_members(_run_table(spark, runs), end).collect()
    got = sorted((r["alertname"], r["sent_at"], r["instance"], r["active_at"], r["member_state"], r["n_firing"], r["n_resolved"], r["description"]) for r in got)
    want = sorted((name, at(m[0]), m[1], at(m[2]), *m[3:]) for name in names
                  for m in _messages([r for r in runs if r["name"] == name], 6 * 3600))
    assert got == want and want


def test_adjoining_windows_give_the_history_of_one(spark):
    # Made-up condition: one alert held over the cut, one that ends right before it, one that starts
    # right after it, and one whose hold time is reached after it.
    held = {"over": (300, 900), "ends": (300, 585), "starts": (600, 900), "pending": (570, 700), "short": (570, 585)}
    rows = [(i, at(t), 1.0) for i, (a, b) in held.items() for t in range(a, b + 1, 15) if t % 15 == 0]
    condition = alerts.rule_rows(spark.createDataFrame(rows, "instance string, t timestamp, value double"), alerts.SERVICE_DOWN)
    first = series.Grid(BASE, BASE + dt.timedelta(seconds=585))
    second = series.Grid(BASE + dt.timedelta(seconds=600), GRID.end)
    cut = F.lit(at(600))
    before = alerts.alert_states(condition.where(F.col("t") < cut), first)
    open_rows = before.where((F.col("t") == F.lit(at(585))) & (F.col("state") != "resolved"))
    after = alerts.alert_states(condition.where(F.col("t") >= cut), second, open_rows)
    want = alerts.alert_states(condition, GRID)
    assert sorted(map(str, before.union(after).collect())) == sorted(map(str, want.collect()))
