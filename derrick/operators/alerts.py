"""Alert rules evaluated on every tick: pending, firing and resolved states.

A rule's condition holds at some (label set, tick) rows.  An unbroken run of
ticks where it holds is one alert: it is 'pending' from its first tick
(active_at) and 'firing' once t - active_at >= hold.  One tick without the
condition ends the run; a run that reached 'firing' gets one 'resolved' row
at the first tick after it, if that tick is still inside the grid.

Runs are found as gaps and islands: tick number minus row number is
constant within a run.  Windows are partitioned by rule and label set, so a
partition holds at most one row per tick of the span.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from derrick.operators.series import Grid

HISTORY_COLUMNS = ("alertname", "severity", "instance", "t", "state", "active_at", "value")


@dataclass(frozen=True)
class Rule:
    """Name, hold time, severity and annotation texts of an alert rule.

    ``description`` may contain ``{instance}``, replaced by the alert's instance.
    """

    name: str
    hold_s: int
    severity: str
    summary: str
    description: str


# The service's four rules (names, holds and severities as the monitoring
# configuration declares them; annotation wording is this package's own).
SERVICE_DOWN = Rule("APIDown", 60, "critical", "Forecast API down",
                    "{instance}: all scrapes of the past minute failed.")
HIGH_ERROR_RATE = Rule("HighErrorRate", 120, "warning", "High 5xx error rate",
                       "Server errors exceed one answer in twenty (5-minute rates).")
HIGH_LATENCY = Rule("HighLatency", 120, "warning", "High P95 latency",
                    "One answer in twenty takes over a second (5-minute rates).")
SERVICE_RECOVERED = Rule("APIRecovered", 300, "info", "Forecast API recovered",
                         "{instance}: five minutes of successful scrapes since its outage.")
RULES = (SERVICE_DOWN, HIGH_ERROR_RATE, HIGH_LATENCY, SERVICE_RECOVERED)


def rule_rows(condition: DataFrame, rule: Rule) -> DataFrame:
    """Tags (instance, t, value) condition rows with their rule's name, severity and hold."""
    return condition.select(F.lit(rule.name).alias("alertname"),
                            F.lit(rule.severity).alias("severity"),
                            F.lit(rule.hold_s).alias("hold_s"), "instance", "t",
                            F.col("value").cast("double").alias("value"))


def alert_states(condition: DataFrame, grid: Grid, open_rows: DataFrame | None = None) -> DataFrame:
    """Alert history from the rows where rule conditions hold.

    ``condition`` has alertname, severity, hold_s, instance ('' for rules
    without one), t (grid ticks) and value; several rules may be stacked.
    Returns alertname, severity, instance, t, state, active_at, value.  The
    resolved row is generated next to the last row of its run (no second
    pass over the input).

    ``open_rows`` are the pending and firing rows that an earlier evaluation
    returned for the tick before the grid.  Their runs go on: they keep their
    active_at, or are resolved at the first tick.
    """
    step = grid.step_us
    condition = condition.withColumn("_began", F.lit(None).cast("timestamp"))
    if open_rows is not None:
        never = F.lit(2 ** 31 - 1)
        condition = condition.unionByName(open_rows.select(
            "alertname", "severity", F.when(F.col("state") == "firing", 0).otherwise(never).alias("hold_s"),
            "instance", "t", "value", F.col("active_at").alias("_began")))
    c = condition.withColumn(
        "_k", F.floor((F.unix_micros("t") - F.lit(grid.start_us)) / F.lit(step)))
    by_series = Window.partitionBy("alertname", "instance").orderBy("_k")
    c = c.withColumn("_isl", F.col("_k") - F.row_number().over(by_series))
    run = Window.partitionBy("alertname", "instance", "_isl")
    c = c.withColumns({"active_at": F.coalesce(F.min("_began").over(run), F.min("t").over(run)),
                       "_last": F.max("t").over(run)})
    hold = F.col("hold_s").cast("long") * F.lit(1_000_000)
    held = (F.unix_micros("t") - F.unix_micros("active_at")) >= hold
    row = F.struct(F.col("t").alias("t"),
                   F.when(held, F.lit("firing")).otherwise(F.lit("pending")).alias("state"),
                   F.col("value").alias("value"))
    resolved_us = F.unix_micros("_last") + F.lit(step)
    ends_fired = ((F.col("t") == F.col("_last")) & held
                  & (resolved_us <= F.lit(grid.end_us)))
    resolved = F.struct(F.timestamp_micros(resolved_us).alias("t"),
                        F.lit("resolved").alias("state"),
                        F.lit(None).cast("double").alias("value"))
    rows = F.when(ends_fired, F.array(row, resolved)).otherwise(F.array(row))
    out = (c.select("alertname", "severity", "instance", "active_at", F.explode(rows).alias("_r"))
           .filter(F.unix_micros("_r.t") >= F.lit(grid.start_us)))
    return out.select("alertname", "severity", "instance", F.col("_r.t").alias("t"),
                      F.col("_r.state").alias("state"), "active_at",
                      F.col("_r.value").alias("value"))


def annotate(history: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Adds the summary and description texts of each row's rule, instance filled in."""
    summary: Column | None = None
    description: Column | None = None
    for r in rules:
        cond = F.col("alertname") == F.lit(r.name)
        text = F.lit(r.description)
        if "{instance}" in r.description:
            before, after = r.description.split("{instance}", 1)
            text = F.concat(F.lit(before), F.col("instance"), F.lit(after))
        summary = (F.when(cond, F.lit(r.summary)) if summary is None
                   else summary.when(cond, F.lit(r.summary)))
        description = F.when(cond, text) if description is None else description.when(cond, text)
    return history.withColumns({"summary": summary, "description": description})


def episodes(history: DataFrame) -> DataFrame:
    """One row per run that fired: active_at, first and last firing tick, resolved tick."""
    firing = F.col("state") == "firing"
    g = history.groupBy("alertname", "severity", "instance", "active_at").agg(
        F.min(F.when(firing, F.col("t"))).alias("fired_at"),
        F.max(F.when(firing, F.col("t"))).alias("last_firing"),
        F.max(F.when(F.col("state") == "resolved", F.col("t"))).alias("resolved_at"))
    return g.filter(F.col("fired_at").isNotNull())


def fired_runs(history: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Runs with a firing or resolved row in ``history``, which may be the latest part of a longer one.

    Returns alertname, severity, instance, active_at, fired_at and resolved_at (NULL while
    firing).  The first firing tick follows from active_at and the rule's hold time, so the rows
    before it need not be there.
    """
    hold = F.coalesce(*[F.when(F.col("alertname") == r.name, F.lit(r.hold_s)) for r in rules])
    fired = F.timestamp_micros(F.unix_micros("active_at") + hold * F.lit(1_000_000).cast("long"))
    return (history.filter(F.col("state").isin("firing", "resolved"))
            .groupBy("alertname", "severity", "instance", "active_at")
            .agg(F.max(F.when(F.col("state") == "resolved", F.col("t"))).alias("resolved_at"))
            .withColumn("fired_at", fired))


def inhibit(history: DataFrame, equal: Sequence[str] = ("alertname",),
            source_severity: str = "critical", target_severity: str = "warning") -> DataFrame:
    """Warning rows (firing or resolved) flagged muted while a matching critical fires.

    A critical alert mutes a warning at the same tick when every label of
    ``equal`` has the same value in both.  The sources are reduced to their
    distinct (equal labels, t) before a left join, so each target row is
    matched at most once.
    """
    keys = list(equal) + ["t"]
    sources = (history.filter((F.col("severity") == source_severity)
                              & (F.col("state") == "firing"))
               .select(*keys).distinct().withColumn("muted", F.lit(True)))
    targets = history.filter((F.col("severity") == target_severity)
                             & F.col("state").isin("firing", "resolved"))
    return (targets.join(sources, keys, "left")
            .select("alertname", "instance", "t", "state",
                    F.coalesce(F.col("muted"), F.lit(False)).alias("muted")))


def group_alerts(history: DataFrame, by: Sequence[str] = ("alertname",)) -> DataFrame:
    """Alerts sent to the notifier batched per group and tick, with the group's status."""
    sent = history.filter(F.col("state").isin("firing", "resolved"))
    g = sent.groupBy(*by, "t").agg(
        F.count(F.when(F.col("state") == "firing", F.lit(1))).cast("int").alias("n_firing"),
        F.count(F.when(F.col("state") == "resolved", F.lit(1))).cast("int").alias("n_resolved"),
        F.sort_array(F.collect_list("instance")).alias("instances"))
    status = F.when(F.col("n_firing") > 0, F.lit("firing")).otherwise(F.lit("resolved"))
    return g.select(*by, "t", status.alias("status"), "n_firing", "n_resolved", "instances")
