"""Named queries of the alert rules and notifications, each a function of (spark, data_dir).

Rules are evaluated on the span's 15-second grid from the dashboard series
of :mod:`derrick.plans.service`; the notification side folds the resulting
alert history into grouped messages for the single receiver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.operators import alerts, notify
from derrick.operators.series import Grid
from derrick.plans import service
from derrick.plans.service import SPAN
from derrick.session import checkpointed


def _with_instance(df: DataFrame) -> DataFrame:
    return df.withColumn("instance", F.lit(""))


def availability_conditions(availability: DataFrame) -> DataFrame:
    """APIDown and APIRecovered conditions from rows of instance, t, up and was_down."""
    of = lambda rule: F.struct(F.lit(rule.name).alias("alertname"), F.lit(rule.severity).alias("severity"), F.lit(rule.hold_s).alias("hold_s"))
    rule = (F.when(F.col("up") == 0.0, of(alerts.SERVICE_DOWN))
            .when((F.col("up") == 1.0) & (F.col("was_down") > 0), of(alerts.SERVICE_RECOVERED)))  # never both, so one pass does
    held = availability.select(rule.alias("_r"), "instance", "t", F.col("up").alias("value")).filter(F.col("_r").isNotNull())
    return held.select("_r.*", "instance", "t", "value")


def _down_condition(spark: SparkSession, data_dir: str, grid: Grid = SPAN) -> DataFrame:
    cond = service._service_status(spark, data_dir, grid).filter(F.col("value") == 0.0)
    return alerts.rule_rows(cond, alerts.SERVICE_DOWN)


def _recovered_condition(spark: SparkSession, data_dir: str, grid: Grid = SPAN) -> DataFrame:
    both = availability_conditions(service.availability(spark, data_dir, grid))
    return both.filter(F.col("alertname") == alerts.SERVICE_RECOVERED.name)


def _service_wide_conditions(rates: DataFrame, rules=("error", "latency")) -> DataFrame:
    """HighErrorRate and HighLatency conditions from one aggregation of the rate table."""
    return per_tick_conditions(service.service_wide_series(rates), rules)


def per_tick_conditions(per_tick: DataFrame, rules=("error", "latency")) -> DataFrame:
    """HighErrorRate and HighLatency conditions from the service-wide series."""
    parts = []
    if "error" in rules:
        parts.append(F.when(F.col("ratio").isNotNull() & (F.col("ratio") > 0.05),
                            F.struct(F.lit(alerts.HIGH_ERROR_RATE.name).alias("alertname"),
                                     F.lit(alerts.HIGH_ERROR_RATE.severity).alias("severity"),
                                     F.lit(alerts.HIGH_ERROR_RATE.hold_s).alias("hold_s"),
                                     F.col("ratio").alias("value"))))
    if "latency" in rules:
        parts.append(F.when(F.col("p95").isNotNull() & (F.col("p95") > 1.0),
                            F.struct(F.lit(alerts.HIGH_LATENCY.name).alias("alertname"),
                                     F.lit(alerts.HIGH_LATENCY.severity).alias("severity"),
                                     F.lit(alerts.HIGH_LATENCY.hold_s).alias("hold_s"),
                                     F.col("p95").alias("value"))))
    held = per_tick.select("t", F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull()))
                           .alias("_c"))
    return held.select("_c.alertname", "_c.severity", "_c.hold_s", F.lit("").alias("instance"),
                       "t", "_c.value")


def alert_service_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """APIDown: the instance's current up value is 0; fires after one minute."""
    return alerts.alert_states(_down_condition(spark, data_dir), SPAN)


def alert_high_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """HighErrorRate: the 5xx share stays above 5% for two minutes."""
    cond = _service_wide_conditions(service._rates_wide(spark, data_dir, sum_by=["status"]), ("error",))
    return alerts.alert_states(cond, SPAN)


def alert_high_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """HighLatency: the overall P95 stays above one second for two minutes."""
    cond = _service_wide_conditions(service._rates_wide(spark, data_dir, sum_by=["status"]), ("latency",))
    return alerts.alert_states(cond, SPAN)


def recent_downtime_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each instance was seen down at a 15 s step of the last 30 minutes."""
    return service.recent_downtime_flag(spark, data_dir)


def alert_service_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """APIRecovered: up now, down within 30 minutes, held for five minutes."""
    return alerts.alert_states(_recovered_condition(spark, data_dir), SPAN)


def alert_history(spark: SparkSession, data_dir: str, grid: Grid = SPAN,
                  open_rows: DataFrame | None = None) -> DataFrame:
    """The four rules' rows, without annotations.

    The conditions of all rules are stacked and evaluated by one windowed
    pass; both service-wide rules come from one aggregation of the rates.
    ``open_rows`` are the history rows of the tick before the grid, whose runs go on.
    """
    cond = (availability_conditions(service.availability(spark, data_dir, grid))
            .unionByName(_service_wide_conditions(service._rates_wide(spark, data_dir, grid=grid, sum_by=["status"]))))
    return alerts.alert_states(cond, grid, open_rows)


def evaluate_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined, annotated alert history of the four rules."""
    return alerts.annotate(alert_history(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per alert run that fired."""
    return alerts.episodes(alert_history(spark, data_dir)).select(
        "alertname", "severity", "instance", "active_at", "fired_at", "last_firing",
        "resolved_at")


def inhibit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings flagged muted while a critical with equal alertname fires."""
    return alerts.inhibit(alert_history(spark, data_dir), ["alertname"])


def group_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts batched by name at each tick, with the group's status."""
    return alerts.group_alerts(alert_history(spark, data_dir))


def _fired_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert run that fired, described; stored once, as notifications read the runs several times."""
    return checkpointed(alerts.annotate(alerts.episodes(alert_history(spark, data_dir))))


def notification_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each alert group sends a message, with its status and counts."""
    return notify.schedule(_fired_runs(spark, data_dir), SPAN.end_us)


def resolved_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each ended alert run was reported resolved."""
    runs = _fired_runs(spark, data_dir)
    return notify.resolved_reports(runs, notify.message_members(runs, SPAN.end_us))


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouped messages the receiver gets."""
    return notify.outbox(notify.message_members(_fired_runs(spark, data_dir), SPAN.end_us))
