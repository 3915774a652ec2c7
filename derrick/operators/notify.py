"""Notification timing of grouped alerts, and the messages the receiver gets.

Alerts are grouped by name.  An alert enters its group at its first firing
tick and leaves after the first flush at or after its resolved tick.  A
closed group opens when a member enters; it flushes ``wait`` after opening
and then every ``interval``.  A flush sends when a member newly fired or
newly resolved since the last send, or when at least ``repeat`` has passed
since the last send (an exact tie sends).  After a flush, resolved members
leave; an empty group closes.  Members entering at the very time of a flush
are part of it.  Flushes after the end of the span do not happen.

When a group flushes depends only on how many alerts fired and resolved at
each tick.  So the one sequential step folds these counts, at most one row per
tick and alert name however many alerts there are; the members of each
message are then found by a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

US = 1_000_000
SLAB_US = 3600 * US
#: Seconds from a group's opening to its first flush, between flushes, and between reminders.
WAIT_S, INTERVAL_S, REPEAT_S = 30, 300, 3600


STATE_COLUMNS = ("alertname", "since_us", "last_send_us", "next_us")
_FLUSHES = ("alertname string, sent_us long, since_us long, n_firing int, n_resolved int, "
            "last_send_us long, next_us long")


def flushes(members: DataFrame, end_us: int, wait_s: int = WAIT_S, interval_s: int = INTERVAL_S,
            repeat_s: int = REPEAT_S, state: DataFrame | None = None) -> DataFrame:
    """Every flush that sends, up to ``end_us``, and where each group stands then.

    Sends have alertname, sent_us, since_us (the flush before it), n_firing and n_resolved.
    One more row for each alert name, without sent_us, has STATE_COLUMNS: its last flush,
    its last send and its next flush, which is NULL while the group is closed.  Given as
    ``state`` to a later call, these rows let the groups go on from there; members that
    had left by then need not be given again.
    """
    fired = F.struct(F.unix_micros("fired_at").alias("t"), F.lit(1).alias("fired"),
                     F.lit(0).alias("resolved"))
    resolved = F.struct(F.unix_micros("resolved_at").alias("t"), F.lit(0).alias("fired"),
                        F.lit(1).alias("resolved"))
    changes = (members.select("alertname", F.inline(F.array(fired, resolved)))
               .filter(F.col("t").isNotNull()).groupBy("alertname", "t")
               .agg(F.sum("fired").alias("fired"), F.sum("resolved").alias("resolved")))
    if state is None:
        state = members.sparkSession.createDataFrame(
            [], "alertname string, since_us long, last_send_us long, next_us long")

    def fold(pdf: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
        name = (pdf if len(pdf) else kept)["alertname"].iloc[0]
        pdf = pdf.sort_values("t")
        t = pdf["t"].to_numpy()
        fired = np.concatenate([[0], pdf["fired"].cumsum()])
        resolved = np.concatenate([[0], pdf["resolved"].cumsum()])
        rows, seen, since, last_send, flush = [], 0, None, None, None
        if len(kept):
            since, last_send, flush = (None if pd.isna(v) else int(v)
                                       for v in kept[list(STATE_COLUMNS[1:])].iloc[0])
            seen = np.searchsorted(t, since, side="right")
        while flush is not None or seen < len(t):
            if flush is None:
                since, last_send, flush = t[seen] - 1, t[seen], t[seen] + wait_s * US
            if flush > end_us:
                break
            now = np.searchsorted(t, flush, side="right")
            n_firing = fired[now] - resolved[now]
            if now > seen or flush - last_send >= repeat_s * US:
                rows.append((name, flush, since, n_firing, resolved[now] - resolved[seen], None, None))
                last_send = flush
            since, seen = flush, now
            flush = flush + interval_s * US if n_firing else None
        rows.append((name, None, since, None, None, last_send, flush))
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in _FLUSHES.split(", ")])
        return out.astype({c: "Int64" for c in out.columns[1:]})

    return (changes.groupBy("alertname").cogroup(state.groupBy("alertname"))
            .applyInPandas(fold, _FLUSHES))


def _sends(members: DataFrame, end_us: int, wait_s: int, interval_s: int, repeat_s: int) -> DataFrame:
    return flushes(members, end_us, wait_s, interval_s, repeat_s).filter("sent_us is not null")


def _status():
    return F.when(F.col("n_firing") > 0, F.lit("firing")).otherwise(F.lit("resolved"))


def schedule(members: DataFrame, end_us: int, wait_s: int = WAIT_S, interval_s: int = INTERVAL_S,
             repeat_s: int = REPEAT_S) -> DataFrame:
    """One row per send: alertname, sent_at, status, n_firing, n_resolved.

    ``members`` are the alert runs that fired, with alertname, fired_at and
    resolved_at (NULL while firing).
    """
    return _sends(members, end_us, wait_s, interval_s, repeat_s).select(
        "alertname", F.timestamp_micros("sent_us").alias("sent_at"), _status().alias("status"),
        "n_firing", "n_resolved")


def message_members(members: DataFrame, end_us: int, wait_s: int = WAIT_S, interval_s: int = INTERVAL_S,
                    repeat_s: int = REPEAT_S, sends: DataFrame | None = None) -> DataFrame:
    """One row per (send, alert in it) from the alert runs that fired.

    ``members`` has alertname, instance, active_at, fired_at, resolved_at
    (NULL while firing) and description.  Returns alertname, sent_at, status,
    n_firing, n_resolved, instance, active_at, member_state, description.
    ``sends`` are the sends of :func:`flushes`, where they are known already.

    An alert is in every send from its firing to the first flush at or after
    its end.  Both sides meet by alert name and hour, so an alert is only
    compared with the few flushes of the hours it is open in.
    """
    def slab(us):
        return F.floor(us / F.lit(SLAB_US)).cast("long")

    fired, resolved = F.unix_micros("fired_at"), F.unix_micros("resolved_at")
    gone = F.least(F.coalesce(resolved + F.lit(max(wait_s, interval_s) * US), F.lit(end_us)),
                   F.lit(end_us))
    runs = (members.filter(fired <= F.lit(end_us))
            .select("alertname", "instance", "active_at", "description", fired.alias("_fired"),
                    resolved.alias("_resolved"),
                    F.explode(F.sequence(slab(fired), slab(gone))).alias("_slab")))
    if sends is None:
        sends = _sends(members, end_us, wait_s, interval_s, repeat_s)
    sends = (sends.select("alertname", "sent_us", "since_us", "n_firing", "n_resolved")
             .withColumn("_slab", slab(F.col("sent_us"))))
    inside = ((F.col("_fired") <= F.col("sent_us"))
              & (F.col("_resolved").isNull() | (F.col("_resolved") > F.col("since_us"))))
    ended = F.col("_resolved") <= F.col("sent_us")
    return runs.join(sends, ["alertname", "_slab"]).filter(inside).select(
        "alertname", F.timestamp_micros("sent_us").alias("sent_at"), _status().alias("status"),
        "n_firing", "n_resolved", "instance", "active_at",
        F.when(ended, F.lit("resolved")).otherwise(F.lit("firing")).alias("member_state"),
        "description")


def outbox(sent_members: DataFrame, receiver: str = "default",
           channel: str = "#well-alerts") -> DataFrame:
    """The receiver's messages: title '[STATUS] alertname' and the descriptions joined."""
    parts = F.sort_array(F.collect_list(F.struct("instance", "active_at", "description")))
    g = (sent_members.groupBy("alertname", "sent_at", "status", "n_firing", "n_resolved")
         .agg(parts.alias("_parts")))
    return g.select(
        F.lit(receiver).alias("receiver"), F.lit(channel).alias("channel"), "alertname",
        "sent_at", "status", "n_firing", "n_resolved",
        F.concat(F.lit("["), F.upper("status"), F.lit("] "), F.col("alertname")).alias("title"),
        F.array_join(F.col("_parts.description"), "").alias("text"))


def resolved_reports(episodes: DataFrame, sent_members: DataFrame) -> DataFrame:
    """Each fired run that ended, with the send that reported it resolved (NULL if none).

    A run that is resolved at the very last tick ended before it, and is included.
    """
    reported = (sent_members.filter(F.col("member_state") == "resolved")
                .select("alertname", "instance", "active_at",
                        F.col("sent_at").alias("reported_at")))
    ended = episodes.filter(F.col("resolved_at").isNotNull()).select(
        "alertname", "instance", "active_at", F.col("resolved_at").alias("ended_at"))
    return ended.join(reported, ["alertname", "instance", "active_at"], "left")
