"""The service's monitoring kept up to date from its log, probe and container-agent streams.

Each micro-batch brings rows of all streams of a job.  They are landed by time slab, and
the slabs whose results they can change are worked out anew (see
:mod:`derrick.streaming.slabs`) with the operators of the batch queries:

- counters, from the log and probes of these slabs and the totals at the slab before them;
- rates and availability, from the samples of these slabs and the look-back before them;
- alert states, going on from the runs open at the tick before;
- messages, going on from where each alert group stood after the last batch.

Late rows correct what was written, except for messages, which are sent once.  Time is
what the probes say: scrapes go on while a service is down and its log is silent, so an
outage is reported while it lasts.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from derrick.operators import alerts, notify, scrape, series
from derrick.operators.series import Grid
from derrick.plans import alerting, service
from derrick.session import checkpointed
from derrick.sources.tables import SCHEMAS, read_stream
from derrick.streaming import slabs
from derrick.streaming.runner import run_to_end, write_batch
from derrick.streaming.slabs import SLAB_S, SlabTable

SCRAPE_S = 15
#: Slabs that a task lands rows in without sorting them first: a day of them.
OPEN_SLABS = 96
_COUNTS = ", ".join(f"{c} {{0}}" for c in scrape.VALUE_COLS)
MESSAGES = ("receiver string, channel string, alertname string, sent_at timestamp, status string, "
            "n_firing int, n_resolved int, title string, text string")


def together(spark: SparkSession, sources: dict[str, tuple[str, str | None]],
             files_per_batch: int | None = None) -> DataFrame:
    """Several raw tables as one stream, with a struct column for each; all but one are NULL in a row."""
    out = None
    for table, (source, glob) in sources.items():
        rows = read_stream(spark, source, table, files_per_batch, glob).select(
            *[(F.struct(*SCHEMAS[table].fieldNames()) if t == table else F.lit(None).cast(SCHEMAS[t])).alias(t)
              for t in sources])
        out = rows if out is None else out.unionByName(rows)
    return out


def _start(slab: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(slab * SLAB_S, dt.timezone.utc)


def _slab(time: dt.datetime) -> int:
    return int(time.timestamp() // SLAB_S)


class Monitor:
    """The tables of one monitoring job under ``folder``, evaluated on the ticks of ``within``."""

    def __init__(self, spark: SparkSession, folder: str, within: Grid = service.SPAN):
        table = lambda name, schema, time_col="t": SlabTable(os.path.join(folder, name), schema, time_col)
        labels = "instance string, handler string, method string, status string, run_id long"
        self.spark, self.folder, self.within = spark, folder, within
        self.totals = table("totals", f"t timestamp, {labels}, counted boolean, lt long, {_COUNTS.format('long')}")
        self.samples = table("samples", f"job string, {labels}, ts timestamp, {_COUNTS.format('double')}", "ts")
        self.rates = table("rates", "t timestamp, ratio double, p95 double, has_5xx boolean")
        self.availability = table("availability", "instance string, t timestamp, up double, was_down double")
        self.history = table("history", "alertname string, severity string, instance string, t timestamp, "
                                        "state string, active_at timestamp, value double")
        self.panels = table("panels", "panel string, series string, instance string, id string, t timestamp, value double")

    # --- input ---------------------------------------------------------------

    def run(self, sources: dict[str, tuple[str, str | None]], step: Callable[[dict[str, list[int]], int], None],
            files_per_batch: int | None = None) -> None:
        """Lands every micro-batch, then calls ``step`` with the slabs that each table got rows for and the batch's number."""
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            # Set for the stream only: a batch has a session of its own.
            batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_SLABS)
            touched = {t: slabs.land(batch.where(F.col(t).isNotNull()).select(f"{t}.*"), self._landing(t), batch_id)
                       for t in sources}
            if any(touched.values()):
                step(touched, batch_id)

        run_to_end(together(self.spark, sources, files_per_batch), os.path.join(self.folder, "_checkpoint"), on_batch)

    def _landing(self, table: str) -> str:
        return os.path.join(self.folder, "landed", table)

    def _landed(self, table: str, first: int | None = None, last: int | None = None) -> DataFrame:
        return slabs.landed(self.spark, self._landing(table), SCHEMAS[table], first, last)

    def _clock(self, table: str = "probes") -> dt.datetime | None:
        """The time that the stream has reached."""
        found = slabs.newest_time(self.spark, self._landing(table), SCHEMAS[table])
        return None if found is None else found.astimezone(dt.timezone.utc)

    def _ticks(self, first: int, last: int, clock: dt.datetime) -> Grid:
        """The ticks of these slabs up to the first one after the clock, which the rows of the last scrapes decide."""
        end = min(_start(last + 1) - dt.timedelta(seconds=self.within.step_s), clock + dt.timedelta(seconds=self.within.step_s))
        return Grid(max(_start(first), self.within.start), min(end, self.within.end), self.within.step_s)

    def _redo(self, table: SlabTable, touched: Sequence[int]) -> tuple[int, int, dt.datetime] | None:
        """From the first slab that changed, or the first that was never written, to the slab that the clock has reached."""
        clock = self._clock()
        if clock is None or not touched:
            return None
        newest = table.newest(self.spark)
        first = min(touched) if newest is None else min(*touched, newest + 1)
        return first, max(first, _slab(clock + dt.timedelta(seconds=self.within.step_s)), newest or first), clock

    # --- results -------------------------------------------------------------

    def count(self, touched: dict[str, list[int]], batch_id: int) -> None:
        """Counter samples at every successful scrape, and running totals at the end of each slab."""
        redo = self._redo(self.totals, touched["request_log"] + touched["probes"])
        if redo is None:
            return
        first, last, _ = redo
        log, values = self._landed("request_log", first, last), list(scrape.VALUE_COLS)
        keys = ["instance", "run_id", "counted", "handler", "method", "status"]
        before = checkpointed(self.totals.read(self.spark, first - 1, first - 1).select(*keys, "lt", *values))
        samples = scrape.scrape_samples_wide(log, self._landed("probes", first, last), earlier=before)
        self.samples.replace(samples, first, last, batch_id)
        new = scrape.served_totals(log, slabs.slab_of("ts"), "slab")
        running = (new.unionByName(before.withColumn("slab", F.lit(first).cast("long")))
                   .withColumn("slab", F.explode(F.sequence("slab", F.lit(last).cast("long"))))
                   .groupBy("slab", *keys).agg(F.max("lt").alias("lt"), *[F.sum(c).alias(c) for c in values]))
        start = F.timestamp_micros(F.col("slab") * F.lit(SLAB_S * series.US))
        self.totals.replace(running.withColumn("t", start), first, last, batch_id)

    def rate(self, touched: dict[str, list[int]], batch_id: int) -> None:
        """Counters, then the service-wide error ratio and P95 latency at each tick."""
        redo = self._redo(self.rates, touched["request_log"] + touched["probes"])
        self.count(touched, batch_id)
        if redo is None:
            return
        first, last, clock = redo
        samples = self.samples.read(self.spark, first - slabs.slabs_back(service.RATE_RANGE_S), last)
        tasks = scrape.tasks_for(self._landed("probes", first, last))
        rates = series.counter_rates(samples, scrape.SERIES_KEYS, scrape.VALUE_COLS, self._ticks(first, last, clock), service.RATE_RANGE_S,
                                     partitions=tasks, sum_by=["status"])
        self.rates.replace(service.service_wide_series(rates), first, last, batch_id)

    def watch(self, touched: dict[str, list[int]], batch_id: int) -> None:
        """Whether each instance is up at each tick, and was down in the half hour before."""
        redo = self._redo(self.availability, touched["probes"])
        if redo is None:
            return
        first, last, clock = redo
        back = slabs.slabs_back(service.DOWNTIME_RANGE_S + service.LOOKBACK_S)
        probes, ticks = {"probes": self._landed("probes", first - back, last)}, self._ticks(first, last, clock)
        self.availability.replace(service.availability(self.spark, probes, ticks), first, last, batch_id)

    def alert(self, touched: dict[str, list[int]], batch_id: int) -> None:
        """Rates and availability, then the states of all alert rules; runs open before the first changed slab go on."""
        redo = self._redo(self.history, touched["request_log"] + touched["probes"])
        self.rate(touched, batch_id)
        self.watch(touched, batch_id)
        if redo is None:
            return
        first, last, clock = redo
        ticks = self._ticks(first, last, clock)
        before = F.timestamp_micros(F.lit(ticks.start_us - ticks.step_us))
        open_rows = self.history.read(self.spark, first - 1, first - 1).where((F.col("t") == before) & (F.col("state") != "resolved"))
        holds = (alerting.availability_conditions(self.availability.read(self.spark, first, last))
                 .unionByName(alerting.per_tick_conditions(self.rates.read(self.spark, first, last))))
        self.history.replace(alerts.alert_states(holds, ticks, checkpointed(open_rows)), first, last, batch_id)

    def notify(self, touched: dict[str, list[int]], batch_id: int) -> None:
        """Alert states, then the messages that have become due, and where each group stands.

        A message waits for one scrape interval, so that every target's scrape of its time is in.
        """
        redo = self._redo(self.history, touched["request_log"] + touched["probes"])
        self.alert(touched, batch_id)
        if redo is None:
            return
        first, last, clock = redo
        over = clock + dt.timedelta(seconds=SCRAPE_S) >= self.within.end
        due = self.within.end if over else clock - dt.timedelta(seconds=SCRAPE_S)
        # The slabs before hold all alerts that were in a group at its last flush.
        back = 1 + slabs.slabs_back(notify.INTERVAL_S + notify.WAIT_S + SCRAPE_S)
        runs = checkpointed(alerts.annotate(alerts.fired_runs(self.history.read(self.spark, first - back, last))))
        due_us = int(due.timestamp()) * series.US
        flushes = checkpointed(notify.flushes(runs, due_us, state=self._groups(batch_id)))
        write_batch(flushes.where("sent_us is null").select(*notify.STATE_COLUMNS), os.path.join(self.folder, "groups"), batch_id)
        members = notify.message_members(runs, due_us, sends=flushes.where("sent_us is not null"))
        write_batch(notify.outbox(members), os.path.join(self.folder, "outbox"), batch_id)

    def _groups(self, batch_id: int) -> DataFrame | None:
        schema = T.StructType.fromDDL("alertname string, since_us long, last_send_us long, next_us long, batch long")
        known = slabs.read_batches(self.spark, os.path.join(self.folder, "groups"), schema).where(F.col("batch") < batch_id)
        newest = known.agg(F.max("batch")).first()[0]
        return None if newest is None else checkpointed(known.where(F.col("batch") == newest).drop("batch"))

    def messages(self) -> DataFrame:
        """All messages sent so far."""
        schema = T.StructType.fromDDL(MESSAGES)
        return slabs.read_batches(self.spark, os.path.join(self.folder, "outbox"), schema).select(*schema.fieldNames())

    def draw_containers(self, touched: dict[str, list[int]], batch_id: int) -> None:
        """The container CPU, memory and network panels of the slabs that got samples and of those that look back on them."""
        back, clock = slabs.slabs_back(service.LOOKBACK_S), self._clock("container_samples")
        reached = _slab(clock + dt.timedelta(seconds=self.within.step_s))
        changed = {s + k for s in touched["container_samples"] for k in range(back + 1) if s + k <= reached}
        for part, (first, last) in enumerate(slabs.adjoining(changed)):
            tables = {"container_samples": self._landed("container_samples", first - back, last)}
            panels = service.container_panels(self.spark, tables, self._ticks(first, last, clock))
            self.panels.replace(panels, first, last, batch_id, part)
