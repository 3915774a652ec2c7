"""Monitoring streams give the batch results whatever the order in which rows land, and report an outage while it lasts."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from derrick.operators.series import Grid
from derrick.plans import alerting, service, streams
from derrick.sources.tables import SCHEMAS, read_table
from derrick.streaming import slabs
from derrick.streaming.monitoring import Monitor
from derrick.streaming.slabs import SlabTable, adjoining
from tests.conftest import data_dir

UTC = dt.timezone.utc


def _rows(df, columns=None):
    """Rows in order, with floats rounded: sums may differ in the last digits."""
    plain = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(plain, key=str)


def _land(d, folder, tables, part, parts):
    """Writes one of ``parts`` pieces of each table: by time, but for a tenth of the rows, which come in any piece."""
    for name in tables:
        table = pq.read_table(os.path.join(d, f"{name}.parquet")).sort_by([("ts", "ascending")])
        rng = np.random.default_rng(11)
        piece = np.arange(table.num_rows) * parts // max(table.num_rows, 1)
        late = rng.random(table.num_rows) < 0.1
        piece[late] = rng.integers(0, parts, late.sum())
        os.makedirs(os.path.join(folder, name), exist_ok=True)
        pq.write_table(table.take(np.flatnonzero(piece == part)), os.path.join(folder, name, f"part-{part}.parquet"))


def test_alert_states_in_pieces_equal_batch(spark, scratch):
    """Each piece is a run of its own, so all state goes through the tables; the last run finds nothing new."""
    d, out = data_dir("sf0.001"), os.path.join(scratch, "out")
    sources = {t: (os.path.join(scratch, t), None) for t in streams.SERVICE}
    for part in range(2):
        _land(d, scratch, streams.SERVICE, part, 2)
        monitor = Monitor(spark, out)
        monitor.run(sources, monitor.alert)
    monitor.run(sources, monitor.alert)
    assert _rows(monitor.history.read(spark)) == _rows(alerting.alert_history(spark, d)) != []
    assert _rows(service.long_samples(monitor.samples.read(spark))) == _rows(service.scrape_request_counters(spark, d))
    assert _rows(monitor.availability.read(spark)) == _rows(service.availability(spark, d))
    wanted = service.service_wide_series(service._rates_wide(spark, d))
    assert _rows(monitor.rates.read(spark)) == _rows(wanted)


def test_container_panels_in_pieces_equal_batch(spark, scratch):
    d, out = data_dir("odd"), os.path.join(scratch, "out")
    for part in (2, 0, 1):  # the oldest piece doesn't come first
        _land(d, scratch, ["container_samples"], part, 3)
        monitor = Monitor(spark, out)
        monitor.run({"container_samples": (os.path.join(scratch, "container_samples"), None)}, monitor.draw_containers)
    assert _rows(monitor.panels.read(spark)) == _rows(service.container_panels(spark, d)) != []


def test_a_later_batch_redoes_only_what_it_changes(spark, scratch):
    d, out = data_dir("sf0.001"), os.path.join(scratch, "out")
    _land(d, scratch, ["probes"], 0, 1)
    monitor = Monitor(spark, out)
    monitor.run({"probes": (os.path.join(scratch, "probes"), None)}, monitor.watch)
    redone = []
    replace = SlabTable.replace
    one = pq.read_table(os.path.join(d, "probes.parquet")).sort_by([("ts", "descending")]).slice(0, 1)
    pq.write_table(one, os.path.join(scratch, "probes", "repeat.parquet"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SlabTable, "replace", lambda self, rows, first, last, *a: (redone.append((first, last)), replace(self, rows, first, last, *a)))
        monitor.run({"probes": (os.path.join(scratch, "probes"), None)}, monitor.watch)
    last = int(service.SPAN.end.timestamp()) // 900
    assert redone == [(last - 1, last)]
    assert _rows(monitor.availability.read(spark)) == _rows(service.availability(spark, d))


def test_outage_is_reported_while_the_log_is_silent(spark, scratch):
    """Made-up scrapes of one instance, which fail from 00:10:00 on, and no log rows at all; a piece lands every minute."""
    start, out = dt.datetime(2026, 3, 15, tzinfo=UTC), os.path.join(scratch, "out")
    sources = {t: (os.path.join(scratch, t), None) for t in streams.SERVICE}
    empty = spark.createDataFrame([], read_table(spark, data_dir("odd"), "request_log").schema)
    empty.write.parquet(sources["request_log"][0])
    os.makedirs(sources["probes"][0])
    monitor, sent = Monitor(spark, out, Grid(start, start + dt.timedelta(hours=6))), {}
    for first in (0, 44, 48, 72):  # scrapes at 0:00:05 and every 15 s from then on
        last = {0: 44, 44: 48, 48: 72, 72: 80}[first]
        rows = [(start + dt.timedelta(seconds=5 + 15 * i), "forecast-api", "api-1:8000", i < 40) for i in range(first, last)]
        spark.createDataFrame(rows, "ts timestamp, job string, instance string, ok boolean").coalesce(1).write.mode("append").parquet(sources["probes"][0])
        monitor.run(sources, monitor.notify)
        sent[last] = [(r.alertname, r.sent_at.astimezone(UTC).strftime("%H:%M:%S"), r.status) for r in monitor.messages().collect()]
    # Failing since 00:10:05, so pending at 00:10:15 and firing a minute later; the group waits 30 s, and then 5 minutes.
    assert sent == {44: [], 48: [], 72: [("APIDown", "00:11:45", "firing")], 80: [("APIDown", "00:11:45", "firing")]}


def test_messages_in_pieces_equal_batch(spark, scratch):
    """Pieces in order of time, so that no message was sent before all it says was known."""
    d, out = data_dir("sf0.001"), os.path.join(scratch, "out")
    sources = {t: (os.path.join(scratch, t), None) for t in streams.SERVICE}
    cuts = [service.SPAN.start + dt.timedelta(hours=h) for h in (-1, 2, 4, 7)]
    for first, past in zip(cuts, cuts[1:]):
        for name in streams.SERVICE:
            piece = read_table(spark, d, name).where(f"ts >= timestamp'{first:%F %T}' and ts < timestamp'{past:%F %T}'")
            piece.coalesce(1).write.mode("append").parquet(sources[name][0])
        monitor = Monitor(spark, out)
        monitor.run(sources, monitor.notify)
    expected = alerting.notification_outbox(spark, d)
    assert _rows(monitor.messages(), expected.columns) == _rows(expected) != []


def test_adjoining_slabs():
    assert adjoining([5, 3, 4, 9]) == [(3, 5), (9, 9)]


def test_rows_are_landed_without_sorting_them(spark, scratch, monkeypatch):
    """A sort would hold all rows of a task in memory; the setting against it must not reach the caller's session."""
    setting, found, land = "spark.sql.maxConcurrentOutputFileWriters", [], slabs.land
    before = spark.conf.get(setting)
    monkeypatch.setattr(slabs, "land", lambda rows, *a: (found.append(int(rows.sparkSession.conf.get(setting))), land(rows, *a))[1])
    rows = [(service.SPAN.start + dt.timedelta(minutes=10 * k), "forecast-api", "api-1", True) for k in range(30)]
    spark.createDataFrame(rows, SCHEMAS["probes"]).write.parquet(os.path.join(scratch, "probes"))
    touched = []
    Monitor(spark, os.path.join(scratch, "out")).run({"probes": (os.path.join(scratch, "probes"), None)}, lambda t, _: touched.extend(t["probes"]))
    assert len(touched) == 20 and min(found) >= len(touched)
    assert spark.conf.get(setting) == before
