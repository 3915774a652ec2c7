"""Streams equal their batch twins, across several micro-batches and a restart."""

import os
import shutil

import pyarrow.parquet as pq

from derrick.operators import forecast
from derrick.plans import alerting, service, streams, wells
from derrick.sources.tables import SCHEMAS, read_table
from derrick.streaming import jobs
from derrick.streaming.runner import job_folder, read_batches
from tests.conftest import data_dir


def _split(src_file, dst_dir, parts):
    """Copies a table into ``parts`` files, in row order, as if it landed in pieces."""
    os.makedirs(dst_dir, exist_ok=True)
    table = pq.read_table(src_file)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"part-{i:03d}.parquet"))


def _folder_tables(d, scratch):
    """The tables of ``d``, each as a folder of part files."""
    for name in SCHEMAS:
        _split(os.path.join(d, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"), 3)
    return scratch


def test_request_metrics_lose_no_late_row(spark, scratch):
    d = data_dir("odd")
    land, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")
    log = pq.read_table(os.path.join(d, "request_log.parquet")).sort_by([("ts", "descending")])
    os.makedirs(land)
    step = -(-log.num_rows // 3)
    for i in range(3):  # the oldest rows land last, in the middle of an hour
        pq.write_table(log.slice(i * step, step), os.path.join(land, f"part-{i}.parquet"))
        jobs.request_metric_stream(spark, land, out)
    got = jobs.read_request_metrics(spark, out).drop("total_s")
    want = jobs._window_counts(read_table(spark, d, "request_log")).drop("total_s")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(*got.columns)).isEmpty()


def test_streams_read_tables_of_several_files(spark, scratch):
    d = _folder_tables(data_dir("sf0.001"), scratch)
    assert streams.stream_forecast(spark, d).count() == wells.daily_forecast(spark, d).count() > 0
    triaged = streams.stream_request_triage(spark, d).where("kind = 'forecast'")
    assert triaged.count() == wells.triage_forecast_requests(spark, d).count() > 0
    metrics = streams.stream_request_metrics(spark, d)
    assert metrics.count() == jobs._window_counts(read_table(spark, d, "request_log")).count() > 0
    messages = alerting.notification_outbox(spark, d)
    sent = streams.stream_notifications(spark, d).select(*messages.columns)
    assert sorted(map(str, sent.collect())) == sorted(map(str, messages.collect()))


def test_job_folder_of_a_uri_does_not_depend_on_the_working_directory(spark, scratch, monkeypatch):
    before = job_folder(spark, "job", "s3a://bucket/tables")
    monkeypatch.chdir(scratch)
    assert job_folder(spark, "job", "s3a://bucket/tables") == before
