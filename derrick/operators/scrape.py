"""From the request log and scrape probes to the service's metric samples.

The service counts its requests in process and the monitoring system reads
the counters every 15 s.  Here that is recomputed from the log:  at each
successful scrape p of an instance, the instance's current process run r
is the run of its latest log row at or before p, and each counter of run r
holds the number of its requests at or before p.  A restart (a new run) starts
every counter from zero again; a failed scrape yields no samples.

Samples are kept *wide*: one row per (instance, handler, method, status,
scrape) carrying the request count and the 13 cumulative latency buckets.
All 14 series of such a row share their scrape times, so every later window
runs once per row instead of once per series; :func:`to_long` gives the
one-series-per-row form.

Plan: log rows are deduplicated and counted for the first scrape at or after
them with one shuffle on (instance, 15-second block), which
also spreads a hot instance over its time blocks.  Then the counts of each instance and hour slab meet its
scrapes, with every counter's total before the slab, and become running totals there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from derrick.functions.labels import (EXCLUDED_HANDLERS, KNOWN_HANDLERS, LATENCY_BOUNDS, handler_label,
                                      status_class)
from derrick.operators.observations import FINITE_BOUNDS, bucket_counts
from derrick.operators.series import US, OnLists, label_codes, slabs_of
from derrick.session import checkpointed

SERVICE_JOB = "forecast-api"
BLOCK_US = 15_000_000
SERIES_KEYS = ("instance", "handler", "method", "status")
SCRAPES_PER_TASK, UP_SAMPLES_PER_TASK, LOG_ROWS_PER_TASK = 4000, 100_000, 200_000
GROUPS_PER_TASK = 8
N_BUCKETS = len(LATENCY_BOUNDS)
VALUE_COLS = ("requests",) + tuple(f"b{i}" for i in range(N_BUCKETS))


def tasks_for(probes: DataFrame) -> int:
    """Tasks for work on the samples of these scrapes, so that none gets more as the fleet or the span grows.

    Each scrape has a sample for every series of its target.  Their stored size is no
    measure: samples repeat so much that it is a small part of what they take in memory.
    """
    return _tasks(probes, SCRAPES_PER_TASK)


def tasks_for_up(probes: DataFrame) -> int:
    """Tasks for work on the up series of these scrapes, which has one small sample a scrape."""
    return _tasks(probes, UP_SAMPLES_PER_TASK)


def _tasks(rows: DataFrame, per_task: int) -> int:
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // per_task)


def probe_table(probes: DataFrame, job: str = SERVICE_JOB) -> DataFrame:
    """Scrapes of one job, repeats dropped, with epoch micros and next failure.

    Columns: instance, pt (scrape time in micros), ok, prev_pt, next_fail_pt.
    A window per instance orders the scrapes; one instance has one scrape per
    15 s, so its partition is bounded by the span, not by traffic.
    """
    p = (probes.filter(F.col("job") == job)
         .repartition(tasks_for_up(probes), "instance")
         .dropDuplicates(["instance", "ts"])
         .select("instance", F.unix_micros("ts").alias("pt"), "ok"))
    w = Window.partitionBy("instance").orderBy("pt")
    # The next failure is a running minimum in descending time, which Spark
    # evaluates in one pass (a frame reaching to the end would be quadratic).
    later = (Window.partitionBy("instance").orderBy(F.col("pt").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    return p.withColumns({
        "prev_pt": F.lag("pt").over(w),
        "next_fail_pt": F.min(F.when(~F.col("ok"), F.col("pt"))).over(later),
    })


def _of_job(log: DataFrame, job: str) -> DataFrame:
    return (log.filter((F.col("job") == job) & F.col("status_code").isNotNull())
            .withColumn("lt", F.unix_micros("ts")))


def _log_rows(log: DataFrame, job: str) -> DataFrame:
    """Log rows of the job with a status, exact repeats once, shuffled to tasks of a bounded number of rows."""
    rows = _of_job(log, job).withColumn("blk", F.floor(F.col("lt") / F.lit(BLOCK_US))).drop("job", "lt")  # the same in equal rows
    rows = rows.repartition(_tasks(log, LOG_ROWS_PER_TASK), "instance", "blk").dropDuplicates()
    return rows.withColumn("lt", F.unix_micros("ts"))


def _intervals(probes_t: DataFrame, log: DataFrame, job: str) -> DataFrame:
    """Scrape intervals (lo, pt] exploded over the 15 s blocks they touch."""
    first_log = _of_job(log, job).groupBy("instance").agg(F.min("lt").alias("_lmin"))
    lo = F.coalesce(F.col("prev_pt"),
                    F.least(F.col("_lmin"), F.col("pt")) - F.lit(1))
    iv = (probes_t.join(first_log, "instance", "left")
          .withColumn("lo", lo)
          .withColumn("blk", F.explode(F.sequence(
              F.floor((F.col("lo") + 1) / F.lit(BLOCK_US)),
              F.floor(F.col("pt") / F.lit(BLOCK_US))))))
    return iv.select("instance", "blk", "lo", "pt")


def _interval_counts(p: DataFrame, log: DataFrame, job: str, excluded: Sequence[str] = (),
                     value_cols: Sequence[str] = ()) -> DataFrame:
    """The log summed up per scrape interval, run and series, with the time lt of the newest row.

    Rows of excluded handlers have counted = false: they too show which run
    answers.  ``newest`` marks the rows that may hold an interval's newest log row.  An interval that
    reaches over two blocks may have two rows for a series, to be added up.  Several steps read
    this table, so it is stored once and the log isn't read again for each.
    """
    tasks = _tasks(log, LOG_ROWS_PER_TASK)
    # Groups of blocks: one instance's block alone has too few rows to be worth a call.
    group = F.pmod(F.xxhash64("instance", "blk"), F.lit(tasks * GROUPS_PER_TASK))
    rows = (_of_job(log, job).withColumn("blk", F.floor(F.col("lt") / F.lit(BLOCK_US)))
            .select(group.alias("_group"), "instance", "lt", *_labels(excluded), "duration_s", "status_code",
                    F.when(~F.col("handler").isin(*KNOWN_HANDLERS), F.col("handler")).alias("path"))  # the label says it otherwise
            .repartition(tasks, "_group"))
    scrapes = _intervals(p, log, job).select(group.alias("_group"), "instance", "pt").repartition(tasks, "_group")
    schema = ("instance string, pt long, run_id long, counted boolean, handler string, method string, status string, "
              "lt long, newest boolean" + "".join(f", {c} long" for c in value_cols))
    counts = rows.groupBy("_group").cogroup(scrapes.groupBy("_group"))
    return checkpointed(counts.applyInArrow(lambda r, s: _counted(r, s, value_cols), schema))


def _counted(rows: pa.Table, scrapes: pa.Table, value_cols: Sequence[str]) -> pa.Table:
    """Log rows, exact repeats once, summed up per run, series and the first scrape of their instance at or after them."""
    if not len(rows) or not len(scrapes):
        return pa.table({})
    hosts = pc.unique(scrapes["instance"])
    host, pt = pc.index_in(scrapes["instance"], hosts).to_numpy(), scrapes["pt"].to_numpy()
    at = np.lexsort((pt, host))
    host, pt = host[at], pt[at]
    of, lt = pc.index_in(rows["instance"], hosts).fill_null(-1).to_numpy(), rows["lt"].to_numpy()
    start = min(pt[0], pt.min(), lt.min())
    width = max(pt.max(), lt.max()) - start + 1
    scrape = np.searchsorted(host * width + pt - start, of * width + lt - start)
    seen = np.flatnonzero((of >= 0) & (host[np.minimum(scrape, len(host) - 1)] == of) & (scrape < len(host)))
    # The rows in order of scrape, counter and time.
    series = label_codes(rows, ["run_id", "counted", "handler", "method", "status"])
    order = seen[np.lexsort((lt[seen], series[seen], scrape[seen]))]
    order = order[_first_of_repeats(rows, order, series, scrape, lt)]
    scrape, series, lt = scrape[order], series[order], lt[order]
    new = np.append(True, (scrape[1:] != scrape[:-1]) | (series[1:] != series[:-1]))[:len(order)]
    group, last = np.cumsum(new) - 1, np.flatnonzero(np.append(new[1:], True)[:len(order)])
    found = rows.select(["instance", "run_id", "counted", "handler", "method", "status", "lt"]).take(pa.array(order[last]))
    by_time = np.lexsort((found["run_id"].fill_null(-2 ** 63).to_numpy(), lt[last], scrape[last]))
    newest = np.zeros(len(last), bool)
    newest[by_time[np.append(scrape[last][by_time][1:] != scrape[last][by_time][:-1], True)[:len(last)]]] = True
    # Cumulative buckets; a row without a duration is in none.
    took = rows["duration_s"].take(pa.array(order))
    timed = took.is_valid().to_numpy()
    bucket = np.searchsorted(FINITE_BOUNDS, took.fill_null(0).to_numpy())
    buckets = np.bincount((group * N_BUCKETS + bucket)[timed], minlength=len(last) * N_BUCKETS).reshape(-1, N_BUCKETS).cumsum(axis=1)
    values = dict(zip(VALUE_COLS, [np.bincount(group, minlength=len(last)), *buckets.T]))
    for name, column in {"pt": pt[scrape[last]], "newest": newest, **{c: values[c] for c in value_cols}}.items():
        found = found.append_column(name, pa.array(column))
    return found


def _first_of_repeats(rows: pa.Table, order: np.ndarray, *sorted_by: np.ndarray) -> np.ndarray:
    """Whether each row isn't a repeat of an earlier one; only rows that tie in the sort order are compared."""
    tie = np.logical_and.reduce([c[order[1:]] == c[order[:-1]] for c in sorted_by])
    tied = np.flatnonzero(np.append(tie, False)[:len(order)] | np.append(False, tie)[:len(order)])
    keep = np.ones(len(order), bool)
    if len(tied):
        same = rows.take(pa.array(order[tied]))
        took = pc.add(same["duration_s"], 0.0)  # -0.0 equals 0.0
        same = same.drop_columns("duration_s").append_column("duration_s", took).append_column("at", pa.array(tied))
        keep[tied] = False
        keep[same.group_by([c for c in same.column_names if c != "at"], use_threads=False).aggregate([("at", "min")])["at_min"].to_numpy()] = True
    return keep


def _labels(excluded: Sequence[str]) -> list[Column]:
    counted = F.coalesce(~F.col("handler").isin(*excluded), F.lit(False))
    return [F.col("run_id"), counted.alias("counted"), handler_label("handler").alias("handler"), F.col("method"),
            status_class("status_code").alias("status")]


def served_totals(log: DataFrame, by: Column, name: str, job: str = SERVICE_JOB,
                  excluded: Sequence[str] = EXCLUDED_HANDLERS,
                  value_cols: Sequence[str] = VALUE_COLS) -> DataFrame:
    """The log summed up per series, run and ``by`` (named ``name``), with the time lt (micros) of the newest row.

    As in the counters, rows of excluded handlers have counted = false.
    """
    values = dict(zip(VALUE_COLS, [F.count(F.lit(1)).alias("requests"), *bucket_counts()]))
    return (_log_rows(log, job).withColumn(name, by).select("instance", name, "lt", "duration_s", *_labels(excluded))
            .groupBy("instance", name, "run_id", "counted", "handler", "method", "status")
            .agg(F.max("lt").alias("lt"), *[values[c] for c in value_cols]))


def _scrape_runs(p: DataFrame, counts: DataFrame) -> DataFrame:
    """Every scrape with the run current at it: the run of the latest log row up to it."""
    last_run = (counts.filter("newest").groupBy("instance", "pt")
                .agg(F.max_by("run_id", F.struct("lt", "run_id")).alias("_run")))
    w = Window.partitionBy("instance").orderBy("pt").rowsBetween(Window.unboundedPreceding, 0)
    return (p.join(last_run, ["instance", "pt"], "left")
            .withColumn("run_id", F.last("_run", ignorenulls=True).over(w)))


def scrape_gaps(log: DataFrame, probes: DataFrame, job: str = SERVICE_JOB) -> DataFrame:
    """Each stretch of consecutive failed scrapes of a target, and whether it restarted.

    Columns: job, instance, gap_start (first failed scrape), last_failed,
    failed_scrapes, ok_before / ok_after (the successful scrapes around the
    gap, NULL at the start or end of the record), run_before / run_after (the
    process run current at them) and restarted (both runs known and
    different: the target came back as a new process).  A running count of
    successful scrapes per target numbers the gaps; one target has one scrape
    per 15 s, so its window partition is bounded by the span, not by traffic.
    """
    p = probe_table(probes, job)
    s = _scrape_runs(p, _interval_counts(p, log, job))
    w = Window.partitionBy("instance").orderBy("pt").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_gap", F.sum(F.col("ok").cast("long")).over(w))
    gaps = (s.filter(~F.col("ok")).groupBy("instance", "_gap")
            .agg(F.min("pt").alias("_start"), F.max("pt").alias("_last"),
                 F.count(F.lit(1)).alias("failed_scrapes")))
    oks = s.filter(F.col("ok"))
    before = oks.select("instance", "_gap", F.col("pt").alias("_before"),
                        F.col("run_id").alias("run_before"))
    after = oks.select("instance", (F.col("_gap") - 1).alias("_gap"),
                       F.col("pt").alias("_after"), F.col("run_id").alias("run_after"))
    g = (gaps.join(before, ["instance", "_gap"], "left")
         .join(after, ["instance", "_gap"], "left"))
    restarted = (F.col("run_before").isNotNull() & F.col("run_after").isNotNull()
                 & (F.col("run_before") != F.col("run_after")))
    return g.select(
        F.lit(job).alias("job"), "instance",
        F.timestamp_micros("_start").alias("gap_start"),
        F.timestamp_micros("_last").alias("last_failed"), "failed_scrapes",
        F.timestamp_micros("_before").alias("ok_before"),
        F.timestamp_micros("_after").alias("ok_after"),
        "run_before", "run_after", restarted.alias("restarted"))


def scrape_samples_wide(log: DataFrame, probes: DataFrame, job: str = SERVICE_JOB,
                        excluded: Sequence[str] = EXCLUDED_HANDLERS,
                        value_cols: Sequence[str] = VALUE_COLS,
                        earlier: DataFrame | None = None,
                        between: tuple[int, int] | None = None) -> DataFrame:
    """Wide counter samples at every successful scrape.

    Columns: job, instance, handler, method, status, run_id, ts (scrape time),
    pt (micros), next_fail_pt and ``value_cols`` (of requests, b0..b12).
    The other arguments are those of :func:`listed_samples`.
    """
    lists = ["ts", "run_id", "next_fail_pt", *value_cols]
    samples = listed_samples(log, probes, job, excluded, value_cols, earlier, between)
    rows = samples.select("job", *SERIES_KEYS, F.inline(F.arrays_zip(*lists)))
    return rows.select("job", *SERIES_KEYS, "run_id", F.timestamp_micros("ts").alias("ts"), F.col("ts").alias("pt"),
                       "next_fail_pt", *value_cols)


def listed_samples(log: DataFrame, probes: DataFrame, job: str = SERVICE_JOB,
                   excluded: Sequence[str] = EXCLUDED_HANDLERS,
                   value_cols: Sequence[str] = VALUE_COLS,
                   earlier: DataFrame | None = None,
                   between: tuple[int, int] | None = None, back_s: int = 0,
                   then: Callable[[T.StructType], OnLists] | None = None) -> DataFrame:
    """The counter samples of each series and hour slab as lists in order of time.

    Columns: job, instance, handler, method, status, _slab, and the lists ts (scrape times in
    micros), run_id, next_fail_pt and ``value_cols``.  A slab also has the samples of the
    ``back_s`` seconds before it, for values that look back.

    ``then`` takes the schema of these columns and gives an operator on them.  Its rows are returned
    instead, worked out where the lists are, which are far larger than what they are made of.

    Where the tables are only the later part of a longer record, ``earlier``
    holds what :func:`served_totals` found in the part before: the counters go on
    from there.  ``between`` are two times in micros outside of which no samples are needed.

    Most counters stand still at most scrapes.  So only the counts that changed one
    are shuffled, with its total before the slab, and meet the scrapes of their instance and slab there.
    """
    p = checkpointed(probe_table(probes, job))
    if between is not None:
        log = log.filter(F.col("ts") <= F.timestamp_micros(F.lit(between[1])))
    counts = _interval_counts(p, log, job, excluded, value_cols)
    if earlier is not None:
        first_scrape = p.groupBy("instance").agg(F.min("pt").alias("pt"))
        counts = counts.unionByName(earlier.withColumn("newest", F.lit(True)).join(first_scrape, "instance").select(*counts.columns))
    scrapes = (_scrape_runs(p, counts)
               .filter(F.col("ok") & F.col("run_id").isNotNull())
               .select("instance", "pt", "run_id", "next_fail_pt"))
    if between is not None:
        scrapes = scrapes.filter(F.col("pt").between(*between))
    scrapes = checkpointed(scrapes)

    back_us, run_keys, values = back_s * US, [*SERIES_KEYS, "run_id"], list(value_cols)
    slabs = slabs_of(F.col("pt"), back_us)
    increments = counts.filter(F.col("counted") & F.col("run_id").isNotNull()).select(*run_keys, "pt", *values)
    changes = increments.withColumn("_slab", F.explode(slabs)).unionByName(
        _totals_before(increments, scrapes, slabs, run_keys, values))
    tasks = tasks_for(probes)
    changes = changes.repartition(tasks, "instance", "_slab").groupBy("instance", "_slab")
    # Renamed, as Spark can't tell two tables apart that come from the same probes.
    scrapes = scrapes.select("*", F.explode(slabs)).toDF("instance", "pt", "run_id", "next_fail_pt", "_slab")
    scrapes = scrapes.repartition(tasks, "instance", "_slab").groupBy("instance", "_slab")
    schema = T.StructType.fromDDL(", ".join(f"{k} string" for k in SERIES_KEYS) + ", _slab long, ts array<long>, run_id array<long>, "
                                  "next_fail_pt array<long>, " + ", ".join(f"{c} array<double>" for c in values))
    if then is not None:
        found = then(schema)

        def evaluated(c: pa.Table, s: pa.Table) -> pa.Table:
            parts = list(found.rows(_sample_lists(c, s, values)))
            return pa.concat_tables(parts) if parts else pa.table({})

        return changes.cogroup(scrapes).applyInArrow(evaluated, found.schema).withColumn("t", F.timestamp_micros("t"))
    lists = changes.cogroup(scrapes).applyInArrow(lambda c, s: _sample_lists(c, s, values), schema)
    return lists.select(F.lit(job).alias("job"), "*")


def _totals_before(increments: DataFrame, scrapes: DataFrame, slabs: Column, run_keys: list[str],
                   values: list[str]) -> DataFrame:
    """For each slab in which a run is scraped, its counters' totals of the counts that the slab doesn't get."""
    by_slab = checkpointed(increments.groupBy(*run_keys, F.element_at(slabs, -1).alias("_slab"))
                           .agg(*[F.sum(c).alias(c) for c in values]))
    life = scrapes.groupBy("instance", "run_id").agg(F.min(F.element_at(slabs, 1)).alias("_from"),
                                                     F.max(F.element_at(slabs, -1)).alias("_to"))
    later = (by_slab.groupBy(*run_keys).agg(F.min("_slab").alias("_first")).join(life, ["instance", "run_id"])
             .withColumn("_from", F.greatest("_from", F.col("_first") + 1)).filter(F.col("_from") <= F.col("_to"))
             .select(*run_keys, F.explode(F.sequence("_from", "_to")).alias("_slab"),
                     *[F.lit(None).cast("long").alias(c) for c in values], F.lit(True).alias("_wanted")))
    before = Window.partitionBy(*run_keys).orderBy("_slab").rangeBetween(Window.unboundedPreceding, -1)  # a few rows a slab
    return (by_slab.withColumn("_wanted", F.lit(False)).unionByName(later)
            .select(*run_keys, "_slab", "_wanted", *[F.sum(c).over(before).alias(c) for c in values]).filter("_wanted")
            .select(*run_keys, F.lit(0).cast("long").alias("pt"), *values, "_slab"))


def _sample_lists(changes: pa.Table, scrapes: pa.Table, values: list[str]) -> pa.Table:
    """Running totals of one instance's counters at each scrape of their run, from each counter's first count on."""
    series, run, pt = label_codes(changes, SERIES_KEYS[1:]), changes["run_id"].to_numpy(), changes["pt"].to_numpy()
    order = np.lexsort((pt, run, series))
    series, run, pt = series[order], run[order], pt[order]
    new = np.append(True, (series[1:] != series[:-1]) | (run[1:] != run[:-1]))[:len(pt)]
    first, counter = np.flatnonzero(new), np.cumsum(new) - 1
    # Every counter with every scrape of its run.
    time, of_run = scrapes["pt"].to_numpy(), scrapes["run_id"].to_numpy()
    by_run = np.lexsort((time, of_run))
    begin, end = (np.searchsorted(of_run[by_run], run[first], side) for side in ("left", "right"))
    at = np.repeat(np.arange(len(first)), end - begin)
    scrape = by_run[begin[at] + np.arange(len(at)) - (np.cumsum(end - begin) - (end - begin))[at]]
    # The counts up to each scrape.
    times = np.unique(np.concatenate([pt, time]))
    upto = np.searchsorted(counter * len(times) + np.searchsorted(times, pt),
                           at * len(times) + np.searchsorted(times, time)[scrape], "right")
    seen = np.flatnonzero(upto > first[at])
    seen = seen[np.lexsort((time[scrape[seen]], series[first[at[seen]]]))]
    at, scrape, upto = first[at[seen]], scrape[seen], upto[seen]
    starts = np.flatnonzero(np.append(True, series[at[1:]] != series[at[:-1]])[:len(at)])
    ends = pa.array(np.append(starts, len(at)), pa.int32())
    lists = {"ts": time[scrape], "run_id": of_run[scrape], "next_fail_pt": scrapes["next_fail_pt"].combine_chunks().take(pa.array(scrape))}
    for c in values:
        total = np.append(0, np.cumsum(changes[c].to_numpy()[order]))
        lists[c] = (total[upto] - total[at]).astype("float64")
    found = changes.select([*SERIES_KEYS, "_slab"]).take(pa.array(order[at[starts]]))
    for name, flat in lists.items():
        found = found.append_column(name, pa.ListArray.from_arrays(ends, flat if isinstance(flat, pa.Array) else pa.array(flat)))
    return found


def to_long(wide: DataFrame, keys: Sequence[str], time_col: str = "ts",
            value_cols: Sequence[str] = VALUE_COLS) -> DataFrame:
    """One row per series: metric and le labels from the wide value columns."""
    les = F.array(*[F.lit(le) for le in ("", *LATENCY_BOUNDS)])
    rows = wide.select(*keys, time_col, F.posexplode(F.array(*value_cols)).alias("_i", "value"))
    metric = F.when(F.col("_i") == 0, F.lit("http_requests_total")).otherwise(F.lit("http_request_duration_seconds_bucket"))
    return rows.select(metric.alias("metric"), *keys, F.get(les, F.col("_i")).alias("le"), time_col, "value")


def target_up(probes: DataFrame) -> DataFrame:
    """The up series: 1.0 for each successful scrape and 0.0 for each failed one."""
    return (probes.dropDuplicates(["instance", "ts"])
            .select(F.lit("up").alias("metric"), "job", "instance", "ts",
                    F.when(F.col("ok"), 1.0).otherwise(0.0).alias("value")))
