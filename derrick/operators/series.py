"""Time-series operators evaluated on a grid of ticks: instant values and rates.

A series is a set of samples sharing all label values.  Every operator here
works on *wide* sample tables too: several value columns that share their
sample times (a request counter and its histogram buckets) are evaluated in
one pass.  Times are epoch microseconds; ticks are ``start``, ``start`` plus
``step`` and so on, up to and including ``end``.

Neither operator joins samples to ticks.  A sample knows from its neighbours
which ticks it decides, and emits
those ticks itself (about one per sample) instead of being copied into the
21 windows it falls into.  For rates, a search among the samples of the
series finds each window's first one.

Samples are partitioned by series (for rates, by instance) *and* time slab (an hour by default), not by
series alone: a single series can hold a large share of all samples, and a
window partition is sorted by one task.  A slab owns the ticks inside it and
also receives copies of the samples of the look-back before its start, so it
evaluates its ticks alone; the copies add look-back / slab of the samples
(300 s of 3600 s for rates).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

US = 1_000_000


@dataclass(frozen=True)
class Grid:
    """Evaluation ticks: every ``step_s`` from ``start`` on, up to and including ``end``."""

    start: dt.datetime
    end: dt.datetime
    step_s: int = 15

    @property
    def start_us(self) -> int:
        return _micros(self.start)

    @property
    def end_us(self) -> int:
        return _micros(self.end)

    @property
    def step_us(self) -> int:
        return self.step_s * US


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * US + delta.microseconds


def ticks_between(lo_us: Column, hi_us: Column, grid: Grid) -> Column:
    """Array of tick micros in [lo, hi] clipped to the grid (empty when none)."""
    step, start = F.lit(grid.step_us), F.lit(grid.start_us)
    lo = F.greatest(lo_us, start) - start
    hi = F.least(hi_us, F.lit(grid.end_us)) - start
    first = -F.floor(-lo / step)  # ceil for longs
    last = F.floor(hi / step)
    return F.when(first <= last,
                  F.transform(F.sequence(first.cast("long"), last.cast("long")),
                              lambda k: start + k * step)).otherwise(F.array().cast("array<long>"))


SLAB_S = 3600
LISTS_AT_ONCE = 200


@dataclass(frozen=True)
class OnLists:
    """An operator on samples that come as lists (see :func:`is_listed`), to be applied where the lists are made.

    ``schema`` is that of its rows, with t in micros.
    """

    schema: T.StructType
    time_col: str
    lists: list[str]
    evaluate: Callable[..., pa.Table]

    def rows(self, samples: pa.Table) -> Iterator[pa.Table]:
        """The operator's rows, worked out for a few series at a time."""
        for begin in range(0, len(samples), LISTS_AT_ONCE):
            part = samples.slice(begin, LISTS_AT_ONCE).combine_chunks()
            flat = lambda c: part[c].combine_chunks().flatten()
            row = np.repeat(np.arange(len(part)), pc.list_value_length(part[self.time_col]).to_numpy())
            if len(row):
                yield self.evaluate(part, row, flat(self.time_col).to_numpy(), row, part["_slab"].to_numpy()[row],
                                    [flat(c).to_numpy(zero_copy_only=False) for c in self.lists])


def _with_time(samples: DataFrame, time_col: str) -> DataFrame:
    return samples.withColumn("_ts", F.unix_micros(F.col(time_col)))


def _needed(samples: DataFrame, time_col: str, grid: Grid, back_us: int) -> DataFrame:
    """The samples with their times, without those that no tick of the grid looks back on."""
    return _with_time(samples, time_col).filter(F.col("_ts").between(grid.start_us - back_us, grid.end_us))


def slabs_of(ts_us: Column, back_us: int, slab_s: int = SLAB_S) -> Column:
    """Slabs that need a sample at ``ts_us``: its own and those starting within ``back_us`` after it."""
    span = F.lit(slab_s * US)
    return F.sequence(F.floor(ts_us / span).cast("long"),
                      F.floor((ts_us + F.lit(back_us)) / span).cast("long"))


def _in_slab(lo_us: Column, hi_us: Column, slab: Column, slab_s: int) -> tuple[Column, Column]:
    """[lo, hi] narrowed to the ticks the slab owns."""
    span = F.lit(slab_s * US)
    return F.greatest(lo_us, slab * span), F.least(hi_us, (slab + 1) * span - 1)


def _slabbed(s: DataFrame, back_us: int, slab_s: int) -> DataFrame:
    return s.withColumn("_slab", F.explode(slabs_of(F.col("_ts"), back_us, slab_s)))


def instant_values(samples: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                   grid: Grid, lookback_s: int = 300, time_col: str = "ts",
                   end_col: str | None = None, carry: Sequence[str] = (),
                   slab_s: int = SLAB_S, partitions: int | None = None) -> DataFrame:
    """The latest sample of each series at each tick, within a look-back.

    Sample k decides the ticks t with ts_k <= t < ts_(k+1) and t <= ts_k + lookback.
    ``end_col`` names an optional column of micros (or NULL) after which the
    sample no longer counts (an ended series): ticks must also be < that time.
    ``carry`` lists extra columns of the decisive sample to keep, and ``partitions``
    is the number of tasks, as for :func:`counter_rates`.
    Returns keys, t, value columns (and carried columns).

    Within a slab the last sample has no successor; it then decides ticks up
    to its look-back, cut at the slab's end, which is what the successor
    (at or after the slab's end) would have allowed.
    """
    if is_listed(samples, time_col):
        return _from_lists(samples, values_of_lists(samples.schema, keys, value_cols, grid, lookback_s, time_col, end_col, slab_s))
    s = _slabbed(_needed(samples, time_col, grid, lookback_s * US), lookback_s * US, slab_s)
    if partitions is not None:
        s = s.repartition(partitions, *keys, "_slab")
    w = Window.partitionBy(*keys, "_slab").orderBy("_ts")
    s = s.withColumn("_nx", F.lead("_ts").over(w))
    nxt = F.col("_nx")
    hi = F.least(F.coalesce(nxt - 1, F.col("_ts") + lookback_s * US),
                 F.col("_ts") + F.lit(lookback_s * US))
    if end_col is not None:
        hi = F.least(hi, F.coalesce(F.col(end_col) - 1, hi))
    lo, hi = _in_slab(F.col("_ts"), hi, F.col("_slab"), slab_s)
    s = s.withColumn("_t", F.explode(ticks_between(lo, hi, grid)))
    return s.select(*keys, F.timestamp_micros("_t").alias("t"), *value_cols, *carry)


def values_of_lists(samples: T.StructType, keys: Sequence[str], value_cols: Sequence[str], grid: Grid, lookback_s: int = 300,
                    time_col: str = "ts", end_col: str | None = None, slab_s: int = SLAB_S,
                    sum_by: Sequence[str] | None = None) -> OnLists:
    """:func:`instant_values` of samples that come as lists; ``sum_by`` is that of :func:`counter_rates`."""
    value_cols = list(value_cols)

    def evaluate(labels, row, ts, number, slab, values):
        until = ts + lookback_s * US
        if end_col is not None:
            end = values.pop()  # NaN where the series goes on
            until = np.where(end <= until, end - 1, until).astype("int64")
        last, t = _decided(ts, np.append(number[1:] == number[:-1], False), until, slab * slab_s * US, grid, slab_s)
        return _labelled(labels, keys, row[last], t, dict(zip(value_cols, (pa.array(v[last]) for v in values))), sum_by)

    schema = _result(samples, keys if sum_by is None else sum_by, [(c, samples[c].dataType.elementType) for c in value_cols])
    return OnLists(schema, time_col, value_cols + ([end_col] if end_col else []), evaluate)


def _result(samples: T.StructType, labels: Sequence[str], values: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([*[samples[k] for k in labels], T.StructField("t", T.LongType()), *[T.StructField(*v) for v in values]])


def _labelled(labels: pa.Table, keys: Sequence[str], row: np.ndarray, t: np.ndarray, values: dict[str, pa.Array],
              sum_by: Sequence[str] | None) -> pa.Table:
    """Values at ticks with the labels of their series, or summed up per tick and ``sum_by``."""
    of = {k: labels[k].take(pa.array(row)) for k in (keys if sum_by is None else sum_by)}
    found = pa.table({**of, "t": t, **values})
    if sum_by is None:
        return found
    sums = found.group_by([*of, "t"], use_threads=False).aggregate([(c, "sum") for c in values])
    return sums.select([*of, "t", *[f"{c}_sum" for c in values]]).rename_columns(found.column_names)


def counter_rates(samples: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                  grid: Grid, range_s: int = 300, time_col: str = "ts",
                  slab_s: int = SLAB_S, partitions: int | None = None, sum_by: Sequence[str] | None = None) -> DataFrame:
    """Per-second rate of counters over the closed window [t - range, t] at each tick.

    For the n >= 2 samples in the window (times in seconds):
        delta = last - first + the previous value at every drop inside the window
        span = t_last - t_first, avg = span / (n - 1)
        head = t_first - (t - range); if head >= 1.1 avg: head = avg / 2
        if delta > 0 and first >= 0: head = min(head, span * first / delta)
        tail = t - t_last; if tail >= 1.1 avg: tail = avg / 2
        rate = delta * (span + head + tail) / span / range
    The series of one instance and slab are evaluated together, as arrays: a
    slab holds every sample its ticks' windows read.  Each sample gives the ticks it is the
    window's last sample for; a search finds the first one.  Resets inside the window come from
    running sums of the drops, which are only counted after a window's first
    sample, so the slab's first copy needs no predecessor.

    ``partitions`` is the number of tasks.  Without it Spark goes by the stored size of
    the samples, which repeat so much that a task may get millions of them.
    Samples that come as lists (see :func:`is_listed`) are evaluated where they are.

    For callers that add up the rates of many series, ``sum_by`` names the labels to keep: rates that
    are equal in them and evaluated together are returned as one row with their sum.
    """
    keys, value_cols = list(keys), list(value_cols)
    r_us = range_s * US
    if is_listed(samples, time_col):
        return _from_lists(samples, rates_of_lists(samples.schema, keys, value_cols, grid, range_s, time_col, slab_s, sum_by))
    s = _slabbed(_needed(samples, time_col, grid, r_us), r_us, slab_s).select(
        *keys, "_slab", "_ts", *[F.col(c).cast("double").alias(c) for c in value_cols])
    part = [*(["instance"] if "instance" in keys else keys), "_slab"]
    if partitions is not None:
        s = s.repartition(partitions, *part)
    found = rates_of_lists(s.schema, keys, value_cols, grid, range_s, time_col, slab_s, sum_by)

    def rates(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        series, ts = label_codes(group, keys), group["_ts"].to_numpy()
        order = np.lexsort((ts, series))
        series = series[order]
        return found.evaluate(group, order, ts[order], np.cumsum(np.append(0, series[1:] != series[:-1])),
                              group["_slab"].to_numpy(), [group[c].to_numpy()[order] for c in value_cols])

    return s.groupBy(*part).applyInArrow(rates, found.schema).withColumn("t", F.timestamp_micros("t"))


def rates_of_lists(samples: T.StructType, keys: Sequence[str], value_cols: Sequence[str], grid: Grid, range_s: int = 300,
                   time_col: str = "ts", slab_s: int = SLAB_S, sum_by: Sequence[str] | None = None) -> OnLists:
    """:func:`counter_rates` of samples that come as lists."""
    def evaluate(labels: pa.Table, row: np.ndarray, ts: np.ndarray, number: np.ndarray, slab: np.ndarray,
                 values: list[np.ndarray]) -> pa.Table:
        last, t, rates = _rates(ts, number, slab * slab_s * US, values, grid, range_s, slab_s)
        return _labelled(labels, keys, row[last], t, {c: pa.array(r, from_pandas=True) for c, r in zip(value_cols, rates)}, sum_by)

    schema = _result(samples, keys if sum_by is None else sum_by, [(c, T.DoubleType()) for c in value_cols])
    return OnLists(schema, time_col, list(value_cols), evaluate)


def label_codes(rows: pa.Table, labels: Sequence[str]) -> np.ndarray:
    """A number for each row that is the same for rows with equal labels."""
    series = np.zeros(len(rows), "int64")
    for k in labels:
        codes = pc.dictionary_encode(rows[k].combine_chunks())
        series = series * (len(codes.dictionary) + 1) + codes.indices.fill_null(len(codes.dictionary)).to_numpy()
    return series


def _decided(ts: np.ndarray, same: np.ndarray, until: np.ndarray, slab_us: np.ndarray, grid: Grid,
             slab_s: int) -> tuple[np.ndarray, np.ndarray]:
    """The ticks from each sample up to the next one, to ``until`` and to the slab's end: sample numbers and times."""
    start, step, n_ticks = grid.start_us, grid.step_us, (grid.end_us - grid.start_us) // grid.step_us
    until = np.minimum(until, slab_us + slab_s * US - 1)
    until[:-1] = np.where(same[:-1], np.minimum(until[:-1], ts[1:] - 1), until[:-1])
    tick = np.maximum(-((start - np.maximum(ts, slab_us)) // step), 0)
    count = np.maximum(np.minimum((until - start) // step, n_ticks) - tick + 1, 0)
    last = np.repeat(np.arange(len(ts)), count)
    return last, start + step * (tick[last] + np.arange(len(last)) - (np.cumsum(count) - count)[last])


def _rates(ts: np.ndarray, number: np.ndarray, slab_us: np.ndarray, values: list[np.ndarray], grid: Grid,
           range_s: int, slab_s: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Rates of samples in order of series and time: each window's last sample, its tick, and the rates of every column."""
    r_us = range_s * US
    same = np.append(number[1:] == number[:-1], False)  # as the next sample's
    last, t = _decided(ts, same, ts + r_us, slab_us, grid, slab_s)
    width = ts.max() - ts.min() + r_us + 1
    first = np.searchsorted(number * width + ts - ts.min(), number[last] * width + np.maximum(t - r_us - ts.min(), 0))
    several = last > first
    last, first, t = last[several], first[several], t[several]
    span = (ts[last] - ts[first]) / US
    avg = span / (last - first)
    head, tail = (ts[first] - (t - r_us)) / US, (t - ts[last]) / US
    head, tail = (np.where(x >= avg * 1.1, avg / 2, x) for x in (head, tail))
    rates = []
    for v in values:
        drops = np.zeros(len(v))
        drops[1:] = np.where(same[:-1] & (v[1:] < v[:-1]), v[:-1], 0)
        drops = np.cumsum(drops)
        begin = v[first]
        delta = v[last] - begin + (drops[last] - drops[first])
        rises = (delta > 0) & (begin >= 0)
        before = np.where(rises, np.minimum(head, span * begin / np.where(rises, delta, 1)), head)
        rates.append(delta * (span + before + tail) / span / range_s)
    return last, t, rates


def is_listed(samples: DataFrame, time_col: str = "ts") -> bool:
    """Whether the samples come as lists: a row per series and slab, with its times and values in order of time.

    Such a row also has ``_slab`` and holds the samples of the look-back before the slab, so
    that its ticks are evaluated where the row is, without another shuffle.
    """
    return isinstance(samples.schema[time_col].dataType, T.ArrayType)


def _from_lists(samples: DataFrame, found: OnLists) -> DataFrame:
    def each(batches):
        for batch in batches:
            for part in found.rows(pa.Table.from_batches([batch])):
                yield from part.to_batches()

    return samples.mapInArrow(each, found.schema).withColumn("t", F.timestamp_micros("t"))


def with_bucket_quantile(df: DataFrame, bounds: Sequence[float], count_cols: Sequence[str],
                         q: Column | float, out: str = "value") -> DataFrame:
    """Adds the quantile ``q`` interpolated inside cumulative histogram buckets.

    ``bounds`` are the finite upper bounds in ascending order; ``count_cols``
    the cumulative counts of those bounds followed by the +Inf count.  Counts
    are made non-decreasing by a running maximum; rank = q * total; the first
    bucket whose count reaches the rank holds the result (a count short of the
    rank by float noise only, 1e-9 of the total, counts as reaching it: summed
    rates that are equal in exact arithmetic can differ in the last bit
    depending on the order of addition), interpolated from
    the previous bound (0 for the first).  In the +Inf bucket the result is
    the highest finite bound.  NULL when the total is 0 or there are fewer
    than two buckets.  Intermediate arrays are separate projections, so the
    plan never repeats the bucket arithmetic.
    """
    if len(count_cols) < 2:
        return df.withColumn(out, F.lit(None).cast("double"))
    qc = F.lit(float(q)) if not isinstance(q, Column) else q
    nb = len(count_cols)
    raw = F.array(*[F.col(c).cast("double") for c in count_cols])
    df = df.withColumn("_raw", raw)
    df = df.withColumn("_cm", F.transform(
        F.col("_raw"), lambda x, i: F.array_max(F.slice(F.col("_raw"), 1, i + 1))))
    df = df.withColumn("_rank", qc * F.element_at(F.col("_cm"), nb))
    slack = F.lit(1e-9) * F.element_at(F.col("_cm"), nb)
    df = df.withColumn("_j", F.array_position(
        F.transform(F.col("_cm"), lambda x: x >= F.col("_rank") - slack), True).cast("int"))
    ub = F.array(*[F.lit(float(b)) for b in bounds] + [F.lit(float(bounds[-1]))])
    j = F.col("_j")
    at = F.greatest(j, F.lit(1))
    prev = F.greatest(j - 1, F.lit(1))
    lo = F.when(j == 1, F.lit(0.0)).otherwise(F.element_at(ub, prev))
    c_lo = F.when(j == 1, F.lit(0.0)).otherwise(F.element_at(F.col("_cm"), prev))
    hi = F.element_at(ub, at)
    c_hi = F.element_at(F.col("_cm"), at)
    total = F.element_at(F.col("_cm"), nb)
    interp = lo + (hi - lo) * (F.col("_rank") - c_lo) / (c_hi - c_lo)
    value = (F.when(total.isNull() | (total <= 0) | j.isNull(), F.lit(None).cast("double"))
             .when(j == nb, F.lit(float(bounds[-1])))
             .otherwise(interp))
    return df.withColumn(out, value).drop("_raw", "_cm", "_rank", "_j")


def recent_down(up: DataFrame, grid: Grid, range_s: int = 1800,
                lookback_s: int = 300, slab_s: int = SLAB_S, inner_step_s: int = 15, partitions: int | None = None) -> DataFrame:
    """Per instance and tick: whether it was down within the last ``range_s``, as :func:`with_recent_down` finds it.

    Each instance's ticks are generated from its own row.  Rows only where at least one point exists.
    """
    ticks = (up.select("instance").distinct()
             .select("instance", F.explode(ticks_between(F.lit(grid.start_us), F.lit(grid.end_us), grid)).alias("_t"))
             .select("instance", F.timestamp_micros("_t").alias("t")))
    found = with_recent_down(ticks, up, grid, "value", range_s, lookback_s, slab_s, inner_step_s, partitions)
    return found.filter(F.col("value").isNotNull())


def with_recent_down(rows: DataFrame, up: DataFrame, grid: Grid, out: str, range_s: int = 1800, lookback_s: int = 300,
                     slab_s: int = SLAB_S, inner_step_s: int = 15, partitions: int | None = None) -> DataFrame:
    """Adds to rows of an instance and a tick t the maximum over the steps of the last ``range_s`` of (up == 0).

    At each inner step s (every multiple of ``inner_step_s``, whatever the grid) the point is 1
    when the latest up sample in [s - lookback, s] is 0, 0 when it is 1, and absent
    without one.  The inner series is evaluated from the range before the grid on and
    stacked with the rows (no join), and a range window per instance takes the
    maximum, NULL without a point.  The window partitions by instance and slab: each slab holds its
    own rows and copies of the points of the range before it.  ``partitions`` is the
    number of tasks, as for :func:`counter_rates`.
    """
    first = (grid.start_us // US - range_s) // inner_step_s * inner_step_s
    steps = Grid(dt.datetime.fromtimestamp(first, dt.timezone.utc), grid.end, inner_step_s)
    inner = (instant_values(up, ["instance"], ["value"], steps, lookback_s, partitions=partitions)
             .select("instance", F.unix_micros("t").alias("_s"),
                     (F.col("value") == 0.0).cast("double").alias("down"),
                     F.lit(False).alias("_tick")))
    ticks = rows.select("*", F.unix_micros("t").alias("_s"), F.lit(None).cast("double").alias("down"), F.lit(True).alias("_tick"))
    inner = inner.withColumn("_slab", F.explode(slabs_of(F.col("_s"), range_s * US, slab_s)))
    ticks = ticks.withColumn("_slab", F.floor(F.col("_s") / F.lit(slab_s * US)).cast("long"))
    w = (Window.partitionBy("instance", "_slab").orderBy("_s")
         .rangeBetween(-range_s * US, 0))
    both = ticks.unionByName(inner, allowMissingColumns=True)
    if partitions is not None:
        both = both.repartition(partitions, "instance", "_slab")
    return both.withColumn(out, F.max("down").over(w)).filter("_tick").select(*rows.columns, out)


def last_values(series: DataFrame, keys: Sequence[str], time_col: str = "t",
                value_col: str = "value") -> DataFrame:
    """Each series reduced to its value at the latest time with a non-NULL, non-NaN value."""
    ok = series.filter(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    return ok.groupBy(*keys).agg(
        F.max(time_col).alias(time_col),
        F.max_by(value_col, time_col).alias(value_col))
