"""Tumbling, sliding and session windows, event time and watermarks.

Windows are half-open ``[start, start + size)`` and aligned to multiples of
the slide since the epoch, not to the first row. Window bounds are computed
with integer microsecond arithmetic, so batch results are exact.

Batch watermarks follow the deterministic definition: rows are taken in
arrival order, and the watermark in force before a row is the greatest event
time of all earlier rows minus the delay. A row is late for a window when
that watermark is at or past the window's end minus 1 ms. Both prefixes are
computed with the skew-safe :func:`rivulet.operators.ordered.running`.

On a stream the same functions fall back to Spark's native ``window`` /
``session_window`` and ``withWatermark``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import bucket_width, running
from rivulet.session import materialize

MICROS = 1_000_000
ONE_MS = 1_000
# Sliding windows that one task adds up at most, on average.
TASK_WINDOWS = 1 << 18
# Sliding windows are kept together in runs of this many times those that hold one row.
RUN_COPIES = 8

AggDict = dict[str, tuple[str, str | Column | None]]


def event_time(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    epoch_ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.timestamp_millis(epoch_ms)


def _micros(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(col)


def window_start(time_col: Column | str, size_s: float) -> Column:
    """Start of the tumbling window of ``size_s`` seconds that holds the time."""
    size = int(size_s * MICROS)
    return F.timestamp_micros(F.floor(_micros(time_col) / F.lit(size)) * F.lit(size))


def _plus(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds * MICROS)))


def _agg(kind: str, col: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}[kind](col)


def _merge(kind: str, col: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}[kind](col)


def _specs(aggs: AggDict) -> dict[str, tuple[str, Column]]:
    out = {}
    for name, (kind, col) in aggs.items():
        col = F.lit(1) if col is None else (F.col(col) if isinstance(col, str) else col)
        out[name] = (kind, col)
    return out


def tumble(df: DataFrame, time_col: str, size_s: float, aggs: AggDict, keys: Sequence[str] = ()) -> DataFrame:
    """One row per key and non-empty window: keys, window_start, window_end, aggregates."""
    specs = _specs(aggs)
    if df.isStreaming:
        w = F.window(time_col, f"{int(size_s * 1000)} milliseconds")
        grouped = df.groupBy(*keys, w.alias("_w")).agg(*[_agg(k, c).alias(n) for n, (k, c) in specs.items()])
        return grouped.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *specs)
    grouped = df.groupBy(*keys, window_start(time_col, size_s).alias("window_start")).agg(
        *[_agg(k, c).alias(n) for n, (k, c) in specs.items()]
    )
    return grouped.select(*keys, "window_start", _plus(F.col("window_start"), size_s).alias("window_end"), *specs)


def slide(
    df: DataFrame, time_col: str, size_s: float, slide_s: float, aggs: AggDict, keys: Sequence[str] = (), rows: int | None = None
) -> DataFrame:
    """Sliding windows of ``size_s`` every ``slide_s`` seconds.

    When the size is a multiple of the slide, rows are first aggregated into
    panes of one slide, and only the pane totals are copied into the
    size/slide windows that contain them; Spark's own sliding window copies
    every input row instead.

    ``rows``, the number of rows in ``df``, is for keys of which most are rare, so that there are nearly
    as many panes as rows. Rows are then shuffled once, by key and run of windows, to so many tasks
    that each adds up a bounded number of windows; no copies are shuffled.
    """
    specs = _specs(aggs)
    size, step = int(size_s * MICROS), int(slide_s * MICROS)
    if df.isStreaming or size % step:
        w = F.window(time_col, f"{size // 1000} milliseconds", f"{step // 1000} milliseconds")
        grouped = df.groupBy(*keys, w.alias("_w")).agg(*[_agg(k, c).alias(n) for n, (k, c) in specs.items()])
        return grouped.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *specs)
    copies = size // step
    df, runs = df.withColumn("_pane", F.floor(_micros(time_col) / F.lit(step)) * F.lit(step)), []
    if rows is not None:
        # The first and the last window that hold a row lie in one run or in two.
        run_of, runs = lambda start: F.floor(start / F.lit(step * copies * RUN_COPIES)), ["_run"]
        ends = F.array(run_of(F.col("_pane") - F.lit(size - step)), run_of(F.col("_pane")))
        df = df.withColumn("_run", F.explode(F.array_distinct(ends)))
        df = df.repartition(max(1, math.ceil(rows * copies / TASK_WINDOWS)), *keys, "_run")
    panes = df.groupBy(*keys, *runs, "_pane").agg(*[_agg(k, c).alias(n) for n, (k, c) in specs.items()])
    spread = panes.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    spread = spread.withColumn("_ws", F.col("_pane") - F.col("_k") * F.lit(step))
    if runs:
        spread = spread.where(run_of(F.col("_ws")).eqNullSafe(F.col("_run")))
    grouped = spread.groupBy(*keys, *runs, "_ws").agg(*[_merge(k, F.col(n)).alias(n) for n, (k, _) in specs.items()])
    return grouped.select(
        *keys,
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size)).alias("window_end"),
        *specs,
    )


def sessions(
    df: DataFrame, time_col: str, gap_s: float, aggs: AggDict, keys: Sequence[str] = (), width: int | None = None
) -> DataFrame:
    """Sessions per key: a new session starts where the gap to the previous row is more than ``gap_s``.

    Rows exactly one gap apart share a session; session_end is the last time
    plus the gap. In batch the previous time and the session start are
    running maxima, so a hot key is spread over many tasks; on a stream this
    is Spark's ``session_window``.
    """
    specs = _specs(aggs)
    if df.isStreaming:
        w = F.session_window(time_col, f"{int(gap_s * 1000)} milliseconds")
        grouped = df.groupBy(*keys, w.alias("_w")).agg(*[_agg(k, c).alias(n) for n, (k, c) in specs.items()])
        return grouped.select(*keys, F.col("_w.start").alias("session_start"), F.col("_w.end").alias("session_end"), *specs)
    gap = int(gap_s * MICROS)
    timed = df.withColumn("_t", _micros(time_col))
    # Both scans below order by _t: size their buckets once.
    width = width or bucket_width(timed, "_t")
    prev = running(timed, {"_prev": ("max", "_t")}, ["_t"], keys, inclusive=False, width=width)
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > F.lit(gap)), F.col("_t"))
    )
    # The second scan reads its input twice; start it from a written copy.
    # Of rows with equal times the one that starts a session comes first, so the others join it.
    starts = materialize(starts.withColumn("_joins", F.col("_start").isNull()))
    assigned = running(starts, {"_sess": ("max", "_start")}, ["_t", "_joins"], keys, inclusive=True, width=width)
    grouped = assigned.groupBy(*keys, "_sess").agg(F.max("_t").alias("_last"), *[_agg(k, c).alias(n) for n, (k, c) in specs.items()])
    return grouped.select(
        *keys,
        F.timestamp_micros("_sess").alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("session_end"),
        *specs,
    )


def with_watermark_before(
    df: DataFrame,
    event_col: str,
    order_by: Sequence[str],
    delay_s: float,
    name: str = "prior_watermark",
    width: int | None = None,
) -> DataFrame:
    """Add the watermark in force before each row: max event time of earlier rows minus the delay.

    Null for the first row. Earlier means before in ``order_by`` (arrival
    order), over all rows, as a watermark is global to the stream.
    """
    out = running(df, {"_wm_max": ("max", event_col)}, order_by, (), inclusive=False, width=width)
    return out.withColumn(name, _plus(F.col("_wm_max"), -delay_s)).drop("_wm_max")


def with_watermark(
    df: DataFrame, event_col: str, order_by: Sequence[str], delay_s: float, name: str = "watermark", width: int | None = None
) -> DataFrame:
    """Add the watermark after each row: max event time up to and including it, minus the delay."""
    out = running(df, {"_wm_max": ("max", event_col)}, order_by, (), inclusive=True, width=width)
    return out.withColumn(name, _plus(F.col("_wm_max"), -delay_s)).drop("_wm_max")


def is_late(prior_watermark: Column | str, window_end: Column) -> Column:
    """A row is late for a window when the watermark before it is at or past end - 1 ms."""
    wm = F.col(prior_watermark) if isinstance(prior_watermark, str) else prior_watermark
    return wm.isNotNull() & (F.unix_micros(wm) >= F.unix_micros(window_end) - F.lit(ONE_MS))


def drop_late_tumble(df: DataFrame, event_col: str, size_s: float, wm_col: str = "prior_watermark") -> DataFrame:
    """Keep rows whose tumbling window is still open under the watermark before them."""
    end = _plus(window_start(event_col, size_s), size_s)
    return df.filter(~is_late(wm_col, end))


def slide_kept_windows(
    df: DataFrame, event_col: str, size_s: float, slide_s: float, wm_col: str = "prior_watermark"
) -> DataFrame:
    """One row per row and sliding window that it is not late for, with ``window_start``.

    Each row lies in size/slide windows; it is dropped only from those whose
    end minus 1 ms is at or below the watermark before it.
    """
    size, step = int(size_s * MICROS), int(slide_s * MICROS)
    t = _micros(event_col)
    last_start = F.floor(t / F.lit(step)) * F.lit(step)
    copies = -(-size // step)
    spread = df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    spread = spread.withColumn("_ws", last_start - F.col("_k") * F.lit(step)).filter(F.col("_ws") + F.lit(size) > t)
    spread = spread.withColumn("window_start", F.timestamp_micros("_ws"))
    kept = spread.filter(~is_late(wm_col, F.timestamp_micros(F.col("_ws") + F.lit(size))))
    return kept.drop("_k", "_ws")


def plus_seconds(ts: Column | str, seconds: float) -> Column:
    """``ts`` shifted by ``seconds`` (exact, in microseconds)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _plus(ts, seconds)
