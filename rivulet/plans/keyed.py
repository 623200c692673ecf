"""Jobs over numbers per key: rolling aggregates, count windows, small state
machines, processing-time windows, arithmetic, routing and record sinks.

Input is the ``keyed_values`` table (``seq``, ``arrived_at``, ``event_ms``,
``key_id``, ``val``); ``seq`` is the arrival order. Every ordered job uses the
skew-safe scans of :mod:`rivulet.operators.ordered`, so a key that holds a
large share of the rows is still spread over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.numbers import at_least, floor_div_real, int_div, remainder, round_half_up
from rivulet.operators.count_windows import count_window
from rivulet.operators.ordered import BUCKET, bucket_width, running, row_number, with_bucket
from rivulet.operators.routing import odd_even, route_tags
from rivulet.operators.time_windows import slide, tumble
from rivulet.operators.user import RecordWriter, rich_map, running_reduce, stored_records
from rivulet.session import materialize, work_dir
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.carried import all_batches
from rivulet.streaming.count_windows import SUM_WINDOWS, expiring_windows, run_buffer, run_expiring_windows, run_window_sums

ORDER = ["seq"]


def _values(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keyed_values")


# ----------------------------------------------------------- rolling values


def running_sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling sum of val per key_id, one row per input row (null until a value is seen)."""
    out = running(_values(spark, folder), {"running_sum": ("sum", "val")}, ORDER, ["key_id"])
    return out.select("seq", "key_id", "val", "running_sum")


def running_max_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling maximum of val per key_id, one row per input row."""
    out = running(_values(spark, folder), {"running_max": ("max", "val")}, ORDER, ["key_id"])
    return out.select("seq", "key_id", "running_max")


def running_reduce_by_key(spark: SparkSession, folder: str, fn="sum") -> DataFrame:
    """Rolling reduce per key with a user function (here addition); null values are skipped."""
    out = running_reduce(_values(spark, folder), "val", fn, ORDER, ["key_id"], name="reduced")
    return out.select("seq", "key_id", "reduced")


# ------------------------------------------------------------ count windows


def count_window_all_sum(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Sum of every n consecutive rows over all keys; a partial tail gives nothing."""
    out = count_window(_values(spark, folder), n, ORDER, [F.sum("val").alias("total")])
    return out.select("window_no", "total")


def count_window_sum_by_key(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Sum of every n consecutive rows of a key, with the window's last seq."""
    out = count_window(_values(spark, folder), n, ORDER, [F.max("seq").alias("last_seq"), F.sum("val").alias("total")], ["key_id"])
    return out.select("key_id", "window_no", "last_seq", "total")


def count_window_seeded_total(spark: SparkSession, folder: str, n: int = 3, seed: int = 1000) -> DataFrame:
    """Per n rows of a key: seed plus their total, the seed added once per window."""
    total = (F.lit(seed) + F.coalesce(F.sum("val"), F.lit(0))).cast("long").alias("total")
    return count_window(_values(spark, folder), n, ORDER, [total], ["key_id"]).select("key_id", "window_no", "total")


# ------------------------------------------------------------ state machines


def state_count_average(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """After every n non-null values of a key, their integer average (toward zero)."""
    rows = _values(spark, folder).filter(F.col("val").isNotNull())
    out = count_window(rows, n, ORDER, [F.max("seq").alias("last_seq"), F.sum("val").alias("_sum")], ["key_id"])
    return out.select("key_id", F.col("window_no").alias("pair_no"), "last_seq", int_div("_sum", n).alias("average"))


def _numbered_averages(full: DataFrame, n: int) -> DataFrame:
    """Groups ``(key_id, last_seq, val)`` as averages toward zero, numbered per key from 0."""
    numbered = row_number(full, ["last_seq"], ["key_id"], name="_emit")
    return numbered.select("key_id", (F.col("_emit") - 1).alias("emit_no"), "last_seq", int_div("val", n).alias("average"))


def state_ttl_average(spark: SparkSession, folder: str, n: int = 3, ttl_s: float = 30.0) -> DataFrame:
    """Integer average of every n values of a key; a partial count expires ttl_s after its last write."""
    rows = _values(spark, folder).where("val is not null").select("key_id", "seq", "arrived_at", "val", F.lit(1).cast("long").alias("weight"))
    return _numbered_averages(materialize(expiring_windows(rows, n, ttl_s).where(F.col("weight") == n)), n)


def stream_state_ttl_average(spark: SparkSession, folder: str, n: int = 3, ttl_s: float = 30.0) -> DataFrame:
    """The same averages from a stream, which keeps only partial counts that can still be completed."""
    base = work_dir(spark, "stream_state_ttl_average")
    run_expiring_windows(stream_table(spark, folder, "keyed_values"), base, n, ttl_s)
    return _numbered_averages(all_batches(spark, base, "full", "key_id long, last_seq long, val long"), n)


def stream_count_window_sum_by_key(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Sum of every n consecutive rows of a key from a stream, each window written once, when its last row arrives."""
    base = work_dir(spark, "stream_count_window_sum_by_key")
    run_window_sums(stream_table(spark, folder, "keyed_values"), base, n)
    return all_batches(spark, base, "out", SUM_WINDOWS)


def state_buffer_batches(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Lists of every n rows of a stream in seq order over all keys; a partial tail stays in the buffer.

    Buffers per key are :func:`rivulet.streaming.stateful.count_batches_stream`.
    """
    base = work_dir(spark, "state_buffer_batches")
    run_buffer(stream_table(spark, folder, "keyed_values"), base, n, ORDER, ["key_id", "val"])
    return all_batches(spark, base, "out", "batch_no long, batch array<struct<key_id: long, val: long>>")


def state_split_on_marker(spark: SparkSession, folder: str, marker: int = 1) -> DataFrame:
    """Cut the value stream at each marker; each closed, non-empty segment's size and ``a-b-c-`` text.

    segment_no is the number of markers before a value. A segment is closed
    when a marker follows it, i.e. when segment_no is below the number of
    markers. Values are joined per (segment, bucket) first, so a long
    segment is assembled from bounded pieces.
    """
    rows = _values(spark, folder).filter(F.col("val").isNotNull())
    is_marker = (F.col("val") == F.lit(marker)).cast("int")
    width = bucket_width(rows, "seq")
    counted = running(rows.withColumn("_m", is_marker), {"segment_no": ("sum", "_m")}, ORDER, inclusive=False, width=width)
    counted = counted.withColumn("segment_no", F.coalesce("segment_no", F.lit(0)).cast("long"))
    markers = rows.filter(F.col("val") == F.lit(marker)).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    values = with_bucket(counted.filter((F.col("_m") == 0) & (F.col("segment_no") < F.lit(markers))), ORDER, width)
    pieces = values.groupBy("segment_no", BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("seq", "val"))), lambda x: F.concat(x["val"].cast("string"), F.lit("-"))),
            "",
        ).alias("_text"),
    )
    segments = pieces.groupBy("segment_no").agg(
        F.sum("_n").alias("size"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(BUCKET, "_text"))), lambda x: x["_text"]), "").alias("joined")
    )
    return segments.select("segment_no", F.col("size").cast("long"), "joined")


# ---------------------------------------------------- processing-time windows


def tumble_all_sum(spark: SparkSession, folder: str, size_s: int = 5) -> DataFrame:
    """Global sum and row count per 5 s window of arrival time."""
    out = tumble(_values(spark, folder), "arrived_at", size_s, {"rows": ("count", None), "total": ("sum", "val")})
    return out.select("window_start", "window_end", "rows", "total")


def tumble_keyed_max(spark: SparkSession, folder: str, size_s: int = 10) -> DataFrame:
    """Maximum val per key per 10 s window of arrival time."""
    out = tumble(_values(spark, folder), "arrived_at", size_s, {"max_val": ("max", "val")}, ["key_id"])
    return out.select("key_id", "window_start", "window_end", "max_val")


def slide_all_sum(spark: SparkSession, folder: str, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """Global sum over 10 s windows of arrival time, every 5 s."""
    out = slide(_values(spark, folder), "arrived_at", size_s, slide_s, {"total": ("sum", "val")})
    return out.select("window_start", "window_end", "total")


# ----------------------------------------------------- projections and maps


def map_double_values(spark: SparkSession, folder: str) -> DataFrame:
    """One row in, one row out: val doubled."""
    return _values(spark, folder).select("seq", (F.col("val") * 2).alias("doubled"))


def filter_odd_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose val is odd (negative odd values included, nulls dropped)."""
    return _values(spark, folder).filter(remainder("val", 2) != 0).select("seq", "key_id", "val")


def route_odd_even(spark: SparkSession, folder: str) -> DataFrame:
    """Every row to ``main`` and also to ``odd`` or ``even``; one partitioned write, read back."""
    out = work_dir(spark, "route_odd_even")
    tagged = route_tags(_values(spark, folder).select("seq", "val"), odd_even("val"))
    tagged.write.mode("errorifexists").partitionBy("tag").parquet(out)
    return spark.read.parquet(out).select("tag", "seq", "val")


def value_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply, remainder, integer division, maximum, floor and half-up rounding of val."""
    v = F.col("val")
    return _values(spark, folder).select(
        "seq",
        (v * 10).alias("times_ten"),
        remainder(v, 2).alias("rem2"),
        int_div(v, 2).alias("half"),
        at_least(v, 5).cast("long").alias("at_least_5"),
        floor_div_real(v, 3.0).alias("third_floor"),
        round_half_up(v / F.lit(3.0)).alias("third_round"),
    )


class _Multiplier:
    """A stand-in per-task resource: it multiplies and counts its uses."""

    def __init__(self, factor: int):
        self.factor, self.calls, self.closed = factor, 0, False

    def apply(self, values: pd.Series) -> pd.Series:
        self.calls += 1
        return values * self.factor

    def close(self) -> None:
        self.closed = True


def rich_map_setup(spark: SparkSession, folder: str, factor: int = 10) -> DataFrame:
    """val times ten through a resource set up once per task and closed once per task."""

    def apply(batch: pd.DataFrame, resource: _Multiplier) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "mapped": resource.apply(batch["val"].astype("Int64"))})

    return rich_map(
        _values(spark, folder).select("seq", "val"),
        apply,
        "seq long, mapped long",
        setup=lambda: _Multiplier(factor),
        teardown=lambda resource: resource.close(),
    )


class _TaskRecorder(RecordWriter):
    """Records which task handled each row."""

    def process(self, record, task_index: int) -> tuple[int, int]:
        return record.seq, task_index


def custom_partition_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Hand every row to a user writer with its task index, store what it records and read that back."""
    out = work_dir(spark, "custom_partition_sink")
    recorded = stored_records(_values(spark, folder).select("seq"), _TaskRecorder, "seq long, task_index int")
    recorded.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------- SQL of the results

RUNNING_SUM_BY_KEY_SQL = (
    "SELECT seq, key_id, val, CAST(sum(val) OVER (PARTITION BY key_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) "
    "AS running_sum FROM keyed_values"
)

RUNNING_MAX_BY_KEY_SQL = (
    "SELECT seq, key_id, max(val) OVER (PARTITION BY key_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_max FROM keyed_values"
)

RUNNING_REDUCE_BY_KEY_SQL = (
    "SELECT seq, key_id, CAST(sum(val) OVER (PARTITION BY key_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS reduced "
    "FROM keyed_values WHERE val IS NOT NULL"
)

_ALL_NUMBERED = "SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 5 AS window_no FROM keyed_values"

COUNT_WINDOW_ALL_SUM_SQL = (
    f"SELECT CAST(window_no AS BIGINT) AS window_no, CAST(sum(val) AS BIGINT) AS total FROM ({_ALL_NUMBERED}) "
    "GROUP BY window_no HAVING count(*) = 5"
)

COUNT_WINDOW_SUM_BY_KEY_SQL = (
    "SELECT key_id, CAST(window_no AS BIGINT) AS window_no, max(seq) AS last_seq, CAST(sum(val) AS BIGINT) AS total FROM ("
    "SELECT *, (row_number() OVER (PARTITION BY key_id ORDER BY seq) - 1) // 5 AS window_no FROM keyed_values) "
    "GROUP BY key_id, window_no HAVING count(*) = 5"
)

COUNT_WINDOW_SEEDED_TOTAL_SQL = (
    "SELECT key_id, CAST(window_no AS BIGINT) AS window_no, CAST(1000 + coalesce(sum(val), 0) AS BIGINT) AS total FROM ("
    "SELECT *, (row_number() OVER (PARTITION BY key_id ORDER BY seq) - 1) // 3 AS window_no FROM keyed_values) "
    "GROUP BY key_id, window_no HAVING count(*) = 3"
)

STATE_COUNT_AVERAGE_SQL = (
    "SELECT key_id, CAST(pair_no AS BIGINT) AS pair_no, max(seq) AS last_seq, "
    "CAST(trunc(sum(val) / 2) AS BIGINT) AS average FROM ("
    "SELECT *, (row_number() OVER (PARTITION BY key_id ORDER BY seq) - 1) // 2 AS pair_no FROM keyed_values WHERE val IS NOT NULL) "
    "GROUP BY key_id, pair_no HAVING count(*) = 2"
)

STATE_TTL_AVERAGE_SQL = (
    "WITH v AS (SELECT seq, key_id, val, arrived_at, lag(arrived_at) OVER (PARTITION BY key_id ORDER BY seq) AS prev "
    "FROM keyed_values WHERE val IS NOT NULL), "
    "r AS (SELECT *, sum(CASE WHEN prev IS NULL OR arrived_at - prev >= INTERVAL 30 SECOND THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY key_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM v), "
    "w AS (SELECT *, (row_number() OVER (PARTITION BY key_id, run ORDER BY seq) - 1) // 3 AS win FROM r), "
    "e AS (SELECT key_id, max(seq) AS last_seq, sum(val) AS s FROM w GROUP BY key_id, run, win HAVING count(*) = 3) "
    "SELECT key_id, CAST(row_number() OVER (PARTITION BY key_id ORDER BY last_seq) - 1 AS BIGINT) AS emit_no, last_seq, "
    "CAST(trunc(s / 3) AS BIGINT) AS average FROM e"
)

STATE_BUFFER_BATCHES_SQL = (
    "SELECT CAST(window_no AS BIGINT) AS batch_no, list({'key_id': key_id, 'val': val} ORDER BY seq) AS batch "
    f"FROM ({_ALL_NUMBERED}) GROUP BY window_no HAVING count(*) = 5"
)

STATE_SPLIT_ON_MARKER_SQL = (
    "WITH v AS (SELECT seq, val, CAST(coalesce(sum(CASE WHEN val = 1 THEN 1 ELSE 0 END) OVER (ORDER BY seq ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS segment_no FROM keyed_values WHERE val IS NOT NULL) "
    "SELECT segment_no, CAST(count(*) AS BIGINT) AS size, string_agg(CAST(val AS VARCHAR) || '-', '' ORDER BY seq) AS joined "
    "FROM v WHERE val <> 1 AND segment_no < (SELECT count(*) FROM keyed_values WHERE val = 1) GROUP BY segment_no"
)

TUMBLE_ALL_SUM_SQL = (
    "SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS window_start, time_bucket(INTERVAL 5 SECOND, arrived_at) + INTERVAL 5 SECOND "
    "AS window_end, CAST(count(*) AS BIGINT) AS rows, CAST(sum(val) AS BIGINT) AS total FROM keyed_values GROUP BY 1, 2"
)

TUMBLE_KEYED_MAX_SQL = (
    "SELECT key_id, time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start, "
    "time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS window_end, max(val) AS max_val "
    "FROM keyed_values GROUP BY 1, 2, 3"
)

SLIDE_ALL_SUM_SQL = (
    "SELECT make_timestamptz(ws * 1000000) AS window_start, make_timestamptz((ws + 10) * 1000000) AS window_end, "
    "CAST(sum(val) AS BIGINT) AS total FROM (SELECT val, unnest([s, s - 5]) AS ws FROM ("
    "SELECT val, CAST(floor(epoch(arrived_at) / 5) * 5 AS BIGINT) AS s FROM keyed_values)) GROUP BY ws"
)

MAP_DOUBLE_VALUES_SQL = "SELECT seq, val * 2 AS doubled FROM keyed_values"

FILTER_ODD_VALUES_SQL = "SELECT seq, key_id, val FROM keyed_values WHERE val % 2 <> 0"

ROUTE_ODD_EVEN_SQL = (
    "SELECT 'main' AS tag, seq, val FROM keyed_values UNION ALL "
    "SELECT CASE WHEN val % 2 <> 0 THEN 'odd' ELSE 'even' END AS tag, seq, val FROM keyed_values WHERE val IS NOT NULL"
)

VALUE_ARITHMETIC_SQL = (
    "SELECT seq, val * 10 AS times_ten, val % 2 AS rem2, CAST(trunc(val / 2) AS BIGINT) AS half, "
    "CASE WHEN val IS NULL THEN NULL ELSE greatest(val, 5) END AS at_least_5, "
    "CAST(floor(val / 3.0) AS BIGINT) AS third_floor, CAST(floor(val / 3.0 + 0.5) AS BIGINT) AS third_round FROM keyed_values"
)

RICH_MAP_SETUP_SQL = "SELECT seq, val * 10 AS mapped FROM keyed_values"
