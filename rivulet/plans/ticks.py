"""Jobs over timed word counts: processing-time and event-time windows,
sessions, late-row handling, an engine-run streaming window, and the console
sink.

Input is the ``word_ticks`` table (``seq``, ``arrived_at``, ``event_ms``,
``word``, ``cnt``). Processing-time jobs use the recorded arrival time
``arrived_at``; event-time jobs use ``event_ms`` and take rows in arrival
order ``(arrived_at, seq)`` for the watermark. Words are keys exactly as
stored, a null word being its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import bucket_width
from rivulet.operators.time_windows import (
    event_time,
    plus_seconds,
    sessions,
    slide,
    slide_kept_windows,
    tumble,
    with_watermark_before,
)
from rivulet.session import materialize, work_dir
from rivulet.sinks.console import console_lines, print_lines
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.carried import all_batches, last_batch
from rivulet.streaming.windows import event_window_counts_until_end, run_event_sums

ARRIVAL = ["arrived_at", "seq"]
TOTAL = {"total": ("sum", "cnt")}


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_ticks")


def _timed(spark: SparkSession, folder: str, delay_s: float) -> DataFrame:
    ticks = _ticks(spark, folder).withColumn("event_time", event_time("event_ms"))
    return with_watermark_before(ticks, "event_time", ARRIVAL, delay_s)


# ---------------------------------------------------- processing-time windows


def tumble_keyed_sum(spark: SparkSession, folder: str, size_s: int = 5) -> DataFrame:
    """Sum of counts per word per 5 s window of arrival time."""
    return tumble(_ticks(spark, folder), "arrived_at", size_s, TOTAL, ["word"])


def slide_keyed_sum(spark: SparkSession, folder: str, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """Sum of counts per word over 10 s windows of arrival time, every 5 s."""
    return slide(_ticks(spark, folder), "arrived_at", size_s, slide_s, TOTAL, ["word"])


def session_keyed_sum(spark: SparkSession, folder: str, gap_s: int = 5) -> DataFrame:
    """Sum and row count per word per burst of arrivals, a burst ending after 5 s of silence."""
    out = sessions(_ticks(spark, folder), "arrived_at", gap_s, {"rows": ("count", None), **TOTAL}, ["word"])
    return out.select("word", "session_start", "session_end", "rows", "total")


# ------------------------------------------------------- event-time windows


def event_time_tumble_sum(spark: SparkSession, folder: str, size_s: int = 5, delay_s: float = 2.0) -> DataFrame:
    """Sum of counts per word per 5 s event-time window, written as a 2 s watermark closes it; rows late by then are dropped.

    The end of the stored input closes the windows that are still open.
    """
    base = work_dir(spark, "event_time_tumble_sum")
    stream = stream_table(spark, folder, "word_ticks").select(*ARRIVAL, "event_ms", "word", "cnt")
    run_event_sums(stream, "event_ms", ARRIVAL, size_s * 1000, int(delay_s * 1000), ["word"], "cnt", base)
    schema = "word string, start_ms long, total long"
    sums = all_batches(spark, base, "closed", schema).unionByName(last_batch(spark, base, "open", schema))
    start = F.timestamp_millis("start_ms")
    return sums.select("word", start.alias("window_start"), plus_seconds(start, size_s).alias("window_end"), "total")


def event_time_slide_sum(spark: SparkSession, folder: str, size_s: int = 6, slide_s: int = 2, delay_s: float = 0.0) -> DataFrame:
    """Sum of counts per word over 6 s event-time windows every 2 s; a row leaves only the windows already closed."""
    kept = slide_kept_windows(_timed(spark, folder, delay_s), "event_time", size_s, slide_s)
    grouped = kept.groupBy("word", "window_start").agg(F.sum("cnt").alias("total"))
    return grouped.select("word", "window_start", plus_seconds("window_start", size_s).alias("window_end"), "total")


def event_time_session_sum(spark: SparkSession, folder: str, gap_s: int = 5, delay_s: float = 0.0) -> DataFrame:
    """Sum of counts per word per event-time session (gap 5 s); rows whose session already closed are dropped."""
    timed = _timed(spark, folder, delay_s)
    late = F.col("prior_watermark").isNotNull() & (
        F.unix_micros("event_time") + F.lit(gap_s * 1_000_000 - 1000) <= F.unix_micros("prior_watermark")
    )
    # Session buckets are sized on the table itself, not on the watermarked plan above.
    width = bucket_width(_ticks(spark, folder).withColumn("event_time", event_time("event_ms")), "event_time")
    # The watermark scan is read twice by the session scans; they start from a written copy.
    out = sessions(materialize(timed.filter(~late)), "event_time", gap_s, TOTAL, ["word"], width=width)
    return out.select("word", "session_start", "session_end", "total")


def streaming_event_tumble_count(spark: SparkSession, folder: str, size_s: int = 5, delay_s: float = 2.0) -> DataFrame:
    """Spark's own streaming count per word and 5 s event-time window with a 2 s watermark, append mode.

    The engine decides lateness per micro-batch, so a few late rows may be
    counted that the batch rule drops. The last windows are closed at the
    end of input (see :func:`rivulet.streaming.windows.event_window_counts_until_end`).
    """
    base = work_dir(spark, "streaming_event_tumble_count")
    stream = stream_table(spark, folder, "word_ticks").withColumn("event_time", event_time("event_ms")).select("word", "event_time")
    return event_window_counts_until_end(spark, stream, "event_time", size_s, delay_s, ["word"], base)


# ------------------------------------------------------------------- sinks


def console_sink(spark: SparkSession, folder: str, label: str | None = None) -> DataFrame:
    """Print every row (optionally labelled) on the task that holds it; return the printed lines."""
    lines = console_lines(_ticks(spark, folder), label)
    print_lines(lines)
    return lines


# ------------------------------------------------------- SQL of the results


def _bucket(seconds: int, col: str = "arrived_at") -> str:
    return f"time_bucket(INTERVAL {seconds} SECOND, {col})"


TUMBLE_KEYED_SUM_SQL = (
    f"SELECT word, {_bucket(5)} AS window_start, {_bucket(5)} + INTERVAL 5 SECOND AS window_end, "
    "CAST(sum(cnt) AS BIGINT) AS total FROM word_ticks GROUP BY 1, 2, 3"
)

SLIDE_KEYED_SUM_SQL = (
    "SELECT word, make_timestamptz(ws * 1000000) AS window_start, make_timestamptz((ws + 10) * 1000000) AS window_end, "
    "CAST(sum(cnt) AS BIGINT) AS total FROM (SELECT word, cnt, unnest([s, s - 5]) AS ws FROM ("
    "SELECT word, cnt, CAST(floor(epoch(arrived_at) / 5) * 5 AS BIGINT) AS s FROM word_ticks)) GROUP BY word, ws"
)

SESSION_KEYED_SUM_SQL = (
    "WITH t AS (SELECT word, cnt, epoch_us(arrived_at) AS us FROM word_ticks), "
    "g AS (SELECT *, CASE WHEN lag(us) OVER (PARTITION BY word ORDER BY us) IS NULL "
    "OR us - lag(us) OVER (PARTITION BY word ORDER BY us) > 5000000 THEN 1 ELSE 0 END AS new FROM t), "
    "s AS (SELECT *, sum(new) OVER (PARTITION BY word ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    "SELECT word, make_timestamptz(min(us)) AS session_start, make_timestamptz(max(us) + 5000000) AS session_end, "
    "CAST(count(*) AS BIGINT) AS rows, CAST(sum(cnt) AS BIGINT) AS total FROM s GROUP BY word, sid"
)

_PRIOR = "max(event_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

EVENT_TIME_TUMBLE_SUM_SQL = (
    "SELECT word, make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 5000) * 1000) AS window_end, "
    "CAST(sum(cnt) AS BIGINT) AS total FROM ("
    f"SELECT word, cnt, (event_ms // 5000) * 5000 AS ws, {_PRIOR} AS pw FROM word_ticks) "
    "WHERE pw IS NULL OR pw - 2000 < ws + 4999 GROUP BY word, ws"
)

EVENT_TIME_SLIDE_SUM_SQL = (
    "SELECT word, make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 6000) * 1000) AS window_end, "
    "CAST(sum(cnt) AS BIGINT) AS total FROM ("
    "SELECT word, cnt, pw, unnest([s, s - 2000, s - 4000]) AS ws FROM ("
    f"SELECT word, cnt, (event_ms // 2000) * 2000 AS s, {_PRIOR} AS pw FROM word_ticks)) "
    "WHERE pw IS NULL OR pw < ws + 5999 GROUP BY word, ws"
)

EVENT_TIME_SESSION_SUM_SQL = (
    f"WITH k AS (SELECT word, cnt, event_ms FROM (SELECT *, {_PRIOR} AS pw FROM word_ticks) "
    "WHERE pw IS NULL OR event_ms + 4999 > pw), "
    "g AS (SELECT *, CASE WHEN lag(event_ms) OVER (PARTITION BY word ORDER BY event_ms) IS NULL "
    "OR event_ms - lag(event_ms) OVER (PARTITION BY word ORDER BY event_ms) > 5000 THEN 1 ELSE 0 END AS new FROM k), "
    "s AS (SELECT *, sum(new) OVER (PARTITION BY word ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    "SELECT word, make_timestamptz(min(event_ms) * 1000) AS session_start, make_timestamptz((max(event_ms) + 5000) * 1000) "
    "AS session_end, CAST(sum(cnt) AS BIGINT) AS total FROM s GROUP BY word, sid"
)
