"""Count windows, buffers and expiring counts on a stream, with what is unfinished carried from batch to batch.

Each micro-batch runs the same skew-safe scans as a bounded table. An unfinished
group of a key enters the next batch as one row that stands for its values so far, in
front of the key's new rows, so the result doesn't depend on where the stream is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import bucket_width, running
from rivulet.session import materialize
from rivulet.streaming import runner
from rivulet.streaming.carried import Tables, run_carried
from rivulet.streaming.keyed_table import KeyedTable

# ------------------------------------------------------------ count windows

SUM_STATE = "key_id long, windows long, rows long, last_seq long, total long"
SUM_WINDOWS = "key_id long, window_no long, last_seq long, total long"


def window_sums(rows: DataFrame, state: DataFrame, n: int) -> DataFrame:
    """Windows of ``n`` rows of each key that ``rows(key_id, seq, val)`` and the unfinished ones in ``state`` make up.

    Returns ``key_id, window_no, rows, last_seq, total``, complete or not; a key of ``state`` is always among them.
    """
    width = bucket_width(rows, "seq")
    new = rows.select("key_id", "seq", "val", F.lit(1).cast("long").alias("_rows"), F.lit(None).cast("long").alias("_windows"))
    old = state.select("key_id", F.col("last_seq").alias("seq"), F.col("total").alias("val"), F.col("rows").alias("_rows"), F.col("windows").alias("_windows"))
    counted = running(new.unionByName(old), {"_count": ("sum", "_rows"), "_base": ("max", "_windows")}, ["seq"], ["key_id"], width=width)
    number = F.coalesce("_base", F.lit(0)) + F.floor((F.col("_count") - 1) / F.lit(n))
    return counted.groupBy("key_id", number.cast("long").alias("window_no")).agg(
        F.sum("_rows").alias("rows"), F.max("seq").alias("last_seq"), F.sum("val").alias("total")
    )


def run_window_sums(stream: DataFrame, base: str, n: int, buckets: int = 64, processing_time: str | None = None) -> None:
    """Sum ``val`` of every ``n`` consecutive rows of a ``key_id``, each window written once, with its last row.

    Rows must arrive in ``seq`` order. How far each key has come is kept in a table of ``buckets`` under ``base``, of which a
    batch rewrites only those of its keys. Starting again with the same ``base`` goes on after the last finished batch.
    The windows are the table ``out`` under ``base``, with the columns of ``SUM_WINDOWS``.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch.sparkSession, f"{base}/state", SUM_STATE, ["key_id"], buckets)
        table.written = written
        touched = table.buckets_of(batch)
        found = materialize(window_sums(batch, table.read_buckets(touched, batch_id), n))
        runner.write_batch_changes(found.where(F.col("rows") == n).drop("rows"), batch_id, f"{base}/out")
        last = found.groupBy("key_id").agg(F.max_by(F.struct("window_no", "rows", "last_seq", "total"), "window_no").alias("w"))
        full = F.col("w.rows") % n == 0
        state = last.select(
            "key_id",
            (F.col("w.window_no") + full.cast("long")).alias("windows"),
            (F.col("w.rows") % n).alias("rows"),
            F.col("w.last_seq").alias("last_seq"),
            F.when(~full, F.col("w.total")).alias("total"),
        )
        table.replace_buckets(touched, state, batch_id)

    written: set[str] = set()
    writer = stream.select("key_id", "seq", "val").writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(per_batch)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    runner.finish(writer.start(), until_done=processing_time is not None)


# ---------------------------------------------------------- expiring counts

PARTIAL = "key_id long, seq long, arrived_at timestamp, val long, weight long"


def expiring_windows(rows: DataFrame, n: int, ttl_s: float) -> DataFrame:
    """Groups of ``n`` values of a key; a group is given up when the key's next value comes ``ttl_s`` or more after its last.

    ``rows`` has the columns of ``PARTIAL``; ``weight`` is the number of values that a row stands for. Returns ``key_id, weight,
    last_seq, arrived_at`` (of the last value) and ``val``, the sum, for each group, complete or not.
    """
    width = bucket_width(rows, "seq")
    timed = rows.withColumn("_t", F.unix_micros("arrived_at"))
    scanned = running(timed, {"_prev": ("max", F.struct("seq", "_t")), "_before": ("sum", "weight")}, ["seq"], ["key_id"], inclusive=False, width=width)
    before = F.coalesce("_before", F.lit(0))
    fresh = F.col("_prev").isNull() | (F.col("_t") - F.col("_prev._t") >= F.lit(int(ttl_s * 1_000_000)))
    # Each scan reads its input twice, so the second starts from a written copy.
    starts = materialize(scanned.withColumns({"_before": before, "_start": F.when(fresh, before)}).drop("_prev"))
    runs = running(starts, {"_run": ("max", "_start")}, ["seq"], ["key_id"], width=width)
    number = F.floor((F.col("_before") + F.col("weight") - F.col("_run") - 1) / F.lit(n))
    return runs.groupBy("key_id", "_run", number.alias("_window")).agg(
        F.sum("weight").alias("weight"), F.max("seq").alias("last_seq"), F.max_by("arrived_at", "seq").alias("arrived_at"), F.sum("val").alias("val")
    ).drop("_run", "_window")


def run_expiring_windows(stream: DataFrame, base: str, n: int, ttl_s: float, processing_time: str | None = None) -> None:
    """Sum every ``n`` non-null values of a key, forgetting a partial group ``ttl_s`` after its last value.

    Rows must arrive in ``seq`` order, their ``arrived_at`` never going back. Full groups go to the table ``full`` under ``base``. Keys whose
    partial group has expired by the latest arrival leave the carried table ``partial``, also if they never show up again.
    """

    def step(batch: DataFrame, before: Tables) -> Tables:
        latest = batch.agg(F.max("arrived_at")).first()[0]
        new = batch.where("val is not null").select("key_id", "seq", "arrived_at", "val", F.lit(1).cast("long").alias("weight"))
        found = materialize(expiring_windows(new.unionByName(before["partial"]), n, ttl_s))
        alive = F.unix_micros("arrived_at") + F.lit(int(ttl_s * 1_000_000)) > F.unix_micros(F.lit(latest))
        return {
            "full": found.where(F.col("weight") == n).select("key_id", "last_seq", "val"),
            "partial": found.where((F.col("weight") < n) & alive).select("key_id", F.col("last_seq").alias("seq"), "arrived_at", "val", "weight"),
        }

    run_carried(stream.select("key_id", "seq", "arrived_at", "val"), step, base, {"partial": PARTIAL}, processing_time)


# ------------------------------------------------------------------ buffers


def run_buffer(stream: DataFrame, base: str, n: int, order_by: Sequence[str], items: Sequence[str], processing_time: str | None = None) -> None:
    """Write every ``n`` consecutive rows as one list of ``items``, numbered over the whole stream, to table ``out`` under ``base``.

    The rows of a micro-batch are numbered in parallel. What is carried is one row: the number of lists so far and the rows after
    the last one, fewer than ``n``.
    """
    order_by, items = list(order_by), list(items)
    columns = [*order_by, *items]
    types = ", ".join(f"{c}: {stream.schema[c].dataType.simpleString()}" for c in columns)
    pending = f"lists long, rows array<struct<{types}>>"

    def step(batch: DataFrame, before: Tables) -> Tables:
        width = bucket_width(batch, order_by[0])
        held = before["pending"]
        done = (held.first() or [0])[0]
        rows = batch.select(*columns).unionByName(held.select(F.explode("rows").alias("r")).select("r.*"))
        numbered = running(rows, {"_nth": ("count", None)}, order_by, (), inclusive=False, width=width)
        grouped = numbered.groupBy((F.lit(done) + F.floor(F.coalesce("_nth", F.lit(0)) / F.lit(n))).cast("long").alias("batch_no")).agg(
            F.sort_array(F.collect_list(F.struct(*columns))).alias("rows")
        )
        grouped = materialize(grouped)
        full = F.size("rows") == n
        lists = F.lit(done) + F.count(F.when(full, 1))
        return {
            "out": grouped.where(full).select("batch_no", F.transform("rows", lambda r: F.struct(*[r[c].alias(c) for c in items])).alias("batch")),
            "pending": grouped.agg(lists.alias("lists"), F.coalesce(F.max(F.when(~full, F.col("rows"))), F.array().cast(f"array<struct<{types}>>")).alias("rows")),
        }

    run_carried(stream.select(*columns), step, base, {"pending": pending}, processing_time)
