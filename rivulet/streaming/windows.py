"""Event-time windows on streams, written as they close.

:func:`run_event_sums` follows the exact rule: the watermark moves with every row, so a row
is late or not regardless of where micro-batches are cut. Open windows and the greatest event time are carried
from batch to batch. :func:`run_restated_totals` does the same and corrects closed windows for a while when late rows arrive.

:func:`event_window_counts_until_end` leaves the windows to Spark's engine, whose watermark moves between
micro-batches. In append mode Spark emits a window once the watermark passes its end, and
the watermark only moves when rows arrive. When a replayable input ends,
the last windows would stay open. The job therefore reads its input
together with a small control folder of its own; after the input is
consumed it drops an end-of-input marker row, far in the future, into that
folder. The marker moves the watermark past every real window, which Spark
then emits; the marker's own window is removed from the stored output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import running
from rivulet.session import materialize
from rivulet.streaming import runner
from rivulet.streaming.carried import Tables, all_batches, last_batch, run_carried

END_MARKER = "_end_of_input"
# Event time of the end-of-input marker: far beyond any real event.
MARKER_TIME = "9000-01-01 00:00:00"


def _marker_row(spark: SparkSession, stream: DataFrame, time_col: str, shift_days: int) -> DataFrame:
    cols = []
    for field in stream.schema.fields:
        if field.name == time_col:
            cols.append((F.lit(MARKER_TIME).cast("timestamp") + F.expr(f"INTERVAL {shift_days} DAYS")).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return spark.range(1).select(*cols, F.lit(True).alias(END_MARKER))


def event_window_counts_until_end(
    spark: SparkSession,
    stream: DataFrame,
    time_col: str,
    size_s: float,
    delay_s: float,
    keys: Sequence[str],
    base: str,
    timeout_s: float | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Rows per key and tumbling event-time window, run by Spark's streaming engine to the end of input.

    With ``keep``, a condition on ``rows``, only windows that meet it are written as they close.
    """
    keys = list(keys)
    control_dir = f"{base}/control"
    marked_schema = stream.withColumn(END_MARKER, F.lit(False)).schema
    spark.createDataFrame([], marked_schema).write.mode("errorifexists").parquet(control_dir)
    control = spark.readStream.schema(marked_schema).parquet(control_dir)
    both = stream.withColumn(END_MARKER, F.lit(False)).unionByName(control)
    window = F.window(time_col, f"{int(size_s * 1000)} milliseconds")
    counts = (
        both.withWatermark(time_col, f"{int(delay_s * 1000)} milliseconds")
        .groupBy(*keys, END_MARKER, window.alias("_w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(*keys, END_MARKER, F.col("_w.start").alias("window_start"), "rows")
    )
    counts = counts if keep is None else counts.where(keep)
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    runner.run_append(counts, out, checkpoint, timeout_s=timeout_s)
    # Two markers: the first moves the watermark, the next batch emits the windows it closed.
    for shift in (0, 1):
        _marker_row(spark, stream, time_col, shift).write.mode("append").parquet(control_dir)
        runner.run_append(counts, out, checkpoint, timeout_s=timeout_s)
    stored = spark.read.parquet(out)
    return stored.filter(~F.col(END_MARKER)).select(*keys, "window_start", "rows")


def run_event_sums(
    stream: DataFrame,
    event_ms: str,
    order_by: Sequence[str],
    size_ms: int,
    delay_ms: int,
    keys: Sequence[str],
    value: str,
    base: str,
    processing_time: str | None = None,
) -> None:
    """Sum ``value`` per key and tumbling window of ``size_ms``, each window written once, when the watermark passes its end.

    Rows must arrive in ``order_by`` order. The watermark before a row is the greatest event time of all earlier rows less ``delay_ms``; a
    row is dropped if it has reached the last millisecond of the row's window by then. Closed windows go to the table ``closed`` under
    ``base``, with ``start_ms`` and ``total``; those that the end of the input leaves open stay in the carried table ``open``.
    """
    keys = list(keys)
    types = ", ".join(f"`{k}` {stream.schema[k].dataType.simpleString()}" for k in keys)
    last_ms = lambda start: start + F.lit(size_ms - 1)

    def step(batch: DataFrame, before: Tables) -> Tables:
        reached = (before["clock"].first() or [None])[0]
        earlier = running(batch, {"_before": ("max", event_ms)}, order_by, (), inclusive=False)
        watermark = F.greatest("_before", F.lit(reached).cast("long")) - F.lit(delay_ms)
        timed = earlier.withColumns({"start_ms": (F.floor(F.col(event_ms) / size_ms) * size_ms).cast("long"), "_watermark": watermark})
        kept = timed.where(F.col("_watermark").isNull() | (F.col("_watermark") < last_ms(F.col("start_ms"))))
        sums = kept.groupBy(*keys, "start_ms").agg(F.sum(value).cast("long").alias("total")).unionByName(before["open"])
        sums = materialize(sums.groupBy(*keys, "start_ms").agg(F.sum("total").alias("total")))
        reached = max(x for x in (reached, batch.agg(F.max(event_ms)).first()[0], -(2**62)) if x is not None)
        closed = last_ms(F.col("start_ms")) <= F.lit(reached - delay_ms)
        return {"closed": sums.where(closed), "open": sums.where(~closed), "clock": batch.sparkSession.createDataFrame([(reached,)], "reached long")}

    run_carried(stream, step, base, {"open": f"{types}, start_ms long, total long", "clock": "reached long"}, processing_time)


#: What is known of a window: counts and totals of the rows in time and of all rows, and how often that was published.
FIGURES = "start_ms long, first_rows long, first_total decimal(38,2), final_rows long, final_total decimal(38,2), revision int"


def run_restated_totals(
    stream: DataFrame,
    event_ms: str,
    order_by: Sequence[str],
    size_ms: int,
    delay_ms: int,
    lateness_ms: int,
    value: str,
    base: str,
    processing_time: str | None = None,
) -> None:
    """Rows and the total of ``value`` per tumbling window, published when the watermark closes it and again when late rows change it.

    Rows must arrive in ``order_by`` order, whose last column is a whole number; rows that are equal in it are copies and count once. The
    watermark before a row is the greatest event time of all earlier rows less ``delay_ms``. A row is late once it has reached the last
    millisecond of the row's window, and too late ``lateness_ms`` after that. Tables under ``base``: ``figures`` has a row for each
    revision of a window, ``too_late`` the rows left out, and the carried ``open`` every window that may still change, with revision 0
    if it wasn't published yet.
    """
    key = order_by[-1]
    last_ms = lambda start: start + F.lit(size_ms - 1)

    def step(batch: DataFrame, before: Tables) -> Tables:
        reached, last_key = before["clock"].first() or (None, None)
        # Copies stand side by side in the stream, so a cut can only part those of the last row before it.
        once = materialize(batch.where(~F.col(key).eqNullSafe(F.lit(last_key).cast("long"))).dropDuplicates([key]))
        earlier = running(once, {"_before": ("max", event_ms)}, order_by, (), inclusive=False)
        start = (F.floor(F.col(event_ms) / size_ms) * size_ms).cast("long")
        watermark = F.greatest("_before", F.lit(reached).cast("long")) - F.lit(delay_ms)
        behind = F.coalesce(watermark - last_ms(start), F.lit(-1))
        timed = materialize(earlier.select(*batch.columns, start.alias("start_ms"), behind.alias("_behind")))

        in_time, amount = F.col("_behind") < 0, F.col(value).cast("decimal(20,2)")
        new = timed.where(F.col("_behind") < lateness_ms).groupBy("start_ms").agg(
            F.count_if(in_time).alias("first_rows"), F.sum(F.when(in_time, amount)).cast("decimal(38,2)").alias("first_total"),
            F.count("*").alias("final_rows"), F.sum(amount).cast("decimal(38,2)").alias("final_total"), F.lit(0).alias("revision"),
        )
        both = new.withColumn("_new", F.lit(True)).unionByName(before["open"].withColumn("_new", F.lit(False)))
        sums = [F.sum(name).cast(kind).alias(name) for name, kind in (part.split(" ") for part in FIGURES.split(", ")[1:-1])]
        windows = both.groupBy("start_ms").agg(*sums, F.max("revision").alias("revision"), F.max("_new").alias("_new"))

        ahead, last = once.agg(F.max(event_ms), F.max_by(key, F.struct(*order_by))).first()
        reached = max((x for x in (reached, ahead) if x is not None), default=None)
        mark = F.lit(None if reached is None else reached - delay_ms).cast("long")
        publish = F.coalesce(last_ms(F.col("start_ms")) <= mark, F.lit(False)) & (F.col("_new") | (F.col("revision") == 0))
        windows = materialize(windows.withColumn("_publish", publish).withColumn("revision", F.col("revision") + F.col("_publish").cast("int")))
        may_change = F.coalesce(last_ms(F.col("start_ms")) + F.lit(lateness_ms) > mark, F.lit(True))
        clock = [(reached, last_key if last is None else last)]
        return {
            "figures": windows.where("_publish").drop("_new", "_publish"),
            "too_late": timed.where(F.col("_behind") >= lateness_ms).select(*batch.columns),
            "open": windows.where(may_change).drop("_new", "_publish"),
            "clock": batch.sparkSession.createDataFrame(clock, "reached long, last_key long"),
        }

    run_carried(stream, step, base, {"open": FIGURES, "clock": "reached long, last_key long"}, processing_time)


def latest_figures(spark: SparkSession, base: str) -> DataFrame:
    """Each window of :func:`run_restated_totals` as last published, or as it stands where the end of the input left it open."""
    known = all_batches(spark, base, "figures", FIGURES).unionByName(last_batch(spark, base, "open", FIGURES).where("revision = 0"))
    columns = [part.split(" ")[0] for part in FIGURES.split(", ")[1:-1]]
    latest = known.groupBy("start_ms").agg(F.max_by(F.struct(*columns), "revision").alias("latest"))
    return latest.select("start_ms", "latest.*")
