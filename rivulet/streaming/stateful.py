"""Per-key state on a stream, one output row per input row.

Spark's update mode emits one row per key per micro-batch, and analytic
window functions are rejected on streams, so rolling results use
``applyInPandasWithState``. Each key's rows of a micro-batch arrive as pandas
chunks; they are joined, sorted by the order columns and scanned with numpy,
and the running value is kept in the state store. Across micro-batches the
order is the source's delivery order. A group holds one key's rows of one
micro-batch, which the source's ``maxFilesPerTrigger`` bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet import storage


def _sorted(chunks: Iterator[pd.DataFrame], order_by: Sequence[str]) -> pd.DataFrame:
    frame = pd.concat(list(chunks), ignore_index=True)
    return frame.sort_values(list(order_by), kind="stable", ignore_index=True)


def running_count_stream(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    out_cols: Sequence[str],
    out_schema: str,
    count_name: str = "running_count",
) -> DataFrame:
    """Append one row per input row with the running count of its key."""
    keys, order_by, out_cols = list(keys), list(order_by), list(out_cols)

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        frame = _sorted(chunks, order_by)
        frame[count_name] = seen + np.arange(1, len(frame) + 1, dtype="int64")
        state.update((int(seen + len(frame)),))
        yield frame[out_cols]

    return stream.groupBy(*keys).applyInPandasWithState(
        step, out_schema, "seen long", "append", GroupStateTimeout.NoTimeout
    )


def count_batches_stream(
    stream: DataFrame, n: int, order_by: Sequence[str], item_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Buffer rows in keyed state and emit every full batch of ``n`` as a list.

    The buffer lives in the state store, so a restart from the checkpoint
    neither loses nor repeats rows. Without keys a constant key is used: an
    un-keyed buffer is serial by nature.
    """
    keys, order_by, item_cols = list(keys), list(order_by), list(item_cols)
    grouped = stream if keys else stream.withColumn("_all", F.lit(0))
    group_keys = keys or ["_all"]

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            done, pending = state.get
            pending = list(pending or [])
        else:
            done, pending = 0, []
        frame = _sorted(chunks, order_by)
        items = pending + [tuple(r) for r in frame[item_cols].itertuples(index=False, name=None)]
        full = len(items) // n
        out = []
        for b in range(full):
            out.append({"batch_no": done + b, "batch": [dict(zip(item_cols, it)) for it in items[b * n:(b + 1) * n]]})
        rest = items[full * n:]
        state.update((done + full, [list(it) for it in rest]))
        if out:
            yield pd.DataFrame(out)

    item_types = ", ".join(f"{c}: bigint" for c in item_cols)
    return grouped.groupBy(*group_keys).applyInPandasWithState(
        step,
        f"batch_no long, batch array<struct<{item_types}>>",
        "done long, pending array<array<long>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def running_count_by_batch(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    out_cols: Sequence[str],
    base: str,
    count_name: str = "running_count",
    processing_time: str | None = None,
    file_format: str = "parquet",
    options: dict | None = None,
    expand: Callable[[DataFrame], DataFrame] | None = None,
    expands: Column | None = None,
) -> str:
    """Running count per key over a stream, one row per input row, with no per-key Python.

    With ``expand``, the rows to count are what it makes of the stream's, about ``expands`` rows of
    each. The stream's rows are then shared among tasks first, so that no task makes too many.

    Each micro-batch is numbered per key with the skew-safe ordered scan
    (a hot key is spread over many tasks), starting from the key's count
    before the batch, read from the counts table that the previous batch
    wrote. A batch writes its rows to ``base/out/_batch=<id>`` and the full
    updated counts to ``base/state/_batch=<id>``, both with overwrite, so a
    replayed batch rewrites the same folders and nothing is counted twice.
    Only the last two counts snapshots are kept (older ones written by this
    run are removed). Progress lives in ``base/checkpoint``; restarting with the same ``base``
    continues after the last committed batch. Output rows are written in
    ``file_format`` with ``options``. Returns the output folder.
    """
    from rivulet.operators.ordered import bucket_width, running, share_sources
    from rivulet.streaming import runner

    keys, order_by, out_cols = list(keys), list(order_by), list(out_cols)
    out_dir, state_dir = f"{base}/out", f"{base}/state"
    # Snapshots this run wrote; batch N needs only snapshot N - 1, so N - 2 is dropped.
    written: set[int] = set()
    schema = (expand(stream) if expand else stream).schema
    key_types = ", ".join(f"`{k}` {schema[k].dataType.simpleString()}" for k in keys)
    state_schema = f"{key_types}, _seen bigint"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        width = bucket_width(batch, order_by[0], expands=expands) if expand else None
        rows = (expand(share_sources(batch, order_by[0], width)) if expand else batch).persist()
        try:
            if batch_id == 0:
                prior = spark.createDataFrame([], state_schema)
            else:
                prior = spark.read.schema(state_schema).parquet(f"{state_dir}/_batch={batch_id - 1}")
            # Earlier counts stand in front of the key's rows: without a place in the order, they sort first.
            seen = prior.select(*keys, F.col("_seen").alias("_weight"), F.lit(False).alias("_new"))
            weighted = rows.withColumns({"_weight": F.lit(1).cast("long"), "_new": F.lit(True)})
            counted = running(
                weighted.unionByName(seen, allowMissingColumns=True), {count_name: ("sum", "_weight")}, [*order_by, "_new"], keys,
                width=width or bucket_width(rows, order_by[0]),
            ).where("_new")
            counted.select(*out_cols).write.mode("overwrite").format(file_format).options(**(options or {})).save(f"{out_dir}/_batch={batch_id}")
            added = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            on = [added[k].eqNullSafe(prior[k]) for k in keys]
            merged = added.join(prior, on, "full_outer").select(
                *[F.coalesce(added[k], prior[k]).alias(k) for k in keys],
                (F.coalesce(prior["_seen"], F.lit(0)) + F.coalesce(added["_n"], F.lit(0))).alias("_seen"),
            )
            merged.write.mode("overwrite").parquet(f"{state_dir}/_batch={batch_id}")
            written.add(batch_id)
            if batch_id - 2 in written:
                storage.delete(spark, f"{state_dir}/_batch={batch_id - 2}")
                written.discard(batch_id - 2)
        finally:
            rows.unpersist()

    writer = stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(per_batch)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    runner.finish(writer.start(), until_done=processing_time is not None)
    return out_dir
