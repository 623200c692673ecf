"""Running streaming queries to durable, replay-safe tables.

Two sink shapes cover every job:

* **append**: Spark's file sink. Its commit log makes each micro-batch
  visible exactly once, even when a batch is re-run after a failure.
* **changes**: ``foreachBatch`` writing each micro-batch's updated rows to its
  own ``_batch=<id>`` folder with overwrite. A replayed batch id rewrites
  the same folder, so replays never duplicate rows, and the current value
  of a key is the row from the highest batch id (:func:`latest_per_key`).

Both run on the executors; no rows pass through the driver. Queries always
get a checkpoint location, so a stopped or failed query restarts where it
left off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch"


def finish(query: StreamingQuery, timeout_s: float | None = None, until_done: bool = False) -> StreamingQuery:
    """Wait for a started query: drain it (timed trigger) or let it end (available-now), then raise its error.

    A query may take as long as it needs unless ``timeout_s`` is given.
    """
    if until_done:
        query.processAllAvailable()
        query.stop()
    elif timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query


def start_append(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    file_format: str = "parquet",
    processing_time: str | None = None,
    partition_by: Sequence[str] = (),
    options: dict | None = None,
) -> StreamingQuery:
    """Start an append-mode query into a file sink."""
    writer = stream.writeStream.format(file_format).outputMode("append").option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(out_dir)


def run_append(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    file_format: str = "parquet",
    processing_time: str | None = None,
    partition_by: Sequence[str] = (),
    timeout_s: float | None = None,
    options: dict | None = None,
) -> str:
    """Run an append-mode query over everything available; return the output folder."""
    query = start_append(stream, out_dir, checkpoint, file_format, processing_time, partition_by, options)
    finish(query, timeout_s, until_done=processing_time is not None)
    return out_dir


def write_batch_changes(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites it."""
    batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COL}={batch_id}")


def start_changes(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    output_mode: str = "update",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query whose micro-batches are written by :func:`write_batch_changes`."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch_changes(batch, batch_id, out_dir))
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_changes(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    output_mode: str = "update",
    processing_time: str | None = None,
    timeout_s: float | None = None,
) -> str:
    """Run an update-mode query over everything available; return the change folder."""
    query = start_changes(stream, out_dir, checkpoint, output_mode, processing_time)
    finish(query, timeout_s, until_done=processing_time is not None)
    return out_dir


def latest_per_key(spark: SparkSession, out_dir: str, keys: Sequence[str], schema=None) -> DataFrame:
    """Current value of every key in a change folder: its row from the highest batch id.

    A grouped ``max_by`` with partial aggregation, so a key that changes in
    every batch costs one small row per batch and task.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    changes = reader.parquet(out_dir)
    values = [c for c in changes.columns if c not in (*keys, BATCH_COL)]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
