"""Streams whose micro-batches hand small tables on to the next one.

What a job must remember between micro-batches (open windows, unfinished
groups, the watermark) is a table that each batch writes and the next one reads.
The work on the rows stays ordinary DataFrame code, so a key that holds a
large share of them is spread over many tasks instead of going through one state function.

Every table of batch ``N`` lies in its own ``_batch=N`` folder. A batch that is run
again after a failure reads the tables of batch ``N - 1`` and rewrites its own folders, so nothing is
lost or counted twice wherever the stream breaks off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet import storage
from rivulet.streaming import runner

Tables = dict[str, DataFrame]


def _folder(base: str, name: str, batch_id: int) -> str:
    return f"{base}/{name}/{runner.BATCH_COL}={batch_id}"


def run_carried(
    stream: DataFrame,
    step: Callable[[DataFrame, Tables], Tables],
    base: str,
    carried: dict[str, str],
    processing_time: str | None = None,
) -> None:
    """Run ``step(rows, before)`` on every micro-batch and write the tables that it returns under ``base``.

    ``carried`` names those that the next batch gets as ``before``, with their schemas; they are empty in the first
    batch. Of carried tables only the last two are kept, as far as this run wrote them. Starting again with the same ``base`` goes on
    after the last finished batch.
    """
    written: set[int] = set()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            before = {name: spark.read.schema(schema).parquet(_folder(base, name, batch_id - 1)) for name, schema in carried.items()}
        else:
            before = {name: spark.createDataFrame([], schema) for name, schema in carried.items()}
        for name, rows in step(batch, before).items():
            rows.write.mode("overwrite").parquet(_folder(base, name, batch_id))
        written.add(batch_id)
        if batch_id - 2 in written:
            for name in carried:
                storage.delete(spark, _folder(base, name, batch_id - 2))

    writer = stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(per_batch)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    runner.finish(writer.start(), until_done=processing_time is not None)


def all_batches(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    """What all batches wrote to table ``name``."""
    if not storage.exists(spark, f"{base}/{name}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/{name}").drop(runner.BATCH_COL)


def last_batch(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    """A carried table as the last batch left it."""
    found = [int(folder.split("=")[1]) for folder in storage.names(spark, f"{base}/{name}")]
    return spark.read.schema(schema).parquet(_folder(base, name, max(found))) if found else spark.createDataFrame([], schema)
