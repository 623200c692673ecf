"""Loading a stream into a partitioned table, each row once however often and late its copies come.

The keys that are stored already are an index of their own, in blocks of
consecutive keys. A batch reads the index only for the blocks that its keys lie in, so recognising copies costs
what the batch touches, not the table's history.

Rows and index entries of a batch are marked with the load and the batch that wrote them. A batch that is
run again ignores its own index entries and rewrites its own files.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import storage
from rivulet.session import materialize
from rivulet.streaming import runner

BLOCK_KEYS = 1 << 22
SOURCE = "_source"


def _write(rows: DataFrame, path: str, *partitions: str) -> None:
    """Replace the partitions that ``rows`` falls into, and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def load_once(stream: DataFrame, table: str, checkpoint: str, key: str, day: Column, day_name: str, processing_time: str | None = None, block_keys: int = BLOCK_KEYS) -> None:
    """Store every row of ``stream`` whose ``key``, a whole number, isn't stored yet, under ``table`` by ``day``.

    Rows with equal keys are copies of each other. ``checkpoint`` holds the progress: the same one goes on where it
    stopped, a new one reads the source again, which adds nothing that is stored. Only one load may run on a table
    at a time. :func:`stored` reads the table.
    """
    load = f"{zlib.crc32(checkpoint.encode()):08x}"
    index_type = f"{key} long, _block long, {SOURCE} string"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark, source = batch.sparkSession, f"{load}-{batch_id}"
        block = F.floor(F.col(key) / F.lit(block_keys)).cast("long")
        blocks = [row[0] for row in batch.select(block).distinct().collect()]  # a number for every few million keys
        once = batch.dropDuplicates([key])
        if storage.exists(spark, f"{table}/keys"):
            known = spark.read.schema(index_type).parquet(f"{table}/keys").where(F.col("_block").isin(blocks) & (F.col(SOURCE) != source))
            once = once.join(known.select(key), key, "left_anti")
        new = materialize(once.withColumns({day_name: day, SOURCE: F.lit(source)}))
        _write(new.select(*batch.columns, day_name, SOURCE), f"{table}/rows", day_name, SOURCE)
        _write(new.select(key, block.alias("_block"), SOURCE).repartition("_block"), f"{table}/keys", "_block", SOURCE)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    runner.finish(writer.start(), until_done=processing_time is not None)


def stored(spark: SparkSession, table: str) -> DataFrame:
    """The loaded rows; filters on the day read only its folders."""
    return spark.read.option("basePath", f"{table}/rows").parquet(f"{table}/rows").drop(SOURCE)
