"""Parquet tables of a data folder, read as a bounded table or as a stream.

Each table is ``<folder>/<name>.parquet``, one Parquet file or a folder of part
files. A stream over it uses Spark's file source with the table's declared schema;
the file source records which files it has delivered in
the checkpoint, so a restarted query does not deliver them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Bounded read of one table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded, replayable read of one table's files with the table's declared schema."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path matches a single file as well as a folder of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_folder(spark: SparkSession, folder: str, schema, file_format: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of every file that lands in ``folder``."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
