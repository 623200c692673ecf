"""Tables that a job writes under ``spark.checkpoint.dir`` and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import work_dir


#: Rows that a Python worker gets at once. Texts are long, so the default of 10,000 could take gigabytes.
BATCH_ROWS = 1000


def limit_batches(spark: SparkSession) -> None:
    """Have this session pass at most ``BATCH_ROWS`` rows at a time to Python."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(name)) > BATCH_ROWS or int(spark.conf.get(name)) <= 0:
        spark.conf.set(name, BATCH_ROWS)


def own_folder(spark: SparkSession, name: str) -> str:
    """A new folder in shared storage for this run, removed when the session's JVM ends."""
    folder = work_dir(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def full_path(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system, so that tasks open the same one as Spark does where the path names none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"file://{uri.removeprefix('file:')}" if uri.startswith("file:/") and not uri.startswith("file://") else uri


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in shared storage and continue from the written table.

    Later steps that read it more than once don't repeat its work, and a lost
    executor costs only the tasks that it was running.
    """
    spark = df.sparkSession
    folder = f"{own_folder(spark, name)}/table"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
