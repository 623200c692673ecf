"""Small files and folders in whatever storage a path names, through Hadoop's file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _open(spark, path)
    return files.exists(target)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if there is no such folder."""
    files, target = _open(spark, folder)
    return [found.getPath().getName() for found in files.listStatus(target)] if files.exists(target) else []


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder; callers pass only what they wrote in the same run."""
    files, target = _open(spark, path)
    files.delete(target, True)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; an older one of the same name is replaced."""
    files, target = _open(spark, path)
    draft = target.suffix(".draft")
    stream = files.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not files.rename(draft, target):  # some file systems don't rename onto an existing file
        files.delete(target, False)
        files.rename(draft, target)


def read_text(spark: SparkSession, path: str) -> str:
    files, target = _open(spark, path)
    stream = files.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
