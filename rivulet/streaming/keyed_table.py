"""A table in key buckets that merges change in place, a version at a time.

A merge reads and rewrites only the buckets that hold its keys. The new bucket
folders become part of the table when a small list of folders is published, so readers see a
merge as a whole or not at all, and a merge that failed half-way is simply done again. Reading costs
the size of the table, however many merges it has seen.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import storage

BUCKET = "_bucket"


class KeyedTable:
    """The table under ``path`` with ``schema``, in ``buckets`` by the hash of ``keys``.

    ``buckets`` must stay the same over the table's life; a bucket should fit a task comfortably.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path, schema, list(keys), buckets
        self.written: set[str] = set()

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def _folders(self, before: int | None = None) -> dict[str, str]:
        """Where each bucket's rows are, in the last version or the last one before ``before``."""
        versions = [int(name) for name in storage.names(self.spark, f"{self.path}/versions") if name.isdigit()]
        versions = [version for version in versions if before is None or version < before]
        return json.loads(storage.read_text(self.spark, f"{self.path}/versions/{max(versions)}")) if versions else {}

    def _read(self, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The whole table as last published."""
        return self._read(list(self._folders().values()))

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall into."""
        return sorted(row[0] for row in self._with_bucket(rows.select(*self.keys)).select(BUCKET).distinct().collect())

    def read_buckets(self, buckets: Sequence[int], version: int) -> DataFrame:
        """The rows in ``buckets`` as they were before ``version``."""
        folders = self._folders(version)
        return self._read([folders[str(bucket)] for bucket in buckets if str(bucket) in folders])

    def replace_buckets(self, buckets: Sequence[int], rows: DataFrame, version: int) -> None:
        """Publish ``version``, in which ``buckets`` hold ``rows`` and all others what they held before it."""
        before = self._folders(version)
        target = f"data/{version}"
        placed = self._with_bucket(rows).repartition(BUCKET)
        placed.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.path}/{target}")
        filled = {name.split("=")[1] for name in storage.names(self.spark, f"{self.path}/{target}") if name.startswith(BUCKET)}
        folders = {bucket: folder for bucket, folder in before.items() if int(bucket) not in set(buckets)}
        new = {bucket: f"{target}/{BUCKET}={bucket}" for bucket in filled}
        storage.publish_text(self.spark, f"{self.path}/versions/{version}", json.dumps(folders | new))
        # The version before this one stays readable; older folders that this run wrote go.
        for folder in self.written - {*folders.values(), *before.values()}:
            storage.delete(self.spark, f"{self.path}/{folder}")
            self.written.discard(folder)
        self.written |= set(new.values())
