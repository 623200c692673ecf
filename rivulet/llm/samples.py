"""Bounded samples of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def sample_per_label(rows: DataFrame, key: str, label: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each value of ``label`` (all, if fewer), chosen by a hash of ``key``.

    Adds ``weight``, the number of rows that each stands for. Rows with a null label are
    left out. The number of different labels must be small.
    """
    rows = rows.where(F.col(label).isNotNull())
    shares = [(row[0], min(1.0, limit / row[1])) for row in rows.groupBy(label).count().collect()]
    if not shares:
        return rows.withColumn("weight", F.lit(1.0))
    table = rows.sparkSession.createDataFrame(shares, f"{label} {rows.schema[label].dataType.simpleString()}, _share double")
    chosen = rows.join(F.broadcast(table), label).where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_STEPS)) < F.col("_share") * _STEPS)
    return chosen.withColumn("weight", 1 / F.col("_share")).drop("_share")
