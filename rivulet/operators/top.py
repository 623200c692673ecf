"""The first few rows of every group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    Every task first keeps the first ``n`` of its own rows of a group, and only those are shuffled and
    merged, so a group of any size costs ``n`` rows per task (Spark plans this for a filter on the row number).
    """
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col(name) <= n)
