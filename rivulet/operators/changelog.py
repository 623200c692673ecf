"""Changelogs of a grouped count: retract and upsert streams.

For the k-th arrival in a group (k from 1) a retract changelog emits, when
k > 1, a retraction of the old count k-1 and then the addition of k; the
first arrival emits only its addition. ``change_no`` numbers a group's rows
1, 2, 3, ... so the addition of k is ``2k - 1`` and the retraction before it
``2k - 2``. Applying the changelog gives the final grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def retract_rows(k: Column | str, count_name: str = "count") -> Column:
    """Array of (change_no, is_add, count) rows for the k-th arrival of a group."""
    k = F.col(k) if isinstance(k, str) else k

    def row(change_no, is_add, count):
        return F.struct(change_no.cast("long").alias("change_no"), F.lit(is_add).alias("is_add"), count.cast("long").alias(count_name))

    return F.when(k > 1, F.array(row(2 * k - 2, False, k - 1), row(2 * k - 1, True, k))).otherwise(
        F.array(row(F.lit(1), True, F.lit(1)))
    )


def retract_changelog(occurrences: DataFrame, keys: Sequence[str], k_col: str = "k", count_name: str = "count") -> DataFrame:
    """Expand numbered arrivals into the retract changelog of their group's count."""
    rows = occurrences.select(*keys, F.explode(retract_rows(k_col, count_name)).alias("_c"))
    return rows.select(*keys, "_c.change_no", "_c.is_add", f"_c.{count_name}")


def upsert_changelog(occurrences: DataFrame, keys: Sequence[str], k_col: str = "k", count_name: str = "count") -> DataFrame:
    """Only the additions: one row per arrival with ``version`` = k and the new count."""
    return occurrences.select(*keys, F.col(k_col).cast("long").alias("version"), F.col(k_col).cast("long").alias(count_name))
