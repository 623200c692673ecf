"""Count windows: every ``n`` consecutive rows of a key, in an explicit order.

A window fires only when it is full, so a trailing partial window gives no
row. Rows are numbered with the skew-safe :func:`rivulet.operators.ordered.row_number`,
then each ``(keys, window_no)`` group holds at most ``n`` rows, so the final
aggregation is small per group no matter how hot a key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import row_number


def number_windows(df: DataFrame, n: int, order_by: Sequence[str], keys: Sequence[str] = (), width: int | None = None) -> DataFrame:
    """Add ``window_no`` = (row number - 1) div ``n`` per key, and ``_rn``."""
    if n <= 0:
        raise ValueError("count window size must be positive")
    numbered = row_number(df, order_by, keys, name="_rn", width=width)
    return numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / F.lit(n)).cast("long"))


def count_window(
    df: DataFrame,
    n: int,
    order_by: Sequence[str],
    aggs: Sequence[Column],
    keys: Sequence[str] = (),
    width: int | None = None,
) -> DataFrame:
    """One row per key and full window of ``n`` rows with the given aggregates.

    ``aggs`` are ordinary aggregate columns; use ``F.min_by(x, order)`` for
    the first row's value and ``F.max_by(x, order)`` for the last.
    """
    numbered = number_windows(df, n, order_by, keys, width)
    grouped = numbered.groupBy(*keys, "window_no").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return grouped.filter(F.col("_rows") == n).drop("_rows")
