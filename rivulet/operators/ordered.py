"""Ordered scans: running aggregates over an explicit order, keyed or not.

A plain ``Window.partitionBy(keys).orderBy(order)`` sends every row of a key
to one task, and an un-keyed window sends the whole table to one task. Both
break when one key holds a large share of the rows. :func:`running` instead

1. cuts the order into buckets of bounded size (``_b``, derived from the first
   order column, so bucket order is row order),
2. aggregates every ``(keys, _b)`` group (partial aggregation before the
   shuffle),
3. takes an exclusive prefix of those totals per key (a table whose size is
   the number of non-empty groups, not the number of rows),
4. joins the offsets back and finishes with a window partitioned by
   ``(keys, _b)``, so a hot key is spread over all of its buckets. The number
   of tasks follows the number of rows, so what one task sorts stays bounded.

Supported aggregates are the associative ones: ``sum``, ``count``, ``max``
and ``min``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_b"
GROUP = "_g"
# Average number of rows per bucket when the width is derived from the data.
TARGET_BUCKET_ROWS = 1 << 17
# Average number of rows that one task of an ordered scan sorts.
TARGET_TASK_ROWS = 1 << 16
# Tasks' worth of rows that one task may make from its input; they wait in memory to be shuffled.
TASKS_PER_SOURCE = 16

AggSpec = tuple[str, str | Column | None]


class Buckets(NamedTuple):
    """How an order is cut: the width of a bucket in its first column, and how many tasks share the rows."""

    width: int
    tasks: int


def _order_number(df: DataFrame, name: str) -> Column:
    """A numeric column that sorts like ``name`` (timestamps as microseconds)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("long")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.col(name).cast("long")
    raise TypeError(f"order column {name!r} must be integral, a date or a timestamp, not {dtype.simpleString()}")


def bucket_width(df: DataFrame, order_col: str, target_rows: int = TARGET_BUCKET_ROWS, *, expands: Column | None = None) -> Buckets:
    """Width of the first order column that holds about ``target_rows`` scanned rows, and the tasks for a scan of all.

    The width follows the middle 98% of the rows, so a few values far off, such
    as times from a wrong clock, don't stretch it until all others share a bucket.
    ``expands`` is the number of rows that a row of ``df`` gives to the scan, when that is not one.
    One aggregate over a pruned table; only a single row of
    statistics reaches the driver.
    """
    num = _order_number(df, order_col)
    scanned = F.count(F.lit(1)) if expands is None else F.sum(expands)
    row = df.agg(F.percentile_approx(num, [0.01, 0.99], 10_000).alias("ends"), scanned.alias("scanned")).first()
    tasks = max(1, math.ceil((row["scanned"] or 0) / TARGET_TASK_ROWS))
    if not row["scanned"] or row["ends"] is None:
        return Buckets(1, tasks)
    span = row["ends"][1] - row["ends"][0] + 1
    buckets = max(1, math.ceil(0.98 * row["scanned"] / target_rows))
    return Buckets(max(1, math.ceil(span / buckets)), tasks)


def _few_tasks(df: DataFrame, width: Buckets) -> int:
    """Tasks for a step of a scan whose own rows are much smaller or fewer than those scanned."""
    return min(width.tasks, max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(width.tasks / TASKS_PER_SOURCE)))


def share_sources(df: DataFrame, column: str, width: Buckets) -> DataFrame:
    """Share the rows of ``df`` among tasks before each gives many rows to a scan of ``width``.

    A task keeps what it makes in memory until it is shuffled, and a file may hold far more than fits. Each
    task gets a range of ``column``, the first of the order, so its rows meet few buckets.
    """
    return df.repartitionByRange(_few_tasks(df, width), column)


def with_bucket(df: DataFrame, order_by: Sequence[str], width: int | Buckets | None = None) -> DataFrame:
    """Add ``_b``, an order-preserving bucket number of the first order column."""
    first = order_by[0]
    width = width or bucket_width(df, first)
    width = width.width if isinstance(width, Buckets) else width
    return df.withColumn(BUCKET, F.floor(_order_number(df, first) / F.lit(width)).cast("long"))


def _local_agg(kind: str, col: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}[kind](col)


def _combine(kind: str, offset: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(offset, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(offset.isNull(), local).when(local.isNull(), offset).otherwise(offset + local)
    if kind == "max":
        return F.greatest(offset, local)
    if kind == "min":
        return F.least(offset, local)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def running(
    df: DataFrame,
    aggs: dict[str, AggSpec],
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    width: int | Buckets | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs`` with its running value.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``sum``,
    ``count``, ``max`` or ``min``; ``("count", None)`` counts rows. With
    ``inclusive`` the value covers every row of the same key at or before the
    row in ``order_by`` order, otherwise only the rows strictly before it.
    Keys compare null-safely, so a null key is a group of its own. Rows that
    tie on every ``order_by`` column are taken in an unspecified order.

    Only partial aggregates and the small offset table are shuffled besides
    one shuffle of the rows on (key, bucket). ``df`` is read twice (once
    for the bucket totals, once for the rows), so a caller that chains scans
    should materialize between them (:func:`rivulet.session.materialize`).
    """
    keys = list(keys)
    order_by = list(order_by)
    specs = {}
    for name, (kind, col) in aggs.items():
        if col is None:
            col = F.lit(1)
        specs[name] = (kind, F.col(col) if isinstance(col, str) else col)

    width = width or bucket_width(df, order_by[0])
    based = with_bucket(df, order_by, width)
    # Keys as one struct: equal structs match with nulls equal, so the join
    # below is a plain equi-join on (group, bucket), the same keys the final
    # window partitions by, and the rows are shuffled once either way.
    based = based.withColumn(GROUP, F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0))
    based = based.withColumns({f"_v_{name}": col for name, (_, col) in specs.items()})

    totals = based.groupBy(GROUP, BUCKET).agg(
        *[_local_agg(kind, F.col(f"_v_{name}")).alias(f"_t_{name}") for name, (kind, _) in specs.items()]
    )
    if keys and isinstance(width, Buckets):
        # There may be nearly as many totals as rows, when most keys are rare.
        totals = totals.repartition(_few_tasks(df, width), GROUP)
    before = Window.partitionBy(GROUP).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix_kind = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
    offsets = totals.select(
        F.col(GROUP).alias("_og"),
        F.col(BUCKET).alias("_ob"),
        *[prefix_kind[kind](F.col(f"_t_{name}")).over(before).alias(f"_o_{name}") for name, (kind, _) in specs.items()],
    )
    spread = based
    if isinstance(width, Buckets):
        # An explicit count: adaptive execution joins partitions by their compressed size, which says little about
        # the memory to sort them. Both sides get it, so the join needs no other shuffle.
        spread = based.repartition(width.tasks, *([GROUP, BUCKET] if keys else [BUCKET]))
        offsets = offsets.repartition(width.tasks, *(["_og", "_ob"] if keys else ["_ob"]))
    joined = spread.join(offsets, (spread[GROUP] == offsets["_og"]) & (spread[BUCKET] == offsets["_ob"]), "left")

    frame_end = Window.currentRow if inclusive else -1
    local = Window.partitionBy(GROUP, BUCKET).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, frame_end)
    out = joined.withColumns(
        {
            name: _combine(kind, F.col(f"_o_{name}"), _local_agg(kind, F.col(f"_v_{name}")).over(local))
            for name, (kind, _) in specs.items()
        }
    )
    helper = [BUCKET, GROUP, "_og", "_ob"] + [f"_{p}_{n}" for n in specs for p in ("v", "o")]
    return out.drop(*helper)


def row_number(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = (), name: str = "rn", width: int | Buckets | None = None
) -> DataFrame:
    """Number rows 1, 2, ... per key in ``order_by`` order, without a single-task window."""
    return running(df, {name: ("count", None)}, order_by, keys, inclusive=True, width=width)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Position 1, 2, ... of every row in a total order, computed in parallel.

    ``repartitionByRange`` gives each partition one contiguous slice of the
    order; each slice is numbered locally, and the slice sizes (one row per
    partition, a bounded table) are prefix-summed and broadcast back as
    offsets. Rows that tie on every order column get distinct, adjacent
    ranks in an unspecified order.
    """
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_off") + F.row_number().over(local))
    return numbered.drop("_part", "_off")
