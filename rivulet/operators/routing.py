"""Row validation, side outputs and keying.

* :func:`split_good_bad` checks every row against a rule. In ``strict`` mode
  evaluating a bad row raises an error that names the rule, so nothing is
  published; in ``quarantine`` mode bad rows are returned separately with
  their reason and good rows pass on unchanged. Quarantine exists because a
  replayable source hands a failed job the same bad record again.
* :func:`route_tags` sends every row to a main output and to one side
  output, as tag rows that one partitioned write splits into folders.
* :func:`key_by` hash-partitions rows so that equal keys share a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line is poison when it is null, starts with this text, or equals POISON_VALUE.
POISON_NULL_PREFIX = "null"
POISON_VALUE = "error"


def poison_reason(line: Column | str) -> Column:
    """``null_value``, ``null_prefix`` or ``error_value`` for a bad line, else null."""
    line = F.col(line) if isinstance(line, str) else line
    return (
        F.when(line.isNull(), F.lit("null_value"))
        .when(F.startswith(line, F.lit(POISON_NULL_PREFIX)), F.lit("null_prefix"))
        .when(line == F.lit(POISON_VALUE), F.lit("error_value"))
    )


def fail_on(reason: Column, message: str = "bad record") -> Column:
    """A filter condition that raises an error naming the rule when ``reason`` is set."""
    return F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit(f"{message}: "), reason))).otherwise(F.lit(True))


def split_good_bad(df: DataFrame, reason: Column, mode: str = "quarantine") -> tuple[DataFrame, DataFrame | None]:
    """(good rows, bad rows with ``reason``); in strict mode a bad row fails the job."""
    if mode == "strict":
        return df.filter(fail_on(reason)), None
    if mode != "quarantine":
        raise ValueError("mode must be 'strict' or 'quarantine'")
    tagged = df.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def route_tags(df: DataFrame, side_tag: Column) -> DataFrame:
    """Every row once with tag ``main`` and once more with ``side_tag`` when that is not null."""
    tags = F.array_compact(F.array(F.lit("main"), side_tag))
    return df.select(F.explode(tags).alias("tag"), "*")


def odd_even(value: Column | str) -> Column:
    """``odd`` when value % 2 is not zero, ``even`` when it is, null for null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isNull(), F.lit(None).cast("string")).when(value % 2 != 0, F.lit("odd")).otherwise(F.lit("even"))


def key_by(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Hash-partition by ``keys`` so equal keys (nulls included) share a partition."""
    if num_partitions:
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)
