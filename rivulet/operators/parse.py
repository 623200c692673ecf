"""Delimited lines to typed columns by position.

A line is split at every separator (no quoting); field ``i`` becomes column
``name`` of the given type and extra fields are ignored. A line with too few
fields, or whose numeric field does not parse, is bad: ``strict`` mode fails
the job on it, ``quarantine`` mode returns it separately with a reason.
Integer fields follow the JVM rule (an optional sign and digits, nothing
else); decimal fields accept what a double parser accepts, surrounding
spaces included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import literal_pattern
from rivulet.operators.routing import split_good_bad

INTEGER = r"^[+-]?[0-9]+$"


def _field(parts, index: int, kind: str):
    raw = F.get(parts, index)
    if kind in ("long", "bigint", "int"):
        return F.when(raw.rlike(INTEGER), raw.try_cast("bigint" if kind != "int" else "int"))
    if kind == "double":
        return raw.try_cast("double")
    return raw


def parse_delimited(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]],
    line_col: str = "line",
    separator: str = ",",
    mode: str = "quarantine",
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame | None]:
    """(good rows with typed columns, bad lines with a reason); ``fields`` is a list of (name, type)."""
    parts = F.split(F.col(line_col), literal_pattern(separator), -1)
    parsed = lines.select(*keep, line_col, parts.alias("_parts"))
    typed = {name: _field(F.col("_parts"), i, kind) for i, (name, kind) in enumerate(fields)}
    parsed = parsed.withColumns(typed)
    reason = F.when(F.col(line_col).isNull(), F.lit("null_line")).when(F.size("_parts") < len(fields), F.lit("too_few_fields"))
    for i, (name, kind) in enumerate(fields):
        if kind in ("long", "bigint", "int", "double"):
            reason = reason.when(F.col(name).isNull(), F.lit(f"bad_number:{name}"))
    good, bad = split_good_bad(parsed, reason, mode)
    good = good.select(*keep, *[name for name, _ in fields])
    if bad is not None:
        bad = bad.select(*keep, line_col, "reason")
    return good, bad
