"""Timestamp parsing and formatting as native column expressions.

Sessions run in UTC, so formatting and parsing without an explicit zone
means UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT = "yyyyMMddHHmmss"
MILLIS_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_text_from_local(text: Column | str, fmt: str = COMPACT, zone: str = "+08:00", shift_hours: int = 8) -> Column:
    """Read ``text`` as local time at ``zone``, add ``shift_hours``, and return epoch seconds as text.

    With zone +08:00 and a shift of 8 hours this equals reading the text as
    UTC. Text that does not match ``fmt`` gives null.
    """
    local = F.try_to_timestamp(_c(text), F.lit(fmt))
    utc = F.to_utc_timestamp(local, zone)
    return (F.unix_seconds(utc) + F.lit(shift_hours * 3600)).cast("string")


def format_epoch_ms(epoch_ms: Column | str, fmt: str = MILLIS_TEXT) -> Column:
    """Epoch milliseconds as date-time text (UTC)."""
    return F.date_format(F.timestamp_millis(_c(epoch_ms)), fmt)


def compact_text(ts: Column | str) -> Column:
    """A timestamp as 'yyyyMMddHHmmss' text (UTC)."""
    return F.date_format(_c(ts), COMPACT)
