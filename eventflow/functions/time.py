"""Time conversions between epoch milliseconds, instants and UTC text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of formatted window bounds.
UTC_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def from_millis(col: Column | str) -> Column:
    """Epoch milliseconds to a timestamp (an instant)."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def to_millis(col: Column | str) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def utc_text(col: Column | str, fmt: str = UTC_TEXT_FORMAT) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session zone."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def floor_millis(millis: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``millis``."""
    return F.floor(millis / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)
