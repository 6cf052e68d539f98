"""Event-time helpers: strict parsing, clock-aligned periods and microsecond arithmetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3600
DAY = 86400

_EPOCH = datetime(1970, 1, 1)

# Spark's cast validates the date and time, but also accepts a bare year, padding or a time zone.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_timestamp(col_name: str) -> Column:
    """Parse ``YYYY-MM-DD[T ]HH:MM:SS[.ffffff]`` as a timestamp; anything else becomes null."""
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({col_name} AS TIMESTAMP) END"
    )


def format_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as a string that :func:`parse_timestamp` accepts."""
    return date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC, the convention used in the data."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return (to_naive_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(value: datetime | int) -> Column:
    """Create a timestamp literal from a datetime or epoch microseconds."""
    return timestamp_micros(
        lit(value if isinstance(value, int) else to_epoch_micros(value))
    )


def period_start(seconds: int, col_name: str = "ts") -> Column:
    """Truncate a timestamp to the start of its clock-aligned period of ``seconds``."""
    micros_sql = f"unix_micros({col_name})"
    return expr(
        f"timestamp_micros({micros_sql} - pmod({micros_sql}, {seconds * MICROS_PER_SECOND}))"
    )


def minute_start(col_name: str = "ts") -> Column:
    """Truncate a timestamp to the minute, aliased as ``minute_start``."""
    return period_start(MINUTE, col_name).alias("minute_start")


def hour_start(col_name: str = "ts") -> Column:
    """Truncate a timestamp to the hour, aliased as ``hour_start``."""
    return period_start(HOUR, col_name).alias("hour_start")


def window_start(seconds: int = FIVE_MINUTES) -> Column:
    """Truncate ``ts`` to the start of its tumbling window, aliased as ``window_start``."""
    return period_start(seconds).alias("window_start")


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def timestamp_sequence(
    step_seconds: int, start: Column | str, end: Column | str
) -> Column:
    """Return an array of timestamps from ``start`` through ``end``, ``step_seconds`` apart."""
    return sequence(start, end, expr(f"INTERVAL {step_seconds} SECONDS"))
