"""Durations, epoch-aligned windows and timestamp formats. Calendar values use the session time zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    dayofmonth,
    lit,
    month,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3_600
DAY = 86_400

_ISO_TIMESTAMP = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_MISSING_SECONDS = r"\A(.{16})(?!:)"


def millis_between(start: str | Column, end: str | Column) -> Column:
    """Return the milliseconds from `start` to `end`, truncated toward zero."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1000))


def add_seconds(timestamp: str | Column, seconds: int | Column) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round `value` down to the nearest multiple of `step`."""
    long_value = value.cast("long")
    return long_value - pmod(long_value, lit(step))


def window_start(timestamp: str | Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `timestamp`."""
    return timestamp_micros(
        floor_to_multiple(unix_micros(timestamp), window_seconds * MICROS_PER_SECOND)
    )


def month_key(timestamp: str | Column) -> Column:
    """Return the month as a yyyyMM integer, e.g. 202501."""
    return year(timestamp) * 100 + month(timestamp)


def date_key(timestamp: str | Column) -> Column:
    """Return the date as a yyyyMMdd integer, e.g. 20250104."""
    return month_key(timestamp) * 100 + dayofmonth(timestamp)


def format_iso(timestamp: str | Column) -> Column:
    """Format a timestamp as ISO-8601, truncated to milliseconds, e.g. 2025-01-04T13:05:09.040Z."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")


def parse_iso(value: Column) -> Column:
    """Parse an ISO-8601 date-time string, returning null if invalid. A plain cast would also accept "2025"."""
    with_seconds = regexp_replace(value, _MISSING_SECONDS, "$1:00")
    return when(value.rlike(_ISO_TIMESTAMP), with_seconds.try_cast("timestamp"))
