"""Deterministic identifiers for fused events. A replay must produce the same ids as the original run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
)

from pitchwire.functions.columns import fill_null


def time_ordered_id(timestamp: str, serial: str) -> Column:
    """Build a UUIDv7 that sorts by (`timestamp`, `serial`) and is unique if the 64-bit serial number is.

    The 74 bits that are normally random encode the microseconds and the serial number.
    """
    millis_hex = f"lpad(hex(unix_millis({timestamp}) & {2**48 - 1}), 12, '0')"
    high_hex = f"lpad(hex(pmod(unix_micros({timestamp}), 1000) * 4 + shiftright({serial}, 62) + 2), 3, '0')"
    low_hex = f"hex({serial} & {2**62 - 1} | shiftleft(1L, 63))"
    uuid_hex = expr(f"lower(concat({millis_hex}, '7', {high_hex}, {low_hex}))")
    return regexp_replace(uuid_hex, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def idempotency_key(*columns: Column) -> Column:
    """Hash an event's content so that duplicate reports share a key. Nulls are treated as empty strings."""
    content = concat_ws(
        ":", *(fill_null(column.cast("string"), "") for column in columns)
    )
    return concat(lit("sha256:"), substring(sha2(content, 256), 1, 32))


def correlation_id(
    event_id: str | Column, category: str | Column, minute: str | Column
) -> Column:
    """Build the correlation id shared by the events of one incident, e.g. corr-01949e71-goal-37."""
    return concat_ws(
        "-", lit("corr"), substring(event_id, 1, 8), lower(category), minute
    )
