"""Validation of user-selected time zones and conversion to local time."""

from __future__ import annotations

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, from_utc_timestamp

from pitchwire.functions.columns import map_lookup, sql_literal

# Time zone database entries that are not real zones, and an alias that the JVM does not recognize.
_EXCLUDED_ZONES = {"Factory", "localtime"}
_JVM_ZONE_ALIASES = {"ROC": "Asia/Taipei"}


@cache
def zone_names() -> list[str]:
    return sorted(available_timezones() - _EXCLUDED_ZONES)


def valid_zone_or_default(column: str, default: str) -> Column:
    """Return the column's value if it is an exact IANA zone name, else `default`. Spark fails on unknown zones."""
    names = ", ".join(map(sql_literal, zone_names()))
    return expr(
        f"CASE WHEN {column} IN ({names}) THEN {column} ELSE {sql_literal(default)} END"
    )


def to_local_time(timestamp: str | Column, zone_col: str) -> Column:
    """Shift `timestamp` so that, read as UTC, it gives the wall-clock time in the zone named by column `zone_col`."""
    return from_utc_timestamp(
        timestamp, coalesce(map_lookup(zone_col, _JVM_ZONE_ALIASES), zone_col)
    )
