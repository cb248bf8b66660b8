"""Small general-purpose column helpers."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    max_by,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)


def sql_literal(value: Any) -> str:
    """Format a string, integer, float, boolean, None or a list of these as a Spark SQL literal."""
    if isinstance(value, str):
        # Spark substitutes ${variables} even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(sql_literal, value))})"
    if isinstance(value, float):
        return f"{value!r}D"
    return "NULL" if value is None else str(value)


def is_in(column: str, values: Collection[Any]) -> Column:
    """Build the equivalent of `Column.isin` with a single JVM call instead of one per value."""
    return expr(
        f"{column} IN ({', '.join(map(sql_literal, values))})" if values else "false"
    )


def map_lookup(column: str, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up a column's values in a small constant mapping using a CASE expression."""
    when_clauses = " ".join(
        f"WHEN {sql_literal(key)} THEN {sql_literal(value)}"
        for key, value in mapping.items()
    )
    return expr(f"CASE {column} {when_clauses} ELSE {sql_literal(default)} END")


def fill_null(column: str | Column, default: Any) -> Column:
    return coalesce(column, lit(default))


def null_if_empty(column: str | Column) -> Column:
    """Replace empty strings with null."""
    return nullif(column, lit(""))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def last_by(value: Column, *order_by: str | Column) -> Column:
    """Return the last non-null value in each group, ordered by `order_by`."""
    return max_by(value, when(value.isNotNull(), struct(*order_by)))


def hash_partition_id(num_partitions: int, *key_cols: str | Column) -> Column:
    """Hash the key columns to a deterministic, zero-based partition id."""
    return pmod(xxhash64(*key_cols), lit(num_partitions)).cast("int")
