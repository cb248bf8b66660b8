"""Helpers for operators that are written as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    collect_list,
    element_at,
    lit,
    named_struct,
    sort_array,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, so Spark does not re-evaluate it per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array, with a leading 0. Intended for short arrays."""
    zero = array(lit(0)).cast("array<long>")
    return aggregate(
        numbers, zero, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )


def concat_ordered(text: Column | str, order: Column | str) -> Column:
    """Return an aggregate expression that concatenates `text` values sorted by `order`."""
    parts = sort_array(
        collect_list(named_struct(lit("order"), order, lit("text"), text))
    )
    return array_join(parts["text"], "")
