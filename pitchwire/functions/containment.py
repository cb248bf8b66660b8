"""JSON containment predicates for variant columns."""

from __future__ import annotations

import json
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, size, to_json, try_variant_get


def contains_json(document: Column, pattern: str) -> Column:
    """Check whether a variant contains the JSON object `pattern`.

    Objects match if they contain the pattern's fields; all other values, including arrays, must be equal in type
    and value. A null in the pattern matches a field that is present and null.
    """
    expected = json.loads(pattern)
    if not isinstance(expected, dict):
        raise ValueError(f"A pattern must be a JSON object: {pattern}")
    return coalesce(
        _matches_pattern(document, "$", expected, extra_fields=True), lit(False)
    )


def _matches_pattern(
    document: Column, path: str, expected: Any, extra_fields: bool
) -> Column:
    def extract_as(data_type: str) -> Column:
        return try_variant_get(document, path, data_type)

    if isinstance(expected, dict):
        shape_matches = extract_as("struct<>").isNotNull()
        if not extra_fields:
            shape_matches = size(extract_as("map<string, variant>")) == len(expected)
        conditions = [
            _matches_pattern(
                document, path + _json_path_segment(name), value, extra_fields
            )
            for name, value in expected.items()
        ]
        return reduce(and_, conditions, shape_matches)
    if isinstance(expected, list):
        conditions = [
            _matches_pattern(document, f"{path}[{index}]", value, False)
            for index, value in enumerate(expected)
        ]
        return reduce(
            and_, conditions, size(extract_as("array<variant>")) == len(expected)
        )
    if isinstance(expected, str):
        return extract_as("binary") == lit(expected.encode())

    actual_json = to_json(extract_as("variant"))
    if expected is None or isinstance(expected, bool):
        return actual_json == json.dumps(expected)
    equal_as_double = actual_json.try_cast("double") == float(expected)
    if isinstance(expected, int):
        # Also compare as decimals, because doubles lose integer precision beyond 2**53.
        decimal_type = "decimal(38, 0)"
        return equal_as_double & actual_json.try_cast(decimal_type).eqNullSafe(
            lit(str(expected)).try_cast(decimal_type)
        )
    return equal_as_double


def _json_path_segment(name: str) -> str:
    for quote in "\"'":
        if quote not in name:
            return f"[{quote}{name}{quote}]"
    raise ValueError(
        f"A field name in a pattern cannot hold both kinds of quotes: {name}"
    )
