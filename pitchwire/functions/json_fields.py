"""Strictly typed JSON field extraction.

Spark's JSON parsers coerce types: `from_json` turns the number 7 into the string "7", `variant_get` turns "7" and
7.5 into the integer 7, and both ignore trailing content after the first value. The feeds contain exactly these
errors, so here a field is null unless the input is one complete JSON value and the field has the requested type.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    try_parse_json,
    try_variant_get,
    variant_get,
)

# Input is parsed as `[<text>, {<END_SENTINEL>: ""}]`, so the sentinel is the second element only if the text is
# exactly one JSON value. It is randomly generated per process so that input data cannot spoof it.
END_SENTINEL = f"end_{token_hex(8)}"


@dataclass(frozen=True)
class JsonField:
    """A typed field, extracted from the first of `paths` that has a valid value.

    `leaf` is the Spark type that the parsed value is cast to, or None for an object. `convert` is the SQL template
    that converts the cast value to the result.
    """

    paths: tuple[str, ...]
    leaf: str | None
    convert: str


def text(*paths: str) -> JsonField:
    """Define a string field. Casting to binary enforces the type, as only JSON strings support that variant cast."""
    return JsonField(paths, "binary", "cast({0} AS string)")


def number(*paths: str) -> JsonField:
    """Define a numeric field, extracted as a double."""
    return JsonField(paths, "variant", "try_cast(to_json({0}) AS double)")


def integer(*paths: str, width: str = "int") -> JsonField:
    """Define an integer field that must fit the Spark type `width`. Accepts 7.0 but not 7.5."""
    is_integral_sql = "try_cast(to_json({0}) AS double) % 1 = 0"
    return JsonField(
        paths,
        "variant",
        f"CASE WHEN {is_integral_sql} THEN try_variant_get({{0}}, '$', '{width}') END",
    )


def flag(*paths: str) -> JsonField:
    """Define a boolean field."""
    return JsonField(
        paths,
        "variant",
        "CASE to_json({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    )


def fragment(path: str) -> JsonField:
    """Define a field that accepts any non-null value, extracted as JSON text."""
    return JsonField(
        (path,),
        "binary",
        f"coalesce(to_json(cast(cast({{0}} AS string) AS variant)), {_nested_json_sql(path)})",
    )


def object_text(path: str) -> JsonField:
    """Define an object field, extracted as JSON text."""
    return JsonField(
        (path,), None, f"CASE WHEN {{0}} IS NOT NULL THEN {_nested_json_sql(path)} END"
    )


def parse_with_sentinel(json_text: str | Column) -> Column:
    """Parse the text into a variant array: its value, then an END_SENTINEL object if the value was complete."""
    return try_parse_json(
        concat(lit("["), json_text, lit(f',{{"{END_SENTINEL}":""}}]'))
    )


def is_json(json_text: str | Column) -> Column:
    """Check whether the text is exactly one complete JSON value."""
    return variant_get(
        parse_with_sentinel(json_text), f"$[1].{END_SENTINEL}", "string"
    ).isNotNull()


def pushdown_barrier(column: Column) -> Column:
    """Wrap `column` in a single-row generator so Catalyst does not re-evaluate it in pushed-down filters."""
    return explode(array(column))


def with_json_value(
    rows: DataFrame, json_text: str | Column, output_col: str
) -> DataFrame:
    """Parse the text into the variant column `output_col`, which is null unless the text is one complete JSON value."""
    value = expr(
        f"CASE WHEN variant_get(_json, '$[1].{END_SENTINEL}') IS NOT NULL THEN variant_get(_json, '$[0]') END"
    )
    parsed_df = rows.select(
        "*", pushdown_barrier(parse_with_sentinel(json_text)).alias("_json")
    )
    return parsed_df.withColumn(output_col, value).drop("_json")


def with_json_fields(
    rows: DataFrame, json_text: str | Column, /, **fields: JsonField
) -> DataFrame:
    """Add one column per field, parsing the text once. An invalid field does not affect the others."""
    schema_tree: dict = {}
    for field in fields.values():
        for path in field.paths:
            *parents, name = path.split(".")
            node = schema_tree
            for parent in parents:
                node = node.setdefault(parent, {})
            registered_type = node.setdefault(name, field.leaf or {})
            if (
                None if isinstance(registered_type, dict) else registered_type
            ) != field.leaf:
                raise ValueError(f"{path} is read as two different types")

    typed_col = try_variant_get(
        parse_with_sentinel("_text"),
        "$",
        f"array<{to_struct_ddl(schema_tree | {END_SENTINEL: 'binary'})}>",
    )
    source_col = col(json_text) if isinstance(json_text, str) else json_text
    parsed_df = rows.withColumn("_text", source_col).select(
        "*", pushdown_barrier(typed_col).alias("_json")
    )
    return parsed_df.withColumns(
        {name: _extract_field(field) for name, field in fields.items()}
    ).drop("_text", "_json")


def to_struct_ddl(schema_tree: Mapping[str, str | Mapping]) -> str:
    """Convert a nested mapping of field names to type names into a struct DDL string."""
    field_ddls = (
        f"`{name}`: {data_type if isinstance(data_type, str) else to_struct_ddl(data_type)}"
        for name, data_type in schema_tree.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def _quote_path(path: str) -> str:
    return ".".join(f"`{name}`" for name in path.split("."))


def _nested_json_sql(path: str) -> str:
    """Build SQL that extracts a nested value as text. Re-parsing is much faster than serializing a variant."""
    schema_tree = "string"
    for name in reversed(path.split(".")):
        schema_tree = {name: schema_tree}
    return f"from_json(_text, '{to_struct_ddl(schema_tree)}').{_quote_path(path)}"


def _extract_field(field: JsonField) -> Column:
    value_exprs = (
        field.convert.format(f"_json[0].{_quote_path(path)}") for path in field.paths
    )
    return expr(
        f"CASE WHEN get(_json, 1).{END_SENTINEL} IS NOT NULL THEN coalesce({', '.join(value_exprs)}) END"
    )
