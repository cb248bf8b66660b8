"""Schema validation of JSON events as a single column expression.

The parsed event is cast twice to a struct matching its schema: once with string leaf fields, which accept any
value, and once with binary leaf fields, which accept only JSON strings. Every rule is then a predicate on two
struct fields.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, try_variant_get

from pitchwire.domain.schemas import ENVELOPE, PAYLOADS, FieldSchema, record, required
from pitchwire.functions.columns import sql_literal
from pitchwire.functions.json_fields import (
    END_SENTINEL,
    pushdown_barrier,
    parse_with_sentinel,
    to_struct_ddl,
)

_TYPE_MISMATCH_SQL = {
    "string": "{string} IS NULL",
    "boolean": "{string} IS NOT NULL OR {value} NOT IN ('true', 'false')",
    "number": "{string} IS NOT NULL OR try_cast({value} AS double) IS NULL",
    "integer": "{string} IS NOT NULL OR try_cast({value} AS double) % 1 IS DISTINCT FROM 0",
}


def with_violations(
    df: DataFrame,
    json_text: str | Column,
    envelope: FieldSchema = ENVELOPE,
    payloads: Mapping[str, FieldSchema] = PAYLOADS,
) -> DataFrame:
    """Validate each event against the envelope schema and the payload schema for its type.

    Adds `violations`, an array of (path, rule, message) sorted by path, which is null if the text is not a single
    complete JSON object. Each field reports at most one violation, and fields nested in a missing or mistyped
    object are not reported. Also sets `event_id` and `event_type` to their string values in the JSON.
    """
    schemas_by_type = {
        name: record(data=required(payload)) for name, payload in payloads.items()
    }
    schemas = [envelope, *schemas_by_type.values()]
    casts = struct(
        try_variant_get("_json", "$[0]", _merged_struct_type(schemas, "string")).alias(
            "value"
        ),
        try_variant_get("_json", "$[0]", _merged_struct_type(schemas, "binary")).alias(
            "string"
        ),
    )
    payload_checks = " ".join(
        f"WHEN event_type IN ({', '.join(map(sql_literal, event_types))}) THEN {_build_violations_sql(schema)}"
        for event_types, schema in _group_identical_schemas(schemas_by_type)
    )
    violations_sql = f"""
        CASE WHEN _is_object AND coalesce(_as.value.event_type, '') = ''
             THEN array({_violation_sql(("event_type",), "required", "is required")})
             WHEN _is_object
             THEN sort_array(array_compact(concat(
                 {_build_violations_sql(envelope)},
                 {f"CASE {payload_checks} ELSE array() END" if payloads else "array()"})))
        END"""
    is_object_sql = f"variant_get(_json, '$[1].{END_SENTINEL}') IS NOT NULL AND _as.value IS NOT NULL"
    return (
        df.select("*", pushdown_barrier(parse_with_sentinel(json_text)).alias("_json"))
        .select("*", pushdown_barrier(casts).alias("_as"))
        .withColumn("_is_object", expr(is_object_sql))
        .withColumns(
            {
                name: expr(
                    f"CASE WHEN _is_object THEN cast(_as.string.{name} AS string) END"
                )
                for name in ("event_id", "event_type")
            }
        )
        .select("*", pushdown_barrier(expr(violations_sql)).alias("violations"))
        .drop("_json", "_as", "_is_object")
    )


def _merged_struct_type(schemas: list[FieldSchema], leaf_type: str) -> str:
    """Return the DDL for a struct containing the union of the schemas' fields."""

    def merge_fields(tree: dict, schema: FieldSchema) -> dict:
        for name, field in schema.fields.items():
            node = tree.setdefault(name, {} if field.kind == "object" else leaf_type)
            if isinstance(node, dict) != (field.kind == "object"):
                raise ValueError(
                    f"{name} is an object in one schema and a plain value in another"
                )
            if field.kind == "object":
                merge_fields(node, field)
        return tree

    merged: dict = {}
    for schema in schemas:
        merge_fields(merged, schema)
    return to_struct_ddl(merged)


def _group_identical_schemas(
    schemas: Mapping[str, FieldSchema],
) -> Iterator[tuple[list[str], FieldSchema]]:
    for name, schema in schemas.items():
        names = [other for other in schemas if schemas[other] == schema]
        if name == names[0]:
            yield names, schema


def _build_violations_sql(schema: FieldSchema) -> str:
    return f"array({', '.join(_build_field_checks(schema, ()))})"


def _build_field_checks(
    schema: FieldSchema, parent_path: tuple[str, ...]
) -> Iterator[str]:
    """Yield one SQL expression per field under `parent_path`, evaluating to its violation or null."""
    for name, field in schema.fields.items():
        path = (*parent_path, name)
        cases = " ".join(
            f"WHEN {condition} THEN {result}"
            for condition, result in _build_rule_cases(field, path)
        )
        yield f"CASE {cases} END"
        yield from _build_field_checks(field, path)


def _build_rule_cases(
    field: FieldSchema, path: tuple[str, ...]
) -> Iterator[tuple[str, str]]:
    value_ref = _field_ref("value", path)
    string_ref = _field_ref("string", path)
    type_violation = _violation_sql(path, "type", f"must be of type {field.kind}")
    if field.kind == "object":
        subpath = "".join(f'["{name}"]' for name in path)
        yield f"{value_ref} IS NULL AND variant_get(_json, '$[0]{subpath}', 'string') IS NOT NULL", type_violation
    if field.required:
        is_missing = (
            f"{value_ref} IS NULL AND {_field_ref('value', path[:-1])} IS NOT NULL"
        )
        yield is_missing, _violation_sql(path, "required", "is required")
    if field.kind != "object":
        type_mismatch = _TYPE_MISMATCH_SQL[field.kind].format(
            value=value_ref, string=string_ref
        )
        yield f"{value_ref} IS NOT NULL AND ({type_mismatch})", type_violation
    if field.choices:
        not_in_enum = (
            f"{value_ref} NOT IN ({', '.join(map(sql_literal, field.choices))})"
        )
        yield not_in_enum, _violation_sql(
            path, "enum", f"must be one of {', '.join(field.choices)}"
        )
    if field.minimum is not None:
        below_minimum = f"try_cast({value_ref} AS double) < {field.minimum}"
        yield below_minimum, _violation_sql(
            path, "minimum", f"must be at least {field.minimum}"
        )
    if field.maximum is not None:
        above_maximum = f"try_cast({value_ref} AS double) > {field.maximum}"
        yield above_maximum, _violation_sql(
            path, "maximum", f"must be at most {field.maximum}"
        )


def _field_ref(cast_name: str, path: tuple[str, ...]) -> str:
    return ".".join(f"`{name}`" for name in ("_as", cast_name, *path))


def _violation_sql(path: tuple[str, ...], rule: str, reason: str) -> str:
    json_path = ".".join(("$", *path))
    message = sql_literal(f"{json_path} {reason}")
    return f"struct({sql_literal(json_path)} AS path, '{rule}' AS rule, {message} AS message)"
