"""Read and write event schemas as a directory of JSON Schema files.

One file defines the envelope. Each other file defines a required `data` payload and lists the event types it
applies to in `event_type`. Supported keywords are type, required, properties, enum, const, minimum and maximum.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import SparkSession

from pitchwire.domain.schemas import FieldSchema, EventSchemas, one_of, record, required
from pitchwire.sources.folders import Folder

_JSON_TYPES = ("string", "integer", "number", "boolean", "object")
_VALIDATION_KEYWORDS = {
    "type",
    "required",
    "properties",
    "enum",
    "const",
    "minimum",
    "maximum",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def read_schemas(spark: SparkSession, path: str) -> EventSchemas:
    """Load schemas from a directory's `.json` files. Unsupported rules raise ValueError instead of being ignored."""
    folder = Folder(spark, str(path))
    envelopes = []
    payloads = {}
    for file_name in folder.glob("*.json"):
        schema = _rule_from_json_schema(
            json.loads(folder.read_text(file_name)), file_name
        )
        if "data" in schema.fields and schema.fields["data"].required:
            payload = replace(schema.fields["data"], required=False)
            payloads |= dict.fromkeys(schema.fields["event_type"].choices, payload)
        else:
            envelopes.append(
                record(
                    **{
                        field: rule
                        for field, rule in schema.fields.items()
                        if field != "data"
                    }
                )
            )
    if len(envelopes) != 1:
        raise ValueError(
            f"{path} must hold one schema of the envelope, not {len(envelopes)}"
        )
    return EventSchemas(envelopes[0], payloads)


def write_schemas(spark: SparkSession, schemas: EventSchemas, path: str) -> None:
    """Write schemas in the layout `read_schemas` expects. Fails if any of the files already exists."""
    rules_by_name = {"envelope": schemas.envelope} | {
        event_type.lower(): record(
            event_type=required(one_of(event_type)), data=required(payload)
        )
        for event_type, payload in schemas.payloads.items()
    }
    folder = Folder(spark, str(path))
    for name, rule in rules_by_name.items():
        folder.write_text(
            f"{name}.json", json.dumps(_rule_to_json_schema(rule), indent=2)
        )


def _rule_from_json_schema(json_schema: dict, schema_path: str) -> FieldSchema:
    enum_values = (
        [json_schema["const"]]
        if "const" in json_schema
        else json_schema.get("enum", [])
    )
    declared_type = json_schema.get("type", "string" if enum_values else [])
    json_types = [
        name
        for name in (
            [declared_type] if isinstance(declared_type, str) else declared_type
        )
        if name != "null"
    ]
    if len(json_types) != 1 or json_types[0] not in _JSON_TYPES:
        raise ValueError(
            f"{schema_path} must have one of the types {', '.join(_JSON_TYPES)}"
        )
    if unsupported := json_schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"{schema_path} uses {', '.join(sorted(unsupported))}, which cannot be checked"
        )
    fields = {
        name: replace(
            _rule_from_json_schema(field, f"{schema_path}/{name}"),
            required=name in json_schema.get("required", ()),
        )
        for name, field in json_schema.get("properties", {}).items()
    }
    choices = tuple(
        value if isinstance(value, str) else json.dumps(value)
        for value in enum_values
        if value is not None
    )
    return FieldSchema(
        json_types[0],
        False,
        choices,
        json_schema.get("minimum"),
        json_schema.get("maximum"),
        fields,
    )


def _rule_to_json_schema(rule: FieldSchema) -> dict:
    keywords = {
        "type": rule.kind,
        "enum": list(rule.choices) or None,
        "minimum": rule.minimum,
        "maximum": rule.maximum,
        "required": [name for name, field in rule.fields.items() if field.required]
        or None,
        "properties": {
            name: _rule_to_json_schema(field) for name, field in rule.fields.items()
        }
        or None,
    }
    return {keyword: value for keyword, value in keywords.items() if value is not None}
