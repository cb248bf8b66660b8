"""Edge case tests for column functions. The malformed JSON strings are synthetic."""

from __future__ import annotations

import hashlib
import json
from datetime import UTC, datetime
from uuid import UUID

import pytest
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    sort_array,
    timestamp_micros,
    unix_seconds,
)

from pitchwire.domain.schemas import INTEGER, STRING, record, required
from pitchwire.functions.columns import sql_literal
from pitchwire.functions.containment import contains_json
from pitchwire.functions.identifiers import idempotency_key, time_ordered_id
from pitchwire.functions.json_fields import (
    flag,
    fragment,
    integer,
    is_json,
    number,
    object_text,
    text,
    with_json_fields,
    with_json_value,
)
from pitchwire.functions.strings import render_template_sql, trigrams
from pitchwire.functions.times import millis_between, parse_iso, window_start
from pitchwire.functions.validation import with_violations
from pitchwire.functions.zones import valid_zone_or_default, to_local_time, zone_names
from tests.rows import at, create_df, records, collect_sorted_tuples

VALID_CARD = {
    "event_id": "e",
    "event_type": "YELLOW_CARD",
    "event_version": 1.0,
    "match_id": "M",
    "occurred_at": "formats are not checked",
    "received_at": "",
    "unknown": {"fields": "pass"},
    "data": {
        "player": {},
        "team": {"side": None},
        "match_minute": 12,
        "reason": "FOUL",
    },
}


def texts(spark, *values):
    return create_df(spark, "value string", [(value,) for value in values])


def evaluate(df, column) -> list:
    return [row["result"] for row in records(df.select(column.alias("result")))]


@pytest.mark.parametrize(
    ("read", "readable"),
    [
        (text, {'"7"': "7", '"true"': "true", '""': "", '"é\\n"': "é\n"}),
        (integer, {"7": 7, "7.0": 7, "-1e2": -100}),
        (
            number,
            {"7": 7.0, "7.0": 7.0, "7.5": 7.5, "-1e2": -100.0, "4294967296": 2.0**32},
        ),
        (flag, {"true": True, "false": False}),
        (object_text, {'{"b":1}': '{"b":1}'}),
    ],
)
def test_json_field_is_null_on_type_mismatch(spark, read, readable):
    values = [
        '"7"',
        '"true"',
        '""',
        '"é\\n"',
        "7",
        "7.0",
        "7.5",
        "-1e2",
        "4294967296",
        "true",
        "false",
        "null",
        "[7]",
    ]
    values.append('{"b":1}')
    parsed_df = with_json_fields(
        texts(spark, *(f'{{"a": {value}}}' for value in values)), "value", a=read("a")
    )
    assert evaluate(parsed_df, col("a")) == [readable.get(value) for value in values]


def test_parsing_requires_exactly_one_complete_json_value(spark):
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},2',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": 1,}',
        "",
        None,
    ]
    parsed_df = with_json_fields(
        texts(spark, ' {"a": 2, "a": 1}\n', '{"A": 1}', *malformed),
        "value",
        a=integer("a"),
    )
    assert evaluate(parsed_df, col("a")) == [1, None] + [None] * len(malformed)
    assert evaluate(parsed_df, is_json("value")) == [True, True] + [False] * len(
        malformed
    )


def test_json_fragments_round_trip(spark):
    values = [{"x": [1, 2.5, None], "é": '"\n'}, [], "text", 10**30, False]
    parsed_df = with_json_fields(
        texts(spark, *(json.dumps({"a": value}) for value in values)),
        "value",
        a=fragment("a"),
    )
    assert [
        json.loads(json_text) for json_text in evaluate(parsed_df, col("a"))
    ] == values


def test_rejects_conflicting_types_for_same_json_path(spark):
    with pytest.raises(ValueError, match="two different types"):
        with_json_fields(
            texts(spark, "{}"), "value", first=text("a"), second=integer("a")
        )


def test_validation_reports_first_violation_per_field(spark):
    payload = VALID_CARD["data"]
    cases = [
        ({}, []),
        ({"event_type": "", "match_id": None}, [("$.event_type", "required")]),
        ({"event_type": 5}, [("$.event_type", "type")]),
        ({"event_type": "yellow_card", "data": 1}, [("$.event_type", "enum")]),
        ({"event_type": "OFFSIDE", "data": None}, []),
        (
            {"event_version": 0, "match_id": None},
            [("$.event_version", "minimum"), ("$.match_id", "required")],
        ),
        (
            {"event_version": 0.5, "sequence_number": "7"},
            [("$.event_version", "type"), ("$.sequence_number", "type")],
        ),
        ({"source": {"confidence": 1.01}}, [("$.source.confidence", "maximum")]),
        ({"source": {"confidence": 1, "system": 3}}, [("$.source.system", "type")]),
        ({"data": None}, [("$.data", "required")]),
        ({"data": [payload]}, [("$.data", "type")]),
        ({"data": payload | {"team": "HOME"}}, [("$.data.team", "type")]),
        (
            {"data": payload | {"team": {"side": "home"}}},
            [("$.data.team.side", "enum")],
        ),
        (
            {"data": payload | {"is_second_yellow": "true"}},
            [("$.data.is_second_yellow", "type")],
        ),
    ]
    validated_df = with_violations(
        texts(spark, *(json.dumps(VALID_CARD | overrides) for overrides, _ in cases)),
        "value",
    )
    actual = [
        [(v["path"], v["rule"]) for v in violations]
        for violations in evaluate(validated_df, col("violations"))
    ]
    assert actual == [expected for _, expected in cases]


def test_validation_uses_custom_schemas(spark):
    envelope_schema = record(event_id=STRING, event_type=STRING)
    df = texts(spark, '{"event_type": "THROW_IN", "data": {}}', "[]")
    validated_df = with_violations(
        df, "value", envelope_schema, {"THROW_IN": record(metres=required(INTEGER))}
    )
    assert evaluate(validated_df, col("violations.path")) == [["$.data.metres"], None]


def test_json_containment(spark):
    nested = {"l": [1, {"k": 2, "m": 3}]}
    document = json.dumps(
        {
            "n": 1.0,
            "big": 9007199254740993,
            "s": "1",
            "z": None,
            "a.b": True,
            "o": nested,
        }
    )
    matching = [
        "{}",
        '{"n": 1}',
        '{"z": null}',
        '{"a.b": true}',
        '{"o": {}}',
        '{"o": {"l": [1.0, {"m": 3, "k": 2}]}}',
    ]
    non_matching = [
        '{"n": "1"}',
        '{"s": 1}',
        '{"n": true}',
        '{"gone": null}',
        '{"N": 1}',
        '{"s": {}}',
        '{"o": {"l": [1]}}',
    ]
    non_matching += ['{"big": 9007199254740992}', '{"o": {"l": [1, {"k": 2}]}}']
    predicates = array(
        *(contains_json(col("parsed"), pattern) for pattern in matching + non_matching)
    )
    results = evaluate(
        with_json_value(
            texts(spark, document, "[]", document + "}", None), "value", "parsed"
        ),
        predicates,
    )
    assert results[0] == [True] * len(matching) + [False] * len(non_matching)
    assert not any(is_match for result in results[1:] for is_match in result)
    with pytest.raises(ValueError, match="JSON object"):
        contains_json(col("parsed"), "[1]")


def test_parse_iso_accepts_only_iso_datetimes(spark):
    valid = [
        "2025-01-04T13:05:00Z",
        "2025-01-04T15:05:00.000000+02:00",
        "2025-01-04T13:05Z",
        "2025-01-04T09:35:00-0330",
    ]
    invalid = [
        "2025",
        "2025-01-04",
        "2025-02-30T13:05:00Z",
        "2025-01-04T13:05:00 Europe/Paris",
        "now",
        "",
        None,
    ]
    expected = [datetime(2025, 1, 4, 13, 5, tzinfo=UTC)] * len(valid) + [None] * len(
        invalid
    )
    assert evaluate(texts(spark, *valid, *invalid), parse_iso(col("value"))) == expected


def test_durations_truncate_toward_zero_and_windows_round_down(spark):
    df = create_df(spark, "micros bigint", [(-1_999,), (1_999,)]).select(
        timestamp_micros("micros").alias("time")
    )
    assert evaluate(df, millis_between(timestamp_micros(lit(0)), "time")) == [-1, 1]
    assert evaluate(df, unix_seconds(window_start("time", 60))) == [-60, 0]


def test_event_ids_are_time_ordered_uuid_v7(spark):
    rows = [
        (at(second), serial)
        for second in (0, 0.000_001, 0.001)
        for serial in (-(2**63), -1, 0, 2**62, 2**63 - 1)
    ]
    ids = evaluate(
        create_df(spark, "time timestamp, serial bigint", rows),
        time_ordered_id("time", "serial"),
    )
    assert ids == sorted(set(ids))
    assert {UUID(event_id).version for event_id in ids} == {7}
    assert UUID(ids[0]).int >> 80 == at(0).timestamp() * 1_000


def test_idempotency_key_treats_null_player_as_empty_string(spark):
    key = idempotency_key(lit("M"), lit("GOAL_SCORED"), lit(37), col("value"))
    digests = [
        hashlib.sha256(f"M:GOAL_SCORED:37:{player}".encode()).hexdigest()
        for player in ("é", "")
    ]
    assert evaluate(texts(spark, "é", None), key) == [
        f"sha256:{digest[:32]}" for digest in digests
    ]


def test_templates_insert_values_verbatim(spark):
    df = texts(spark, "{value} $1 %s \\", None)
    assert evaluate(df, expr(render_template_sql("at 5' {value}!"))) == [
        "at 5' {value} $1 %s \\!",
        None,
    ]
    assert evaluate(df, expr(render_template_sql("({value})", missing="?")))[1] == "(?)"


def test_trigrams_ignore_case_and_word_order_but_not_accents(spark):
    actual = evaluate(
        texts(spark, "Al-É", "é  AL", "al e", "--"), sort_array(trigrams("value"))
    )
    assert actual[0] == actual[1] == ["  a", "  é", " al", " é ", "al "]
    assert actual[2] != actual[0] and actual[3] == []


def test_local_time_conversion_supports_all_time_zones(spark):
    zones_df = texts(spark, *zone_names(), "Mars/Olympus", None).select(
        valid_zone_or_default("value", "UTC").alias("zone")
    )
    local_times = dict(
        collect_sorted_tuples(
            zones_df.select("zone", to_local_time(lit(at(0)), "zone"))
        )
    )
    assert set(local_times) == set(zone_names())
    assert local_times["Asia/Kolkata"] == at(5.5 * 3_600)


def test_sql_literals_round_trip(spark):
    values = ["it's", "back\\slash", "two\nlines", "${spark.app.name}", "%_"]
    assert evaluate(texts(spark, ""), expr(sql_literal(values))) == [values]


def test_rejects_json_with_forged_end_marker(spark):
    # Deliberately malformed input: it closes the parser's wrapper early using a guessed end marker.
    forged_json = json.dumps(VALID_CARD) + ',{"end_of_json_text":""}] junk'
    assert evaluate(
        with_violations(texts(spark, forged_json), "value"), col("violations")
    ) == [None]
