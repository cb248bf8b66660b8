"""Round-trip tests for Avro and JSON record serialization."""

from __future__ import annotations

import json
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, current_timestamp, lit

from pitchwire.domain.avro_schemas import ENVELOPE, GOAL
from pitchwire.maintenance.topics import republish
from pitchwire.plans.records import decode_avro_envelopes, decode_avro_goals
from pitchwire.queries.records import (
    analytics_store_ingest,
    avro_event_decode,
    avro_goal_decode,
)
from pitchwire.sources.avro import from_avro
from pitchwire.sources.topics import (
    events_from_records,
    kafka_to_records,
    records_to_kafka,
)
from tests.avro_codec import (
    WIRE_FORMAT_HEADER,
    encode,
    generate_random_value,
    try_decode,
)
from tests.rows import at, event, create_df, records, collect_sorted_tuples


def create_records_df(spark, values: list[bytes | None]):
    return create_df(
        spark,
        "topic_records",
        [{"record_id": n, "record_value": value} for n, value in enumerate(values)],
    )


@pytest.mark.parametrize("schema", [ENVELOPE, GOAL], ids=["envelope", "goal"])
def test_avro_round_trips_and_truncated_payloads_decode_to_null(spark, schema):
    values = [generate_random_value(schema, Random(seed)) for seed in range(100)]
    encoded = encode(schema, values[0])
    payloads = [
        *(encoded[:size] for size in range(len(encoded))),
        *(encode(schema, value) for value in values),
        None,
    ]
    df = create_df(spark, "content binary", [(payload,) for payload in payloads])
    decoded = [
        row["value"]
        for row in records(df.select(from_avro(col("content"), schema).alias("value")))
    ]
    assert decoded == [None] * len(encoded) + values + [None]


def test_corrupt_envelopes_are_flagged_without_failing_job(spark):
    rng = Random(5)
    payloads = []
    for _ in range(600):
        # Corrupt a synthetic record by overwriting one byte.
        payload = bytearray(encode(ENVELOPE, generate_random_value(ENVELOPE, rng)))
        payload[rng.randrange(min(len(payload), 40))] = rng.choice(
            [0, 1, 4, 0x7E, 0x7F]
        )
        payloads.append(bytes(payload))
    decoded_df = decode_avro_envelopes(
        create_records_df(
            spark,
            [WIRE_FORMAT_HEADER + payload for payload in payloads] + [b"{}", b"", None],
        )
    )
    expected = [try_decode(ENVELOPE, payload) for payload in payloads]
    assert 100 < expected.count(None) < 500
    assert collect_sorted_tuples(decoded_df, "record_id", "decoded", "match_id") == [
        (record_id, value is not None, value and value["match_id"])
        for record_id, value in enumerate(expected)
    ]


def test_goals_decode_identically_from_avro_and_json(spark):
    goal = generate_random_value(GOAL, Random(1)) | {
        "coordinates": {"x": 88.5, "y": 50.0}
    }
    envelope = generate_random_value(ENVELOPE, Random(1)) | {
        "event_type": "GOAL_SCORED"
    }
    payloads = [
        encode(GOAL, goal),
        json.dumps(goal).encode(),
        encode(GOAL, goal)[:-1],
        b'{"scorer":',
        b"",
    ]
    envelopes = [envelope | {"data": payload} for payload in payloads] + [
        envelope | {"event_type": "OFFSIDE"}
    ]
    rows = collect_sorted_tuples(
        decode_avro_goals(
            create_records_df(
                spark,
                [WIRE_FORMAT_HEADER + encode(ENVELOPE, value) for value in envelopes],
            )
        )
    )
    assert [row[3] for row in rows] == ["AVRO", "JSON", "AVRO", "JSON", "AVRO"]
    assert rows[0][4:] == rows[1][4:] and (rows[0][5], rows[0][-3]) == (
        goal["scorer"]["name"],
        88.5,
    )
    assert {value for row in rows[2:] for value in row[4:]} == {None}


def test_sample_topic_decoding_matches_reference_decoder(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    topic_records = pq.read_table(sample_dir / "topic_records.parquet").to_pylist()
    avro_values = {
        row["record_id"]: row["record_value"]
        for row in topic_records
        if (row["record_value"] or b" ")[0] == 0
    }
    expected = {
        record_id: try_decode(ENVELOPE, value[5:])
        for record_id, value in avro_values.items()
    }

    envelopes = records(avro_event_decode(spark, str(sample_dir)))
    assert {row["record_id"]: row["decoded"] for row in envelopes} == {
        n: bool(value) for n, value in expected.items()
    }
    for row in (row for row in envelopes if row["decoded"]):
        value = expected[row["record_id"]]
        flattened = value | value["source"] | value["metadata"]
        columns = (
            "event_id",
            "event_type",
            "match_id",
            "sequence_number",
            "confidence",
            "causation_id",
            "ttl_seconds",
        )
        assert [row[name] for name in columns] == [flattened[name] for name in columns]
        assert round(row["occurred_at"].timestamp() * 1_000) == flattened["occurred_at"]
        assert row["data_bytes"] == len(flattened["data"])

    goals = records(avro_goal_decode(spark, str(sample_dir)))
    assert len(goals) == sum(
        value["event_type"] == "GOAL_SCORED" for value in expected.values() if value
    )
    for row in (row for row in goals if row["encoding"] == "AVRO"):
        goal = try_decode(GOAL, expected[row["record_id"]]["data"])
        assert (row["scorer_name"], row["goal_type"]) == (
            goal and goal["scorer"]["name"],
            goal and goal["goal_type"],
        )


def test_ingestion_preserves_json_payloads(spark, awkward_rows, awkward_dir):
    ingested = collect_sorted_tuples(
        analytics_store_ingest(spark, awkward_dir), "record_id", "data"
    )
    assert len(ingested) > 100
    for record_id, data in ingested:
        source_record = json.loads(
            awkward_rows["topic_records"][record_id]["record_value"]
        )
        assert json.loads(data or "null") == source_record.get("data")


def test_republished_events_round_trip(spark, tmp_path):
    payload = {"note": 'two\nlines, "quotes" and هدف', "x": 1.50, "big": 10**30}
    original = event(
        "a",
        second=0.04,
        data=json.dumps(payload, indent=2),
        sequence_number=3,
        competition={"id": "C", "name": "Coupe d'été", "matchday": None},
        source={
            "system": "OPTA",
            "confidence": 0.95,
            "corroborating_sources": ["OPTA", "VAR"],
        },
        metadata={"idempotency_key": "", "ttl_seconds": 300},
    )
    events_df = create_df(
        spark, "match_events", [original, event("b", second=1, data='{"cut')]
    )
    published_df = republish(events_df, str(tmp_path))
    first, second = (
        value
        for _, value in collect_sorted_tuples(
            published_df, "key_position", "record_value"
        )
    )
    assert (
        "\n" not in first
        and json.loads(first)["data"] == payload
        and "data" not in json.loads(second)
    )
    assert json.loads(first)["occurred_at"] == "2025-11-30T23:00:00.040Z"

    sent_df = records_to_kafka(published_df).withColumns(
        {name: col(name).cast("binary") for name in ("key", "value")}
    )
    received_df = kafka_to_records(
        sent_df.withColumns({"offset": lit(0), "timestamp": current_timestamp()})
    )
    parsed_df = events_from_records(received_df).filter("event_id = 'a'")
    unchanged_columns = [
        name for name in events_df.columns if name not in ("data", "published_at")
    ]
    assert records(parsed_df, *unchanged_columns) == records(
        events_df.filter("event_id = 'a'"), *unchanged_columns
    )
    assert records(parsed_df)[0]["published_at"] > at(1)


def test_republish_writes_each_match_to_one_partition_in_order(
    spark, awkward_rows, tmp_path
):
    republish(
        create_df(spark, "match_events", awkward_rows["match_events"]), str(tmp_path)
    )
    positions = defaultdict(list)
    for file in sorted(tmp_path.glob("load=1/partition_no=*/*.parquet")):
        for row in pq.ParquetFile(file).read().to_pylist():
            positions[row["record_key"], file.parent.name].append(row["key_position"])
    assert len(positions) == len({match_id for match_id, _ in positions}) == 5
    assert all(
        actual == list(range(1, len(actual) + 1)) for actual in positions.values()
    )
