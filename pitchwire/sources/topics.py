"""Conversion between events and broker records, and Kafka source and sink helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    expr,
    from_json,
    lit,
    struct,
    substr,
    to_json,
    when,
)

from pitchwire.domain.routing import EVENT_PARTITIONS
from pitchwire.functions.columns import hash_partition_id
from pitchwire.functions.json_fields import (
    fragment,
    integer,
    is_json,
    number,
    text,
    with_json_fields,
)
from pitchwire.functions.times import format_iso, parse_iso
from pitchwire.session import configure_session
from pitchwire.sources.store import AppendOnlyTable

EVENT_TIMES = ("occurred_at", "received_at", "published_at")
ENVELOPE_COLUMNS = (
    "event_id",
    "event_type",
    "event_version",
    "match_id",
    "competition",
    *EVENT_TIMES,
    "sequence_number",
    "source",
    "data",
    "metadata",
)


def is_avro() -> Column:
    """Check for the leading zero magic byte of an Avro record. All others, even empty ones, are treated as JSON."""
    return expr("substring(record_value, 1, 1) <=> X'00'")


def record_text() -> Column:
    """Decode a JSON record's value as a string. Return null for Avro records and invalid UTF-8."""
    return when(~is_avro(), expr("try_validate_utf8(cast(record_value AS string))"))


def event_json() -> Column:
    """Serialize the envelope columns as single-line JSON, nesting `data` if it is valid JSON and omitting it if not.

    The payload is inserted as raw text, because parsing and reserializing it would change its number formatting.
    """
    fields = (
        format_iso(name).alias(name) if name in EVENT_TIMES else name
        for name in ENVELOPE_COLUMNS
    )
    envelope = to_json(
        struct(*fields).dropFields("data"), {"ignoreNullFields": "false"}
    )
    data_prefix = expr(
        r"""concat('{"data":', replace(replace(data, '\n'), '\r'), ',')"""
    )
    return concat(
        when(is_json("data"), data_prefix).otherwise("{"), substr(envelope, lit(2))
    )


class EventTopic(AppendOnlyTable):
    """A file-backed event topic keyed by match. Reading a partition's files in name order preserves record order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="partition_no")

    def publish(
        self,
        events: DataFrame,
        order_by: Sequence[str],
        extra_cols: Sequence[str | Column],
        batch: int | None = None,
    ) -> int:
        """Append event envelopes as `record_key` and JSON `record_value`, along with `extra_cols`."""
        partitioned = events.withColumn(
            "partition_no", hash_partition_id(EVENT_PARTITIONS, "match_id")
        )
        # The sort samples its input, so serialize after sorting to avoid computing the JSON twice.
        records = partitioned.orderBy("partition_no", *order_by).select(
            *extra_cols,
            col("match_id").alias("record_key"),
            event_json().alias("record_value"),
            "partition_no",
        )
        return self.append(records, batch)


def with_publish_metadata(events: DataFrame, gateway_id: Column) -> DataFrame:
    """Set `published_at` to the current timestamp and record the publishing gateway's ID."""
    source = col("source").withField("stadium_gateway_id", gateway_id)
    return events.withColumns({"published_at": current_timestamp(), "source": source})


def with_envelope(df: DataFrame, json_col: str | Column) -> DataFrame:
    """Add the envelope columns parsed from the JSON event in `json_col`. Unparseable fields are null."""
    struct_parsers = {
        "competition": {"id": text, "name": text, "matchday": integer},
        "source": {
            "system": text,
            "operator_id": text,
            "confidence": number,
            "stadium_gateway_id": text,
            "corroborating_sources": fragment,
        },
        "metadata": {
            "idempotency_key": text,
            "correlation_id": text,
            "causation_id": text,
            "ttl_seconds": integer,
        },
    }
    fields = {
        name: text(name)
        for name in ("event_id", "event_type", "match_id", *EVENT_TIMES)
    }
    fields |= {name: integer(name) for name in ("event_version", "sequence_number")}
    for struct_name, parsers in struct_parsers.items():
        fields |= {
            f"_{name}": parse(f"{struct_name}.{name}")
            for name, parse in parsers.items()
        }

    columns = {name: parse_iso(col(name)) for name in EVENT_TIMES}
    for struct_name, parsers in struct_parsers.items():
        columns[struct_name] = expr(
            f"struct({', '.join(f'_{name} AS {name}' for name in parsers)})"
        )
    return (
        with_json_fields(df, json_col, data=fragment("data"), **fields)
        .withColumn(
            "_corroborating_sources",
            from_json("_corroborating_sources", "array<string>"),
        )
        .withColumns(columns)
        .select(
            *(name for name in df.columns if name not in ENVELOPE_COLUMNS),
            *ENVELOPE_COLUMNS,
        )
    )


def events_from_records(records: DataFrame) -> DataFrame:
    """Parse a topic's JSON records into `match_events` rows, so event jobs can consume from a broker.

    Records missing a required envelope field are dropped here and handled by the dead-letter job.
    """
    events = with_envelope(records, record_text()).select(*ENVELOPE_COLUMNS)
    return events.dropna(
        subset=[
            "event_id",
            "event_type",
            "event_version",
            "match_id",
            "occurred_at",
            "received_at",
        ]
    )


def kafka_to_records(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the `topic_records` schema, deriving `record_id` from partition and offset."""
    return messages.selectExpr(
        "shiftleft(cast(partition AS bigint), 48) + offset AS record_id",
        "partition AS partition_no",
        "cast(key AS string) AS record_key",
        "value AS record_value",
        "timestamp AS appended_at",
    )


def records_to_kafka(records: DataFrame) -> DataFrame:
    """Convert a job's output records to the schema expected by Spark's Kafka sink."""
    return records.selectExpr(
        "record_key AS key", "record_value AS value", "partition_no AS partition"
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Stream committed records from a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.isolation.level": "read_committed",
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return kafka_to_records(
        configure_session(spark)
        .readStream.format("kafka")
        .options(**defaults | options)
        .load()
    )
