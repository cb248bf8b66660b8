"""Broker record queries: validation, decoding, ingestion and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.domain.schemas import BUILT_IN_SCHEMAS, EventSchemas
from pitchwire.maintenance.dead_letters import replay_dead_letters
from pitchwire.maintenance.topics import republish
from pitchwire.plans import records
from pitchwire.queries.backlog import run_backlog
from pitchwire.sources.folders import scratch_path
from pitchwire.sources.schema_files import write_schemas
from pitchwire.sources.tables import Tables
from pitchwire.streaming.records import AnalyticsStoreJob, DeadLetterJob

# The next schema revision allows GPS sensor sources and throw-in events, and makes match_minute optional.
REVISED_SCHEMAS = (
    BUILT_IN_SCHEMAS.allowing("source.system", "GPS_SENSORS")
    .allowing("event_type", "THROW_IN")
    .with_optional("match_minute")
)


def dead_letter_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON record's routing outcome (forwarded or dead-lettered) and its invalid fields."""
    return run_backlog(DeadLetterJob, spark, data_dir)


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level schema violations of each JSON record for dead-letter triage."""
    return records.list_violations(Tables(spark, data_dir)["topic_records"])


def analytics_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all JSON records and return the resulting analytics event table."""
    return run_backlog(AnalyticsStoreJob, spark, data_dir)


def avro_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the envelopes of the Avro records and flag corrupt records."""
    return records.decode_avro_envelopes(Tables(spark, data_dir)["topic_records"])


def avro_goal_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro goal records into typed columns."""
    return records.decode_avro_goals(Tables(spark, data_dir)["topic_records"])


def keyed_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish stored events to a topic as JSON records, preserving order within each match."""
    return republish(
        Tables(spark, data_dir)["match_events"], scratch_path(spark, "replay")
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the dead-letter queue by failure reason so the most common can be fixed first."""
    return records.summarise_dead_letters(Tables(spark, data_dir)["topic_records"])


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic partition skew and whether each match maps to a single partition."""
    return records.compute_partition_stats(Tables(spark, data_dir)["topic_records"])


def dead_letter_replay_job(
    spark: SparkSession, data_dir: str, schemas: EventSchemas = REVISED_SCHEMAS
) -> DataFrame:
    """Replay the topic's dead-letter queue against revised schemas and return each record's outcome."""
    base_path = scratch_path(spark, "dead-letter-replay")
    DeadLetterJob(spark, f"{base_path}/queue", f"{base_path}/restart").run(
        Tables(spark, data_dir).path("topic_records")
    )
    write_schemas(spark, schemas, f"{base_path}/schemas")
    return replay_dead_letters(
        spark, f"{base_path}/queue", f"{base_path}/schemas", f"{base_path}/output"
    )
