"""Publishing stored events to topics for replays and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from pitchwire.domain.routing import ODDS_PARTITIONS
from pitchwire.functions.columns import hash_partition_id
from pitchwire.functions.times import format_iso
from pitchwire.plans.odds import queue_by_market
from pitchwire.plans.records import replay_events
from pitchwire.plans.settlement import settle_offers
from pitchwire.sources.store import AppendOnlyTable, SnapshotTable
from pitchwire.sources.topics import EventTopic


def republish(events: DataFrame, output_dir: str) -> DataFrame:
    """Write the events as JSON records keyed by match and ordered within each match, and return the records."""
    extra_cols = [
        "event_id",
        "key_position",
        format_iso("occurred_at").alias("occurred_at_text"),
    ]
    topic = EventTopic(events.sparkSession, output_dir)
    records = topic.read_load(
        topic.publish(replay_events(events), ["match_id", "key_position"], extra_cols)
    )
    return records.select(
        "event_id",
        "record_key",
        "key_position",
        "partition_no",
        "occurred_at_text",
        "record_value",
    )


def publish_market_queues(events: DataFrame, output_dir: str) -> DataFrame:
    """Write the odds triggers keyed by market and ordered by queue position, and return the queue entries."""
    queues = queue_by_market(events)
    keyed = queues.withColumn("record_key", concat_ws(":", "match_id", "market"))
    topic = AppendOnlyTable(
        events.sparkSession,
        output_dir,
        "partition_no",
        sort_by=["record_key", "queue_position"],
    )
    written = topic.append_and_read(
        keyed.withColumn(
            "partition_no", hash_partition_id(ODDS_PARTITIONS, "record_key")
        )
    )
    return written.select(*queues.columns)


def publish_settlements(
    events: DataFrame, quotes: DataFrame, output_dir: str
) -> DataFrame:
    """Write a new snapshot of all offer settlements, keyed by market, and return the settlements."""
    settlements = settle_offers(events, quotes)
    keyed = settlements.withColumn("record_key", concat_ws(":", "match_id", "market"))
    topic = SnapshotTable(
        events.sparkSession,
        output_dir,
        "partition_no",
        sort_by=["record_key", "line", "selection"],
    )
    written = topic.append_and_read(
        keyed.withColumn(
            "partition_no", hash_partition_id(ODDS_PARTITIONS, "record_key")
        )
    )
    return written.select(*settlements.columns)
