"""Replaying and compacting the gateways' write-ahead logs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchwire.operators.joins import union_all
from pitchwire.plans.wal import pending_events, parse_wal_entries, unacknowledged_lines
from pitchwire.session import cached
from pitchwire.sources.store import TextFileSink, AppendOnlyTable, SnapshotTable
from pitchwire.sources.topics import EventTopic, with_publish_metadata

logger = logging.getLogger(__name__)

REPLAY_COLUMNS = (
    "gateway_id",
    "event_id",
    "replay_no",
    "line_id",
    "logged_at",
    "match_id",
    "event_type",
    "sequence_number",
)


@dataclass(frozen=True)
class Recovery:
    replayed: DataFrame
    skipped_lines: int


@dataclass(frozen=True)
class Compaction:
    lines: DataFrame
    removed: int
    remaining: int


def recover(lines: DataFrame, output_dir: str, checkpoint_dir: str) -> Recovery:
    """Publish unacknowledged WAL events to `output_dir`, keyed by match and in log order.

    Their acknowledgements are recorded under `checkpoint_dir`, so the next run skips them.
    """
    spark = lines.sparkSession
    topic = EventTopic(spark, f"{output_dir}/events")
    acknowledgements = AppendOnlyTable(spark, f"{checkpoint_dir}/acknowledgements")

    def acknowledge_published() -> None:
        for load_id in sorted(set(topic.loads()) - set(acknowledgements.loads())):
            published = topic.read_load(load_id)
            acknowledgements.append(
                published.selectExpr(
                    "gateway_id", "event_id", "'ACKNOWLEDGED' AS status"
                ),
                load_id,
            )

    # An earlier run may have crashed between publishing and acknowledging.
    acknowledge_published()
    with cached(parse_wal_entries(lines)) as entries:
        corrupt_count = entries.filter("event_id IS NULL").count()
        with cached(
            pending_events(union_all(entries, acknowledgements.read()))
        ) as pending:
            to_publish = with_publish_metadata(pending, col("gateway_id"))
            load_id = topic.publish(
                to_publish, ["gateway_id", "replay_no"], REPLAY_COLUMNS
            )
    acknowledge_published()
    logger.info("Recovery skipped %d corrupt lines", corrupt_count)
    return Recovery(topic.read_load(load_id), corrupt_count)


def compact(lines: DataFrame, output_dir: str) -> Compaction:
    """Write a new version of the logs without acknowledged or corrupt lines.

    It is written to `output_dir/logs` as JSON lines per gateway, and to `output_dir/lines` as a table like the
    input. In both, the latest load is the current log, and a load becomes visible only once it is complete.
    """
    spark = lines.sparkSession
    table = SnapshotTable(spark, f"{output_dir}/lines")
    log_sink = TextFileSink(
        spark, f"{output_dir}/logs", "gateway_id", sort_by=["new_line_no"]
    )
    version = table.next_load()

    with cached(parse_wal_entries(lines)) as entries:
        total_count = entries.count()
        compacted = table.append_and_read(unacknowledged_lines(entries), version)
    log_sink.append(compacted, version)
    remaining_count = compacted.count()
    logger.info(
        "Compaction removed %d lines and kept %d",
        total_count - remaining_count,
        remaining_count,
    )
    return Compaction(compacted, total_count - remaining_count, remaining_count)
