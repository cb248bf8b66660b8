"""Table loads, constraint checks and retention."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchwire.functions.times import date_key, month_key
from pitchwire.maintenance.retention import RETENTION_POLICIES, sweep
from pitchwire.maintenance.stores import WarmStore, load_latencies
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import union_all
from pitchwire.plans import constraints
from pitchwire.queries.backlog import run_backlog
from pitchwire.session import cached, side_by_side
from pitchwire.sources.folders import scratch_path
from pitchwire.sources.store import PartitionedTable
from pitchwire.sources.tables import Tables
from pitchwire.streaming.tables import LiveMatchJob, MatchSummaryJob, MatchTimelineJob

SWEEP_TIME = datetime(2026, 3, 1, tzinfo=UTC)


def warm_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events into an empty warm table and report whether each was inserted or which constraint rejected it."""
    tables = Tables(spark, data_dir)
    return WarmStore(spark, scratch_path(spark, "warm")).insert(
        tables["match_events"], tables["match_fixtures"]
    )


def warm_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that violate each warm-tier constraint."""
    tables = Tables(spark, data_dir)
    return constraints.count_violations(
        tables["match_events"],
        tables["match_fixtures"],
        tables["players"],
        tables["teams"],
        tables["user_preferences"],
    )


def match_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the summary table and return the latest row for each match."""
    return run_backlog(MatchSummaryJob, spark, data_dir)


def match_timeline_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timeline table of event counts per match, minute and event type."""
    return run_backlog(MatchTimelineJob, spark, data_dir)


def live_match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each match's status and score from its events and return the match table."""
    return run_backlog(LiveMatchJob, spark, data_dir)


def event_latency_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latency table with each event's gateway, broker and total latency."""
    return load_latencies(
        Tables(spark, data_dir)["match_events"], scratch_path(spark, "latency")
    )


def retention_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = SWEEP_TIME
) -> DataFrame:
    """Load all events into the three stores, apply retention and return the action taken on each partition."""
    events_df = select_deduplicated_events(
        Tables(spark, data_dir)["match_events"], "match_id", "event_type", "occurred_at"
    )
    partition_cols = {
        "occurred_month": month_key("occurred_at"),
        "occurred_day": date_key("occurred_at"),
    }
    base_path = scratch_path(spark, "retention")

    def load_and_apply_retention(name: str, df: DataFrame) -> DataFrame:
        policy = RETENTION_POLICIES[name]
        table = PartitionedTable(
            spark, f"{base_path}/{name}", policy.partition_by, policy.sort_by
        )
        table.append(df)
        return sweep(table, policy, as_of).select(lit(name).alias("store"), "*")

    with cached(events_df.withColumns(partition_cols)) as df:
        return union_all(
            *side_by_side(
                spark,
                *(
                    partial(load_and_apply_retention, name, df)
                    for name in RETENTION_POLICIES
                ),
            )
        )
