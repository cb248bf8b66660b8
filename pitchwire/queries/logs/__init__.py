"""Queries over the gateway write-ahead logs (WAL) and the processing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.maintenance.wal import REPLAY_COLUMNS, compact, recover
from pitchwire.plans import audit, wal
from pitchwire.sources.folders import scratch_path
from pitchwire.sources.tables import Tables


def wal_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run WAL recovery and return the events replayed because the broker never acknowledged them."""
    scratch_dir = scratch_path(spark, "recovery")
    recovery = recover(
        Tables(spark, data_dir)["wal_lines"],
        f"{scratch_dir}/output",
        f"{scratch_dir}/restart",
    )
    return recovery.replayed.select(*REPLAY_COLUMNS)


def wal_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the WAL and return the retained lines."""
    return compact(
        Tables(spark, data_dir)["wal_lines"], scratch_path(spark, "compaction")
    ).lines


def wal_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's backlog of unacknowledged events and the alert level reached."""
    return wal.backlog_by_gateway(
        wal.parse_wal_entries(Tables(spark, data_dir)["wal_lines"])
    )


def wal_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged event is safe, lost, still pending, or would be duplicated by a replay."""
    tables = Tables(spark, data_dir)
    return wal.reconcile_with_topic(
        wal.parse_wal_entries(tables["wal_lines"]), tables["match_events"]
    )


def event_stage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's progress through the pipeline stages from ingestion to storage."""
    tables = Tables(spark, data_dir)
    return audit.stage_statuses(tables["match_events"], tables["event_processing_log"])


def stage_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, duration and errors in the processing log by stage and status."""
    return audit.summarise_log(Tables(spark, data_dir)["event_processing_log"])


def stage_budget_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count latency budget breaches per stage and day."""
    return audit.count_budget_breaches(Tables(spark, data_dir)["event_processing_log"])


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic consumer's lag, alerting at 100 or more events."""
    tables = Tables(spark, data_dir)
    return audit.lag_by_consumer(tables["match_events"], tables["event_processing_log"])
