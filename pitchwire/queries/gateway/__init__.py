"""Gateway queries that transform stadium signals into match events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.plans import gateway, signals
from pitchwire.queries.backlog import run_backlog
from pitchwire.sources.folders import materialize
from pitchwire.sources.tables import Tables
from pitchwire.streaming.chain import SignalToPushJob
from pitchwire.streaming.dedup import ContentDedupJob
from pitchwire.streaming.signals import (
    EagerFusionJob,
    EdgeGatewayJob,
    GoalLineConfirmationJob,
)


def edge_gateway_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event fused by the gateway with its sequence number and publish status."""
    return run_backlog(EdgeGatewayJob, spark, data_dir)


def signal_to_push_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published event with the score, odds priority and audience added by downstream stages."""
    return run_backlog(SignalToPushJob, spark, data_dir)


def signal_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse signals for the same fact within five seconds of the first into one event with its provenance."""
    return signals.fuse_signals(
        signals.group_signals(Tables(spark, data_dir)["raw_signals"])
    ).select(
        "first_signal_id",
        "event_id",
        "correlation_id",
        "match_id",
        "match_minute",
        "event_type",
        "occurred_at",
        "primary_signal_id",
        "source_system",
        "operator_id",
        "confidence",
        "sources",
        "signals",
        "emit_reason",
    )


def signal_fusion_eager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse signals, emitting early on high confidence or a second source to trade detail for lower latency."""
    return run_backlog(EagerFusionJob, spark, data_dir)


def goal_line_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match goal-line signals to operator confirmations within five seconds and report the delay."""
    return run_backlog(GoalLineConfirmationJob, spark, data_dir)


def ttl_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by content with a ten-minute TTL."""
    return run_backlog(ContentDedupJob, spark, data_dir)


def gateway_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signals the gateway received and the events it produced, deduplicated and rejected."""
    raw_signals = Tables(spark, data_dir)["raw_signals"]
    events = materialize(
        gateway.canonical_events(signals.group_signals(raw_signals)), "fused"
    )
    return gateway.count_traffic(
        raw_signals,
        gateway.classify_outcomes(events, gateway.deduplicate_events(events)),
    )


def source_corroboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corroboration rate and mean lag per stadium gateway and source."""
    return signals.corroboration_by_source(
        signals.group_signals(Tables(spark, data_dir)["raw_signals"])
    )
