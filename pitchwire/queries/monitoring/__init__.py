"""Latency, throughput and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.plans import latency, monitoring
from pitchwire.queries.backlog import run_backlog
from pitchwire.sources.tables import Tables
from pitchwire.streaming.analytics import DeliveryRateJob, ThroughputJob


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per stage and five-minute window."""
    return latency.windowed_percentiles(Tables(spark, data_dir)["match_events"])


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost approximations of median and tail latency per month and event type."""
    return latency.monthly_percentile_estimates(Tables(spark, data_dir)["match_events"])


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of processing time per event type."""
    return latency.processing_histogram(Tables(spark, data_dir)["match_events"])


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate processing-time percentiles from histogram buckets, as a dashboard would."""
    return latency.quantiles_from_buckets(Tables(spark, data_dir)["match_events"])


def pitch_to_phone_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each event's end-to-end push latency against the three-second budget."""
    tables = Tables(spark, data_dir)
    return latency.push_latencies(tables["match_events"], tables["push_attempts"])


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per match that exceed each streaming job's allowed lateness."""
    return latency.count_late_events(Tables(spark, data_dir)["match_events"])


def throughput_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-second rates of received, produced and redelivered events."""
    return run_backlog(ThroughputJob, spark, data_dir)


def push_delivery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute push success rates and alerts per platform and five-minute window."""
    return run_backlog(DeliveryRateJob, spark, data_dir)


def ops_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in which an operations alert fires."""
    tables = Tables(spark, data_dir)
    return monitoring.evaluate_alerts(
        tables["match_events"], tables["topic_records"], tables["push_attempts"]
    )
