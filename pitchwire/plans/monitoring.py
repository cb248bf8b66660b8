"""Dashboard rate metrics and runbook alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, window

from pitchwire.functions.columns import map_lookup
from pitchwire.functions.times import FIVE_MINUTES, MINUTE, add_seconds, window_start
from pitchwire.operators.joins import union_all
from pitchwire.operators.quantiles import percentiles_from_counts
from pitchwire.plans.latency import published_facts, stage_latency
from pitchwire.plans.records import route_records

# Sliding window duration per metric. A new window starts every SLIDE_SECONDS.
RATE_WINDOW_SECONDS = {
    "received": MINUTE,
    "produced": MINUTE,
    "duplicate": FIVE_MINUTES,
}
SLIDE_SECONDS = 15

SLOW_EVENT_MS = 2_000
MAX_FAILURE_PERCENT = 5
MIN_DELIVERY_PERCENT = 99
# An alert fires when its observed value exceeds its threshold.
ALERT_THRESHOLDS = {
    "SLOW_EVENTS": 0.0,
    "HIGH_P99": 3_000.0,
    "DEAD_LETTERS": 0.0,
    "PUSH_FAILURES": MAX_FAILURE_PERCENT / 100,
}


def throughput_counts(
    raw_events: DataFrame, deduplicated_events: DataFrame
) -> DataFrame:
    """Count received, produced and duplicate events per sliding window.

    `raw_events` holds all rows of the topic. Each row of `deduplicated_events` contributes its `weight`, and
    duplicates are counted by subtracting these weights from the raw count.
    """
    deduplicated_metrics = deduplicated_events.selectExpr(
        """stack(3, 'received', received_at, weight, 'produced', published_at, weight,
                    'duplicate', published_at, -weight) AS (metric, at, weight)"""
    )
    raw_metrics = raw_events.selectExpr(
        "'duplicate' AS metric", "published_at AS at", "1 AS weight"
    )
    # Pre-aggregate per slide interval so that only the counts are exploded into the overlapping windows.
    slide_counts = (
        union_all(deduplicated_metrics, raw_metrics)
        .filter("at IS NOT NULL")
        .groupBy("metric", window_start("at", SLIDE_SECONDS).alias("slide"))
        .agg(F.sum("weight").alias("events"))
        .filter("events != 0")
    )
    window_offsets = sequence(
        lit(0),
        map_lookup("metric", RATE_WINDOW_SECONDS) - SLIDE_SECONDS,
        lit(SLIDE_SECONDS),
    )
    return (
        slide_counts.withColumn("age", explode(window_offsets))
        .groupBy("metric", add_seconds("slide", -col("age")).alias("window_start"))
        .agg(F.sum("events").alias("events"))
    )


def delivery_rates(attempts: DataFrame) -> DataFrame:
    """Return push successes, failures and alert flags per platform and five-minute window. Also supports streaming."""
    return (
        attempts.groupBy("platform", window("attempted_at", f"{FIVE_MINUTES} seconds"))
        .agg(
            expr("count_if(outcome = 'DELIVERED')").alias("sent"),
            count("*").alias("attempts"),
        )
        .selectExpr(
            "platform",
            "window.start AS window_start",
            "sent",
            "attempts - sent AS failed",
            "(attempts - sent) / attempts AS failure_rate",
            f"(attempts - sent) * 100 > attempts * {MAX_FAILURE_PERCENT} AS failure_alert",
            f"sent * 100 < attempts * {MIN_DELIVERY_PERCENT} AS delivery_alert",
        )
    )


def evaluate_alerts(
    events: DataFrame, records: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return one row per alert and five-minute window in which its metric exceeds the threshold."""

    def alert_window_start(timestamp_col: str) -> Column:
        return window_start(timestamp_col, FIVE_MINUTES).alias("window_start")

    latencies = published_facts(
        events, alert_window_start("occurred_at"), stage_latency("TOTAL")
    )
    metric_dfs = [
        percentiles_from_counts(
            latencies.groupBy("window_start", "latency_ms").count(),
            ["window_start"],
            "latency_ms",
            {"HIGH_P99": 99},
            expr(f"sum(if(latency_ms > {SLOW_EVENT_MS}, count, 0))").alias(
                "SLOW_EVENTS"
            ),
        ),
        route_records(records)
        .groupBy(alert_window_start("appended_at"))
        .agg(expr("count_if(route IN ('INVALID', 'CORRUPT'))").alias("DEAD_LETTERS")),
        attempts.groupBy(alert_window_start("attempted_at")).agg(
            expr("count_if(outcome != 'DELIVERED') / count(*)").alias("PUSH_FAILURES")
        ),
    ]
    observed = union_all(
        *(df.unpivot("window_start", None, "alert", "observed") for df in metric_dfs)
    )
    return observed.filter(
        col("observed") > map_lookup("alert", ALERT_THRESHOLDS)
    ).select("alert", "window_start", "observed")
