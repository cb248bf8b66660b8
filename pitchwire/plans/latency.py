"""Latency from event time to publication and push delivery, and late-arriving event counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline_outer,
    lit,
    percentile_approx,
)

from pitchwire.functions.events import is_event_type, sent_at
from pitchwire.functions.times import (
    FIVE_MINUTES,
    MINUTE,
    date_key,
    millis_between,
    month_key,
    add_seconds,
    window_start,
)
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import join_dimension
from pitchwire.operators.quantiles import percentiles_from_counts
from pitchwire.operators.running import running_max, running
from pitchwire.plans.match_state import MATCH, arrival_order

# Start and end timestamp columns for each stage's latency.
STAGES = {
    "GATEWAY": ("occurred_at", "received_at"),
    "BROKER": ("received_at", "published_at"),
    "TOTAL": ("occurred_at", "published_at"),
}
PERCENTS = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
# Upper bounds of the processing-time histogram buckets, excluding +Inf.
BUCKET_BOUNDS_MS = (1, 5, 10, 25, 50, 100, 250, 500, 1000)
# How long each streaming job waits for out-of-order events.
ALLOWED_LATENESS_SECONDS = {
    "odds": 1,
    "notifications": 2,
    "enrichment": 3,
    "analytics": 5,
}
PITCH_TO_PHONE_BUDGET_MS = 3_000
# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def stage_latency(stage: str, alias: str = "latency_ms") -> Column:
    return millis_between(*STAGES[stage]).alias(alias)


def published_facts(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Apply `select_deduplicated_events` to published events only."""
    return select_deduplicated_events(
        events.filter("published_at IS NOT NULL"), *columns
    )


def stage_latencies(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per event and completed stage, with `columns` and `latency_ms`."""
    facts = select_deduplicated_events(
        events, *columns, *(stage_latency(stage, stage) for stage in STAGES)
    )
    id_columns = [name for name in facts.columns if name not in STAGES]
    return facts.unpivot(id_columns, list(STAGES), "stage", "latency_ms").filter(
        "latency_ms IS NOT NULL"
    )


def latency_rows(events: DataFrame) -> DataFrame:
    """Project stage latencies to the latency table schema."""
    gateway_id = col("source.stadium_gateway_id").alias("gateway_id")
    return stage_latencies(
        events, "match_id", "event_type", gateway_id, "occurred_at"
    ).select(
        "event_id",
        "stage",
        "match_id",
        "event_type",
        "gateway_id",
        "occurred_at",
        date_key("occurred_at").alias("occurred_day"),
        "latency_ms",
    )


def windowed_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per stage and five-minute window."""
    group_keys = ["window_start", "stage"]
    latencies = stage_latencies(
        events, window_start("occurred_at", FIVE_MINUTES).alias("window_start")
    )
    counts = latencies.groupBy(*group_keys, "latency_ms").count()
    return percentiles_from_counts(
        counts, group_keys, "latency_ms", PERCENTS, F.sum("count").alias("events")
    )


def monthly_percentile_estimates(events: DataFrame) -> DataFrame:
    """Estimate total latency percentiles per month and event type using mergeable, bounded-size sketches."""
    month = month_key("occurred_at").alias("occurred_month")
    quantiles = [percent / 100 for percent in PERCENTS.values()]
    return (
        published_facts(events, month, "event_type", stage_latency("TOTAL"))
        .groupBy("occurred_month", "event_type")
        .agg(
            count("*").alias("events"),
            percentile_approx("latency_ms", quantiles, SKETCH_ACCURACY).alias("found"),
        )
        .withColumns(
            {
                name: col("found")[index].cast("double")
                for index, name in enumerate(PERCENTS)
            }
        )
        .drop("found")
    )


def processing_histogram(
    events: DataFrame, bounds: Sequence[int] = BUCKET_BOUNDS_MS
) -> DataFrame:
    """Build a cumulative processing-time histogram per event type, with a count and sum for each upper bound `le`."""
    predicates = {str(bound): f"latency_ms <= {bound}" for bound in bounds} | {
        "+Inf": "true"
    }
    buckets_sql = ", ".join(
        f"('{label}' AS le, count_if({predicate}) AS events, sum(if({predicate}, latency_ms, 0)) AS sum_ms)"
        for label, predicate in predicates.items()
    )
    by_type = published_facts(events, "event_type", stage_latency("BROKER")).groupBy(
        "event_type"
    )
    return by_type.agg(expr(f"array({buckets_sql})").alias("buckets")).select(
        "event_type", inline_outer("buckets")
    )


def quantiles_from_buckets(
    events: DataFrame, bounds: Sequence[int] = BUCKET_BOUNDS_MS
) -> DataFrame:
    """Estimate processing-time percentiles per five-minute window by linear interpolation within histogram buckets.

    This matches how dashboards compute them. A percentile in the +Inf bucket is capped at the last finite bound.
    """
    window_column = window_start("published_at", FIVE_MINUTES).alias("window_start")
    cumulative_counts = [f"count_if(latency_ms <= {bound})" for bound in bounds]
    histograms = (
        published_facts(events, window_column, stage_latency("BROKER"))
        .groupBy("window_start")
        .agg(
            count("*").alias("events"),
            expr(f"array(0, {', '.join(cumulative_counts)})").alias("up_to"),
        )
        .withColumn("percent", explode(lit(list(PERCENTS.values()))))
        .withColumn("rank", expr("percent * events / 100"))
    )
    when_clauses = " ".join(
        f"WHEN up_to[{i + 1}] >= rank "
        f"THEN {lower} + {upper - lower} * (rank - up_to[{i}]) / (up_to[{i + 1}] - up_to[{i}])"
        for i, (lower, upper) in enumerate(zip((0, *bounds), bounds))
    )
    return histograms.selectExpr(
        "window_start",
        "percent",
        "events",
        f"CASE {when_clauses} ELSE {bounds[-1]} END AS estimate_ms",
    )


def push_latencies(
    events: DataFrame, attempts: DataFrame, budget_ms: int = PITCH_TO_PHONE_BUDGET_MS
) -> DataFrame:
    """Summarise push latency per event from each device's first delivery, and count devices within budget."""
    delivered_at = expr(
        "timestampadd(MILLISECOND, coalesce(provider_ms, 0), attempted_at)"
    )
    delivery_counts = (
        attempts.filter("outcome = 'DELIVERED'")
        .groupBy("event_id", "token")
        .agg(F.min(delivered_at).alias("arrived_at"))
        .groupBy("event_id", "arrived_at")
        .count()
    )
    deliveries = join_dimension(
        delivery_counts,
        select_deduplicated_events(events, "match_id", "occurred_at"),
        "event_id",
    ).dropna()
    return percentiles_from_counts(
        deliveries.withColumn(
            "latency_ms", millis_between("occurred_at", "arrived_at")
        ),
        ["event_id", "match_id"],
        "latency_ms",
        {"p50_ms": 50, "p99_ms": 99},
        F.sum("count").alias("devices"),
        F.max("latency_ms").alias("max_ms"),
        expr(f"sum(if(latency_ms < {budget_ms}, count, 0))").alias("within_budget"),
    ).select(
        "event_id", "match_id", "devices", "p50_ms", "p99_ms", "max_ms", "within_budget"
    )


def arrival_facts(events: DataFrame) -> DataFrame:
    """Select the event time and arrival time of each deduplicated event."""
    return select_deduplicated_events(
        events, "match_id", "event_type", "occurred_at", sent_at()
    )


def with_high_watermark(
    facts: DataFrame, initial_watermarks: DataFrame | None = None
) -> DataFrame:
    """Add `frontier`, the maximum event time of the match's earlier arrivals, resuming from `initial_watermarks`."""
    high_watermark = running_max(col("occurred_at")).before()
    return running(
        facts, MATCH, arrival_order(), start=initial_watermarks, frontier=high_watermark
    )


def count_late_events(events: DataFrame) -> DataFrame:
    """Count events per match and streaming job that lag the high watermark by more than the allowed lateness."""
    lag = greatest(millis_between("occurred_at", "frontier"), lit(0))
    per_match = (
        with_high_watermark(arrival_facts(events))
        .withColumn("lag_ms", lag)
        .groupBy("match_id")
        .agg(
            count("*").alias("events"),
            F.max("lag_ms").alias("max_lag_ms"),
            *(
                expr(f"count_if(lag_ms > {seconds * 1000})").alias(job)
                for job, seconds in ALLOWED_LATENESS_SECONDS.items()
            ),
        )
    )
    per_job = per_match.unpivot(
        ["match_id", "events", "max_lag_ms"],
        list(ALLOWED_LATENESS_SECONDS),
        "job",
        "late_events",
    )
    return per_job.select("match_id", "job", "events", "late_events", "max_lag_ms")


def on_time_counts(
    facts: DataFrame,
    initial_watermarks: DataFrame | None = None,
    allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS["analytics"],
) -> DataFrame:
    """Count on-time and late `arrival_facts` per match and minute; late events arrive after their window closes."""
    closes_at = add_seconds("window_start", MINUTE + allowed_lateness_seconds)
    is_on_time = col("frontier").isNull() | (col("frontier") < closes_at)
    return (
        with_high_watermark(facts, initial_watermarks)
        .withColumn("window_start", window_start("occurred_at", MINUTE))
        .groupBy("match_id", "window_start")
        .agg(
            count_if(is_on_time).alias("events"),
            count_if(is_on_time & is_event_type("GOAL_SCORED")).alias("goals"),
            count_if(~is_on_time).alias("dropped_late"),
        )
    )
