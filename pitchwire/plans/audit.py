"""Processing log audits: event status by stage, processing times, errors and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    to_date,
)

from pitchwire.domain.routing import PUSH_PRIORITY
from pitchwire.functions.columns import map_lookup
from pitchwire.functions.events import is_event_type, sent_at
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.gauges import compute_gauge_levels, aggregate_gauge_windows

STAGES = ("INGESTED", "ENRICHED", "NOTIFIED", "STORED")
# Per-event latency budget for each stage.
STAGE_BUDGET_MS = {"INGESTED": 50, "ENRICHED": 150, "NOTIFIED": 100}
# Stages that consume the topic, and the consumer lag (in pending events) that triggers an alert.
CONSUMER_STAGES = ("ENRICHED", "NOTIFIED", "STORED")
LAG_ALERT_THRESHOLD = 100


def stage_statuses(events: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest logged status of each stage for every event in the topic or the log."""
    latest_statuses = log.groupBy("event_id").agg(
        *(
            expr(
                f"max_by(status, (created_at, id)) FILTER (WHERE stage = '{stage}')"
            ).alias(stage.lower())
            for stage in STAGES
        ),
        count("*").alias("log_rows"),
        expr("count_if(status = 'RETRY')").alias("retries"),
    )
    topic_events = select_deduplicated_events(
        events, lit(True).alias("in_topic"), "event_type"
    )
    return topic_events.join(latest_statuses, "event_id", "full").fillna(
        {"in_topic": False, "log_rows": 0, "retries": 0}
    )


def summarise_log(log: DataFrame) -> DataFrame:
    """Summarise volume, processing time and the most frequent error per stage and status."""
    group_keys = ["stage", "status"]
    volumes = log.groupBy(*group_keys).agg(
        count("*").alias("log_rows"),
        count_distinct("event_id").alias("events"),
        avg("processing_time_ms").alias("mean_ms"),
        F.max("processing_time_ms").alias("max_ms"),
    )
    errors = (
        log.filter("error_message != ''")
        .groupBy(*group_keys, "error_message")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("errors"),
            expr("min_by(error_message, (-count, error_message)) AS top_error"),
        )
    )
    return volumes.join(errors, group_keys, "left").selectExpr(
        *group_keys,
        "log_rows",
        "events",
        "log_rows / sum(log_rows) OVER (PARTITION BY stage) AS stage_share",
        "mean_ms",
        "max_ms",
        "coalesce(errors, 0) AS with_error",
        "top_error",
    )


def count_budget_breaches(log: DataFrame) -> DataFrame:
    """Count events per day and stage whose processing time, including retries, exceeded the stage's budget."""
    timed_entries = log.filter(col("stage").isin(*STAGE_BUDGET_MS)).dropna(
        subset=["processing_time_ms", "created_at"]
    )
    return (
        timed_entries.groupBy("event_id", "stage")
        .agg(
            F.sum("processing_time_ms").alias("spent_ms"),
            to_date(F.min("created_at")).alias("log_day"),
        )
        .withColumn("budget_ms", map_lookup("stage", STAGE_BUDGET_MS))
        .groupBy("log_day", "stage", "budget_ms")
        .agg(
            count("*").alias("events"),
            expr("count_if(spent_ms > budget_ms)").alias("over_budget"),
            expr("count_if(spent_ms > budget_ms) / count(*)").alias("over_share"),
            F.max("spent_ms").alias("worst_ms"),
        )
    )


def lag_by_consumer(events: DataFrame, log: DataFrame) -> DataFrame:
    """Compute consumer lag (events sent but not yet logged) per stage and five-minute window.

    The log covers only some matches, so an event is included only if at least one stage logged it. Every stage is
    expected to process it (NOTIFIED only if it is notifiable), and it stays pending for any stage that never logs it.
    Windows continue while events are pending, up to the last log entry.
    """
    first_logged_exprs = (
        expr(f"min(created_at) FILTER (WHERE stage = '{stage}') AS {stage}")
        for stage in CONSUMER_STAGES
    )
    logged_events = (
        log.groupBy("event_id")
        .agg(*first_logged_exprs)
        .join(select_deduplicated_events(events, sent_at(), "event_type"), "event_id")
    )
    is_expected = (col("stage") != "NOTIFIED") | is_event_type(*PUSH_PRIORITY)
    lag_deltas = (
        logged_events.unpivot(
            ["sent_at", "event_type"], list(CONSUMER_STAGES), "stage", "reached_at"
        )
        .filter(coalesce(col("reached_at") > col("sent_at"), is_expected))
        .selectExpr("stage", "stack(2, sent_at, 1, reached_at, -1) AS (at, change)")
        .dropna()
    )
    end_times = (
        log.agg(F.max("created_at").alias("at"))
        .dropna()
        .withColumn("stage", explode(lit([*CONSUMER_STAGES])))
    )
    return aggregate_gauge_windows(
        compute_gauge_levels(lag_deltas, ["stage"], "at"),
        ["stage"],
        "at",
        until=end_times,
    ).selectExpr(
        "stage",
        "window_start",
        "peak AS peak_lag",
        "final AS final_lag",
        f"peak >= {LAG_ALERT_THRESHOLD} AS alert",
    )
