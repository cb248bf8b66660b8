"""Signal fusion: group stadium signals that describe the same fact and merge them into events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
    unix_micros,
    when,
)

from pitchwire.domain.signals import (
    CATEGORY_BY_SIGNAL,
    EVENT_TYPE_BY_CATEGORY,
    FUSION_WINDOW_SECONDS,
    MIN_CONFIDENCE,
    SOURCE_RANK,
    UNKNOWN_MATCH,
)
from pitchwire.functions.columns import map_lookup, fill_null
from pitchwire.functions.identifiers import correlation_id, time_ordered_id
from pitchwire.functions.json_fields import JsonField, integer, text, with_json_fields
from pitchwire.functions.times import MICROS_PER_SECOND, millis_between, add_seconds
from pitchwire.operators.anchored import assign_anchored_windows, with_window_start
from pitchwire.operators.joins import forward_asof_join

# Signals must match on these columns to be fused into one event.
FACT_KEY = ("match_id", "category", "match_minute")
GOAL_MINUTE_KEY = ("match_id", "match_minute")

IS_GOAL_LINE = "source = 'HAWK_EYE' AND signal_type = 'GOAL_LINE_CROSSED'"
IS_CODED_GOAL = "source = 'OPTA' AND signal_type = 'GOAL_SCORED'"

_EMIT_REASON = """
    CASE WHEN confident THEN 'HIGH_CONFIDENCE' WHEN size(sources) > 1 THEN 'MULTI_SOURCE' ELSE 'EXPIRED' END"""


def parse_signals(signals: DataFrame, **fields: JsonField) -> DataFrame:
    """Add the `FACT_KEY` columns, the mapped `event_type`, and any additional payload `fields`."""
    parsed = with_json_fields(
        signals,
        "payload",
        match_id=text("match_id"),
        match_minute=integer("match_minute"),
        card_type=text("card_type"),
        **fields,
    )
    category = map_lookup("signal_type", CATEGORY_BY_SIGNAL)
    event_types = {
        signal: EVENT_TYPE_BY_CATEGORY[category_name]
        for signal, category_name in CATEGORY_BY_SIGNAL.items()
    }
    return parsed.withColumns(
        {
            "match_id": fill_null("match_id", UNKNOWN_MATCH),
            "match_minute": fill_null("match_minute", 0),
            "category": coalesce(category, "signal_type"),
            "event_type": coalesce(
                when(category == "CARD", col("card_type")),
                map_lookup("signal_type", event_types),
                "signal_type",
            ),
            "confidence": fill_null("confidence", 1.0),
        }
    )


def group_signals(
    signals: DataFrame, window_seconds: int = FUSION_WINDOW_SECONDS
) -> DataFrame:
    """Parse signals and add the window start, `opened_at`. Each (`opened_at`, `FACT_KEY`) group forms one event."""
    return with_window_start(
        parse_signals(signals), FACT_KEY, "signal_at", window_seconds
    )


def with_certainty(
    grouped: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add `certain`: whether the signal's group has a high-confidence signal or at least two distinct sources."""
    group_key = ["opened_at", *FACT_KEY]
    is_certain = (F.max("confidence") >= min_confidence) | (
        F.min("source") < F.max("source")
    )
    return grouped.join(
        grouped.groupBy(*group_key).agg(is_certain.alias("certain")), group_key
    )


def fuse_signals(
    grouped: DataFrame, *primary_columns: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Aggregate each group from `group_signals` into one event with its provenance.

    The event's timestamp and ID derive from the earliest signal. Its type, operator and `primary_columns` come
    from the primary signal, which is the earliest one from the highest-priority source.
    """
    primary = struct(
        col("signal_id").alias("primary_signal_id"),
        col("source").alias("source_system"),
        "event_type",
        "operator_id",
        *primary_columns,
    )
    precedence = struct(
        map_lookup("source", SOURCE_RANK, len(SOURCE_RANK)), "signal_at", "signal_id"
    )
    events = grouped.groupBy(col("opened_at").alias("occurred_at"), *FACT_KEY).agg(
        expr("min(signal_id) FILTER (WHERE signal_at = opened_at)").alias(
            "first_signal_id"
        ),
        min_by(primary, precedence).alias("primary"),
        F.max("signal_at").alias("received_at"),
        F.max("confidence").alias("confidence"),
        sort_array(collect_set("source")).alias("sources"),
        count("*").alias("signals"),
    )
    return (
        events.select(
            "*",
            "primary.*",
            time_ordered_id("occurred_at", "first_signal_id").alias("event_id"),
            (col("confidence") >= min_confidence).alias("confident"),
        )
        .withColumns(
            {
                "correlation_id": correlation_id(
                    "event_id", "category", "match_minute"
                ),
                "emit_reason": expr(_EMIT_REASON),
            }
        )
        .drop("primary", "confident")
    )


def group_signals_eagerly(
    parsed: DataFrame,
    window_seconds: int = FUSION_WINDOW_SECONDS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Group rows from `parse_signals`, closing a window early on a high-confidence signal or a second source."""
    signals = parsed.select(
        *FACT_KEY,
        unix_micros("signal_at").alias("at"),
        "signal_id",
        "source",
        "confidence",
        (col("confidence") >= min_confidence).alias("confident"),
    )
    window_micros = window_seconds * MICROS_PER_SECOND
    return assign_anchored_windows(
        signals, FACT_KEY, window_micros, closes="confident", closes_on_change="source"
    ).selectExpr(
        *FACT_KEY,
        "timestamp_micros(at) AS signal_at",
        "signal_id",
        "source",
        "confidence",
        "confident",
        "opener.signal_id AS first_signal_id",
    )


def fuse_signals_eagerly(
    grouped: DataFrame, window_seconds: int = FUSION_WINDOW_SECONDS
) -> DataFrame:
    """Aggregate each group from `group_signals_eagerly` into one event with its earliest possible emit time."""
    events = grouped.groupBy("first_signal_id", *FACT_KEY).agg(
        F.min("signal_at").alias("occurred_at"),
        F.max("signal_at").alias("emitted_at"),
        count("*").alias("signals"),
        sort_array(collect_set("source")).alias("sources"),
        bool_or("confident").alias("confident"),
    )
    expiry = when(
        col("emit_reason") == "EXPIRED", add_seconds("occurred_at", window_seconds)
    )
    return (
        events.withColumn("emit_reason", expr(_EMIT_REASON))
        .withColumn("emitted_at", coalesce(expiry, "emitted_at"))
        .drop("confident")
    )


def corroboration_by_source(grouped: DataFrame) -> DataFrame:
    """Compute the cross-source confirmation rate and mean lag from an event's first signal, per gateway and source."""
    event_key = ["opened_at", *FACT_KEY]
    contributions = grouped.groupBy(*event_key, "gateway_id", "source").agg(
        count("*").alias("signals"),
        F.min(millis_between("opened_at", "signal_at")).alias("lag_ms"),
    )
    # Each window partition has at most one row per gateway and source, regardless of signal volume.
    event_window = f"OVER (PARTITION BY {', '.join(event_key)})"
    return (
        contributions.withColumn(
            "confirmed",
            expr(f"min(source) {event_window} < max(source) {event_window}"),
        )
        .groupBy("gateway_id", "source")
        .agg(
            F.sum("signals").alias("signals"),
            count("*").alias("events"),
            count_if("confirmed").alias("corroborated"),
            expr("count_if(confirmed) / count(*)").alias("corroborated_share"),
            avg("lag_ms").alias("mean_lag_ms"),
        )
    )


def goal_signals(crossings: DataFrame, coded_goals: DataFrame) -> DataFrame:
    """Union and parse the goal-line and operator-coded goal feeds. Also supports streaming DataFrames."""
    unioned = crossings.withColumn("is_coded", lit(False)).unionByName(
        coded_goals.withColumn("is_coded", lit(True))
    )
    parsed = parse_signals(unioned, scorer_id=text("data.scorer.player_id"))
    return parsed.select(
        "signal_id", *GOAL_MINUTE_KEY, "signal_at", "scorer_id", "is_coded"
    )


def confirm_goal_line_signals(
    goals: DataFrame, window_seconds: int = FUSION_WINDOW_SECONDS
) -> DataFrame:
    """Join each goal-line signal from `goal_signals` to the next coded goal for its match minute within the window."""
    columns = ["signal_id", *GOAL_MINUTE_KEY, "signal_at"]
    matched = forward_asof_join(
        goals.filter("NOT is_coded").select(*columns),
        goals.filter("is_coded").select(*columns, "scorer_id"),
        on=GOAL_MINUTE_KEY,
        at="signal_at",
        tie="signal_id",
        seconds=window_seconds,
        name="coded",
    )
    return matched.select(
        *columns,
        col("coded.signal_id").alias("coded_signal_id"),
        millis_between("signal_at", "coded.signal_at").alias("delay_ms"),
        "coded.scorer_id",
    )
