"""Stadium gateway processing of fused events: envelopes, sequencing, deduplication, validation and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct

from pitchwire.domain.events import DEFAULT_TTL_SECONDS
from pitchwire.domain.schemas import ENVELOPE, record
from pitchwire.domain.signals import DEDUP_TTL_SECONDS
from pitchwire.functions.columns import map_lookup, null_if_empty, fill_null
from pitchwire.functions.identifiers import idempotency_key
from pitchwire.functions.json_fields import object_text, text, with_json_fields
from pitchwire.functions.validation import with_violations
from pitchwire.operators.anchored import deduplicate_within_ttl
from pitchwire.operators.running import Order, count, running
from pitchwire.plans.signals import fuse_signals
from pitchwire.sources.topics import ENVELOPE_COLUMNS

COUNTER_OF_OUTCOME = {
    "PUBLISHED": "produced",
    "DUPLICATE": "deduplicated",
    "INVALID": "validation_failed",
}

# Envelope fields that depend on source input. The gateway generates the rest, so they need no validation.
_REPORTED_FIELDS = record(
    **{name: ENVELOPE.fields[name] for name in ("event_id", "event_type", "source")}
)


def canonical_events(grouped_signals: DataFrame) -> DataFrame:
    """Fuse grouped signals into event envelopes, leaving `sequence_number` and `published_at` null."""
    events = with_json_fields(
        fuse_signals(grouped_signals, "gateway_id", "payload"),
        "payload",
        data=object_text("data"),
        causation_id=text("causation_id"),
        scorer=text("data.scorer.player_id"),
        player=text("data.player.player_id"),
    )
    key_columns = [
        *map(col, ("match_id", "event_type", "match_minute")),
        coalesce(null_if_empty("scorer"), "player"),
    ]
    envelope = {
        "event_version": lit(1),
        "competition": expr(
            "cast(NULL AS struct<id: string, name: string, matchday: int>)"
        ),
        "published_at": expr("cast(NULL AS timestamp)"),
        "sequence_number": expr("cast(NULL AS bigint)"),
        "source": expr(
            """struct(source_system AS system, operator_id, confidence,
                      cast(NULL AS string) AS stadium_gateway_id, sources AS corroborating_sources)"""
        ),
        "data": fill_null("data", "{}"),
        "metadata": struct(
            idempotency_key(*key_columns).alias("idempotency_key"),
            "correlation_id",
            "causation_id",
            lit(DEFAULT_TTL_SECONDS).alias("ttl_seconds"),
        ),
    }
    return events.withColumns(envelope).select(
        "first_signal_id", "gateway_id", *ENVELOPE_COLUMNS
    )


def assign_sequence_numbers(
    events: DataFrame, last_sequence_numbers: DataFrame | None = None
) -> DataFrame:
    """Assign `sequence_number` within each match, resuming from `last_sequence_numbers` or starting at 1."""
    order = Order.by_time("occurred_at", "first_signal_id")
    return running(
        events,
        ["match_id"],
        order,
        start=last_sequence_numbers,
        sequence_number=count(),
    )


def deduplicate_events(
    events: DataFrame,
    accepted_keys: DataFrame | None = None,
    ttl_seconds: int = DEDUP_TTL_SECONDS,
) -> DataFrame:
    """Deduplicate events by idempotency key. See `deduplicate_within_ttl` for the output schema."""
    dedup_key = col("metadata.idempotency_key")
    return deduplicate_within_ttl(
        events, dedup_key, "occurred_at", "first_signal_id", ttl_seconds, accepted_keys
    )


def classify_outcomes(events: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Add `violations` and `outcome`: DUPLICATE if absent from `deduplicated`, otherwise INVALID or PUBLISHED.

    Deduplication precedes validation, so an invalid event still suppresses later events with the same key.
    """
    outcome_sql = """CASE WHEN first_report IS NULL THEN 'DUPLICATE'
                      WHEN size(violations) = 0 THEN 'PUBLISHED' ELSE 'INVALID' END"""
    envelope_sql = "to_json(struct(event_id, event_type, struct(source.system, source.confidence) AS source))"
    reported_json = concat(
        lit('{"data":'), "data", lit(","), expr(f"substr({envelope_sql}, 2)")
    )
    validated = with_violations(events, reported_json, _REPORTED_FIELDS).join(
        deduplicated, "first_signal_id", "left"
    )
    return validated.withColumn("outcome", expr(outcome_sql)).drop("first_report")


def count_traffic(signals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count received signals by source and type, and events by outcome and type."""
    signal_rows = signals.selectExpr(
        "'received' AS counter", "source AS label", "signal_type AS event_type"
    )
    outcome_rows = outcomes.select(
        map_lookup("outcome", COUNTER_OF_OUTCOME), lit(""), "event_type"
    )
    return (
        signal_rows.union(outcome_rows)
        .groupBy(*signal_rows.columns)
        .agg(F.count("*").alias("total"))
    )
