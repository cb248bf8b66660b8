"""Broker records: validating, decoding, loading and republishing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    hour,
    inline,
    lit,
    substr,
    to_date,
    when,
)

from pitchwire.domain import avro_schemas
from pitchwire.domain.schemas import BUILT_IN_SCHEMAS, EventSchemas
from pitchwire.functions.json_fields import (
    pushdown_barrier,
    fragment,
    integer,
    number,
    text,
    with_json_fields,
)
from pitchwire.functions.times import millis_between, month_key, parse_iso
from pitchwire.functions.validation import with_violations
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.running import Order, count, running
from pitchwire.sources.avro import from_avro
from pitchwire.sources.topics import ENVELOPE_COLUMNS, EVENT_TIMES, is_avro, record_text

# A record is loaded into the analytics store only if these required fields parse to non-null values.
IS_LOADABLE = " AND ".join(
    f"{name} IS NOT NULL"
    for name in ("event_id", "event_type", "match_id", "occurred_at", "received_at")
)

_GOAL_FIELDS = {
    "scorer_id": text("scorer.player_id"),
    "scorer_name": text("scorer.name"),
    "assist_id": text("assist.player_id"),
    "assist_type": text("assist.assist_type"),
    "side": text("team.side"),
    "match_minute": integer("match_minute"),
    "home_after": integer("score_after.home"),
    "away_after": integer("score_after.away"),
    "goal_type": text("goal_type"),
    "x": number("coordinates.x"),
    "y": number("coordinates.y"),
    "expected_goals": number("expected_goals"),
}
_MAX_MILLIS = (2**63 - 1) // 1000


def route_records(
    records: DataFrame, schemas: EventSchemas = BUILT_IN_SCHEMAS
) -> DataFrame:
    """Validate records and add their `route`: AVRO, CORRUPT (not a JSON object), INVALID or VALID."""
    json_route = expr(
        "CASE WHEN violations IS NULL THEN 'CORRUPT' WHEN size(violations) > 0 THEN 'INVALID' ELSE 'VALID' END"
    )
    validated = with_violations(
        records, record_text(), schemas.envelope, schemas.payloads
    )
    return validated.withColumn("route", when(is_avro(), "AVRO").otherwise(json_route))


def rejection_reasons() -> Column:
    """Return the error messages for a dead-lettered row from `route_records`."""
    return expr(
        "coalesce(violations.message, array('the value is not one complete JSON object'))"
    )


def revalidate_dead_letters(
    dead_letters: DataFrame, published: DataFrame, schemas: EventSchemas
) -> DataFrame:
    """Revalidate dead-letter records and add their `old_error_paths` and `outcome`.

    A record that is now valid is REPLAYED if it is the first for an event not already in `published`,
    and otherwise a DUPLICATE. The others stay INVALID or CORRUPT.
    """
    old_paths = expr("coalesce(violations.path, array())").alias("old_error_paths")
    routed = route_records(
        dead_letters.select("*", old_paths).drop("violations"), schemas
    )
    valid_records = routed.filter("route = 'VALID'").select("event_id", "record_id")
    first_per_event = valid_records.groupBy("event_id").agg(
        F.min("record_id").alias("record_id")
    )
    to_replay = first_per_event.join(
        published.select("event_id").distinct(), "event_id", "left_anti"
    )
    outcome_sql = "CASE WHEN due THEN 'REPLAYED' WHEN route = 'VALID' THEN 'DUPLICATE' ELSE route END"
    flagged = routed.join(
        to_replay.selectExpr("record_id", "true AS due"), "record_id", "left"
    )
    return flagged.withColumn("outcome", expr(outcome_sql)).drop("due")


def list_violations(records: DataFrame) -> DataFrame:
    """Return one row per JSON record and invalid field, with the first rule that the field violates."""
    violations = with_violations(records, record_text()).select(
        "record_id", "event_type", inline("violations")
    )
    return violations.select("record_id", "path", "rule", "event_type", "message")


def summarise_dead_letters(records: DataFrame) -> DataFrame:
    """Count violations per event type, field and rule, with first and last seen times and an example record.

    A record that is not a JSON object is counted under the path `$` and the rule `parse`.
    """
    parse_violation = "array(('$' AS path, 'parse' AS rule, '' AS message))"
    validated = with_violations(records.filter(~is_avro()), record_text())
    return (
        validated.selectExpr(
            "record_id",
            "appended_at",
            "event_type",
            f"inline(coalesce(violations, {parse_violation}))",
        )
        .groupBy("event_type", "path", "rule")
        .agg(
            F.count("*").alias("records"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
            F.min("record_id").alias("example_record_id"),
        )
    )


def compute_partition_stats(records: DataFrame) -> DataFrame:
    """Compute each topic partition's size, most frequent key, and number of keys also found in another partition.

    Ordering is only guaranteed within a partition, so a split key means a match's events can arrive out of order.
    """
    key_stats = records.groupBy("partition_no", "record_key").agg(
        F.count("*").alias("records"),
        expr("sum(coalesce(length(record_value), 0))").alias("bytes"),
    )
    return (
        key_stats.withColumn(
            "partitions", expr("count(record_key) OVER (PARTITION BY record_key)")
        )
        .groupBy("partition_no")
        .agg(
            F.sum("records").alias("records"),
            F.sum("bytes").alias("bytes"),
            F.count("record_key").alias("keys"),
            expr("count_if(partitions > 1)").alias("split_keys"),
            expr("min_by(record_key, (-records, record_key))").alias("heaviest_key"),
            expr("max(records) / sum(records)").alias("heaviest_key_share"),
        )
    )


def analytics_rows(records: DataFrame) -> DataFrame:
    """Parse every record into the analytics event table schema. Filter on IS_LOADABLE to select the rows to load."""
    fields = {
        "event_id": text("event_id"),
        "event_type": text("event_type"),
        "match_id": text("match_id"),
        "competition_id": text("competition.id"),
        **{name: text(name) for name in EVENT_TIMES},
        "sequence_number": integer("sequence_number", width="bigint"),
        "data": fragment("data"),
        "source_system": text("source.system"),
        "source_confidence": number("source.confidence"),
    }
    parsed = with_json_fields(records, record_text(), **fields)
    return parsed.withColumns(
        {name: parse_iso(col(name)) for name in EVENT_TIMES}
    ).select(
        "record_id",
        *fields,
        to_date("occurred_at").alias("occurred_date"),
        millis_between("occurred_at", "received_at").alias("processing_latency_ms"),
        hour("occurred_at").alias("hour_of_day"),
        month_key("occurred_at").alias("occurred_month"),
    )


def decode_avro_envelopes(records: DataFrame) -> DataFrame:
    """Decode the envelope of every Avro record. Corrupt records are kept, with `decoded` set to false."""
    timestamp_exprs = (
        f"timestamp_millis(if(event.{name} BETWEEN -{_MAX_MILLIS} AND {_MAX_MILLIS}, event.{name}, NULL)) AS {name}"
        for name in EVENT_TIMES
    )
    return _avro_events(records).selectExpr(
        "record_id",
        "event IS NOT NULL AS decoded",
        "event.event_id",
        "event.event_type",
        "event.event_version",
        "event.match_id",
        "event.competition.id AS competition_id",
        *timestamp_exprs,
        "event.sequence_number",
        "event.source.system AS source_system",
        "event.source.confidence",
        "event.source.stadium_gateway_id AS gateway_id",
        "length(event.data) AS data_bytes",
        "event.metadata.idempotency_key",
        "event.metadata.causation_id",
        "event.metadata.ttl_seconds",
    )


def decode_avro_goals(records: DataFrame) -> DataFrame:
    """Decode Avro goal events into a common schema, whether their payload is Avro or JSON."""
    is_json = expr("substring(event.data, 1, 1) = X'7B'")
    goals = _avro_events(records).filter("event.event_type = 'GOAL_SCORED'")
    goals = goals.withColumn(
        "goal", from_avro(when(~is_json, col("event.data")), avro_schemas.GOAL)
    )
    json_text = when(is_json, expr("try_validate_utf8(cast(event.data AS string))"))
    return with_json_fields(goals, json_text, **_GOAL_FIELDS).select(
        "record_id",
        "event.event_id",
        "event.match_id",
        when(is_json, "JSON").otherwise("AVRO").alias("encoding"),
        *(
            coalesce(name, f"goal.{field.paths[0]}").alias(name)
            for name, field in _GOAL_FIELDS.items()
        ),
    )


def _avro_events(records: DataFrame) -> DataFrame:
    body = substr("record_value", lit(avro_schemas.FRAMING_BYTES + 1))
    event = pushdown_barrier(from_avro(body, avro_schemas.ENVELOPE))
    return records.filter(is_avro()).select("record_id", event.alias("event"))


def replay_events(events: DataFrame) -> DataFrame:
    """Return deduplicated events with a new publish time and a `key_position` giving their arrival order per match."""
    facts = select_deduplicated_events(
        events,
        *(
            name
            for name in ENVELOPE_COLUMNS
            if name not in ("event_id", "published_at")
        ),
    )
    numbered = running(
        facts,
        ["match_id"],
        Order.by_time("received_at", "event_id"),
        key_position=count(),
    )
    return numbered.withColumn("published_at", current_timestamp())
