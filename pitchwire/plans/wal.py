"""Parsing and analysis of gateway write-ahead logs (WAL): logged, broker-acknowledged and pending events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pitchwire.functions.json_fields import fragment, text, with_json_fields
from pitchwire.functions.times import parse_iso
from pitchwire.operators.joins import join_dimension
from pitchwire.operators.running import Order, count, running, total
from pitchwire.sources.topics import with_envelope

# Backlog size thresholds: yellow and red are inclusive, failover is exclusive.
YELLOW_ALERT_THRESHOLD = 100
RED_ALERT_THRESHOLD = 1_000
FAILOVER_THRESHOLD = 5_000

_LOGGED_EVENT_KEY = ["gateway_id", "event_id"]


def _log_order() -> Order:
    return Order.by_number("line_id", chunk_sizes=[8_192])


def parse_wal_entries(lines: DataFrame) -> DataFrame:
    """Add `status` and `event_id`. The ID is null for invalid entries: truncated, blank or unrecognised lines."""
    parsed = with_json_fields(
        lines, "line", status=text("status"), event_id=text("event_id")
    )
    return parsed.withColumn("event_id", expr("if(status IS NULL, NULL, event_id)"))


def pending_events(entries: DataFrame) -> DataFrame:
    """Return each gateway's unacknowledged events as envelopes, numbered in log order."""
    grouped = entries.filter("event_id IS NOT NULL").groupBy(*_LOGGED_EVENT_KEY)
    first_lines = grouped.agg(
        expr(
            "min_by(struct(line_id, line), line_id) FILTER (WHERE status = 'PENDING')"
        ).alias("first"),
        expr("bool_or(status = 'ACKNOWLEDGED')").alias("acknowledged"),
    )
    pending = first_lines.filter("first IS NOT NULL AND NOT acknowledged")
    pending = pending.selectExpr("gateway_id", "event_id AS logged_id", "first.*")
    numbered = running(pending, ["gateway_id"], _log_order(), replay_no=count())
    parsed = with_json_fields(
        numbered, "line", logged_at=text("timestamp"), event=fragment("event")
    )
    return (
        with_envelope(parsed, "event")
        .withColumns(
            {"event_id": col("logged_id"), "logged_at": parse_iso(col("logged_at"))}
        )
        .drop("logged_id", "line", "event")
    )


def unacknowledged_lines(entries: DataFrame) -> DataFrame:
    """Return the entries for each gateway's unacknowledged events, renumbered but otherwise unchanged."""
    acknowledged = entries.filter("status = 'ACKNOWLEDGED'").selectExpr(
        *_LOGGED_EVENT_KEY, "true AS settled"
    )
    candidates = entries.filter("event_id IS NOT NULL AND status != 'ACKNOWLEDGED'")
    unacknowledged = join_dimension(
        candidates, acknowledged.distinct(), *_LOGGED_EVENT_KEY
    ).filter("settled IS NULL")
    numbered = running(
        unacknowledged, ["gateway_id"], _log_order(), new_line_no=count()
    )
    return numbered.select("line_id", "gateway_id", "new_line_no", "event_id", "line")


def backlog_by_gateway(entries: DataFrame) -> DataFrame:
    """Compute each gateway's peak and final count of unacknowledged events, and the alert level reached."""
    logged_events = entries.groupBy(*_LOGGED_EVENT_KEY).agg(
        F.count("*").alias("lines"),
        expr("min(line_id) FILTER (WHERE status = 'PENDING')").alias("opened"),
        expr("min(line_id) FILTER (WHERE status = 'ACKNOWLEDGED')").alias("closed"),
        F.min("line_id").alias("first_line"),
    )
    # Emit +1 when an event is first logged and -1 when it is first acknowledged. Only the first delta holds the
    # line count; rows that never enter the backlog get a delta of 0 so that their lines are still counted.
    deltas = logged_events.selectExpr(
        "gateway_id",
        "event_id IS NULL AS skipped",
        """inline(CASE WHEN event_id IS NULL OR opened IS NULL OR closed < opened
                       THEN array((first_line AS line_id, 0 AS step, lines))
                       ELSE array((opened AS line_id, 1 AS step, lines),
                                  (closed AS line_id, -1 AS step, 0L AS lines)) END)""",
    ).filter("line_id IS NOT NULL")
    backlog = running(deltas, ["gateway_id"], _log_order(), pending=total(col("step")))
    level_sql = f"""CASE WHEN peak_pending > {FAILOVER_THRESHOLD} THEN 'FAILOVER' WHEN peak_pending >= {RED_ALERT_THRESHOLD} THEN 'RED'
                     WHEN peak_pending >= {YELLOW_ALERT_THRESHOLD} THEN 'YELLOW' ELSE 'GREEN' END"""
    gateway_stats = backlog.groupBy("gateway_id").agg(
        F.sum("lines").alias("lines"),
        expr("sum(if(skipped, lines, 0))").alias("skipped_lines"),
        F.max("pending").alias("peak_pending"),
        expr("min_by(line_id, (-pending, line_id)) FILTER (WHERE step = 1)").alias(
            "peak_line_id"
        ),
        F.sum("step").alias("final_pending"),
    )
    return gateway_stats.withColumn("level", expr(level_sql))


def reconcile_with_topic(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each logged event as SAFE, LOST (despite an ack), PENDING or WOULD_REPEAT (duplicated on replay)."""
    logged_events = (
        entries.filter("event_id IS NOT NULL AND status IN ('PENDING', 'ACKNOWLEDGED')")
        .groupBy(*_LOGGED_EVENT_KEY)
        .agg(expr("bool_or(status = 'ACKNOWLEDGED')").alias("acknowledged"))
    )
    topic_counts = events.groupBy("event_id").agg(F.count("*").alias("copies"))
    return logged_events.join(topic_counts, "event_id", "left").selectExpr(
        *_LOGGED_EVENT_KEY,
        "coalesce(copies, 0) AS topic_copies",
        """CASE WHEN copies IS NULL THEN if(acknowledged, 'LOST', 'PENDING')
                ELSE if(acknowledged, 'SAFE', 'WOULD_REPEAT') END AS verdict""",
    )
