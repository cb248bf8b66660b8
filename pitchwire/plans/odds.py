"""Odds triggers and betting market states derived from match events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from pitchwire.domain.routing import (
    AFFECTED_MARKETS,
    DEFAULT_MARKETS,
    EVENT_CATALOG,
    MARKET_STATE_TRANSITIONS,
    ODDS_PRIORITY,
    SUSPENDING_PRIORITY,
)
from pitchwire.functions.columns import map_lookup
from pitchwire.functions.events import is_event_type
from pitchwire.functions.times import FIVE_MINUTES, MICROS_PER_SECOND
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.running import Order, count, last_non_null, running
from pitchwire.plans.match_state import pitch_order


def affected_markets() -> Column:
    return map_lookup("event_type", AFFECTED_MARKETS, DEFAULT_MARKETS)


def odds_triggers(events: DataFrame, with_payload: bool = True) -> DataFrame:
    """Return one trigger per event that affects odds, with its priority, affected markets and suspension flag."""
    payload_cols = ["event_data"] if with_payload else []
    renamed = events.withColumnsRenamed(
        {"occurred_at": "triggered_at", "data": "event_data"}
    )
    facts = select_deduplicated_events(
        renamed,
        "event_type",
        "match_id",
        "triggered_at",
        *payload_cols,
        where=is_event_type(*ODDS_PRIORITY),
    )
    priority = map_lookup("event_type", ODDS_PRIORITY)
    return facts.select(
        "event_id",
        "event_type",
        "match_id",
        "triggered_at",
        priority.alias("priority"),
        affected_markets().alias("affected_markets"),
        (priority == SUSPENDING_PRIORITY).alias("suspend_markets"),
        *payload_cols,
    )


def queue_by_market(events: DataFrame) -> DataFrame:
    """Fan out triggers to one queue per match and market, ordered by priority and then event time."""
    entries = odds_triggers(events, with_payload=False).selectExpr(
        "event_id",
        "explode(affected_markets) AS market",
        "match_id",
        "priority",
        "suspend_markets AS suspend",
        "triggered_at AS occurred_at",
    )
    time_order = pitch_order()
    order = Order(
        ("priority", *time_order.columns),
        tuple(struct("priority", chunk) for chunk in time_order.chunks),
    )
    return running(entries, ["match_id", "market"], order, queue_position=count())


def market_state_intervals(events: DataFrame) -> DataFrame:
    """Group each match's consecutive events with the same market state into intervals that end when the next starts."""
    facts = select_deduplicated_events(
        events,
        "match_id",
        "occurred_at",
        map_lookup("event_type", MARKET_STATE_TRANSITIONS).alias("state"),
        where=is_event_type(*MARKET_STATE_TRANSITIONS),
    )
    # Gaps and islands: the running count of events in other states is constant within a run, so it identifies the run.
    states = sorted(set(MARKET_STATE_TRANSITIONS.values()))
    other_state_counts = {
        f"not_{state}": count(col("state") != state) for state in states
    }
    run_id = expr(
        "CASE state "
        + " ".join(f"WHEN '{state}' THEN not_{state}" for state in states)
        + " END"
    )
    intervals = (
        running(
            facts, ["match_id"], pitch_order(), position=count(), **other_state_counts
        )
        .groupBy("match_id", "state", run_id.alias("run"))
        .agg(
            expr("min((position, event_id, occurred_at))").alias("first"),
            F.count("*").alias("events"),
        )
        .selectExpr(
            "*",
            "-unix_micros(first.occurred_at) AS time_back",
            "-first.position AS position_back",
        )
    )
    with_end_times = running(
        intervals,
        ["match_id"],
        Order.by_number(
            "time_back", "position_back", chunk_sizes=[FIVE_MINUTES * MICROS_PER_SECOND]
        ),
        from_end=count(),
        spans=count().overall(),
        ended_at=last_non_null(col("first.occurred_at")).before(),
    )
    return with_end_times.selectExpr(
        "match_id",
        "spans - from_end + 1 AS span_no",
        "state",
        "first.event_id AS opened_by",
        "first.occurred_at AS started_at",
        "ended_at",
        "events",
    )


def label_from_catalog(events: DataFrame) -> DataFrame:
    """Label each event with the catalog's priority, notification flag and odds impact for its type."""

    def lookup_field(index: int, default: bool | None = None) -> Column:
        return map_lookup(
            "event_type",
            {name: row[index] for name, row in EVENT_CATALOG.items()},
            default,
        )

    facts = select_deduplicated_events(events, "match_id", "event_type")
    return facts.withColumns(
        {
            "priority": lookup_field(0),
            "notify": lookup_field(1, False),
            "odds_impact": lookup_field(2),
        }
    )
