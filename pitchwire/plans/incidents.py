"""Links between events: disallowed goals, video reviews, causation and correlation chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from pitchwire.domain.events import GOAL_TYPES
from pitchwire.functions.columns import null_if_empty
from pitchwire.functions.events import is_event_type
from pitchwire.functions.json_fields import text
from pitchwire.functions.times import millis_between
from pitchwire.operators.copies import select_deduplicated_events, keep_payloads_where
from pitchwire.operators.joins import forward_asof_join
from pitchwire.operators.lineage import resolve_roots
from pitchwire.sources.folders import materialize

VIDEO_REVIEW_TYPES = ("VAR_REVIEW_STARTED", "VAR_DECISION")
LONGEST_REVIEW_SECONDS = 600


def with_disallowed_flag(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Drop GOAL_DISALLOWED rows and set `disallowed` on goals referenced by `goal_event_id` in `facts`."""
    disallowed_goals = facts.filter(is_event_type("GOAL_DISALLOWED")).selectExpr(
        "match_id", "goal_event_id AS event_id", "true AS named"
    )
    joined = df.filter(~is_event_type("GOAL_DISALLOWED")).join(
        disallowed_goals.distinct(), ["match_id", "event_id"], "left"
    )
    return joined.withColumn(
        "disallowed", is_event_type("GOAL_SCORED") & col("named").isNotNull()
    ).drop("named")


def is_credited_goal() -> Column:
    """Return a predicate for goals credited to the scorer, excluding own goals and disallowed goals."""
    return expr(
        "event_type = 'GOAL_SCORED' AND NOT disallowed AND goal_type IS DISTINCT FROM 'OWN_GOAL'"
    )


def link_disallowed_goals(events: DataFrame) -> DataFrame:
    """Join each GOAL_DISALLOWED event to the original goal in the same match and compute the time between them."""
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        "occurred_at",
        where=is_event_type(*GOAL_TYPES),
        goal_event_id=text("original_goal_event_id"),
        reason=text("reason"),
        scorer_id=text("scorer.player_id"),
        side=text("team.side"),
    )
    goals = facts.filter(is_event_type("GOAL_SCORED")).selectExpr(
        "match_id",
        "event_id AS goal_event_id",
        "struct(scorer_id, occurred_at, side) AS goal",
    )
    return (
        facts.filter(is_event_type("GOAL_DISALLOWED"))
        .join(goals, ["match_id", "goal_event_id"], "left")
        .select(
            "event_id",
            "match_id",
            "goal_event_id",
            "reason",
            expr("goal IS NOT NULL AS found"),
            "goal.scorer_id",
            millis_between("goal.occurred_at", "occurred_at").alias("stood_ms"),
            expr("side = goal.side AS same_side"),
        )
    )


def review_facts(events: DataFrame, *columns: Column) -> DataFrame:
    """Select the input columns for `pair_reviews`, keeping all event types because any event can be reviewed."""
    return select_deduplicated_events(
        keep_payloads_where(events, is_event_type(*VIDEO_REVIEW_TYPES)),
        "match_id",
        "event_type",
        "occurred_at",
        *columns,
        review_type=text("review_type"),
        original_event_id=text("original_event_id"),
        decision=text("decision"),
    )


def pair_reviews(
    facts: DataFrame,
    incidents: DataFrame,
    tolerance_seconds: int = LONGEST_REVIEW_SECONDS,
) -> DataFrame:
    """Join each video review in `facts` to its first decision and to the reviewed event's type in `incidents`."""
    join_keys = ["match_id", "original_event_id"]
    review_starts = facts.filter(is_event_type("VAR_REVIEW_STARTED")).select(
        "event_id", *join_keys, "occurred_at", "review_type"
    )
    decisions = facts.filter(is_event_type("VAR_DECISION")).select(
        "event_id", *join_keys, "occurred_at", "decision"
    )
    incident_types = incidents.selectExpr(
        "match_id", "event_id AS original_event_id", "event_type AS reviewed_type"
    )
    paired_reviews = forward_asof_join(
        review_starts,
        decisions,
        on=join_keys,
        at="occurred_at",
        tie="event_id",
        seconds=tolerance_seconds,
        name="ruling",
    )
    return paired_reviews.join(incident_types, join_keys, "left").select(
        "event_id",
        "match_id",
        "review_type",
        "original_event_id",
        "reviewed_type",
        col("ruling.event_id").alias("decision_event_id"),
        "ruling.decision",
        millis_between("occurred_at", "ruling.occurred_at").alias("review_ms"),
    )


def resolve_root_causes(events: DataFrame) -> DataFrame:
    """Resolve each event to the root of its causation chain.

    `state` is ROOTED if the root has no cause, BROKEN if it references a missing event, and CYCLE if the chain loops.
    """
    facts = select_deduplicated_events(
        events, "event_type", null_if_empty("metadata.causation_id").alias("cause")
    )
    facts = materialize(facts, "causes")
    edges = facts.filter("cause IS NOT NULL").selectExpr(
        "event_id AS node", "cause AS parent"
    )
    valid_edges = edges.join(
        facts.selectExpr("event_id AS parent"), "parent", "left_semi"
    )
    resolved = resolve_roots(valid_edges).toDF("event_id", "root_event_id", "depth")

    root_lookup = facts.selectExpr(
        "event_id AS root_event_id",
        "event_type AS root_type",
        "if(cause IS NULL, 'ROOTED', 'BROKEN') AS state",
    )
    root_events = root_lookup.selectExpr(
        "*", "root_event_id AS event_id", "0 AS depth"
    ).join(resolved, "event_id", "left_anti")
    return (
        resolved.join(root_lookup, "root_event_id", "left")
        .fillna({"state": "CYCLE"})
        .unionByName(root_events)
        .select("event_id", "state", "root_event_id", "root_type", "depth")
    )


def build_correlation_chains(events: DataFrame) -> DataFrame:
    """Group events by match and correlation ID into chains ordered by event time."""
    correlation_id = col("metadata.correlation_id")
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        "occurred_at",
        correlation_id.alias("correlation_id"),
        where=correlation_id != "",
    )
    chains = facts.groupBy("match_id", "correlation_id").agg(
        expr("sort_array(collect_list((occurred_at, event_id, event_type)))").alias(
            "chain"
        ),
        count("*").alias("events"),
        F.min("occurred_at").alias("started_at"),
        F.max("occurred_at").alias("ended_at"),
    )
    return chains.select(
        "match_id",
        "correlation_id",
        "events",
        col("chain.event_id").alias("event_ids"),
        col("chain.event_type").alias("event_types"),
        "started_at",
        millis_between("started_at", "ended_at").alias("span_ms"),
    )
