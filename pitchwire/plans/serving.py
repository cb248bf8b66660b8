"""Serving queries for apps and partners: listings, match details, event pages, timelines and rankings."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    row_number,
    struct,
    to_date,
)

from pitchwire.domain.events import CARD_TYPES, GOAL_TYPES
from pitchwire.domain.routing import DEFAULT_ZONE
from pitchwire.functions.columns import map_lookup, fill_null
from pitchwire.functions.events import is_event_type
from pitchwire.functions.json_fields import integer, text
from pitchwire.functions.times import DAY, MINUTE
from pitchwire.functions.zones import valid_zone_or_default, to_local_time
from pitchwire.operators.copies import select_deduplicated_events, filter_by_match
from pitchwire.operators.joins import fan_out_join, join_dimension
from pitchwire.operators.running import Order, count, last_non_null, running
from pitchwire.plans.incidents import is_credited_goal, with_disallowed_flag
from pitchwire.plans.match_state import (
    accumulate_in_feed_order,
    match_results,
    result_facts,
)
from pitchwire.plans.payloads import INCIDENT_PLAYER, INCIDENT_PLAYER_FIELDS

LISTING_OF_STATUS = {
    "LIVE": "LIVE",
    "HALF_TIME": "LIVE",
    "SCHEDULED": "UPCOMING",
    "FINISHED": "FINISHED",
}
TIMELINE_TYPES = ("GOAL_SCORED", *CARD_TYPES, "SUBSTITUTION")
DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 200


def list_matches(
    fixtures: DataFrame, competition_id: str | None = None, status: str | None = None
) -> DataFrame:
    """List live, upcoming and finished matches per competition, numbered in schedule order.

    `status` filters to one listing: LIVE, UPCOMING or FINISHED.
    """
    listings = fixtures.withColumn(
        "listing", map_lookup("coalesce(status, 'SCHEDULED')", LISTING_OF_STATUS)
    )
    listings = listings.filter("listing IS NOT NULL")
    if competition_id is not None:
        listings = listings.filter(col("competition_id") == competition_id)
    if status is not None:
        if status not in LISTING_OF_STATUS.values():
            raise ValueError(
                f"status must be LIVE, UPCOMING or FINISHED, not {status!r}"
            )
        listings = listings.filter(col("listing") == status)
    numbered = running(
        listings,
        ["competition_id", "listing"],
        Order.by_time("scheduled_at", "match_id", chunk_seconds=[DAY]),
        list_position=count(),
        list_count=count().overall(),
    )
    return numbered.fillna(0, ["home_score", "away_score"]).select(
        "match_id",
        "competition_id",
        "listing",
        "list_position",
        "list_count",
        "scheduled_at",
        "home_team_name",
        "away_team_name",
        "home_score",
        "away_score",
    )


def match_details(
    events: DataFrame, fixtures: DataFrame, match_id: str | None = None
) -> DataFrame:
    """Return status and score for one or all matches from events (HOT tier), falling back to fixtures (WARM tier)."""
    if match_id is not None:
        events = filter_by_match(events, match_id)
        fixtures = fixtures.filter(col("match_id") == match_id)
    results = match_results(
        result_facts(events),
        events=count(),
        cards=count(is_event_type(*CARD_TYPES)),
        corners=count(is_event_type("CORNER_KICK")),
        last_event_id=last_non_null(col("event_id")),
    )
    return fixtures.join(
        results.select("match_id", struct("*").alias("hot")), "match_id", "full"
    ).selectExpr(
        "match_id",
        "if(hot IS NULL, 'WARM', 'HOT') AS tier",
        "coalesce(hot.status, status, 'SCHEDULED') AS status",
        "home_team_name",
        "away_team_name",
        *(
            f"coalesce(hot.{name}, {name}, 0) AS {name}"
            for name in ("home_score", "away_score")
        ),
        *(
            f"coalesce(hot.{name}, 0) AS {name}"
            for name in ("events", "cards", "corners")
        ),
        "hot.last_event_id",
    )


def page_filter(event_type: str | None, since_sequence: int, limit: int) -> Column:
    """Build the event filter for a page request. Raise ValueError if `limit` is out of range."""
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE_SIZE}, not {limit}")
    predicate = col("sequence_number") > since_sequence
    if event_type is not None:
        predicate &= is_event_type(event_type)
    return predicate


def paginate(
    events: DataFrame,
    event_type: str | None = None,
    since_sequence: int = 0,
    limit: int = DEFAULT_PAGE_SIZE,
    match_id: str | None = None,
) -> DataFrame:
    """Split events after `since_sequence` into pages of `limit`, with a next-page cursor, for one or all matches."""
    predicate = page_filter(event_type, since_sequence, limit)
    facts = select_deduplicated_events(
        filter_by_match(events, match_id),
        "match_id",
        "sequence_number",
        where=predicate,
    )
    # Sequence counters can reset, so a large match's sequence numbers may have either low or high cardinality.
    order = Order.by_number("sequence_number", "event_id", chunk_sizes=[4_096, 4])
    pages = (
        running(facts, ["match_id"], order, position=count())
        .groupBy("match_id", expr(f"(position - 1) DIV {limit} + 1").alias("page_no"))
        .agg(
            expr("sort_array(collect_list((sequence_number, event_id)))").alias("page")
        )
    )
    return pages.selectExpr(
        "match_id",
        "page_no",
        "size(page) AS events",
        "page[0].sequence_number AS first_sequence",
        "element_at(page, -1).sequence_number AS next_sequence",
        "page.event_id AS event_ids",
    )


def key_events(
    events: DataFrame, players: DataFrame, match_id: str | None = None
) -> DataFrame:
    """Build goal, card and substitution timelines for one or all matches, with player names and a `disallowed` flag."""
    facts = select_deduplicated_events(
        filter_by_match(events, match_id),
        "match_id",
        "event_type",
        "occurred_at",
        "sequence_number",
        where=is_event_type(*TIMELINE_TYPES, "GOAL_DISALLOWED"),
        **INCIDENT_PLAYER_FIELDS,
        match_minute=integer("match_minute"),
        added_time=integer("added_time"),
        side=text("team.side"),
        goal_event_id=text("original_goal_event_id"),
    ).withColumn("player_id", expr(INCIDENT_PLAYER))
    timeline = with_disallowed_flag(
        accumulate_in_feed_order(
            facts, timeline_no=count(~is_event_type("GOAL_DISALLOWED"))
        ),
        facts,
    )
    return join_dimension(
        timeline, players.selectExpr("player_id", "name AS player_name"), "player_id"
    ).select(
        "event_id",
        "match_id",
        "timeline_no",
        "event_type",
        "match_minute",
        fill_null("added_time", 0).alias("added_time"),
        "side",
        "player_name",
        "disallowed",
    )


def daily_feed(
    events: DataFrame,
    fixtures: DataFrame,
    event_type: str = "GOAL_SCORED",
    day: date | None = None,
) -> DataFrame:
    """Return events of one type across all matches, numbered chronologically within each day."""
    predicate = is_event_type(event_type)
    if day is not None:
        day_start = datetime.combine(day, time(), UTC)
        predicate &= (col("occurred_at") >= day_start) & (
            col("occurred_at") < day_start + timedelta(days=1)
        )
    facts = select_deduplicated_events(
        events,
        "match_id",
        "occurred_at",
        where=predicate,
        scorer_id=text("scorer.player_id"),
    )
    numbered = running(
        facts.withColumn("event_day", to_date("occurred_at")),
        ["event_day"],
        Order.by_time("occurred_at", "event_id", chunk_seconds=[MINUTE]),
        day_position=count(),
    )
    return numbered.join(fixtures, "match_id", "left").select(
        "event_id",
        "event_day",
        "day_position",
        "occurred_at",
        "match_id",
        "competition_id",
        "home_team_name",
        "away_team_name",
        "scorer_id",
    )


def rank_scorers(
    events: DataFrame, fixtures: DataFrame, players: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each competition's `top_n` scorers by credited goals, breaking ties by lowest player id."""
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        where=is_event_type(*GOAL_TYPES),
        player_id=text("scorer.player_id"),
        goal_type=text("goal_type"),
        goal_event_id=text("original_goal_event_id"),
    )
    goals = with_disallowed_flag(facts, facts).filter(
        is_credited_goal() & col("player_id").isNotNull()
    )
    goal_counts = (
        goals.join(fixtures, "match_id")
        .groupBy("competition_id", "player_id")
        .agg(F.count("*").alias("goals"))
    )
    # Spark also applies the row-number limit before the shuffle, which avoids a full sort of a large competition.
    rank = row_number().over(
        Window.partitionBy("competition_id").orderBy(desc("goals"), "player_id")
    )
    top_scorers = goal_counts.withColumn("scorer_rank", rank).filter(
        col("scorer_rank") <= top_n
    )
    return top_scorers.join(players, "player_id", "left").selectExpr(
        "competition_id", "player_id", "scorer_rank", "name AS player_name", "goals"
    )


def local_kickoffs(users: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return the scheduled matches of each user's followed teams, with kick-off in the user's time zone."""
    followers = users.select(
        "user_id",
        valid_zone_or_default("timezone", DEFAULT_ZONE).alias("zone"),
        explode(array_distinct("followed_teams")).alias("team_id"),
    )
    upcoming_matches = fixtures.filter(
        "status IS NULL OR status = 'SCHEDULED'"
    ).selectExpr(
        "match_id",
        "scheduled_at",
        "explode(array(home_team_id, away_team_id)) AS team_id",
    )
    followed_matches = (
        fan_out_join(followers, upcoming_matches, ["team_id"])
        .drop("team_id")
        .distinct()
    )
    return followed_matches.withColumn(
        "clock", to_local_time("scheduled_at", "zone")
    ).selectExpr(
        "user_id",
        "match_id",
        "zone",
        "date_format(clock, 'yyyy-MM-dd HH:mm') AS local_kickoff",
        "cast(timestampdiff(MINUTE, scheduled_at, clock) AS int) AS offset_minutes",
    )
