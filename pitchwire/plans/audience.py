"""Audience segmentation, notification routing and reach estimation.

An event targets users at two scopes. Match scope covers users who follow a team or the competition, or have a
bet on the match; player scope covers users who follow the player or have them in a fantasy roster. Events are
always aggregated by match and scope before they are joined to users.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    row_number,
    struct,
    when,
    xxhash64,
)

from pitchwire.domain.events import CARD_TYPES, GOAL_TYPES
from pitchwire.domain.routing import (
    ALLOWED_TYPES_BY_LEVEL,
    DEFAULT_LANGUAGE,
    DEFAULT_NOTIFICATION_LEVEL,
    MATCH_SEGMENTS,
    MAX_NOTIFICATIONS_PER_MATCH,
    PLAYER_SEGMENTS,
    PUSH_PRIORITY,
    SEGMENT_COLUMNS,
)
from pitchwire.functions.columns import map_lookup, fill_null, sql_literal
from pitchwire.functions.events import is_event_type, sent_at
from pitchwire.functions.json_fields import text
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import (
    fan_out_join,
    collect_pushdown_keys,
    repartition_with_salt,
    join_dimension,
)
from pitchwire.plans.incidents import is_credited_goal, with_disallowed_flag
from pitchwire.sources.folders import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REACH_SKETCH_BITS = 14

_MATCH_SUBJECTS = """array(
    ('BETTOR' AS segment, match_id AS subject), ('COMPETITION' AS segment, competition_id AS subject),
    ('TEAM' AS segment, home_team_id AS subject), ('TEAM' AS segment, away_team_id AS subject))"""
_PLAYER_SUBJECTS = "array({})".format(
    ", ".join(
        f"('{segment}' AS segment, player_id AS subject)" for segment in PLAYER_SEGMENTS
    )
)
# Encode segment sets as bitmasks, which Spark can aggregate in place.
_SEGMENT_BITS = {
    segment: 1 << position for position, segment in enumerate(sorted(SEGMENT_COLUMNS))
}


def explode_user_interests(
    users: DataFrame, segments: Iterable[str] = tuple(SEGMENT_COLUMNS)
) -> DataFrame:
    """Return one row per user, segment and followed `subject`, with the user's `level` and `language`."""
    map_entries = ", ".join(
        f"'{segment}', {SEGMENT_COLUMNS[segment]}" for segment in segments
    )
    user_segments = users.select(
        "user_id",
        fill_null("notification_level", DEFAULT_NOTIFICATION_LEVEL).alias("level"),
        fill_null("language", DEFAULT_LANGUAGE).alias("language"),
        expr(f"explode(map({map_entries}))").alias("segment", "subjects"),
    )
    return (
        user_segments.withColumn("subject", explode("subjects"))
        .drop("subjects")
        .filter("subject IS NOT NULL")
    )


def prefilter_users(
    users: DataFrame, events: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """For small event batches, keep only users who follow a related subject to avoid shuffling the rest."""
    subjects = collect_pushdown_keys(
        _explode_by_subject(_explode_by_scope(events), fixtures).select("subject")
    )
    if subjects is None:
        return users
    subjects_sql = f"cast({sql_literal(subjects)} AS array<string>)"
    return users.filter(
        " OR ".join(
            f"arrays_overlap({column}, {subjects_sql})"
            for column in SEGMENT_COLUMNS.values()
        )
    )


def route_notifications(
    events: DataFrame,
    fixtures: DataFrame,
    users: DataFrame,
    sent_counts: DataFrame | None = None,
    limit: int = MAX_NOTIFICATIONS_PER_MATCH,
    keep: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Return one row per event and recipient; users get the first `limit` events per match that their level allows.

    `sent_counts` holds the `sent` count per match and user from earlier loads. `keep` materializes reused
    intermediate results: "offers" (the candidate events per scope) and "audiences" (their audience sizes).
    """
    # Every user in a scope is at the limit after its first `limit` events, so pruning later events does not change
    # the result. It bounds the fan-out and each user's array size regardless of how many events a match has.
    scope_keys = ["match_id", "player_id", "level"]
    event_rank = row_number().over(
        Window.partitionBy(*scope_keys).orderBy("sent_at", "event_id")
    )
    candidates = (
        _explode_by_level(_explode_by_scope(events))
        .withColumn("place", event_rank)
        .filter(col("place") <= limit)
        .groupBy(*scope_keys)
        .agg(
            expr("sort_array(collect_list((sent_at, event_id, event_type)))").alias(
                "events"
            )
        )
    )
    candidates = keep(candidates, "offers")
    audience_sizes = keep(
        _count_user_join_rows(candidates, fixtures, users), "audiences"
    )
    candidate_struct = struct(
        map_lookup("segment", _SEGMENT_BITS).alias("bit"), "events"
    )
    joined = _join_users(candidates, fixtures, users, "level", counted=audience_sizes)
    joined = joined.select(
        "match_id", "user_id", "language", candidate_struct.alias("offer")
    )
    grouped = repartition_with_salt(
        joined, "match_id", "user_id", members_by_match(audience_sizes)
    ).groupBy("part", "match_id", "user_id")
    user_candidates = grouped.agg(
        F.max("language").alias("language"), collect_list("offer").alias("offers")
    )
    if sent_counts is None:
        user_candidates = user_candidates.withColumn("sent", lit(0))
    else:
        user_candidates = user_candidates.join(
            sent_counts, ["match_id", "user_id"], "left"
        ).fillna({"sent": 0})

    # Fast path: most users match a single segment and subject, so there is nothing to merge.
    merged_events_sql = "if(size(offers) = 1, offers[0].events, sort_array(array_distinct(flatten(offers.events))))"
    masks_sql = """if(size(offers) = 1, array_repeat(offers[0].bit, size(due)), transform(due, event ->
        aggregate(offers, 0, (mask, offer) -> mask | if(array_contains(offer.events, event), offer.bit, 0))))"""
    return (
        user_candidates.withColumn(
            "due", expr(f"slice({merged_events_sql}, 1, greatest({limit} - sent, 0))")
        )
        .withColumn("masks", expr(masks_sql))
        .select("*", posexplode_outer("due").alias("place", "event"))
        .filter("event IS NOT NULL")
        .withColumns(
            {"mask": expr("masks[place]"), "event_type": col("event.event_type")}
        )
        .select(
            "event.event_id",
            "user_id",
            "match_id",
            "event_type",
            map_lookup("event_type", PUSH_PRIORITY).alias("priority"),
            _segment_names().alias("segments"),
            "language",
            expr("sent + place + 1").alias("nth"),
        )
    )


def members_by_match(audience_sizes: DataFrame) -> DataFrame:
    """Sum `members` per match from routing's "audiences". Users count once per matching segment and subject."""
    return audience_sizes.groupBy("match_id").agg(F.sum("members").alias("members"))


def count_suppressed(
    events: DataFrame,
    fixtures: DataFrame,
    users: DataFrame,
    limit: int = MAX_NOTIFICATIONS_PER_MATCH,
) -> DataFrame:
    """Count the notifications suppressed and the users throttled by `limit` in each match."""
    candidate_counts = (
        _explode_by_level(_explode_by_scope(events))
        .groupBy("match_id", "player_id", "level")
        .count()
    )
    # Match scope contains all of a match's events, while player scopes are disjoint and can be summed.
    per_user = (
        _join_users(candidate_counts, fixtures, users, "level")
        .select("match_id", "user_id", "player_id", "count")
        .repartition("match_id", "user_id")
        .distinct()
        .groupBy("match_id", "user_id")
        .agg(
            expr(
                "coalesce(max(count) FILTER (WHERE player_id IS NULL), sum(count))"
            ).alias("due")
        )
    )
    return per_user.groupBy("match_id").agg(
        count("*").alias("users"),
        F.sum("due").alias("candidates"),
        expr(f"sum(least(due, {limit}))").alias("sent"),
        expr(f"sum(greatest(due - {limit}, 0))").alias("suppressed"),
        expr(f"count_if(due > {limit})").alias("throttled_users"),
    )


def compute_audience_sizes(
    events: DataFrame, fixtures: DataFrame, users: DataFrame
) -> DataFrame:
    """Count total and muted users per notifiable event and segment, with an ANY rollup across segments."""
    scoped_events = _explode_by_scope(events)
    members = (
        _join_users(
            scoped_events.select("match_id", "player_id").distinct(), fixtures, users
        )
        .repartition("match_id", "user_id")
        .groupBy("match_id", "user_id", "level", "player_id")
        .agg(_segment_mask())
        .withColumn(
            "in_match",
            expr("bool_or(player_id IS NULL) OVER (PARTITION BY match_id, user_id)"),
        )
    )
    # Avoid double counting: a player's follower counts toward ANY only if not already in match scope.
    segments = concat(
        _segment_names(),
        expr("if(player_id IS NULL OR NOT in_match, array('ANY'), array())"),
    )
    scope = expr("coalesce(concat('player ', player_id), 'match')").alias("scope")
    segment_sizes = (
        members.select("match_id", scope, "level", explode(segments).alias("segment"))
        .groupBy("match_id", "scope", "segment")
        .agg(count("*").alias("users"), expr("count_if(level = 'NONE')").alias("muted"))
    )
    return (
        scoped_events.select("event_id", "match_id", scope)
        .join(segment_sizes, ["match_id", "scope"])
        .groupBy("event_id", "segment", "match_id")
        .agg(F.sum("users").alias("users"), F.sum("muted").alias("muted"))
    )


def estimate_daily_reach(fixtures: DataFrame, users: DataFrame) -> DataFrame:
    """Count fixtures per match day and estimate the distinct unmuted users who follow any of them.

    One HyperLogLog sketch is built per team, competition and bet; daily reach comes from the union of a day's sketches.
    """
    sketches = (
        explode_user_interests(users, MATCH_SEGMENTS)
        .filter("level != 'NONE'")
        .groupBy("segment", "subject")
        .agg(hll_sketch_agg(xxhash64("user_id"), REACH_SKETCH_BITS).alias("followers"))
    )
    daily_subjects = (
        fixtures.selectExpr(
            "to_date(scheduled_at) AS match_day", f"inline({_MATCH_SUBJECTS})"
        )
        .groupBy("match_day", "segment", "subject")
        .agg(expr("count_if(segment = 'BETTOR')").alias("fixtures"))
    )
    return (
        daily_subjects.join(sketches, ["segment", "subject"], "left")
        .groupBy("match_day")
        .agg(
            F.sum("fixtures").alias("fixtures"),
            hll_sketch_estimate(hll_union_agg("followers")).alias("reach"),
        )
    )


def aggregate_roster_stats(events: DataFrame, users: DataFrame) -> DataFrame:
    """Sum credited goals, assists on those goals, and cards for each fantasy roster."""
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        where=is_event_type(*GOAL_TYPES, *CARD_TYPES),
        scorer=text("scorer.player_id"),
        assist=text("assist.player_id"),
        booked=text("player.player_id"),
        goal_type=text("goal_type"),
        goal_event_id=text("original_goal_event_id"),
    )
    player_by_stat = {
        "goals": when(is_credited_goal(), col("scorer")),
        "assists": when(is_credited_goal(), col("assist")),
        "yellow_cards": when(is_event_type("YELLOW_CARD"), col("booked")),
        "red_cards": when(is_event_type("RED_CARD"), col("booked")),
    }
    player_stats = (
        with_disallowed_flag(facts, facts)
        .withColumns(player_by_stat)
        .unpivot([], list(player_by_stat), "tally", "player_id")
        .groupBy("player_id")
        .agg(
            *(
                expr(f"count_if(tally = '{stat}')").alias(stat)
                for stat in player_by_stat
            )
        )
    )
    rosters = users.selectExpr(
        "user_id", "explode(array_distinct(fantasy_players)) AS player_id"
    ).dropna()
    return (
        join_dimension(rosters, player_stats, "player_id", spread_by="user_id")
        .groupBy("user_id")
        .agg(
            count("*").cast("int").alias("roster_size"),
            *(fill_null(F.sum(stat), 0).alias(stat) for stat in player_by_stat),
        )
    )


def _explode_by_scope(events: DataFrame) -> DataFrame:
    """Explode each notifiable event into a match row (null `player_id`) and, if it has a player, a player row."""
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        sent_at(),
        where=is_event_type(*PUSH_PRIORITY),
        player_id=text("scorer.player_id", "player.player_id"),
    )
    return facts.withColumn(
        "player_id", expr("explode(array_distinct(array(NULL, player_id)))")
    )


def _explode_by_level(events: DataFrame) -> DataFrame:
    """Explode each event into one row per notification level that allows its type."""
    levels_by_type = {
        event_type: [
            level
            for level, types in ALLOWED_TYPES_BY_LEVEL.items()
            if event_type in types
        ]
        for event_type in PUSH_PRIORITY
    }
    return events.withColumn("level", explode(map_lookup("event_type", levels_by_type)))


def _explode_by_subject(scopes: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Explode each scope row into one row per `segment` and `subject` that it targets."""
    subjects_sql = (
        f"inline(if(player_id IS NULL, {_MATCH_SUBJECTS}, {_PLAYER_SUBJECTS}))"
    )
    return scopes.join(fixtures, "match_id", "left").selectExpr(
        *scopes.columns, subjects_sql
    )


def _join_users(
    scopes: DataFrame,
    fixtures: DataFrame,
    users: DataFrame,
    *extra_keys: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join scope rows to user interests, returning one row per matching user, segment and subject."""
    return fan_out_join(
        explode_user_interests(users),
        _explode_by_subject(scopes, fixtures),
        ["segment", "subject", *extra_keys],
        counted=counted,
    )


def _count_user_join_rows(
    scopes: DataFrame, fixtures: DataFrame, users: DataFrame
) -> DataFrame:
    """Count `_join_users` output rows per scope row and subject as `members`, without running the fan-out join."""
    join_keys = ["segment", "subject", "level"]
    follower_counts = (
        explode_user_interests(users)
        .groupBy(*join_keys)
        .agg(count("*").alias("members"))
    )
    return (
        _explode_by_subject(scopes, fixtures)
        .join(follower_counts.hint("merge"), join_keys)
        .select("match_id", *join_keys, "members")
    )


def _segment_mask() -> Column:
    return bit_or(map_lookup("segment", _SEGMENT_BITS)).alias("mask")


def _segment_names() -> Column:
    """Decode the `mask` column into a sorted array of segment names."""
    names_by_mask = [
        [name for name, bit in _SEGMENT_BITS.items() if mask & bit]
        for mask in range(2 ** len(_SEGMENT_BITS))
    ]
    return expr(f"{sql_literal(names_by_mask)}[mask]")
