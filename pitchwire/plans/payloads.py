"""Event payload analysis: field profiling, flattening, player resolution and search."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    explode_outer,
    expr,
    size,
    when,
)

from pitchwire.domain.events import CARD_TYPES, PLAYER_ROLES
from pitchwire.functions.containment import contains_json
from pitchwire.functions.events import is_event_type
from pitchwire.functions.json_fields import flag, integer, number, text, with_json_value
from pitchwire.functions.strings import trigrams
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import join_dimension

# Maps each incident type to the payload object that identifies its primary player.
PLAYER_ROLE_OF_INCIDENT = {
    "GOAL_SCORED": "scorer",
    "PENALTY_AWARDED": "fouled_player",
    "YELLOW_CARD": "player",
    "RED_CARD": "player",
    "SUBSTITUTION": "player_in",
}
INCIDENT_PLAYER_FIELDS = {
    role: text(f"{role}.player_id") for role in PLAYER_ROLE_OF_INCIDENT.values()
}
INCIDENT_PLAYER = "CASE event_type {} END".format(
    " ".join(
        f"WHEN '{event_type}' THEN {role}"
        for event_type, role in PLAYER_ROLE_OF_INCIDENT.items()
    )
)
MIN_NAME_SIMILARITY = 0.3


def profile_payload_fields(events: DataFrame) -> DataFrame:
    """Return the top-level payload fields per event type and version, with their JSON types and frequency."""
    version_keys = ["event_type", "event_version"]
    payloads = with_json_value(
        select_deduplicated_events(events, *version_keys, "occurred_at", "data"),
        "data",
        "payload",
    )
    type_map_sql = "map('STRI', 'string', 'OBJE', 'object', 'ARRA', 'array', 'VOID', 'null', 'BOOL', 'boolean')"
    json_type_sql = f"coalesce(try_element_at({type_map_sql}, left(schema_of_variant(member.value), 4)), 'number')"
    entries_sql = "map_entries(cast(payload AS map<string, variant>))"
    # Append a null sentinel entry to each event; its count is the total number of events for that type and version.
    fields = payloads.filter(
        "try_variant_get(payload, '$', 'struct<>') IS NOT NULL"
    ).selectExpr(
        *version_keys,
        "occurred_at",
        f"inline(array_append(transform({entries_sql}, member -> (member.key AS field, {json_type_sql} AS json_type)), NULL))",
    )
    counts = fields.groupBy(*version_keys, "field", "json_type").agg(
        count("*").alias("events"),
        F.min("occurred_at").alias("first_seen"),
        F.max("occurred_at").alias("last_seen"),
    )
    share_sql = (
        f"events / max(events) OVER (PARTITION BY {', '.join(version_keys)}) AS share"
    )
    profile = counts.selectExpr(
        *version_keys,
        "field",
        "json_type",
        "events",
        share_sql,
        "first_seen",
        "last_seen",
    )
    return profile.filter("field IS NOT NULL")


def flatten_incidents(events: DataFrame) -> DataFrame:
    """Flatten goals, penalties, cards and substitutions into typed columns, applying the schema defaults."""
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        where=is_event_type(*PLAYER_ROLE_OF_INCIDENT),
        **INCIDENT_PLAYER_FIELDS,
        team_id=text("team.team_id"),
        side=text("team.side"),
        awarded_team_id=text("team_awarded.team_id"),
        awarded_side=text("team_awarded.side"),
        match_minute=integer("match_minute"),
        match_period=text("match_period"),
        added_time=integer("added_time"),
        reason=text("reason"),
        var_reviewed=flag("var_reviewed"),
        is_second_yellow=flag("is_second_yellow"),
        x=number("coordinates.x"),
        y=number("coordinates.y"),
    )
    return facts.selectExpr(
        "event_id",
        "match_id",
        "event_type",
        f"{INCIDENT_PLAYER} AS player_id",
        "if(event_type = 'PENALTY_AWARDED', awarded_team_id, team_id) AS team_id",
        "if(event_type = 'PENALTY_AWARDED', awarded_side, side) AS side",
        "match_minute",
        "match_period",
        "coalesce(added_time, 0) AS added_time",
        "coalesce(reason, if(event_type = 'SUBSTITUTION', 'TACTICAL', NULL)) AS reason",
        "coalesce(var_reviewed, if(event_type IN ('GOAL_SCORED', 'PENALTY_AWARDED'), false, NULL)) AS var_reviewed",
        "coalesce(is_second_yellow, if(event_type = 'YELLOW_CARD', false, NULL)) AS is_second_yellow",
        "x",
        "y",
    )


def resolve_player_roles(
    events: DataFrame, players: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Return every player referenced by an event, with their role, club and the club's opponent in that fixture."""
    facts = select_deduplicated_events(
        events, "match_id", **{role: text(f"{role}.player_id") for role in PLAYER_ROLES}
    )
    roles = facts.unpivot(
        ["event_id", "match_id"], list(PLAYER_ROLES), "role", "player_id"
    )
    player_details = players.selectExpr(
        "player_id", "true AS known", "name AS player_name", "team_id AS club_id"
    )
    return (
        roles.filter("player_id IS NOT NULL")
        .join(player_details, "player_id", "left")
        .join(fixtures, "match_id", "left")
        .selectExpr(
            "event_id",
            "role",
            "match_id",
            "player_id",
            "known IS NOT NULL AS known",
            "player_name",
            "club_id",
            "competition_id",
            "CASE club_id WHEN home_team_id THEN away_team_id WHEN away_team_id THEN home_team_id END AS opponent_id",
        )
    )


def search_payloads(events: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return one row per named JSON pattern and event whose payload contains it, evaluating all patterns in one pass."""
    hits = array(
        *(
            when(contains_json(col("payload"), pattern), name)
            for name, pattern in patterns.items()
        )
    )
    with_hits = with_json_value(events, "data", "payload").withColumn(
        "hits", array_compact(hits)
    )
    facts = select_deduplicated_events(with_hits, "match_id", "event_type", "hits")
    return facts.select(
        explode("hits").alias("search"), "event_id", "match_id", "event_type"
    )


def fuzzy_match_player_names(
    events: DataFrame, players: DataFrame, min_similarity: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Find the most similarly named squad member for goals and cards with a player name but no known player ID.

    Names are scored by the Jaccard similarity of their trigrams. Each distinct name is matched once per team, and
    only against players that share a trigram with it.
    """
    facts = select_deduplicated_events(
        events,
        "event_type",
        where=is_event_type("GOAL_SCORED", *CARD_TYPES),
        **INCIDENT_PLAYER_FIELDS,
        scorer_name=text("scorer.name"),
        player_name=text("player.name"),
        team_id=text("team.team_id"),
    )
    with_names = facts.selectExpr(
        "event_id",
        "team_id",
        f"{INCIDENT_PLAYER} AS player_id",
        "if(event_type = 'GOAL_SCORED', scorer_name, player_name) AS typed_name",
    ).filter("typed_name IS NOT NULL")
    name_keys = ["team_id", "typed_name"]
    # Force sort-merge joins, or Spark would broadcast the players and all their trigrams based on compressed file size.
    unresolved = join_dimension(
        with_names,
        players.selectExpr("player_id", "true AS known").hint("merge"),
        "player_id",
    )
    unresolved = unresolved.filter("known IS NULL").select("event_id", *name_keys)

    input_trigrams = _explode_trigrams(
        unresolved.select(*name_keys).distinct(), "typed_name", "typed_size"
    )
    player_trigrams = _explode_trigrams(
        players.select("team_id", "player_id", "name"), "name", "listed_size"
    )
    best_candidates = (
        input_trigrams.join(player_trigrams.hint("merge"), ["team_id", "trigram"])
        .groupBy(*name_keys, "player_id")
        .agg(
            expr("count(*) / (max(typed_size + listed_size) - count(*))").alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= min_similarity)
        .groupBy(*name_keys)
        .agg(
            expr("min_by(player_id, (-similarity, player_id))").alias("player_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_dimension(unresolved, best_candidates.hint("merge"), *name_keys).select(
        "event_id", "typed_name", "player_id", "similarity"
    )


def _explode_trigrams(df: DataFrame, name_col: str, size_col: str) -> DataFrame:
    """Return one row per name and trigram, with the name's trigram count in `size_col`."""
    with_trigrams = df.withColumn("trigrams", trigrams(name_col))
    return with_trigrams.select(
        *df.columns,
        size("trigrams").alias(size_col),
        explode_outer("trigrams").alias("trigram"),
    )
