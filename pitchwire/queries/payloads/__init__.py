"""Event payload profiling, extraction and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.plans import payloads
from pitchwire.sources.tables import Tables

SAVED_SEARCHES = {
    "away_headers": '{"body_part": "HEAD", "team": {"side": "AWAY"}}',
    "monitor_overturns": '{"decision": "OVERTURNED", "on_field_review": true}',
    "one_all": '{"score_after": {"home": 1, "away": 1}}',
    "unassisted": '{"assist": null}',
}


def schema_version_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields observed per event type and version, to assess schema compatibility."""
    return payloads.profile_payload_fields(Tables(spark, data_dir)["match_events"])


def typed_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten goals, penalties, cards and substitutions into one typed table."""
    return payloads.flatten_incidents(Tables(spark, data_dir)["match_events"])


def event_player_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player referenced in an event with their role, club and opponent."""
    tables = Tables(spark, data_dir)
    return payloads.resolve_player_roles(
        tables["match_events"], tables["players"], tables["match_fixtures"]
    )


def payload_containment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events matching each saved search."""
    return payloads.search_payloads(
        Tables(spark, data_dir)["match_events"], SAVED_SEARCHES
    )


def player_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match operator-entered names to players where the player ID is missing or unknown."""
    tables = Tables(spark, data_dir)
    return payloads.fuzzy_match_player_names(tables["match_events"], tables["players"])
