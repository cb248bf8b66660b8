"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from pitchwire.session import configure_session

SCHEMAS = {
    "match_events": """
        event_id string, event_type string, event_version int, match_id string,
        competition struct<id: string, name: string, matchday: int>,
        occurred_at timestamp, received_at timestamp, published_at timestamp, sequence_number int,
        source struct<system: string, operator_id: string, confidence: double, stadium_gateway_id: string,
                      corroborating_sources: array<string>>,
        data string,
        metadata struct<idempotency_key: string, correlation_id: string, causation_id: string,
                        ttl_seconds: int>""",
    "raw_signals": """
        signal_id bigint, gateway_id string, source string, signal_type string, signal_at timestamp,
        payload string, confidence double, operator_id string, raw_bytes binary""",
    "topic_records": """
        record_id bigint, partition_no int, record_key string, record_value binary, appended_at timestamp""",
    "wal_lines": "line_id bigint, gateway_id string, line string",
    "event_processing_log": """
        id bigint, event_id string, stage string, status string, processing_time_ms int,
        error_message string, created_at timestamp""",
    "match_fixtures": """
        match_id string, competition_id string, competition_name string,
        home_team_id string, home_team_name string, away_team_id string, away_team_name string,
        scheduled_at timestamp, status string, home_score int, away_score int, matchday int, venue string,
        created_at timestamp, updated_at timestamp""",
    "teams": """
        team_id string, name string, short_name string, logo_url string,
        primary_color string, secondary_color string, created_at timestamp""",
    "players": """
        player_id string, name string, team_id string, jersey_number int, position string,
        nationality string, photo_url string, created_at timestamp, updated_at timestamp""",
    "user_preferences": """
        user_id string, followed_teams array<string>, followed_players array<string>,
        followed_competitions array<string>, notification_level string, language string, timezone string,
        created_at timestamp, updated_at timestamp, fantasy_players array<string>,
        bet_matches array<string>""",
    "device_tokens": "token string, user_id string, platform string, registered_at timestamp",
    "push_attempts": """
        attempt_id bigint, event_id string, match_id string, token string, platform string,
        attempted_at timestamp, outcome string, provider_ms int""",
    "socket_actions": """
        action_id bigint, client_id string, action string, match_id string, last_sequence int,
        acted_at timestamp, language string, user_agent string""",
    "ball_touches": """
        touch_id bigint, match_id string, touched_at timestamp, action string, side string, player_id string,
        x double, y double, flight struct<end_y: double, height_m: double, duration_ms: int>""",
    "opening_odds": """
        quote_id bigint, match_id string, market string, line double, selection string, odds double,
        quoted_at timestamp""",
}


def read_files(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read a Parquet file or directory using the schema of `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_files(
    spark: SparkSession,
    table_name: str,
    path: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream a file or directory using the schema of `table_name`, starting from the oldest file."""
    reader = (
        configure_session(spark)
        .readStream.format(file_format)
        .schema(SCHEMAS[table_name])
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
    glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    return reader.option("recursiveFileLookup", True).load(glob_pattern)


class Tables:
    """A directory of input tables, each stored as a file or subdirectory named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_session(spark)
        self.folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table's current contents. Streaming jobs call this every micro-batch to pick up changes."""
        return read_files(self.spark, name, self.path(name))
