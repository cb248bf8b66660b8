"""Uniqueness, not-null, domain and foreign-key constraint checks for the warm tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from pitchwire.domain.events import MATCH_STATUSES
from pitchwire.domain.routing import ALLOWED_TYPES_BY_LEVEL
from pitchwire.functions.columns import null_if_empty, sql_literal
from pitchwire.functions.json_fields import is_json
from pitchwire.functions.times import month_key
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import join_dimension, union_all


def warm_rows(events: DataFrame) -> DataFrame:
    """Project deduplicated events to the warm table schema, with a `copies` count and any row-level `fault`."""
    return select_deduplicated_events(
        events,
        "event_type",
        "event_version",
        "match_id",
        "occurred_at",
        "received_at",
        "published_at",
        "sequence_number",
        "data",
        "metadata",
        col("source.system").alias("source_system"),
        col("source.confidence").alias("source_confidence"),
        null_if_empty("metadata.idempotency_key").alias("idempotency_key"),
        month_key("occurred_at").alias("occurred_month"),
        when(col("sequence_number").isNull(), "NO_SEQUENCE")
        .when(~is_json("data"), "BAD_DATA")
        .alias("fault"),
        count_as="copies",
    )


def classify_inserts(
    rows: DataFrame, fixtures: DataFrame, existing_rows: DataFrame | None = None
) -> DataFrame:
    """Classify the `outcome` of inserting each row from `warm_rows` into a table containing `existing_rows`.

    Outcomes in order of precedence: ALREADY_STORED, NO_MATCH, NO_SEQUENCE, BAD_DATA, DUPLICATE_KEY, STORED.
    An idempotency key belongs to its stored event if there is one, otherwise to the first valid event received.
    """
    validated = rows.join(
        fixtures.selectExpr("match_id", "true AS has_fixture"), "match_id", "left"
    )
    validated = validated.withColumn(
        "fault", expr("if(has_fixture IS NULL, 'NO_MATCH', fault)")
    )
    if existing_rows is not None:
        validated = validated.join(
            existing_rows.selectExpr("event_id", "'ALREADY_STORED' AS known"),
            "event_id",
            "left",
        )
        validated = validated.withColumn("fault", coalesce("known", "fault"))

    # Stored events get a null `received_at`, so they sort first and retain their idempotency key.
    key_candidates = validated.filter("fault IS NULL AND idempotency_key IS NOT NULL")
    if existing_rows is not None:
        key_candidates = union_all(
            key_candidates, existing_rows.select("idempotency_key", "event_id")
        )
    key_owners = key_candidates.groupBy("idempotency_key").agg(
        expr("min_by(event_id, (received_at, event_id)) AS holder")
    )
    keyed_rows = validated.withColumn(
        "idempotency_key", expr("if(fault IS NULL, idempotency_key, NULL)")
    )
    return join_dimension(keyed_rows, key_owners, "idempotency_key").selectExpr(
        "event_id",
        "match_id",
        "copies",
        "coalesce(fault, if(holder != event_id, 'DUPLICATE_KEY', 'STORED')) AS outcome",
        "nullif(holder, event_id) AS kept_event_id",
    )


def count_violations(
    events: DataFrame,
    fixtures: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Count checked rows and violations for each constraint."""

    def with_exists_flag(
        df: DataFrame, column: str, reference_ids: DataFrame
    ) -> DataFrame:
        lookup = reference_ids.toDF(column).withColumn(f"known_{column}", lit(True))
        return join_dimension(df, lookup, column, spread_by=df.columns[0])

    def build_domain_check(column: str, allowed_values: tuple[str, ...]) -> str:
        return f"count_if(NOT array_contains({sql_literal(allowed_values)}, {column}))"

    team_ids = teams.select("team_id")
    users_with_unknown_teams = (
        users.select("user_id", explode("followed_teams").alias("team_id"))
        .dropna()
        .join(team_ids, "team_id", "left_anti")
        .selectExpr("user_id", "true AS follows_unknown")
        .distinct()
    )
    key_sql = "nullif(metadata.idempotency_key, '')"
    return union_all(
        _run_checks(
            events,
            event_id_unique="count(*) - count(DISTINCT event_id)",
            sequence_present="count_if(sequence_number IS NULL)",
            data_present="count_if(data IS NULL)",
        ),
        _run_checks(
            events,
            idempotency_key_unique=f"count({key_sql}) - count(DISTINCT {key_sql})",
        ),
        _run_checks(
            with_exists_flag(
                events.groupBy("match_id").count(),
                "match_id",
                fixtures.select("match_id"),
            ),
            rows="sum(count)",
            match_known="sum(count) FILTER (WHERE known_match_id IS NULL)",
        ),
        _run_checks(
            with_exists_flag(
                with_exists_flag(fixtures, "home_team_id", team_ids),
                "away_team_id",
                team_ids,
            ),
            status_domain=build_domain_check("status", MATCH_STATUSES),
            defaults_filled="count_if(status IS NULL OR home_score IS NULL OR away_score IS NULL)",
            teams_known="count_if(known_home_team_id IS NULL OR known_away_team_id IS NULL)",
        ),
        _run_checks(
            with_exists_flag(players, "team_id", team_ids),
            club_known="count(team_id) - count(known_team_id)",
        ),
        _run_checks(
            users.join(users_with_unknown_teams, "user_id", "left"),
            level_domain=build_domain_check(
                "notification_level", tuple(ALLOWED_TYPES_BY_LEVEL)
            ),
            follows_known="count(follows_unknown)",
        ),
    )


def _run_checks(
    df: DataFrame, rows: str = "count(*)", **violation_exprs: str
) -> DataFrame:
    """Evaluate the named SQL aggregates in a single pass over `df` and return one row per check."""
    count_exprs = {"checked_rows": rows} | violation_exprs
    totals = df.selectExpr(
        *(f"coalesce({sql}, 0) AS {name}" for name, sql in count_exprs.items())
    )
    results = totals.unpivot(
        "checked_rows", list(violation_exprs), "check_name", "violations"
    )
    return results.select("check_name", "checked_rows", "violations")
