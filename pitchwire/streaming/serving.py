"""The serving store for single-match lookups, and the job that maintains it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from pitchwire.domain.events import SIDES
from pitchwire.functions.columns import hash_partition_id
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import semi_join_with_pushdown
from pitchwire.plans import analytics, serving, tracking
from pitchwire.sources.store import UpsertTable
from pitchwire.streaming.intake import UpsertJob, read_affected_rows, with_tombstones
from pitchwire.streaming.job import MicroBatch

NUM_SHARDS = 16
DETAIL_COLUMNS = (
    "tier",
    "status",
    "home_team_name",
    "away_team_name",
    "home_score",
    "away_score",
    "events",
)
STATISTIC_COLUMNS = tuple(
    f"{side}_{name}"
    for name in ("possession", "shots", "shots_on_target", "fouls", "corners", "xg")
    for side in SIDES
)
_EVENT_COLUMNS = (
    "event_type",
    "match_id",
    "occurred_at",
    "published_at",
    "sequence_number",
    "data",
)


class ServingStore:
    """Serves lookups by match ID. An unknown match returns no rows.

    Tables are hash-partitioned and sorted by match ID, so a lookup reads a single shard and only
    the row groups whose min/max range includes the match.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_table(
            name: str, active_condition: str, *extra_keys: str
        ) -> UpsertTable:
            return UpsertTable(
                spark,
                f"{path}/{name}",
                ["match_id", *extra_keys],
                active_condition,
                partition_by="shard",
            )

        self.matches = open_table("matches", "status IS NOT NULL")
        self.match_events = open_table("events", "weight = 1", "event_id", "rank")
        self.timelines = open_table("timelines", "timeline_no IS NOT NULL", "event_id")

    def details(self, match_id: str) -> DataFrame:
        """Return the status and score from the match's events, falling back to its fixture if it has none."""
        return _read_match_rows(self.matches, match_id).select(
            "match_id", *DETAIL_COLUMNS
        )

    def statistics(self, match_id: str) -> DataFrame:
        """Return possession percentage, shots, fouls, corners and expected goals for both sides."""
        return _read_match_rows(self.matches, match_id).select(
            "match_id", *STATISTIC_COLUMNS
        )

    def timeline(self, match_id: str) -> DataFrame:
        """Return goals, cards and substitutions in timeline order."""
        return _read_match_rows(self.timelines, match_id).orderBy("timeline_no")

    def events(
        self,
        match_id: str,
        event_type: str | None = None,
        since_sequence: int = 0,
        limit: int = serving.DEFAULT_PAGE_SIZE,
    ) -> DataFrame:
        """Return the page of events after `since_sequence`."""
        filtered = _read_match_rows(self.match_events, match_id).filter(
            serving.page_filter(event_type, since_sequence, limit)
        )
        return (
            filtered.select("event_id", *_EVENT_COLUMNS)
            .orderBy("sequence_number", "event_id")
            .limit(limit)
        )


class MatchServingJob(UpsertJob):
    """Maintains the serving store of per-match details, events, timelines and statistics.

    Each batch recomputes the matches it has events for, and adds any fixtures missing from the store.
    """

    columns = ("event_id", *_EVENT_COLUMNS)

    def open_tables(self) -> None:
        self.store = ServingStore(self.spark, self.output)
        self.matches, self.events, self.timelines = (
            self.store.matches,
            self.store.match_events,
            self.store.timelines,
        )

    def facts(self, events: DataFrame, rank: Column) -> DataFrame:
        return select_deduplicated_events(events, *_EVENT_COLUMNS, rank)

    def revise(self, batch: MicroBatch, changes: DataFrame) -> None:
        self.events.merge(_with_shard(changes), batch.number)
        fixtures = self.tables["match_fixtures"]
        touches = self.tables["ball_touches"]
        ids_to_refresh = changes.select("match_id")
        if (existing_matches := self.matches.read(batch.number)) is not None:
            ids_to_refresh = ids_to_refresh.union(
                fixtures.select("match_id").join(
                    existing_matches, "match_id", "left_anti"
                )
            )
            fixtures = semi_join_with_pushdown(fixtures, ids_to_refresh)
            touches = semi_join_with_pushdown(touches, ids_to_refresh)
        events = read_affected_rows(self.events, batch, changes.select("match_id"))

        timelines = with_tombstones(
            serving.key_events(events, self.tables["players"]),
            changes,
            *self.timelines.key,
        )
        matches = with_tombstones(
            _summarise_matches(events, fixtures, touches), changes, "match_id"
        )
        self.side_by_side(
            lambda: self.timelines.merge(_with_shard(timelines), batch.number),
            lambda: self.matches.merge(_with_shard(matches), batch.number),
        )

    def result(self) -> DataFrame:
        count_columns = ("events", "pages", "timeline_events")
        return self.matches.read().select(
            "match_id",
            "status",
            "home_score",
            "away_score",
            *count_columns,
            *STATISTIC_COLUMNS,
        )


def _summarise_matches(
    events: DataFrame, fixtures: DataFrame, touches: DataFrame
) -> DataFrame:
    """Return one row of details and statistics per match. Expects deduplicated events."""
    counts = events.groupBy("match_id").agg(
        expr(
            f"ceil(count_if(sequence_number > 0) / {serving.DEFAULT_PAGE_SIZE})"
        ).alias("pages"),
        count_if(col("event_type").isin(*serving.TIMELINE_TYPES)).alias(
            "timeline_events"
        ),
    )
    possession = analytics.compute_possession_shares(
        analytics.possession_spells(events), "match_id"
    ).selectExpr(
        "match_id", *(f"100 * {side}_share AS {side}_possession" for side in SIDES)
    )
    summary = serving.match_details(events, fixtures).select(
        "match_id", *DETAIL_COLUMNS
    )
    for stats in (
        counts,
        analytics.side_statistics(events),
        tracking.touch_statistics(touches),
    ):
        summary = summary.join(stats, "match_id", "left")
    return summary.fillna(0).join(possession, "match_id", "left")


def _with_shard(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", hash_partition_id(NUM_SHARDS, "match_id")).hint(
        "rebalance", "match_id"
    )


def _read_match_rows(table: UpsertTable, match_id: str) -> DataFrame:
    match_filter = (col("shard") == hash_partition_id(NUM_SHARDS, lit(match_id))) & (
        col("match_id") == match_id
    )
    df = table.read(where=match_filter)
    if df is None:
        raise FileNotFoundError(f"There is no serving table at {table.folder.path}")
    return df.drop("shard")
