"""Jobs that keep per-match tables up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    current_timestamp,
    struct,
    to_date,
    to_json,
)

from pitchwire.domain.events import SIDES
from pitchwire.functions.events import is_event_type
from pitchwire.functions.times import month_key
from pitchwire.plans import analytics, incidents, match_state
from pitchwire.plans.match_state import MATCH
from pitchwire.sources.store import UpsertTable, SummingTable
from pitchwire.streaming.intake import UpsertJob, read_affected_rows, with_tombstones
from pitchwire.streaming.job import MicroBatch

_PITCH_COLUMNS = (
    "event_id",
    "event_type",
    "match_id",
    "occurred_at",
    "published_at",
    "data",
)


class MatchSummaryJob(UpsertJob):
    """Maintains `summaries`, partitioned by month: one row per match, upserted whenever the match receives an event."""

    columns = (*_PITCH_COLUMNS, "received_at", "competition")

    def open_tables(self) -> None:
        self.summaries = UpsertTable(
            self.spark,
            f"{self.output}/summaries",
            MATCH,
            alive="total_events > 0",
            partition_by="match_month",
        )
        self.cells = SummingTable(
            self.spark,
            f"{self.restart}/cells",
            analytics.SUMMARY_GRAIN,
            alive="count > 0",
        )

    def facts(self, events: DataFrame, rank: Column) -> DataFrame:
        return analytics.summary_facts(events, rank)

    def revise(self, batch: MicroBatch, changes: DataFrame) -> None:
        self.cells.merge(analytics.aggregate_summary_facts(changes), batch.number)
        summaries = analytics.summarise_matches(
            read_affected_rows(self.cells, batch, changes.select("match_id"))
        )
        updates = with_tombstones(summaries, changes, "match_id").withColumns(
            {
                "last_updated": current_timestamp(),
                "match_month": month_key("match_date"),
            }
        )
        self.summaries.merge(updates.hint("rebalance", "match_month"), batch.number)

    def result(self) -> DataFrame:
        return self.summaries.read().drop("match_month")


class MatchTimelineJob(UpsertJob):
    """Maintains `timeline`: event counts per match, minute and type, updated incrementally by each batch."""

    columns = ("event_id", "event_type", "match_id", "published_at", "data")

    def open_tables(self) -> None:
        self.timeline = SummingTable(
            self.spark,
            f"{self.output}/timeline",
            analytics.TIMELINE_KEY,
            alive="event_count > 0",
            derived={"data_json": to_json(struct(*SIDES, "expected_goals"))},
        )

    def facts(self, events: DataFrame, rank: Column) -> DataFrame:
        return analytics.timeline_facts(events, rank)

    def revise(self, batch: MicroBatch, changes: DataFrame) -> None:
        self.timeline.merge(analytics.timeline_counts(changes), batch.number)

    def result(self) -> DataFrame:
        return self.timeline.read().select(
            *self.timeline.key, "event_count", "data_json"
        )


class LiveMatchJob(UpsertJob):
    """Maintains `matches`, a copy of the fixtures with status and score updated from events."""

    columns = _PITCH_COLUMNS

    def open_tables(self) -> None:
        self.matches = UpsertTable(self.spark, f"{self.output}/matches", MATCH)
        self.days = UpsertTable(
            self.spark,
            f"{self.restart}/days",
            ["match_id", "match_day"],
            alive="last_event_at IS NOT NULL",
        )

    def facts(self, events: DataFrame, rank: Column) -> DataFrame:
        # Combine date and match ID into a single string key so the ledger can be filtered to the changed days.
        match_day = concat_ws(" ", to_date("occurred_at"), "match_id")
        return match_state.result_facts(events, rank).withColumn("match_day", match_day)

    def revise(self, batch: MicroBatch, changes: DataFrame) -> None:
        daily_results = match_state.daily_results(
            read_affected_rows(self.ledger, batch, changes.select("match_day"))
        )
        self.days.merge(
            with_tombstones(daily_results, changes, *self.days.key), batch.number
        )

        fixtures = self.tables["match_fixtures"]
        if self.matches.newest(batch.number):
            fixtures = fixtures.join(
                changes.select("match_id").distinct(), "match_id", "left_semi"
            )
        updates = match_state.update_fixtures(
            fixtures, read_affected_rows(self.days, batch, changes.select("match_id"))
        )
        self.matches.merge(updates, batch.number)

    def result(self) -> DataFrame:
        return self.matches.read().select(
            "match_id", "status", "home_score", "away_score", "last_event_at", "changed"
        )


class VideoReviewJob(UpsertJob):
    """Maintains `reviews`: each video review is inserted when it starts and updated when its decision arrives."""

    columns = _PITCH_COLUMNS

    def open_tables(self) -> None:
        self.reviews = UpsertTable(
            self.spark,
            f"{self.output}/reviews",
            ["event_id"],
            alive="match_id IS NOT NULL",
        )

    def facts(self, events: DataFrame, rank: Column) -> DataFrame:
        return incidents.review_facts(events, rank).withColumn(
            "incident", coalesce("original_event_id", "event_id")
        )

    def revise(self, batch: MicroBatch, changes: DataFrame) -> None:
        # A changed event affects both reviews of the incident it references and reviews of the event itself.
        incident_ids = changes.selectExpr(
            "explode(array(original_event_id, event_id)) AS incident"
        )
        review_events = read_affected_rows(self.ledger, batch, incident_ids).filter(
            is_event_type(*incidents.VIDEO_REVIEW_TYPES)
        )
        original_events = read_affected_rows(
            self.ledger,
            batch,
            review_events.selectExpr("original_event_id AS event_id"),
        )
        pairs = incidents.pair_reviews(review_events, original_events)
        self.reviews.merge(
            with_tombstones(
                pairs, changes.filter(is_event_type("VAR_REVIEW_STARTED")), "event_id"
            ),
            batch.number,
        )

    def result(self) -> DataFrame:
        return self.reviews.read()
