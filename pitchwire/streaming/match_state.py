"""Jobs that track each match's state across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from pitchwire.operators.joins import union_all
from pitchwire.plans import match_state
from pitchwire.plans.match_state import MATCH
from pitchwire.sources.store import UpsertTable, AppendOnlyTable
from pitchwire.streaming.intake import ARRIVAL_COLUMNS, AppendOnlyJob
from pitchwire.streaming.job import MicroBatch


class EnrichmentJob(AppendOnlyJob):
    """Writes `enriched` events: envelope and payload, player and team details, and the match's state."""

    def open_tables(self) -> None:
        self.enriched = AppendOnlyTable(self.spark, f"{self.output}/enriched")
        self.state = UpsertTable(self.spark, f"{self.restart}/match_state", MATCH)

    def apply(self, batch: MicroBatch) -> None:
        state = self.state.read(batch.number, only=batch.matches)
        events = match_state.enrich_events(
            batch.rows, self.tables["players"], self.tables["teams"], state, batch.order
        )
        written = self.enriched.append_and_read(events, batch.number)
        self.state.merge(
            match_state.get_latest_match_values(
                written, *match_state.live_state_measures()
            ),
            batch.number,
        )

    def result(self) -> DataFrame:
        return self.enriched.read().select(
            "event_id",
            "match_id",
            "event_type",
            "occurred_at",
            "player_id",
            "player_name",
            "jersey_number",
            "player_position",
            "photo_url",
            "team_id",
            "team_name",
            "logo_url",
            "home_score",
            "away_score",
            "match_period",
            "current_minute",
        )


class MatchStateJob(AppendOnlyJob):
    """Maintains `match_state`: each match's score, period, minute, scorers and counts."""

    columns = (*ARRIVAL_COLUMNS, "data")

    def open_tables(self) -> None:
        self.state = UpsertTable(self.spark, f"{self.output}/match_state", MATCH)

    def apply(self, batch: MicroBatch) -> None:
        state = self.state.read(batch.number, only=batch.matches)
        self.state.merge(
            match_state.update_match_state(batch.rows, state), batch.number
        )

    def result(self) -> DataFrame:
        return self.state.read()


class CardCountJob(AppendOnlyJob):
    """Writes `counts`: every card and substitution with running counts per match and per player."""

    columns = (*ARRIVAL_COLUMNS, "data")

    def open_tables(self) -> None:
        self.counts = AppendOnlyTable(self.spark, f"{self.output}/counts")
        self.by_side = UpsertTable(self.spark, f"{self.restart}/by_side", MATCH)
        self.by_player = UpsertTable(
            self.spark, f"{self.restart}/by_player", ["match_id", "player_id"]
        )

    def apply(self, batch: MicroBatch) -> None:
        running_counts = match_state.count_cards_and_substitutions(
            batch.rows,
            self.by_side.read(batch.number, only=batch.matches),
            self.by_player.read(batch.number, only=batch.matches),
        )
        written = self.counts.append_and_read(running_counts, batch.number)
        side_counts = [
            F.max(name).alias(name)
            for name in written.columns
            if name.startswith(("home_", "away_"))
        ]
        yellows = F.max("player_yellows").alias("player_yellows")
        self.side_by_side(
            lambda: self.by_side.merge(
                written.groupBy("match_id").agg(*side_counts), batch.number
            ),
            lambda: self.by_player.merge(
                written.groupBy("match_id", "player_id").agg(yellows).dropna(),
                batch.number,
            ),
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("player_id")


class FeedSilenceJob(AppendOnlyJob):
    """Maintains `alerts` for feed gaps during in-play matches. Sets `resumed_at` when the feed resumes."""

    columns = ARRIVAL_COLUMNS

    def open_tables(self) -> None:
        self.alerts = UpsertTable(self.spark, f"{self.output}/alerts", ["event_id"])
        self.feeds = UpsertTable(
            self.spark, f"{self.restart}/feeds", MATCH, alive="in_play"
        )

    def apply(self, batch: MicroBatch) -> None:
        facts = match_state.feed_facts(batch.rows)
        prev_state = self.feeds.read(batch.number, only=batch.matches)
        self.feeds.merge(match_state.update_feed_state(facts, prev_state), batch.number)

        state = self.feeds.read(batch.number + 1)
        (max_ts,) = (
            union_all(facts, state.select("last_event.sent_at"))
            .agg(F.max(unix_micros("sent_at")))
            .first()
        )
        open_gaps = match_state.find_open_feed_gaps(state, max_ts or 0)
        existing_alerts = self.alerts.read(
            batch.number, only=open_gaps.select("event_id")
        )
        if existing_alerts is not None:
            open_gaps = open_gaps.join(existing_alerts, "event_id", "left_anti")
        self.alerts.merge(
            match_state.find_closed_feed_gaps(facts, prev_state).unionByName(open_gaps),
            batch.number,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
