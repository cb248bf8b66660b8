"""Base jobs that deduplicate events across micro-batches."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from pitchwire.operators.copies import deduplicate_events, publish_rank
from pitchwire.operators.joins import join_dimension
from pitchwire.session import cached
from pitchwire.sources.store import KeyedTable, UpsertTable
from pitchwire.streaming.job import Job, MicroBatch

ARRIVAL_COLUMNS = ("event_id", "event_type", "match_id", "received_at", "published_at")


class AppendOnlyJob(Job):
    """A job whose output is final once emitted. Each event is processed only in the first batch that contains it."""

    reads = "match_events"
    ordered_by = "coalesce(published_at, received_at)"

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.seen = UpsertTable(self.spark, f"{self.restart}/seen", ["event_id"])

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Process a batch with previously seen events removed. Duplicates within the batch may remain."""

    def deciding_rows(self, df: DataFrame) -> DataFrame:
        return deduplicate_events(df)

    def process(self, batch: MicroBatch) -> None:
        # IDs are stored with duplicates to avoid a shuffle, and deduplicated on read only when they reappear.
        event_ids = batch.rows.select("event_id")
        seen_ids = self.seen.read(batch.number, only=event_ids)
        if seen_ids is not None:
            flagged = join_dimension(
                batch.rows,
                seen_ids.distinct().selectExpr("event_id", "true AS seen"),
                "event_id",
            )
            batch = replace(batch, rows=flagged.filter("seen IS NULL").drop("seen"))
        self.side_by_side(
            lambda: self.apply(batch), lambda: self.seen.merge(event_ids, batch.number)
        )


class UpsertJob(Job):
    """A job that maintains a table whose contents must not depend on batch boundaries or input order.

    Each event's facts are stored in `ledger`. When a batch contains an earlier-published duplicate of a known
    event, the old facts are retracted with weight -1 and the new ones are inserted with weight +1.
    """

    reads = "match_events"

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.ledger = UpsertTable(
            self.spark,
            f"{self.restart}/ledger",
            ["event_id", "rank"],
            alive="weight = 1",
        )

    @abstractmethod
    def facts(self, events: DataFrame, rank: Column) -> DataFrame:
        """Select the columns the job needs, including `rank`, using `select_deduplicated_events`."""

    @abstractmethod
    def revise(self, batch: MicroBatch, changes: DataFrame) -> None:
        """Apply a batch's inserts and retractions to the table, according to their `weight`."""

    def process(self, batch: MicroBatch) -> None:
        changes = self.facts(batch.rows, publish_rank().alias("rank")).selectExpr(
            "*", "1 AS weight"
        )
        existing = self.ledger.read(batch.number, only=batch.rows.select("event_id"))
        if existing is not None:
            retractions = existing.drop("weight").selectExpr(
                "event_id", "struct(*, -1 AS weight) AS old"
            )
            changes = (
                changes.selectExpr("event_id", "struct(*) AS new")
                .join(retractions, "event_id", "left")
                .filter("old IS NULL OR new.rank < old.rank")
                .selectExpr("inline(array_compact(array(new, old)))")
            )
        with cached(changes):
            self.ledger.merge(changes, batch.number)
            self.revise(batch, changes)


def read_affected_rows(
    table: KeyedTable, batch: MicroBatch, keys: DataFrame
) -> DataFrame:
    """Read the post-batch rows matching `keys`, a single-column DataFrame. The first batch reads all rows."""
    return table.read(
        batch.number + 1, only=keys if table.newest(batch.number) else None
    )


def with_tombstones(df: DataFrame, changes: DataFrame, *key_cols: str) -> DataFrame:
    """Add a tombstone (a key-only row that deletes the stored one) for each key whose last fact was retracted."""
    return df.join(
        changes.filter("weight = -1").select(*key_cols).distinct(),
        list(key_cols),
        "full",
    )
