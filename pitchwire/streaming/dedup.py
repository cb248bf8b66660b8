"""Event deduplication by idempotency key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from pitchwire.domain.signals import DEDUP_TTL_SECONDS
from pitchwire.functions.columns import null_if_empty
from pitchwire.functions.times import DAY
from pitchwire.operators.anchored import deduplicate_within_ttl
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.sources.store import UpsertTable, AppendOnlyTable, SummingTable
from pitchwire.streaming.intake import ARRIVAL_COLUMNS, AppendOnlyJob
from pitchwire.streaming.job import MicroBatch

# Keys are retained this long past their TTL, because events can arrive late.
KEY_GRACE_SECONDS = DAY


class IdempotencyKeyStore(UpsertTable):
    """Stores when each idempotency key was last accepted, and evicts expired keys."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["key"])

    def recall(self, batch: MicroBatch, keys: DataFrame) -> DataFrame | None:
        """Look up the entries from earlier batches for `keys`, a single-column DataFrame."""
        return self.read(batch.number, only=keys.toDF("key"))

    def remember(
        self,
        batch: MicroBatch,
        accepted: DataFrame,
        ttl_seconds: int = DEDUP_TTL_SECONDS,
    ) -> None:
        """Upsert the (key, timestamp) pairs accepted in a batch.

        Expiry is measured from the minimum timestamp across this batch and the previous one, so no single row
        can advance it. Keys never expire during a backlog run.
        """
        accepted = accepted.toDF("key", "accepted_at").dropna()
        min_ts, is_expired = None, None
        if not batch.backlog:
            (min_ts,) = accepted.agg(F.min(unix_seconds("accepted_at"))).first()
            previous = self.newest(batch.number)
            min_times = (
                min_ts,
                None if previous is None else self.note(previous, "oldest"),
            )
            if None not in min_times:
                is_expired = (
                    unix_seconds("accepted_at")
                    <= min(min_times) - ttl_seconds - KEY_GRACE_SECONDS
                )
        latest = accepted.groupBy("key").agg(F.max("accepted_at").alias("accepted_at"))
        self.merge(latest, batch.number, forget=is_expired, oldest=min_ts)


class ContentDedupJob(AppendOnlyJob):
    """Drops an event if its idempotency key was accepted less than ten minutes earlier.

    Writes `events`, partitioned into accepted events and duplicates, and the count of `dropped` events by type.
    """

    columns = (*ARRIVAL_COLUMNS, "metadata.idempotency_key")
    ordered_by = "received_at"

    def open_tables(self) -> None:
        self.events = AppendOnlyTable(
            self.spark, f"{self.output}/events", partition_by="is_repeat"
        )
        self.dropped = SummingTable(
            self.spark, f"{self.output}/dropped", ["event_type"]
        )
        self.keys = IdempotencyKeyStore(self.spark, f"{self.restart}/keys")

    def apply(self, batch: MicroBatch) -> None:
        events = select_deduplicated_events(
            batch.rows, "match_id", "event_type", "idempotency_key", "received_at"
        )
        key = null_if_empty("idempotency_key")
        seen_keys = self.keys.recall(batch, batch.rows.select(key))
        accepted = deduplicate_within_ttl(
            events, key, "received_at", "event_id", DEDUP_TTL_SECONDS, seen_keys
        )
        is_duplicate = key.isNotNull() & col("first_report").isNull()
        flagged = events.join(accepted, "event_id", "left").select(
            *events.columns, is_duplicate.alias("is_repeat")
        )
        flagged = self.events.append_and_read(flagged, batch.number)
        dropped_counts = (
            flagged.filter("is_repeat")
            .groupBy("event_type")
            .agg(count("*").alias("dropped"))
        )
        self.side_by_side(
            lambda: self.dropped.merge(dropped_counts, batch.number),
            lambda: self.keys.remember(
                batch, flagged.filter("NOT is_repeat").select(key, "received_at")
            ),
        )

    def result(self) -> DataFrame:
        return self.events.read().filter("NOT is_repeat").drop("is_repeat")
