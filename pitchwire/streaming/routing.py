"""Jobs that route events to the odds engine, users' mobile devices and live-feed clients."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pitchwire.domain.routing import (
    NOTIFICATION_PARTITIONS,
    ODDS_PRIORITY,
    PUSH_PRIORITY,
)
from pitchwire.functions.columns import hash_partition_id
from pitchwire.functions.events import is_event_type
from pitchwire.operators.copies import deduplicate_events, scan_payloads_where
from pitchwire.plans import audience, live_feed, odds, push
from pitchwire.sources.store import UpsertTable, AppendOnlyTable, SnapshotTable
from pitchwire.streaming.intake import ARRIVAL_COLUMNS, AppendOnlyJob
from pitchwire.streaming.job import MicroBatch


class OddsTriggerJob(AppendOnlyJob):
    """Writes each event that affects the odds to `triggers`, exactly once."""

    columns = (
        "event_id",
        "event_type",
        "match_id",
        "occurred_at",
        "published_at",
        "data",
    )
    ordered_by = "occurred_at"

    def open_tables(self) -> None:
        self.triggers = AppendOnlyTable(self.spark, f"{self.output}/triggers")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return scan_payloads_where(
            super().prepare(stream), is_event_type(*ODDS_PRIORITY)
        )

    def apply(self, batch: MicroBatch) -> None:
        self.triggers.append(odds.odds_triggers(batch.rows), batch.number)

    def result(self) -> DataFrame:
        return self.triggers.read()


class NotificationRouterJob(AppendOnlyJob):
    """Writes `notifications`, partitioned by a hash of the user's segments."""

    columns = (*ARRIVAL_COLUMNS, "data")

    def open_tables(self) -> None:
        self.notifications = AppendOnlyTable(
            self.spark, f"{self.output}/notifications", partition_by="partition_no"
        )
        self.sent = UpsertTable(
            self.spark, f"{self.restart}/sent", ["match_id", "user_id"]
        )
        self.offers = SnapshotTable(self.spark, f"{self.restart}/offers")
        self.audiences = SnapshotTable(self.spark, f"{self.restart}/audiences")

    def apply(self, batch: MicroBatch) -> None:
        def materialize(df: DataFrame, name: str) -> DataFrame:
            return {"offers": self.offers, "audiences": self.audiences}[
                name
            ].append_and_read(df, batch.number)

        fixtures = self.tables["match_fixtures"]
        users = self.tables["user_preferences"]
        if not batch.backlog:
            users = audience.prefilter_users(users, batch.rows, fixtures)
        already_sent = self.sent.read(batch.number, only=batch.matches)
        routed = audience.route_notifications(
            batch.rows, fixtures, users, already_sent, keep=materialize
        )
        partition_id = hash_partition_id(NOTIFICATION_PARTITIONS, "segments")
        written = self.notifications.append_and_read(
            routed.withColumn("partition_no", partition_id), batch.number
        )
        self.dispatch(batch, written)

    def dispatch(self, batch: MicroBatch, notifications: DataFrame) -> None:
        """Post-process a batch's notifications after they are written. Subclasses may override this hook."""
        self.count_sent(batch, notifications)

    def count_sent(self, batch: MicroBatch, notifications: DataFrame) -> None:
        """Upsert the highest `nth` per match and user, so the next batch continues numbering from it."""
        self.sent.merge(
            notifications.groupBy("match_id", "user_id").agg(
                F.max("nth").alias("sent")
            ),
            batch.number,
        )

    def result(self) -> DataFrame:
        return self.notifications.read().drop("partition_no")


class PushDispatchJob(NotificationRouterJob):
    """Routes notifications and writes them to `requests`, partitioned by platform. Does not call a push provider."""

    def open_tables(self) -> None:
        super().open_tables()
        self.requests = AppendOnlyTable(
            self.spark, f"{self.output}/requests", partition_by="platform"
        )
        self.notifiable = SnapshotTable(self.spark, f"{self.restart}/notifiable")
        self.bundles = SnapshotTable(self.spark, f"{self.restart}/bundles")

    def apply(self, batch: MicroBatch) -> None:
        # Routing and text rendering need the same small set of events, so filter and deduplicate only once.
        events = self.notifiable.append_and_read(
            deduplicate_events(batch.rows, is_event_type(*PUSH_PRIORITY)), batch.number
        )
        super().apply(replace(batch, rows=events))

    def dispatch(self, batch: MicroBatch, notifications: DataFrame) -> None:
        audience_sizes = audience.members_by_match(
            self.audiences.read_load(batch.number)
        )
        bundles = self.bundles.append_and_read(
            push.bundle_routed_notifications(notifications, audience_sizes),
            batch.number,
        )
        notified = push.get_last_notification_numbers(bundles)
        lookups = (self.tables[name] for name in ("match_fixtures", "players", "teams"))
        texts = push.render_texts(batch.rows, *lookups, event_types=PUSH_PRIORITY)
        registrations = self.tables["device_tokens"]
        if not batch.backlog:
            registrations = push.prefilter_registrations(registrations, notified)
        requests = push.build_push_requests(
            notifications, texts, registrations, bundles
        )
        self.side_by_side(
            lambda: self.count_sent(batch, notified),
            lambda: self.requests.append(requests, batch.number),
        )

    def result(self) -> DataFrame:
        return self.requests.read()


class LiveBroadcastJob(AppendOnlyJob):
    """Writes `deliveries` (one JSON message per event and subscribed client) and `recipients` (counts per event)."""

    def open_tables(self) -> None:
        self.deliveries = AppendOnlyTable(self.spark, f"{self.output}/deliveries")
        self.recipients = AppendOnlyTable(self.spark, f"{self.output}/recipients")

    def apply(self, batch: MicroBatch) -> None:
        actions = self.tables["socket_actions"]
        subscriptions = live_feed.subscriptions(
            actions
            if batch.backlog
            else live_feed.prefilter_actions(actions, batch.rows)
        )
        written = self.deliveries.append_and_read(
            live_feed.deliveries(batch.rows, subscriptions), batch.number
        )
        recipient_counts = written.groupBy("event_id", "match_id").agg(
            count("*").alias("recipients")
        )
        self.recipients.append(recipient_counts, batch.number)

    def result(self) -> DataFrame:
        return self.deliveries.read().drop("message")
