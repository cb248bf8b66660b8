"""End-to-end pipeline from stadium signals to odds triggers, notifications and analytics, run as one job."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pitchwire.plans.match_state import pitch_order
from pitchwire.sources.tables import Tables
from pitchwire.sources.topics import ENVELOPE_COLUMNS
from pitchwire.streaming.analytics import AnalyticsJob
from pitchwire.streaming.job import Job, MicroBatch
from pitchwire.streaming.match_state import EnrichmentJob
from pitchwire.streaming.routing import NotificationRouterJob, OddsTriggerJob
from pitchwire.streaming.signals import EdgeGatewayJob


class SignalToPushJob(Job):
    """Runs the gateway, the enrichment stage and its three consumers on every batch, sharing one checkpoint.

    Each stage writes to its own subdirectory and reads the upstream stage's output. The gateway publishes
    each event exactly once, so downstream stages do not need to track event IDs for deduplication.
    """

    reads = "raw_signals"
    holds_back = True
    ordered_by = "signal_at"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        restart: str,
        tables: Tables | None = None,
        **settings,
    ):
        """`settings` are passed to the gateway job."""
        self.gateway_settings = settings
        super().__init__(spark, output, restart, tables)

    def open_tables(self) -> None:
        def create_stage(job_cls: type[Job], name: str, **settings):
            return job_cls(
                self.spark,
                f"{self.output}/{name}",
                f"{self.restart}/{name}",
                self._tables,
                **settings,
            )

        self.gateway = create_stage(EdgeGatewayJob, "gateway", **self.gateway_settings)
        self.enrichment = create_stage(EnrichmentJob, "enrichment")
        self.odds = create_stage(OddsTriggerJob, "odds")
        self.router = create_stage(NotificationRouterJob, "router")
        self.analytics = create_stage(AnalyticsJob, "analytics")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.gateway.prepare(stream)

    def process(self, batch: MicroBatch) -> None:
        self.gateway.process(batch)
        # The gateway publishes in pitch order, but a batch shares one publish time and cannot be chunked by it.
        batch = replace(batch, order=pitch_order())
        published = self.gateway.events.read_load(batch.number).select(
            *ENVELOPE_COLUMNS
        )
        self.enrichment.apply(replace(batch, rows=published))
        enriched_batch = replace(
            batch, rows=self.enrichment.enriched.read_load(batch.number)
        )
        self.side_by_side(
            *(
                partial(job.apply, enriched_batch)
                for job in (self.odds, self.router, self.analytics)
            )
        )

    def result(self) -> DataFrame:
        """Return each published event with its enrichment, odds priority and notification count."""
        notification_counts = (
            self.router.result().groupBy("event_id").agg(count("*").alias("notified"))
        )
        # Force sort-merge joins: each side has a row per event, but Spark can underestimate a two-column projection.
        return (
            self.enrichment.result()
            .join(
                self.gateway.result()
                .select("event_id", "first_signal_id")
                .hint("merge"),
                "event_id",
            )
            .join(
                self.odds.result().select("event_id", "priority").hint("merge"),
                "event_id",
                "left",
            )
            .join(notification_counts.hint("merge"), "event_id", "left")
            .selectExpr(
                "first_signal_id",
                "match_id",
                "event_type",
                "occurred_at",
                "player_name",
                "home_score",
                "away_score",
                "priority AS odds_priority",
                "coalesce(notified, 0) AS notified_users",
            )
        )
