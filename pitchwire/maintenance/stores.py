"""Loaders for the warm event table and the latency table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.plans.constraints import classify_inserts, warm_rows
from pitchwire.plans.latency import latency_rows
from pitchwire.session import side_by_side
from pitchwire.sources.folders import materialize
from pitchwire.sources.store import AppendOnlyTable, PartitionedTable


class WarmStore:
    """The warm tier: `events`, partitioned by month, and `refused`, which holds rejected events and their reasons."""

    def __init__(self, spark: SparkSession, path: str):
        self.events = PartitionedTable(
            spark,
            f"{path}/events",
            "occurred_month",
            sort_by=["match_id", "occurred_at"],
        )
        self.refused = AppendOnlyTable(spark, f"{path}/refused")

    def insert(self, events: DataFrame, fixtures: DataFrame) -> DataFrame:
        """Insert the events that satisfy the constraints, and return every event's outcome.

        Inserts are idempotent: events that are already stored, or already rejected for the same reason, are not
        written again.
        """
        rows = materialize(warm_rows(events), "warm-rows")
        outcomes = materialize(
            classify_inserts(rows, fixtures, self.events.read()), "inserts"
        )
        rejections = outcomes.filter("outcome NOT IN ('STORED', 'ALREADY_STORED')")
        existing_rejections = self.refused.read()
        if existing_rejections is not None:
            rejections = rejections.join(
                existing_rejections, ["event_id", "outcome"], "left_anti"
            )

        rows = rows.drop("copies", "fault")
        accepted = rows.join(
            outcomes.filter("outcome != 'STORED'"), "event_id", "left_anti"
        )
        rejected = rows.join(
            rejections.select("event_id", "outcome", "kept_event_id"), "event_id"
        )
        side_by_side(
            events.sparkSession,
            lambda: self.events.append(accepted),
            lambda: self.refused.append(rejected),
        )
        return outcomes


def latency_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, "occurred_day", sort_by=["occurred_at", "event_type"]
    )


def load_latencies(events: DataFrame, path: str) -> DataFrame:
    """Write the events' latencies, overwriting only the daily partitions they cover, and return the table."""
    table = latency_table(events.sparkSession, path)
    latencies = latency_rows(events)
    if not table.loads():
        return table.append_and_read(latencies)
    table.replace(
        latencies,
        [day for (day,) in latencies.select("occurred_day").distinct().collect()],
    )
    return table.read()
