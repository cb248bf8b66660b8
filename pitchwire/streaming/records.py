"""Streaming jobs that consume raw broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from pitchwire.domain.schemas import BUILT_IN_SCHEMAS
from pitchwire.plans.records import (
    IS_LOADABLE,
    analytics_rows,
    rejection_reasons,
    route_records,
)
from pitchwire.session import cached
from pitchwire.sources.schema_files import read_schemas
from pitchwire.sources.store import AppendOnlyTable, PartitionedTable, SummingTable
from pitchwire.sources.topics import is_avro
from pitchwire.streaming.job import Job, MicroBatch


class DeadLetterJob(Job):
    """Validates records from the event topic.

    Writes `valid` records, `dead_letters` with their original bytes and violations, unmodified `avro`
    records, and the count of `failures` by event type.
    """

    reads = "topic_records"

    def __init__(self, *args, schemas: str | None = None, **kwargs):
        """`schemas` is a directory of JSON Schema files to use instead of the built-in schemas."""
        super().__init__(*args, **kwargs)
        self.schemas = (
            BUILT_IN_SCHEMAS if schemas is None else read_schemas(self.spark, schemas)
        )

    def open_tables(self) -> None:
        self.valid = AppendOnlyTable(self.spark, f"{self.output}/valid")
        self.dead_letters = AppendOnlyTable(self.spark, f"{self.output}/dead_letters")
        self.avro = AppendOnlyTable(self.spark, f"{self.output}/avro")
        self.failures = SummingTable(
            self.spark, f"{self.output}/failures", ["route", "event_type"]
        )

    def process(self, batch: MicroBatch) -> None:
        with cached(
            route_records(batch.rows.filter(~is_avro()), self.schemas)
        ) as routed:
            rejected = routed.filter("route != 'VALID'").withColumn(
                "reasons", rejection_reasons()
            )
            rejected = self.dead_letters.append_and_read(rejected, batch.number)
            failure_counts = rejected.groupBy("route", "event_type").agg(
                count("*").alias("failures")
            )
            self.side_by_side(
                lambda: self.valid.append(
                    routed.filter("route = 'VALID'"), batch.number
                ),
                lambda: self.avro.append(batch.rows.filter(is_avro()), batch.number),
                lambda: self.failures.merge(failure_counts, batch.number),
            )

    def result(self) -> DataFrame:
        routed = self.valid.read().unionByName(self.dead_letters.read().drop("reasons"))
        return routed.selectExpr(
            "record_id",
            "route",
            "event_id",
            "event_type",
            "coalesce(violations.path, array()) AS error_paths",
        )


class AnalyticsStoreJob(Job):
    """Appends JSON records to the month-partitioned `events` table, with `counts` of loaded and skipped records."""

    reads = "topic_records"
    columns = ("record_id", "record_value")

    def open_tables(self) -> None:
        self.events = PartitionedTable(
            self.spark,
            f"{self.output}/events",
            "occurred_month",
            sort_by=["match_id", "occurred_at", "event_type"],
        )
        self.counts = SummingTable(self.spark, f"{self.output}/counts", ["loaded"])

    def process(self, batch: MicroBatch) -> None:
        with cached(analytics_rows(batch.rows)) as df:
            counts = df.groupBy(expr(IS_LOADABLE).alias("loaded")).agg(
                count("*").alias("records")
            )
            self.counts.merge(counts, batch.number)
            self.events.append(df.filter(IS_LOADABLE), batch.number)

    def result(self) -> DataFrame:
        return self.events.read()
