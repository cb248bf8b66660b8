"""Retention policies and deletion of expired rows from partitioned tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from pitchwire.functions.times import DAY, add_seconds, window_start
from pitchwire.sources.folders import materialize
from pitchwire.sources.store import PartitionedTable


@dataclass(frozen=True)
class RetentionPolicy:
    """A table's layout and retention period, measured from `occurred_at` or, with `whole_days`, that day's start."""

    days: int
    partition_by: str
    sort_by: tuple[str, ...]
    whole_days: bool = False

    def expired(self, as_of: datetime) -> Column:
        if as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        retention_start = (
            window_start("occurred_at", DAY) if self.whole_days else col("occurred_at")
        )
        return add_seconds(retention_start, self.days * DAY) <= lit(as_of)


RETENTION_POLICIES = {
    "ANALYTICS": RetentionPolicy(
        365,
        "occurred_month",
        ("match_id", "occurred_at", "event_type"),
        whole_days=True,
    ),
    "WARM": RetentionPolicy(90, "occurred_month", ("match_id", "occurred_at")),
    "LATENCY": RetentionPolicy(30, "occurred_day", ("occurred_at", "event_type")),
}


def sweep(
    table: PartitionedTable, policy: RetentionPolicy, as_of: datetime
) -> DataFrame:
    """Delete expired rows from a table, and return the action taken per partition: KEEP, TRIM or DROP.

    If any row has expired, the remaining rows are written as a new table version, which any Parquet reader can
    use. `table.superseded()` then lists the old versions, whose storage can be reclaimed.
    """
    rows = table.read()
    is_expired = policy.expired(as_of)
    if rows is None:
        raise FileNotFoundError(f"There is no table at {table.folder.path}")
    action_sql = "CASE WHEN kept_rows = 0 THEN 'DROP' WHEN expired_rows = 0 THEN 'KEEP' ELSE 'TRIM' END"
    partition_counts = rows.groupBy(
        col(table.partition_by).alias("partition_value")
    ).agg(
        count_if(~is_expired).alias("kept_rows"),
        count_if(is_expired).alias("expired_rows"),
    )
    report = materialize(
        partition_counts.withColumn("action", expr(action_sql)), "retention"
    )

    # Safe to collect: there is at most one row per calendar day.
    affected = dict(
        report.filter("action != 'KEEP'").select("partition_value", "action").collect()
    )
    if affected:
        partitions_to_trim = [
            value for value, action in affected.items() if action == "TRIM"
        ]
        table.replace(
            rows.filter(col(table.partition_by).isin(partitions_to_trim) & ~is_expired),
            affected,
        )
    return report
