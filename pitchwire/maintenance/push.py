"""Batch jobs for push notifications: rendered texts, stale tokens, retries and dead letters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from pitchwire.plans.push import flag_invalid_tokens, settle_pushes
from pitchwire.sources.store import SnapshotTable

logger = logging.getLogger(__name__)


def write_rendered_texts(texts: DataFrame, output_dir: str) -> DataFrame:
    """Write rendered `texts`, and report events with missing template values in `output_dir/unfilled`."""
    spark = texts.sparkSession
    written = SnapshotTable(spark, f"{output_dir}/texts").append_and_read(texts)
    unrendered = (
        written.filter("body IS NULL").select("event_id", "event_type").distinct()
    )
    if (
        unrendered_count := SnapshotTable(spark, f"{output_dir}/unfilled")
        .append_and_read(unrendered)
        .count()
    ):
        logger.warning(
            "%d events lack a value that their text needs; see %s/unfilled",
            unrendered_count,
            output_dir,
        )
    return written


def purge_tokens(
    registrations: DataFrame, attempts: DataFrame, output_dir: str
) -> DataFrame:
    """Snapshot one registration per valid token to `output_dir/tokens`, and return every token's status."""
    spark = registrations.sparkSession
    flagged = SnapshotTable(spark, f"{output_dir}/verdicts").append_and_read(
        flag_invalid_tokens(registrations, attempts)
    )
    SnapshotTable(spark, f"{output_dir}/tokens").append(
        flagged.filter("NOT removed").select(*registrations.columns)
    )
    return flagged


def route_push_attempts(attempts: DataFrame, output_dir: str) -> DataFrame:
    """Route pushes to the `retries` and `dead_letters` tables by state, and return every push's state."""
    spark = attempts.sparkSession
    pushes = SnapshotTable(spark, f"{output_dir}/pushes").append_and_read(
        settle_pushes(attempts)
    )
    SnapshotTable(spark, f"{output_dir}/retries").append(
        pushes.filter("state = 'RETRY'")
    )
    SnapshotTable(spark, f"{output_dir}/dead_letters").append(
        pushes.filter("state = 'DEAD_LETTER'")
    )
    return pushes
