"""Spark session configuration, with helpers for caching and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Required for correct results.
REQUIRED_SETTINGS = {
    # Use UTC for all dates, partition values and formatted timestamps.
    "spark.sql.session.timeZone": "UTC",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # Lookup joins rely on AQE to split partitions with skewed join keys, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Events compress so well that a shuffle partition at the default 1 MB minimum takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Without this, AQE cannot coalesce the shuffle partitions of a small cached batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has the statistics that timestamp filters need to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming job reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    conf = spark.conf
    for key, value in (PREFERRED_SETTINGS | REQUIRED_SETTINGS).items():
        if key in REQUIRED_SETTINGS or conf.get(key, None) is None:
            conf.set(key, value)
    return spark


def get_or_create_session(
    app_name: str = "pitchwire", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure_session(builder.getOrCreate())


def match_chunk_seconds() -> list[int]:
    """Return the chunk durations, in seconds, used to split a match's timeline, from coarsest to finest.

    A single task processes all rows for a given match and chunk. If five-minute chunks are too large, set
    `spark.pitchwire.chunkSeconds` to a list such as "3600,5", at the cost of two more shuffles per entry.
    End the list with 0 if entire batches share the same publish timestamp.
    """
    setting = SparkSession.active().conf.get("spark.pitchwire.chunkSeconds", "300")
    return [int(seconds) for seconds in setting.split(",")]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def side_by_side(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run independent actions concurrently so that small jobs do not leave the cluster underutilised."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
