"""Replay of the dead-letter queue after a schema change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchwire.domain.routing import EVENT_PARTITIONS
from pitchwire.functions.columns import hash_partition_id
from pitchwire.functions.json_fields import text, with_json_fields
from pitchwire.operators.joins import union_all
from pitchwire.plans.records import revalidate_dead_letters, rejection_reasons
from pitchwire.session import configure_session
from pitchwire.sources.schema_files import read_schemas
from pitchwire.sources.store import AppendOnlyTable, SnapshotTable
from pitchwire.sources.topics import record_text


def replay_dead_letters(
    spark: SparkSession, queue_dir: str, schema_dir: str, output_dir: str
) -> DataFrame:
    """Revalidate the dead letters in `queue_dir` against the schemas in `schema_dir`, and return each outcome.

    Records that now pass go to `output_dir/republished` with their original bytes, keyed by match, unless the
    dead-letter job or an earlier replay already published their event. Those that still fail go to
    `output_dir/dead_letters`.
    """
    dead_letters, valid = (
        AppendOnlyTable(configure_session(spark), f"{queue_dir}/{name}").read()
        for name in ("dead_letters", "valid")
    )
    if dead_letters is None or valid is None:
        raise FileNotFoundError(f"There is no dead-letter queue at {queue_dir}")
    topic = AppendOnlyTable(
        spark,
        f"{output_dir}/republished",
        "partition_no",
        sort_by=["record_key", "record_id"],
    )
    revalidated = revalidate_dead_letters(
        dead_letters, union_all(valid, topic.read()), read_schemas(spark, schema_dir)
    )
    outcomes = SnapshotTable(spark, f"{output_dir}/outcomes").append_and_read(
        revalidated
    )

    to_republish = with_json_fields(
        outcomes.filter("outcome = 'REPLAYED'"),
        record_text(),
        record_key=text("match_id"),
    )
    partition = hash_partition_id(EVENT_PARTITIONS, "record_key").alias("partition_no")
    topic.append(
        to_republish.select(
            "record_id", "event_id", "record_key", "record_value", partition
        )
    )
    rejected = outcomes.filter(col("outcome").isin("INVALID", "CORRUPT")).withColumn(
        "reasons", rejection_reasons()
    )
    SnapshotTable(spark, f"{output_dir}/dead_letters").append(
        rejected.select(*dead_letters.columns)
    )
    error_paths = "coalesce(violations.path, array()) AS error_paths"
    return outcomes.selectExpr(
        "record_id", "outcome", "event_id", "event_type", "old_error_paths", error_paths
    )
