"""Helpers for reading corpus tables, deduplicating documents by key and joining rows to group aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from pitchwire.llm.cluster import configure_llm_session


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` under `base_dir`."""
    return configure_llm_session(spark).read.parquet(
        f"{str(base_dir).rstrip('/')}/{name}.parquet"
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per key, as input for operators that compare rows with each other.

    Rows with a null key are dropped, since results could not reference them. Among duplicates, the row with the
    smallest `content` value is kept (nulls last). Only the key column is shuffled unless duplicates exist.
    """
    configure_llm_session(df.sparkSession)
    keyed_df = df.filter(col(key).isNotNull())
    if not keyed_df.select(key).groupBy(key).count().filter("count > 1").count():
        return keyed_df
    dedup_window = Window.partitionBy(f"row.{key}").orderBy(
        asc_nulls_last(f"row.{content}"), xxhash64(to_json("row"))
    )
    ranked_df = keyed_df.select(struct("*").alias("row")).withColumn(
        "rank", row_number().over(dedup_window)
    )
    return ranked_df.filter("rank = 1").select("row.*")


def document_texts(documents_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicate by id and replace null text with an empty string."""
    texts_df = deduplicate_by_key(
        documents_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    return texts_df.withColumn("text", coalesce("text", lit("")))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups that satisfy `having`.

    A window function would send a whole group to one task, whereas these aggregates use a map-side combine.
    """
    return join_groups(df, df.groupBy(*keys).agg(*aggregates).filter(having), keys)


def join_groups(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate on a derived join key, forcing a new shuffle so that Spark can split skewed partitions."""
    keyed_df = groups_df.withColumn("group_key", struct(*keys)).drop(*keys)
    return df.join(keyed_df, struct(*keys) == col("group_key"), how).drop("group_key")
