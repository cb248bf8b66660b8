"""Helpers for materializing intermediate tables and broadcasting small models to Python workers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import TypeVar
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from pitchwire.session import configure_session
from pitchwire.sources.folders import scratch_path

Value = TypeVar("Value")
MaterializeFn = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_ID = 32

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_llm_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, and set a small Arrow batch size unless one is already configured.

    Several copies of each text batch are held off-heap, both in transit to a Python worker and inside it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return configure_session(spark)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows beneath `spark.checkpoint.dir`, where they outlive any executor, and read them again.

    Spark then knows their true size, and broadcasts them in a join only if that is small.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, name))


def materialize_bucketed(
    df: DataFrame, name: str, key: str, n_buckets: int
) -> DataFrame:
    """Materialize `df` like `stored`, bucketed by `key`. Shuffling once here avoids reshuffling it in joins on `key`."""
    spark = df.sparkSession
    table = f"{name}_{uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with _shuffle_cleanup(spark):
        writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
        writer.saveAsTable(table, format="parquet", path=scratch_path(spark, name))
    # Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps its files.
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[MaterializeFn]:
    """Yield a function like `stored` that materializes tables in a new scratch directory, deleted on exit."""
    scratch_dir = scratch_path(spark, name)
    counter = count()
    try:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{next(counter)}")
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while writing a table. The obsolete files would otherwise fill disks until a GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame, extra_bytes: str = "0") -> DataFrame:
    """Add a broadcast hint to materialized document metadata if it is small, to avoid shuffling the texts.

    Row size is estimated as one id plus the SQL expression `extra_bytes`. Tables larger than
    `MAX_BROADCAST_BYTES` fall back to a shuffle join.
    """
    (n_bytes,) = df.selectExpr(
        f"coalesce(sum({_BYTES_PER_ID} + {extra_bytes}), 0)"
    ).first()
    return df.hint("broadcast") if n_bytes <= MAX_BROADCAST_BYTES else df


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast `factory`, whose size the caller must limit, and cache its result per Python worker across tasks."""
    broadcast_var = configure_llm_session(spark).sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_value() -> Value:
        cache = broadcast_var.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]

    return get_value


def estimate_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return ceil(`total_size` / `partition_size`), or `spark.sql.shuffle.partitions` if that is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // partition_size),
    )
