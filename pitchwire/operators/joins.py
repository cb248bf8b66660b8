"""Skew-resistant joins that handle hot keys and avoid unnecessary per-key Cartesian products."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import groupby, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    last,
    lit,
    min_by,
    pmod,
    struct,
    unix_micros,
    xxhash64,
)

from pitchwire.functions.columns import is_in
from pitchwire.functions.times import MICROS_PER_SECOND, floor_to_multiple

ROWS_PER_TASK = 50_000
# Any key outside the top 10,000 accounts for less than 1/10,000 of the total work.
MAX_HOT_KEYS = 10_000
MAX_PUSHDOWN_KEYS = 1_000
MAX_PUSHDOWN_RANGES = 32
_PREFIX_LENGTHS = range(9)


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by name, skipping None inputs and filling missing columns with nulls."""
    present_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        present_dfs,
    )


def collect_pushdown_keys(keys_df: DataFrame) -> list | None:
    """Collect a single-column DataFrame's distinct non-null values, or None if more than MAX_PUSHDOWN_KEYS exist."""
    keys = [
        key
        for (key,) in keys_df.dropna().distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    return keys if len(keys) <= MAX_PUSHDOWN_KEYS else None


def compute_key_ranges(keys_df: DataFrame) -> list[tuple]:
    """Return up to MAX_PUSHDOWN_RANGES (min, max) ranges covering a single-column DataFrame's non-null values.

    Values are grouped by the longest prefix that stays within this limit. An old event id among recent ones
    therefore gets its own range, and the time gap between them is excluded.
    """
    bounds = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    values_df = keys_df.dropna().toDF("lowest").withColumn("highest", col("lowest"))
    prefixes_df = values_df.groupBy(
        expr(f"left(string(lowest), {_PREFIX_LENGTHS[-1]})").alias("prefix")
    ).agg(*bounds)
    levels_df = prefixes_df.withColumn("length", explode(lit(list(_PREFIX_LENGTHS))))
    ranges_df = levels_df.groupBy("length", F.left("prefix", "length")).agg(*bounds)
    range_rows = ranges_df.orderBy("length").take(
        len(_PREFIX_LENGTHS) * MAX_PUSHDOWN_RANGES + 1
    )
    range_sets = (
        [(row.lowest, row.highest) for row in rows]
        for _, rows in groupby(range_rows, lambda row: row.length)
    )
    return max(
        takewhile(lambda ranges: len(ranges) <= MAX_PUSHDOWN_RANGES, range_sets),
        key=len,
        default=[],
    )


def semi_join_with_pushdown(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join on the only column of `keys_df`, using predicate pushdown so that small batches scan little data.

    A small key set is pushed down as an IN filter. A larger one is pushed down as range filters, which work well
    for time-ordered event ids, followed by a semi join for the exact match.
    """
    (join_key,) = keys_df.columns
    pushdown_keys = collect_pushdown_keys(keys_df)
    if pushdown_keys is not None:
        return df.filter(is_in(join_key, pushdown_keys))
    pruned_df = df.filter(
        reduce(
            operator.or_,
            (col(join_key).between(*bounds) for bounds in compute_key_ranges(keys_df)),
        )
    )
    return pruned_df.join(keys_df.distinct(), join_key, "left_semi").select(*df.columns)


def join_dimension(
    df: DataFrame, dim_df: DataFrame, *join_keys: str, spread_by: str = "event_id"
) -> DataFrame:
    """Left join to a dimension table that is unique on the string columns `join_keys`.

    Dimensions grow with the data, so broadcasting is left to Spark's size threshold and hot keys to its skew join
    optimization. Joining on a derived column ensures that this optimization applies even when the dimension is
    still partitioned from an aggregation. Rows with a null key, often the majority, are salted with `spread_by`
    so that they do not all land in one partition.
    """
    composite_key = " || ".join(
        f"octet_length({name}) || ':' || {name}" for name in join_keys
    )
    lookup_df = dim_df.withColumn("_probe", expr(composite_key)).drop(*join_keys)
    probe_df = df.withColumn(
        "_probe", expr(f"coalesce({composite_key}, concat('?', {spread_by}))")
    )
    return probe_df.join(lookup_df, "_probe", "left").drop("_probe")


def find_hot_keys(
    sizes_df: DataFrame,
    key_cols: Sequence[str],
    row_count_expr: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the keys whose SQL `row_count_expr` exceeds `rows_per_task`, with the number of `tasks` each needs.

    The result is capped at MAX_HOT_KEYS rows, so it is marked for broadcast.
    """
    hot_keys_df = sizes_df.withColumn(
        "tasks", expr(f"ceil({row_count_expr} / {rows_per_task})")
    ).filter("tasks > 1")
    return broadcast(hot_keys_df.orderBy(desc("tasks"), *key_cols).limit(MAX_HOT_KEYS))


def repartition_for_fan_out(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition to a fixed count before a fan-out, so that AQE cannot coalesce partitions by compressed size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )


def repartition_with_salt(
    df: DataFrame,
    key_col: str,
    salt_col: str,
    sizes_df: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by a new `part` column that salts hot keys and co-locates the rows of every other key.

    `sizes_df` holds the approximate `members` count per key; hot keys are salted by `salt_col`. Co-locating rows
    lets the values they share compress very well, both in the shuffle and in the output files.
    """
    hot_keys_df = find_hot_keys(sizes_df, [key_col], "members", rows_per_task).select(
        key_col, "tasks"
    )
    salted_key = expr(
        f"xxhash64({key_col}, pmod(xxhash64({salt_col}), coalesce(tasks, 1)))"
    ).alias("part")
    return repartition_for_fan_out(
        df.join(hot_keys_df, key_col, "left").select(*df.columns, salted_key), "part"
    )


def fan_out_join(
    audience_df: DataFrame,
    items_df: DataFrame,
    on: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner join each item to every member of its audience.

    The output becomes skewed long before Spark detects skew in the input. Keys with a large output are therefore
    salted across a grid of tasks, with members hashed to grid rows and items to grid columns. Pass `counted`,
    holding each item's key and `members` count, to avoid scanning both sides to count them.
    """
    if counted is None:
        member_counts_df = audience_df.groupBy(*on).agg(count("*").alias("_members"))
        sizes_df = member_counts_df.hint("merge").join(
            items_df.groupBy(*on).agg(count("*").alias("_items")), list(on)
        )
    else:
        sizes_df = counted.groupBy(*on).agg(
            F.max("members").alias("_members"), count("*").alias("_items")
        )
    return _grid_join(audience_df, items_df, list(on), sizes_df, rows_per_task)


def _grid_join(
    audience_df: DataFrame,
    items_df: DataFrame,
    on: list[str],
    sizes_df: DataFrame,
    rows_per_task: int,
) -> DataFrame:
    # This grid shape minimizes the replication of members and items for a given task count.
    grid_rows_expr = "least(ceil(sqrt(tasks / _items * _members)), tasks)"
    hot_keys_df = find_hot_keys(
        sizes_df, on, "double(_members) * _items", rows_per_task
    )
    grids_df = hot_keys_df.selectExpr(
        *on, f"{grid_rows_expr} AS _rows", f"ceil(tasks / {grid_rows_expr}) AS _columns"
    )

    def assign_grid_cells(
        df: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        return df.join(grids_df, on, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), expr(f"coalesce({hash_axis}s, 1)")).alias(
                hash_axis
            ),
            expr(f"explode(sequence(0L, coalesce({replication_axis}s, 1) - 1))").alias(
                replication_axis
            ),
        )

    # Pin the partition count and join strategy, or AQE would coalesce or broadcast these small inputs before fan-out.
    join_keys = [*on, "_row", "_column"]
    num_partitions = int(
        audience_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_items_df = (
        assign_grid_cells(items_df, "_column", "_row")
        .repartition(num_partitions, *join_keys)
        .hint("merge")
    )
    return salted_items_df.join(
        assign_grid_cells(audience_df, "_row", "_column"), join_keys
    ).drop("_row", "_column")


def forward_asof_join(
    df: DataFrame,
    candidates_df: DataFrame,
    on: Sequence[str],
    at: str,
    tie: str,
    seconds: int,
    name: str,
) -> DataFrame:
    """Forward as-of join: add a struct column `name` with the key's earliest candidate 0 to `seconds` later, if any.

    Both sides have the timestamp column `at`; `tie` breaks ties between candidates. Both are deduplicated by key
    and timestamp and assigned to time buckets of `seconds`, with candidates also replicated to the previous bucket.
    One descending window pass per bucket then matches all of its timestamps without a pairwise comparison.
    """
    tolerance_micros = seconds * MICROS_PER_SECOND
    join_keys = [at, *on]
    bucket = floor_to_multiple(unix_micros(at), tolerance_micros)
    probe_df = df.select(*join_keys).distinct().withColumn("_cell", bucket)
    deduplicated_df = candidates_df.groupBy(*join_keys).agg(
        min_by(struct(*candidates_df.columns), tie).alias("_offer")
    )
    replicated_df = deduplicated_df.withColumn(
        "_cell", explode(array(bucket, bucket - tolerance_micros))
    )
    descending_window = (
        Window.partitionBy("_cell", *on)
        .orderBy(desc(at), col("_offer").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_df = (
        union_all(probe_df, replicated_df)
        .withColumn(name, last("_offer", ignorenulls=True).over(descending_window))
        .filter(
            f"_offer IS NULL AND unix_micros({name}.{at}) - unix_micros({at}) <= {tolerance_micros}"
        )
    )
    return df.join(matched_df.select(*join_keys, name), join_keys, "left")
