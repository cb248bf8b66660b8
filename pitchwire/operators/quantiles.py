"""Exact percentiles of integer measurements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def percentiles_from_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles and any additional `aggregates` per group.

    `counts_df` is a frequency table: `count` holds the occurrences of each non-null `value_col` value in a group.
    Integer millisecond latencies have low cardinality, so the table stays small regardless of group size. Unlike
    Spark's `percentile`, which holds a group in memory, the sort used here can spill to disk.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    ranked_df = counts_df.withColumns(
        {
            "_through": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_size": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    percentile_aggs = (
        _percentile(value_col, percent).alias(name)
        for name, percent in percentiles.items()
    )
    return ranked_df.groupBy(*group_cols).agg(*aggregates, *percentile_aggs)


def _percentile(value_col: str, percent: int) -> Column:
    """Build a percentile aggregate, scaling ranks by 100 to avoid floating-point error in threshold comparisons."""
    scaled_rank = f"{percent} * (_size - 1)"
    lower = f"min({value_col}) FILTER (WHERE _through > {scaled_rank} DIV 100)"
    upper = f"min({value_col}) FILTER (WHERE _through > ({scaled_rank} + 99) DIV 100)"
    return expr(
        f"({lower} * 100 + ({upper} - {lower}) * max({scaled_rank} % 100)) / 100"
    )
