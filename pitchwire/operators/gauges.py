"""Gauge metrics: the number of entities in a given state over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from pitchwire.functions.columns import last_by
from pitchwire.functions.times import (
    DAY,
    FIVE_MINUTES,
    MINUTE,
    add_seconds,
    window_start,
)
from pitchwire.operators.joins import union_all
from pitchwire.operators.running import Order, last_non_null, running, total

_WINDOW_BATCH_SIZE = 4_096


def with_state_delta(
    df: DataFrame, by: Sequence[str], order: Order, is_active: Column
) -> DataFrame:
    """Add `change`: 1 if a row activates its key, -1 if it deactivates it, otherwise 0. Keys start inactive."""
    with_previous = running(
        df, by, order, was_on=last_non_null(is_active.cast("int")).before()
    )
    return with_previous.withColumn(
        "change", is_active.cast("int") - zeroifnull("was_on")
    ).drop("was_on")


def compute_gauge_levels(
    deltas: DataFrame, by: Sequence[str], time_col: str
) -> DataFrame:
    """Return `level`, the running total of `change` per key, at each timestamp with a non-zero net change."""
    net_deltas = (
        deltas.groupBy(*by, time_col)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    order = Order.by_time(time_col, chunk_seconds=[DAY, MINUTE])
    return running(net_deltas, by, order, level=total(col("change")))


def aggregate_gauge_windows(
    levels: DataFrame,
    by: Sequence[str],
    time_col: str,
    window_seconds: int = FIVE_MINUTES,
    until: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the output of `compute_gauge_levels` into the `peak` and `final` level per key and window.

    The peak includes the level at the start of the window. Windows in which the level stays at 0 are omitted.
    A key's windows run through its last change, or through its `time_col` in `until`, which has one row per key.
    """
    start = window_start(time_col, window_seconds).alias("window_start")
    window_stats = (
        union_all(levels, until)
        .groupBy(*by, start)
        .agg(
            expr("max(greatest(level, level - change))").alias("peak"),
            last_by(col("level"), time_col).alias("final"),
        )
    )
    order = Order.by_time("window_start", chunk_seconds=[30 * DAY])
    prior = last_non_null(
        expr("if(final IS NULL, NULL, struct(window_start, final))")
    ).before()
    fill_start = coalesce(
        when(
            col("prior.final") != 0, add_seconds("prior.window_start", window_seconds)
        ),
        "window_start",
    )
    filled = explode_windows(
        running(window_stats, by, order, prior=prior),
        fill_start,
        col("window_start"),
        window_seconds,
        "start",
    )
    value_exprs = (
        f"coalesce(if(start = window_start, {name}, NULL), prior.final) AS {name}"
        for name in ("peak", "final")
    )
    return filled.selectExpr(*by, "start AS window_start", *value_exprs).filter(
        "peak != 0"
    )


def explode_windows(
    df: DataFrame, start: Column, end: Column, window_seconds: int, output_col: str
) -> DataFrame:
    """Explode each row into one per window from `start` to `end`, inclusive, with the window start in `output_col`."""
    first_index, last_index = (
        floor(unix_seconds(ts) / window_seconds) for ts in (start, end)
    )
    # Explode in two steps to keep the arrays small, even if a bad timestamp makes the range span centuries.
    blocks = df.withColumn(
        "_block", explode(sequence(first_index, last_index, lit(_WINDOW_BATCH_SIZE)))
    )
    window_index = explode(
        sequence("_block", least(col("_block") + _WINDOW_BATCH_SIZE - 1, last_index))
    )
    return (
        blocks.withColumn(output_col, window_index)
        .withColumn(output_col, timestamp_seconds(col(output_col) * window_seconds))
        .drop("_block")
    )
