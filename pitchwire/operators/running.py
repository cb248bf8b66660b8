"""Skew-resistant running aggregates that distribute each key across multiple tasks.

A window partitioned by match sorts all of a match's rows in a single task, which fails when one match holds a
third of the data. Instead, each key's rows are split into ordered chunks. Each chunk is reduced to one summary
row, the summaries are accumulated, and the result is prepended to the next chunk as a carry row. A regular
window over (key, chunk) then gives exactly the same result as a window over the whole key.

A streaming job's state from earlier batches serves as the initial carry row for the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, last, lit, struct, substring

from pitchwire.functions.columns import last_by, indicator, fill_null
from pitchwire.functions.times import floor_to_multiple, window_start
from pitchwire.session import match_chunk_seconds

# Event ids that share a prefix of this length were generated within about a minute of each other.
_ID_CHARACTERS_PER_CHUNK = 8


@dataclass(frozen=True)
class Order:
    """A total, ascending ordering of a key's rows, with the expressions that split them into chunks.

    `chunks` are listed from coarse to fine; as a tuple they must be non-decreasing in the sort order.
    """

    columns: tuple[str, ...]
    chunks: tuple[Column, ...]

    @classmethod
    def by_time(
        cls,
        timestamp_col: str,
        *tiebreakers: str,
        chunk_seconds: Sequence[int] | None = None,
    ) -> Order:
        """Order by a timestamp. The number of summaries per key is bounded by the number of time buckets.

        A final duration of 0 also splits rows with equal timestamps, by the prefix of their time-ordered event ids.
        """
        durations = chunk_seconds or match_chunk_seconds()
        chunks = tuple(
            window_start(timestamp_col, seconds) for seconds in durations if seconds
        )
        if not durations[-1] and tiebreakers[:1] == ("event_id",):
            chunks += (
                struct(
                    timestamp_col, substring("event_id", 1, _ID_CHARACTERS_PER_CHUNK)
                ),
            )
        return cls((timestamp_col, *tiebreakers), chunks)

    @classmethod
    def by_number(
        cls, sequence_col: str, *tiebreakers: str, chunk_sizes: Sequence[int]
    ) -> Order:
        """Order by a sequence number, such as a line number."""
        return cls(
            (sequence_col, *tiebreakers),
            tuple(floor_to_multiple(col(sequence_col), size) for size in chunk_sizes),
        )


@dataclass(frozen=True)
class Measure:
    """A running aggregate definition. The default frame covers all rows up to and including the current row."""

    kind: Literal["sum", "floored_sum", "max", "last"]
    value: Column
    scope: Literal["through", "before", "overall"] = "through"

    def before(self) -> Measure:
        """Aggregate over preceding rows only; null for a key's first row."""
        return replace(self, scope="before")

    def overall(self) -> Measure:
        """Aggregate over all rows of the key."""
        return replace(self, scope="overall")


def total(value: Column) -> Measure:
    return Measure("sum", value)


def count(condition: Column | None = None) -> Measure:
    return total(lit(1) if condition is None else indicator(condition))


def zero_floored_sum(delta: Column) -> Measure:
    """Define a running integer sum that is clamped at zero after each step, such as a score."""
    return Measure("floored_sum", fill_null(delta, 0))


def running_max(value: Column) -> Measure:
    return Measure("max", value)


def last_non_null(value: Column) -> Measure:
    """Define a measure that tracks the most recent non-null value."""
    return Measure("last", value)


def running(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    /,
    start: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, accumulated per key in the given order.

    `start` holds the initial values of the measures, with at most one row per key.
    `rows` is read twice, so it should come from a shuffle or a stored table.
    """
    chunk_cols = _chunk_names(order)
    input_df = _prepare_inputs(rows, order, measures)
    result_df = _accumulate(
        input_df,
        list(by),
        chunk_cols,
        order.columns,
        measures,
        _prepare_seed(start, by, measures),
    )
    return _apply_zero_floor(result_df, measures).drop(*chunk_cols)


def final_values(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    /,
    start: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Return one row per key in `rows` or `start`, with the values `running` would compute for its last row."""
    chunk_cols = _chunk_names(order)
    summary_df = _prepare_inputs(rows, order, measures)
    sort_cols = order.columns
    for depth in range(len(chunk_cols), 0, -1):
        summary_df = _summarise(
            summary_df, [*chunk_cols[:depth], *by], sort_cols, measures
        )
        sort_cols = chunk_cols[:depth]
    summary_df = _prepend_carry_rows(_prepare_seed(start, by, measures), summary_df)
    return _apply_zero_floor(
        _summarise(summary_df, list(by), ["_is_row", *sort_cols], measures), measures
    )


def _chunk_names(order: Order) -> list[str]:
    return [f"_chunk{depth}" for depth in range(len(order.chunks))]


def _min_sum_column_names(measures: Mapping[str, Measure]) -> dict[str, str]:
    """Map each floored sum to the helper column that tracks its minimum prefix sum alongside the unclamped sum."""
    return {
        name: f"_low_{name}"
        for name, measure in measures.items()
        if measure.kind == "floored_sum"
    }


def _with_min_sums(rows: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    return rows.withColumns(
        {
            min_col: col(name)
            for name, min_col in _min_sum_column_names(measures).items()
        }
    )


def _prepare_inputs(
    rows: DataFrame, order: Order, measures: Mapping[str, Measure]
) -> DataFrame:
    values = {name: measure.value for name, measure in measures.items()}
    return _with_min_sums(
        rows.withColumns(dict(zip(_chunk_names(order), order.chunks)) | values),
        measures,
    )


def _prepare_seed(
    start: DataFrame | None, by: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame | None:
    return (
        None
        if start is None
        else _with_min_sums(start.select(*by, *measures), measures)
    )


def _prepend_carry_rows(carry_df: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Add carry rows, which sort first by `_is_row`."""
    rows = rows.withColumn("_is_row", lit(True))
    if carry_df is None:
        return rows
    return rows.unionByName(
        carry_df.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )


def _rebase_min_sums(
    rows: DataFrame, window: WindowSpec, measures: Mapping[str, Measure]
) -> DataFrame:
    """Make each row's minimum prefix sum relative to the start of its window by adding the sum of preceding rows."""
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {
            min_col: F.sum(name).over(running_frame) - col(name) + col(min_col)
            for name, min_col in _min_sum_column_names(measures).items()
        }
    )


def _summarise(
    rows: DataFrame,
    group_cols: list[str],
    sort_cols: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Reduce each group to one partial aggregate row that can replace the group when accumulating later rows."""
    aggregates = [
        F.min(min_col).alias(min_col)
        for min_col in _min_sum_column_names(measures).values()
    ]
    if aggregates:
        rows = _rebase_min_sums(
            rows, Window.partitionBy(*group_cols).orderBy(*sort_cols), measures
        )
    for name, measure in measures.items():
        if measure.kind == "last":
            aggregates.append(last_by(col(name), *sort_cols).alias(name))
        else:
            aggregates.append(
                (F.max if measure.kind == "max" else F.sum)(name).alias(name)
            )
    return rows.groupBy(*group_cols).agg(*aggregates)


def _accumulate(
    rows: DataFrame,
    by: list[str],
    chunk_cols: list[str],
    sort_cols: Sequence[str],
    measures: Mapping[str, Measure],
    seed_df: DataFrame | None,
) -> DataFrame:
    carry_df = seed_df
    if chunk_cols:
        summary_df = _summarise(rows, [*chunk_cols, *by], sort_cols, measures)
        carry_measures = {
            name: m if m.scope == "overall" else m.before()
            for name, m in measures.items()
        }
        carry_df = _accumulate(
            summary_df, by, chunk_cols[:-1], chunk_cols[-1:], carry_measures, seed_df
        )

    # Chunk columns come first because Spark sorts fastest on a high-cardinality numeric leading column.
    window = Window.partitionBy(*chunk_cols, *by).orderBy("_is_row", *sort_cols)
    frame_ends = {
        "through": Window.currentRow,
        "before": -1,
        "overall": Window.unboundedFollowing,
    }
    frames = {
        scope: window.rowsBetween(Window.unboundedPreceding, frame_ends[scope])
        for scope in {"through", *(measure.scope for measure in measures.values())}
    }
    agg_specs = {
        name: (measure.kind, measure.scope) for name, measure in measures.items()
    }
    agg_specs |= {
        min_col: ("min", measures[name].scope)
        for name, min_col in _min_sum_column_names(measures).items()
    }

    window_exprs = {}
    for name, (kind, scope) in agg_specs.items():
        if scope == "overall" and chunk_cols:
            window_exprs[name] = first(name).over(frames["through"])
        elif kind == "last":
            window_exprs[name] = last(name, ignorenulls=True).over(frames[scope])
        else:
            window_exprs[name] = (
                {"max": F.max, "min": F.min}.get(kind, F.sum)(name).over(frames[scope])
            )
    seeded_df = _rebase_min_sums(_prepend_carry_rows(carry_df, rows), window, measures)
    return seeded_df.withColumns(window_exprs).filter("_is_row").drop("_is_row")


def _apply_zero_floor(rows: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    """Compute each floored sum by subtracting the minimum prefix sum, if negative, from the unclamped sum."""
    min_cols = _min_sum_column_names(measures)
    if not min_cols:
        return rows
    floored_sums = {
        name: expr(f"cast({name} - least({min_col}, 0) AS int)")
        for name, min_col in min_cols.items()
    }
    return rows.withColumns(floored_sums).drop(*min_cols.values())
