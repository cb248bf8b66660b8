"""Anchored windows: an anchor row opens a fixed-length window, and the first row past its end opens the next.

Unlike session windows, they are not extended by later rows, so each window's start depends on the key's entire
history. To avoid collecting that history in one place, each key's timeline is split into blocks of bounded length.
Each block overlaps the start of the next, because its last window may extend across the boundary.

1. For each block with overlap rows, build a transition table: if the previous block consumes `k` of this block's
   rows, this block consumes `taken[k]` of the next block's.
2. Scan these small tables in order for each key to find each block's carryover: the number of its rows that the
   previous block actually consumes.
3. Resolve all blocks in parallel.

The results have about as many rows as the input, but Spark greatly underestimates the size of exploded arrays and
would broadcast them. They therefore get a sort-merge join hint.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pitchwire.functions.times import HOUR, MICROS_PER_SECOND, floor_to_multiple
from pitchwire.operators.joins import join_dimension

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target block length in windows. The target is capped at one hour, because a block's distinct timestamps must
# fit in a single array.
WINDOWS_PER_BLOCK = 32
MAX_BLOCK_MICROS = HOUR * MICROS_PER_SECOND


def assign_anchored_windows(
    points: DataFrame,
    by: Sequence[str],
    max_offset_micros: int,
    closes: str | None = None,
    closes_on_change: str | None = None,
) -> DataFrame:
    """Return each distinct point with `opener`, a struct holding the anchor point of its window.

    `points` has the non-null key columns `by`, the time `at` in epoch microseconds, and optionally a few more
    narrow columns, which break ties in column order. A window includes points up to `max_offset_micros` after
    its anchor, inclusive. It ends early after a point whose boolean column `closes` is true, or whose column
    `closes_on_change` differs from the anchor's.
    """
    window_micros = max_offset_micros + 1
    block_micros = max(
        min(window_micros * WINDOWS_PER_BLOCK, MAX_BLOCK_MICROS), 2 * window_micros
    )
    point_cols = ["at", *(name for name in points.columns if name not in (*by, "at"))]
    block_start = floor_to_multiple(col("at"), block_micros)
    target_blocks = when(
        col("at") - block_start < max_offset_micros,
        array(block_start, block_start - block_micros),
    ).otherwise(array(block_start))
    # Joins infer a not-null filter on the keys. Applying it up front gives both uses of `blocks` the same plan,
    # so Spark reuses the shuffle.
    blocks = (
        points.filter(" AND ".join(f"{name} IS NOT NULL" for name in by))
        .select(
            *by,
            struct(*point_cols).alias("point"),
            explode(target_blocks).alias("block"),
        )
        .groupBy("block", *by)
        .agg(sort_array(collect_set("point")).alias("points"))
        .filter(f"points[0].at < block + {block_micros}")
    )

    def build_chain(block_points: pa.Array, starts: pa.Array) -> _WindowChain:
        return _WindowChain(
            block_points,
            starts.to_numpy(),
            block_micros,
            max_offset_micros,
            closes,
            closes_on_change,
        )

    @arrow_udf("array<int>")
    def build_transitions(block_points: pa.Array, starts: pa.Array) -> pa.Array:
        return build_chain(block_points, starts).taken_from_next_block()

    @arrow_udf("array<int>")
    def resolve_anchors(
        block_points: pa.Array, starts: pa.Array, carryover: pa.Array
    ) -> pa.Array:
        return build_chain(block_points, starts).openers(
            carryover.fill_null(0).to_numpy()
        )

    transitions = blocks.filter(
        f"element_at(points, -1).at >= block + {block_micros}"
    ).select(*by, "block", build_transitions("points", "block").alias("taken"))
    return (
        blocks.join(
            _resolve_block_carryover(transitions, by, block_micros).hint("merge"),
            ["block", *by],
            "left",
        )
        .withColumn("openers", resolve_anchors("points", "block", "given_away"))
        .selectExpr(
            *by,
            "inline(zip_with(points, openers, (point, i) -> (point, get(points, i) AS opener)))",
        )
        .filter("opener IS NOT NULL")
        .select(*by, "point.*", "opener")
    )


def with_window_start(
    df: DataFrame, by: Sequence[str], time_col: str, window_seconds: int
) -> DataFrame:
    """Add `opened_at`, the start of each row's anchored window, which spans `window_seconds`, end inclusive."""
    with_micros = df.withColumn("at", unix_micros(time_col))
    windows = assign_anchored_windows(
        with_micros.select(*by, "at"), by, window_seconds * MICROS_PER_SECOND
    )
    starts = windows.select(*by, "at", timestamp_micros("opener.at").alias("opened_at"))
    return with_micros.join(starts.hint("merge"), ["at", *by]).drop("at")


def deduplicate_within_ttl(
    df: DataFrame,
    key: Column,
    time_col: str,
    id_col: str,
    ttl_seconds: int,
    last_accepted: DataFrame | None = None,
) -> DataFrame:
    """Return the `id_col` of each row with no accepted row of the same key less than `ttl_seconds` before it.

    Rows are processed in (`time_col`, `id_col`) order, and null keys are ignored. The result flags accepted rows
    in the column `first_report`. `last_accepted` carries state from an earlier load: one row per `key` with the
    time it was last accepted, `accepted_at`.
    """
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    keyed = df.select(
        key.alias("key"), unix_micros(time_col).alias("at"), id_col
    ).filter("key IS NOT NULL")
    candidates = keyed.groupBy("at", "key").agg(F.min(id_col).alias(id_col))
    if last_accepted is not None:
        candidates = (
            join_dimension(candidates, last_accepted, "key", spread_by=id_col)
            .filter(
                f"accepted_at IS NULL OR at >= unix_micros(accepted_at) + {ttl_micros}"
            )
            .drop("accepted_at")
        )
    anchors = assign_anchored_windows(candidates, ["key"], ttl_micros - 1).filter(
        "at = opener.at"
    )
    return anchors.selectExpr(id_col, "true AS first_report").hint("merge")


def _resolve_block_carryover(
    transitions: DataFrame, by: Sequence[str], block_micros: int
) -> DataFrame:
    """Return the carryover count, `given_away`, for the block following each block in `transitions`."""
    output_cols = [*by, "block", "given_away"]

    def propagate_carryover(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_block, carryover = None, 0
        for batch in batches:
            *keys, starts, tables = batch.columns
            counts = []
            for table, start, *key in zip(
                tables, *(column.to_pylist() for column in (starts, *keys))
            ):
                carry_in = carryover if next_block == (key, start) else 0
                carryover = table[carry_in].as_py() if carry_in < len(table) else 0
                next_block = (key, start + block_micros)
                counts.append(carryover)
            yield pa.record_batch(
                [*keys, starts.to_numpy() + block_micros, pa.array(counts, pa.int32())],
                names=output_cols,
            )

    schema = transitions.select(*by, "block").schema.add("given_away", "integer")
    return (
        transitions.repartition(*by)
        .sortWithinPartitions(*by, "block")
        .mapInArrow(propagate_carryover, schema)
    )


class _WindowChain:
    """A batch of blocks as flat arrays, linking each point to the next anchor if that point opened a window."""

    def __init__(
        self,
        blocks: pa.ListArray,
        starts: np.ndarray,
        block_micros: int,
        max_offset_micros: int,
        closes: str | None,
        closes_on_change: str | None,
    ):
        points = blocks.flatten()
        sizes = blocks.value_lengths().to_numpy()
        timestamps = points.field("at").to_numpy()
        self.index = np.arange(len(timestamps))
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.block = np.repeat(np.arange(len(sizes)), sizes)
        elapsed = timestamps - starts[self.block]
        self.own_end = self.offsets[:-1] + np.bincount(
            self.block[elapsed < block_micros], minlength=len(sizes)
        )
        self.head_end = self.offsets[:-1] + np.bincount(
            self.block[elapsed < max_offset_micros], minlength=len(sizes)
        )

        # Build one timeline for the whole batch, with blocks spaced so that no window spans two of them.
        gaps = np.minimum(
            np.diff(timestamps, prepend=timestamps[:1]), max_offset_micros + 1
        )
        gaps[self.offsets[:-1]] = max_offset_micros + 1
        timeline = np.cumsum(gaps)
        self.next = np.searchsorted(
            timeline, timeline + max_offset_micros, side="right"
        )
        if closes:
            self._end_after(
                np.flatnonzero(points.field(closes).to_numpy(zero_copy_only=False)),
                "left",
            )
        if closes_on_change:
            codes = (
                points.field(closes_on_change).dictionary_encode().indices.to_numpy()
            )
            self._end_after(np.flatnonzero(np.diff(codes)) + 1, "right")

    def _end_after(self, close_indices: np.ndarray, side: str) -> None:
        """End each window after its first closing point, including ("left") or excluding ("right") the anchor."""
        first_close = np.append(close_indices, len(self.index))[
            np.searchsorted(close_indices, self.index, side=side)
        ]
        self.next = np.minimum(self.next, first_close + 1)

    def _hops(self) -> Iterator[np.ndarray]:
        """Yield the anchor 1, 2, 4, ... windows after each point (pointer jumping), up to its block's last anchor."""
        jump = np.where(self.next < self.own_end[self.block], self.next, self.index)
        yield jump
        while not np.array_equal(doubled := jump[jump], jump):
            jump = doubled
            yield jump

    def taken_from_next_block(self) -> pa.ListArray:
        """Return the number of points consumed from the next block, per block and possible first anchor."""
        for jump in self._hops():
            last_anchor = jump
        carryover = self.next[last_anchor] - self.own_end[self.block]
        end = np.minimum(self.head_end + 1, self.own_end)
        offsets = np.concatenate([[0], np.cumsum(end - self.offsets[:-1])])
        return _to_int_list_array(offsets, carryover[self.index < end[self.block]])

    def openers(self, carryover: np.ndarray) -> pa.ListArray:
        """Return each point's anchor index within its block, or -1 if the anchor is in another block."""
        first_anchor = self.offsets[:-1] + carryover
        is_anchor = np.zeros(len(self.index), dtype=bool)
        is_anchor[first_anchor[first_anchor < self.own_end]] = True
        for jump in self._hops():
            is_anchor[jump[is_anchor]] = True
        anchor = np.maximum.accumulate(np.where(is_anchor, self.index, -1))
        in_window = (anchor >= 0) & (self.index < self.next[anchor])
        return _to_int_list_array(
            self.offsets, np.where(in_window, anchor - self.offsets[self.block], -1)
        )


def _to_int_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values, pa.int32())
    )
