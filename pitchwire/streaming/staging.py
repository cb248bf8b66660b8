"""Backlog staging, so that input is processed in time order regardless of file order."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from enum import StrEnum
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, percentile_approx

from pitchwire.sources.folders import Folder
from pitchwire.sources.store import AppendOnlyTable


class BatchMode(StrEnum):
    """How a micro-batch is handled: processed as live input, as part of a backlog or as its final batch, or staged."""

    LIVE = "live"
    BACKLOG = "backlog"
    FINAL = "final"
    STAGED = "staged"


class BatchJournal:
    """Records the mode and processing time of each micro-batch's first attempt, so retries are deterministic."""

    def __init__(self, spark: SparkSession, restart: str):
        self._folder = Folder(spark, f"{restart}/journal")

    def settle(
        self, batch_id: int, mode: BatchMode, now: int | None
    ) -> tuple[BatchMode, int | None]:
        """Record the batch's mode and processing time if absent, and return the stored values."""
        if not self._folder.exists(str(batch_id)):
            self._folder.write_text(
                temp_name := f"_{uuid4().hex}", json.dumps([mode, now])
            )
            self._folder.rename(temp_name, str(batch_id))
        return self._entry(batch_id)

    def handling(self, batch_id: int) -> BatchMode | None:
        return self._entry(batch_id)[0] if self._folder.exists(str(batch_id)) else None

    def last(self) -> int:
        return max(map(int, self._folder.glob("[0-9]*")), default=0)

    def _entry(self, batch_id: int) -> tuple[BatchMode, int | None]:
        mode, now = json.loads(self._folder.read_text(str(batch_id)))
        return BatchMode(mode), now


class StagedInput:
    """Stages micro-batches until the input is complete, then range-partitions them into as many time slices."""

    def __init__(self, spark: SparkSession, restart: str):
        self._batches = AppendOnlyTable(spark, f"{restart}/staged")
        self._sliced = AppendOnlyTable(
            spark, f"{restart}/sliced", partition_by="slice_no"
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        self._batches.append(df, batch_id)

    def slices(
        self, timestamp_sql: str, select_rows: Callable[[DataFrame], DataFrame]
    ) -> Iterator[tuple[int, DataFrame, int | None]]:
        """Yield the batch ID, rows and upper time bound of each unprocessed slice. The last slice's bound is None.

        `timestamp_sql` is the SQL expression for a row's timestamp, and `select_rows` selects the rows to process.
        """
        last_sliced_id = self._sliced.newest() or 0
        if last_sliced_id:
            yield from self._unfinished(last_sliced_id)
        if new_batch_ids := [
            batch_id for batch_id in self._batches.loads() if batch_id > last_sliced_id
        ]:
            df = select_rows(self._batches.read_load(*new_batch_ids))
            micros_sql = f"unix_micros({timestamp_sql})"
            quantiles = [i / len(new_batch_ids) for i in range(len(new_batch_ids))]
            (lower_bounds,) = df.agg(
                percentile_approx(expr(micros_sql), quantiles)
            ).first()
            upper_bounds = sorted(set(lower_bounds or ()))[1:]
            sliced = df.withColumn(
                "slice_no", expr(_bucket_index_sql(micros_sql, upper_bounds))
            )
            self._sliced.append(
                sliced.hint("rebalance", "slice_no"),
                new_batch_ids[-1],
                ends=upper_bounds,
            )
            yield from self._unfinished(new_batch_ids[-1])

    def _unfinished(
        self, sliced_batch_id: int
    ) -> Iterator[tuple[int, DataFrame, int | None]]:
        df = self._sliced.read_load(sliced_batch_id)
        folder = self._sliced.folder
        for slice_no, upper_bound in enumerate(
            [*self._sliced.note(sliced_batch_id, "ends"), None]
        ):
            batch_id = sliced_batch_id + 1 + slice_no
            if not folder.exists(f"_applied/{batch_id}"):
                yield batch_id, df.filter(col("slice_no") == slice_no).drop(
                    "slice_no"
                ), upper_bound
                folder.write_text(f"_applied/{batch_id}", "")


def _bucket_index_sql(value_sql: str, bounds: Sequence[int], offset: int = 0) -> str:
    """Build a SQL binary search that counts the bounds less than or equal to the value. `bounds` must be ascending."""
    if not bounds:
        return str(offset)
    mid = len(bounds) // 2
    left_sql = _bucket_index_sql(value_sql, bounds[:mid], offset)
    return f"if({value_sql} < {bounds[mid]}, {left_sql}, {_bucket_index_sql(value_sql, bounds[mid + 1 :], offset + mid + 1)})"
