"""Base class and scheduling for streaming jobs.

Structured Streaming tracks source offsets and passes each micro-batch to the job. The job applies the same
DataFrame logic as a batch query, resumes from state tables written by earlier batches, and versions every write
by batch number. It only reads state from earlier batches, and tables skip batch numbers they have already
committed, so replaying a batch after a crash is idempotent.

State is kept in tables rather than in Spark's state store because a stateful operator sends all rows for a
key to one task, and these jobs must also handle skewed backlogs in which one match holds a third of the rows.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from pitchwire.operators.running import Order
from pitchwire.session import configure_session, side_by_side
from pitchwire.sources.folders import Folder
from pitchwire.sources.store import LOAD_STRIDE, AppendOnlyTable
from pitchwire.sources.tables import Tables, stream_files
from pitchwire.streaming.staging import BatchMode, BatchJournal, StagedInput


@dataclass(frozen=True)
class Schedule:
    """Trigger and batching settings for a job.

    `every` is a trigger interval such as "30 seconds"; without one the job stops once it has caught up.
    `complete` declares that no more input will arrive, so nothing is late and open windows close at the end.
    `files_per_load` limits the batch size when the source is a directory. It never changes the result of a
    complete run: an order-sensitive job stages such input first, then processes it in time slices.
    """

    every: str | None = None
    complete: bool = False
    files_per_load: int | None = None

    def __post_init__(self) -> None:
        if self.every and self.complete:
            raise ValueError("A job that keeps running cannot have complete input")


BACKLOG = Schedule(complete=True)
AVAILABLE_NOW = Schedule()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its processing context.

    `backlog` is set if the input is complete, and `final` if this is the last batch. `order` optionally expresses
    the rows' arrival order with sort keys better suited to chunking. For a backlog slice, all input before
    `complete_before` has arrived. For a continuously running job, `now` is the processing time. Both timestamps
    are in microseconds.
    """

    number: int
    rows: DataFrame
    backlog: bool = False
    final: bool = False
    order: Order | None = None
    complete_before: int | None = None
    now: int | None = None

    @property
    def matches(self) -> DataFrame:
        """The IDs of the matches whose state this batch needs."""
        return self.rows.select("match_id")


class Job(ABC):
    """A streaming job that writes results under `output` and stores its checkpoint and state under `restart`."""

    # The input table name and the columns to select from it.
    reads: str
    columns: Sequence[str] = ("*",)
    # Whether the job buffers rows across batches and must flush them when the input ends.
    holds_back = False
    # SQL expression for the timestamp that defines processing order, if the job is order-sensitive.
    ordered_by: str | None = None
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        restart: str,
        tables: Tables | None = None,
    ):
        self.spark = configure_session(spark)
        self.output = str(output)
        self.restart = str(restart)
        self._tables = tables
        self.open_tables()

    @property
    def tables(self) -> Tables:
        """The lookup tables, such as fixtures and players."""
        if self._tables is None:
            raise ValueError(f"{type(self).__name__} needs a folder of lookup tables")
        return self._tables

    @abstractmethod
    def open_tables(self) -> None:
        """Initialize the job's output and state tables."""

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Process one batch, writing its outputs and updated state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output as written so far."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before `foreachBatch`. Only a selection made here is pushed down to the scan."""
        return stream.select(*self.columns)

    def deciding_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of a complete input that can affect the result and therefore need ordering."""
        return df

    def start(self, source: str | DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query on a directory of Parquet files, or on any stream with the input table's columns."""
        if not Folder(self.spark, self.restart).exists("stream") and any(
            table.loads() for table in self.own_tables()
        ):
            raise FileExistsError(
                f"{self.output} was written by a run that {self.restart} knows nothing of"
            )
        if not schedule.complete:
            planned_mode = BatchMode.LIVE
        elif not schedule.files_per_load and not isinstance(source, DataFrame):
            planned_mode = BatchMode.FINAL
        else:
            planned_mode = BatchMode.STAGED if self.ordered_by else BatchMode.BACKLOG
        journal = BatchJournal(self.spark, self.restart)
        staged = StagedInput(self.spark, self.restart)

        def process_batch(df: DataFrame, batch_id: int) -> None:
            batch_number = (batch_id + 1) * LOAD_STRIDE
            mode, now = journal.settle(
                batch_number,
                planned_mode,
                time.time_ns() // 1000 if schedule.every else None,
            )
            if mode == BatchMode.STAGED:
                staged.add(df, batch_number)
                return
            if journal.handling(batch_number - LOAD_STRIDE) == BatchMode.STAGED:
                self._apply(staged)
            self.process(
                MicroBatch(
                    batch_number,
                    df,
                    mode != BatchMode.LIVE,
                    mode == BatchMode.FINAL,
                    now=now,
                )
            )

        trigger = (
            {"processingTime": schedule.every}
            if schedule.every
            else {"availableNow": True}
        )
        return (
            self._open(source, schedule)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.restart}/stream")
            .trigger(**trigger)
            .start()
        )

    def run(self, source: str | DataFrame, schedule: Schedule = BACKLOG) -> None:
        """Run until the input is exhausted or, with a trigger interval, until the query is stopped."""
        self.start(source, schedule).awaitTermination()
        if schedule.complete:
            self._close(source, schedule)

    def own_tables(self) -> Iterator[AppendOnlyTable]:
        """Yield the output and state tables of the job and its stages."""
        for attr in vars(self).values():
            if isinstance(attr, AppendOnlyTable):
                yield attr
            elif isinstance(attr, Job):
                yield from attr.own_tables()

    def superseded(self) -> list[str]:
        """List the directories of obsolete state and output versions that are safe to delete."""
        return [path for table in self.own_tables() for path in table.superseded()]

    def side_by_side(self, *writes: Callable[[], object]) -> None:
        """Run independent writes concurrently."""
        side_by_side(self.spark, *writes)

    def _open(self, source: str | DataFrame, schedule: Schedule) -> DataFrame:
        if isinstance(source, DataFrame):
            return self.prepare(source)
        return self.prepare(
            stream_files(self.spark, self.reads, str(source), schedule.files_per_load)
        )

    def _apply(self, staged: StagedInput) -> None:
        for batch_number, df, slice_end in staged.slices(
            self.ordered_by, self.deciding_rows
        ):
            self.process(
                MicroBatch(
                    batch_number,
                    df,
                    backlog=True,
                    final=slice_end is None,
                    complete_before=slice_end,
                )
            )

    def _close(self, source: str | DataFrame, schedule: Schedule) -> None:
        """Process any staged input, or else an empty final batch if rows are buffered or no output exists yet."""
        journal = BatchJournal(self.spark, self.restart)
        last_batch_number = journal.last()
        mode = journal.handling(last_batch_number)
        if mode == BatchMode.STAGED:
            self._apply(StagedInput(self.spark, self.restart))
        elif mode is None or (self.holds_back and mode != BatchMode.FINAL):
            schema = self._open(source, schedule).schema
            empty_df = self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
            self.process(
                MicroBatch(last_batch_number + 1, empty_df, backlog=True, final=True)
            )
