"""Streaming jobs that process stadium signals."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_micros, unix_seconds

from pitchwire.domain.signals import (
    DEDUP_TTL_SECONDS,
    FUSION_WINDOW_SECONDS,
    MIN_CONFIDENCE,
)
from pitchwire.functions.columns import fill_null
from pitchwire.functions.times import MICROS_PER_SECOND
from pitchwire.operators.joins import join_dimension, union_all
from pitchwire.plans import gateway, signals
from pitchwire.session import cached
from pitchwire.sources.store import (
    UpsertTable,
    AppendOnlyTable,
    SnapshotTable,
    SummingTable,
)
from pitchwire.sources.topics import ENVELOPE_COLUMNS, EventTopic, with_publish_metadata
from pitchwire.streaming.dedup import IdempotencyKeyStore
from pitchwire.streaming.job import Job, MicroBatch


class EdgeGatewayJob(Job):
    """Turns stadium signals into published match events: fuse, sequence, deduplicate, validate, publish.

    Writes `events` (full envelopes, keyed by match), `dead_letters` (invalid events with their violations),
    `outcomes` (the outcome of every fused event) and `counters`. Signals are buffered in the restart folder until
    their match's event time is `lateness_seconds` past the end of their window. Event time advances with the
    match's later signals and, in a continuously running job, with processing time.
    """

    reads = "raw_signals"
    columns = (
        "signal_id",
        "gateway_id",
        "source",
        "signal_type",
        "signal_at",
        "payload",
        "confidence",
        "operator_id",
    )
    holds_back = True
    ordered_by = "signal_at"

    def __init__(
        self,
        *args,
        sources: Sequence[str] | None = None,
        lateness_seconds: int = 0,
        window_seconds: int = FUSION_WINDOW_SECONDS,
        ttl_seconds: int = DEDUP_TTL_SECONDS,
        eager: bool = False,
        min_confidence: float = MIN_CONFIDENCE,
        **kwargs,
    ):
        """Configure the gateway. `sources` lists the enabled feeds and defaults to all of them.

        With `eager`, a live event is published in the same batch in which it reaches `min_confidence` or two sources.
        """
        super().__init__(*args, **kwargs)
        self.sources = sources
        self.lateness_seconds = lateness_seconds
        self.window_seconds = window_seconds
        self.ttl_seconds = ttl_seconds
        self.eager = eager
        self.min_confidence = min_confidence

    def open_tables(self) -> None:
        self.outcomes = AppendOnlyTable(self.spark, f"{self.output}/outcomes")
        self.events = EventTopic(self.spark, f"{self.output}/events")
        self.dead_letters = AppendOnlyTable(self.spark, f"{self.output}/dead_letters")
        self.counters = SummingTable(
            self.spark, f"{self.output}/counters", ["counter", "label", "event_type"]
        )
        self.waiting = SnapshotTable(self.spark, f"{self.restart}/waiting")
        self.fused = SnapshotTable(self.spark, f"{self.restart}/fused")
        self.sequences = UpsertTable(
            self.spark, f"{self.restart}/sequences", ["match_id"]
        )
        self.keys = IdempotencyKeyStore(self.spark, f"{self.restart}/keys")

    def prepare(self, stream: DataFrame) -> DataFrame:
        enabled_signals = (
            stream
            if self.sources is None
            else stream.filter(col("source").isin(*self.sources))
        )
        return super().prepare(enabled_signals)

    def process(self, batch: MicroBatch) -> None:
        fused = self._fuse(batch)
        sequenced = gateway.assign_sequence_numbers(
            fused, self.sequences.read(batch.number, only=fused.select("match_id"))
        )
        known_keys = self.keys.recall(batch, fused.select("metadata.idempotency_key"))
        deduplicated = gateway.deduplicate_events(fused, known_keys, self.ttl_seconds)
        outcomes = self.outcomes.append_and_read(
            gateway.classify_outcomes(sequenced, deduplicated), batch.number
        )

        published = with_publish_metadata(
            outcomes.filter("outcome = 'PUBLISHED'"), col("gateway_id")
        )
        # Match the event table's schema so the event jobs can read the stored envelopes without casting.
        envelope = [
            col(name).try_cast("int") if name == "sequence_number" else name
            for name in ENVELOPE_COLUMNS
        ]
        max_sequences = outcomes.groupBy("match_id").agg(
            F.max("sequence_number").alias("sequence_number")
        )
        accepted_keys = outcomes.filter("outcome != 'DUPLICATE'").select(
            "metadata.idempotency_key", "occurred_at"
        )
        self.side_by_side(
            lambda: self.events.publish(
                published, ["match_id", "sequence_number"], envelope, batch.number
            ),
            lambda: self.dead_letters.append(
                outcomes.filter("outcome = 'INVALID'"), batch.number
            ),
            lambda: self.counters.merge(
                gateway.count_traffic(batch.rows, outcomes), batch.number
            ),
            lambda: self.sequences.merge(max_sequences, batch.number),
            lambda: self.keys.remember(batch, accepted_keys, self.ttl_seconds),
        )

    def _fuse(self, batch: MicroBatch) -> DataFrame:
        """Return fused events whose window has closed, and buffer the remaining signals for the next batch."""
        input_signals = union_all(
            _with_arrival_time(batch, batch.rows), self.waiting.read(batch.number)
        )
        grouped = signals.group_signals(input_signals, self.window_seconds)
        with _cache_unless_final(batch, grouped):
            watermarked = _with_watermark(
                batch, grouped, grouped, self.lateness_seconds
            )
            is_pending = _is_window_open(batch, "opened_at", self.window_seconds)
            if self.eager and not batch.backlog:
                watermarked, is_pending = signals.with_certainty(
                    watermarked, self.min_confidence
                ), is_pending & ~col("certain")
            self.side_by_side(
                lambda: self.fused.append(
                    gateway.canonical_events(watermarked.filter(~is_pending)),
                    batch.number,
                ),
                lambda: self.waiting.append(
                    watermarked.filter(is_pending).select(*input_signals.columns),
                    batch.number,
                ),
            )
        return self.fused.read_load(batch.number)

    def result(self) -> DataFrame:
        return self.outcomes.read().selectExpr(
            "first_signal_id",
            "event_id",
            "match_id",
            "event_type",
            "occurred_at",
            "sequence_number",
            "source.system AS source_system",
            "source.confidence",
            "metadata.idempotency_key",
            "outcome",
        )


class EagerFusionJob(Job):
    """Emits a fused event as soon as a signal has high confidence or two sources agree, otherwise on window expiry."""

    reads = "raw_signals"
    columns = (
        "signal_id",
        "source",
        "signal_type",
        "signal_at",
        "payload",
        "confidence",
    )
    holds_back = True
    ordered_by = "signal_at"

    def open_tables(self) -> None:
        self.events = AppendOnlyTable(self.spark, f"{self.output}/events")
        self.waiting = SnapshotTable(self.spark, f"{self.restart}/waiting")

    def process(self, batch: MicroBatch) -> None:
        columns = [*signals.FACT_KEY, "signal_at", "signal_id", "source", "confidence"]
        parsed = signals.parse_signals(batch.rows).select(*columns)
        input_signals = union_all(
            _with_arrival_time(batch, parsed), self.waiting.read(batch.number)
        )
        grouped = signals.group_signals_eagerly(input_signals)
        events = _with_watermark(
            batch, signals.fuse_signals_eagerly(grouped), input_signals
        )
        is_pending = (col("emit_reason") == "EXPIRED") & _is_window_open(
            batch, "occurred_at", FUSION_WINDOW_SECONDS
        )
        pending_signals = grouped.join(
            events.filter(is_pending), "first_signal_id", "left_semi"
        )
        with _cache_unless_final(batch, grouped):
            self.side_by_side(
                lambda: self.events.append(
                    events.filter(~is_pending).drop("progress"), batch.number
                ),
                lambda: self.waiting.append(
                    input_signals.join(pending_signals, "signal_id", "left_semi"),
                    batch.number,
                ),
            )

    def result(self) -> DataFrame:
        return self.events.read()


class GoalLineConfirmationJob(Job):
    """Keeps each goal-line signal's confirmation up to date, regardless of which of the two feeds arrives first."""

    reads = "raw_signals"

    def open_tables(self) -> None:
        self.confirmations = UpsertTable(
            self.spark, f"{self.output}/confirmations", ["signal_id"]
        )
        self.goal_signals = UpsertTable(
            self.spark, f"{self.restart}/goal_signals", ["signal_at", "signal_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return signals.goal_signals(
            stream.filter(signals.IS_GOAL_LINE), stream.filter(signals.IS_CODED_GOAL)
        )

    def process(self, batch: MicroBatch) -> None:
        self.goal_signals.merge(batch.rows, batch.number)
        goals = self.goal_signals.read(batch.number + 1, where=self._affected(batch))
        self.confirmations.merge(signals.confirm_goal_line_signals(goals), batch.number)

    def _affected(self, batch: MicroBatch) -> Column:
        """Return a filter for signals whose confirmation the batch may change, plus any that could confirm them."""
        (min_epoch_seconds,) = batch.rows.agg(F.min(unix_seconds("signal_at"))).first()
        if min_epoch_seconds is None:
            return lit(False)
        return col("signal_at") >= timestamp_seconds(
            lit(min_epoch_seconds - FUSION_WINDOW_SECONDS)
        )

    def result(self) -> DataFrame:
        return self.confirmations.read()


def _cache_unless_final(
    batch: MicroBatch, grouped: DataFrame
) -> AbstractContextManager:
    """Cache grouped signals for reuse by the emit and buffer writes, except in a final batch, which buffers nothing."""
    return nullcontext() if batch.final else cached(grouped)


def _with_arrival_time(batch: MicroBatch, df: DataFrame) -> DataFrame:
    return df.withColumn("arrived_at", lit(batch.now).cast("long"))


def _with_watermark(
    batch: MicroBatch,
    df: DataFrame,
    input_signals: DataFrame,
    lateness_seconds: int = 0,
) -> DataFrame:
    """Add `progress`, the per-match watermark in microseconds before which no more signals are expected.

    A backlog slice supplies its own watermark. For live input, it is the match's latest signal time plus the time
    elapsed since that signal arrived, minus `lateness_seconds`.
    """
    if batch.backlog:
        return df.withColumn("progress", lit(batch.complete_before).cast("long"))
    elapsed_micros = fill_null(lit(batch.now) - col("arrived_at"), 0)
    watermark = (
        F.max(unix_micros("signal_at") + elapsed_micros)
        - lateness_seconds * MICROS_PER_SECOND
    )
    return join_dimension(
        df,
        input_signals.groupBy("match_id").agg(watermark.alias("progress")),
        "match_id",
        spread_by="match_id",
    )


def _is_window_open(
    batch: MicroBatch, start_column: str, window_seconds: int
) -> Column:
    """Return a condition that is true while later batches may still contain signals for the window."""
    return (
        lit(False)
        if batch.final
        else unix_micros(start_column) + window_seconds * MICROS_PER_SECOND
        >= col("progress")
    )
