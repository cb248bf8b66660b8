"""Jobs that aggregate the stream into time windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, percentile_approx, unix_micros

from pitchwire.functions.columns import map_lookup, fill_null
from pitchwire.functions.times import MICROS_PER_SECOND
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import union_all
from pitchwire.plans import analytics, latency, monitoring
from pitchwire.plans.match_state import MATCH, get_latest_match_values
from pitchwire.session import cached
from pitchwire.sources.store import (
    UpsertTable,
    AppendOnlyTable,
    SnapshotTable,
    SummingTable,
)
from pitchwire.streaming.intake import ARRIVAL_COLUMNS, AppendOnlyJob, UpsertJob
from pitchwire.streaming.job import Job, MicroBatch

_MIN_TIMESTAMP = -(2**62)


class AnalyticsJob(AppendOnlyJob):
    """Writes the analytics `feed`: MINUTE and TREND windows per match, and an XG record for every shot.

    Each window is emitted once. A live run emits it when its match's event time, or the median event time of two
    consecutive batches, is five seconds past the window end. Events arriving after that are counted in `late`.
    This keeps a single bad timestamp from closing other matches' windows. A backlog run treats no events as late
    and emits its windows in the final batch.
    """

    columns = (*ARRIVAL_COLUMNS, "occurred_at", "data")
    holds_back = True

    def __init__(
        self,
        *args,
        windows: Mapping[str, int] = analytics.WINDOW_SECONDS,
        measures: Sequence[Column] | None = None,
        **kwargs,
    ):
        """`windows` and `measures` are passed to `window_statistics`. Measures must be additive across batches."""
        super().__init__(*args, **kwargs)
        self.windows = windows
        self.measures = measures

    def open_tables(self) -> None:
        self.feed = AppendOnlyTable(self.spark, f"{self.output}/feed")
        self.late = AppendOnlyTable(self.spark, f"{self.output}/late")
        self.open_windows = SummingTable(
            self.spark, f"{self.restart}/open_windows", analytics.WINDOW_KEY
        )
        self.ahead = SnapshotTable(self.spark, f"{self.restart}/matches_ahead")
        self.xg_totals = UpsertTable(self.spark, f"{self.restart}/xg_totals", MATCH)

    def apply(self, batch: MicroBatch) -> None:
        with cached(analytics.shot_facts(batch.rows)) as facts:
            prev_wm, new_wm, match_watermarks = self._advance(batch, facts)
            window_end = unix_micros(analytics.window_end(self.windows))
            was_closed = window_end <= greatest("closed_before", lit(prev_wm))
            closing = ~was_closed & (window_end <= greatest("closed", lit(new_wm)))

            def filter_windows(df: DataFrame, condition: Column) -> DataFrame:
                return (
                    df.join(match_watermarks, "match_id", "left")
                    .filter(condition)
                    .select(*df.columns)
                )

            stats = batch_stats = analytics.window_statistics(
                facts, self.windows, self.measures
            )
            prev_stats = self.open_windows.read(
                batch.number, where=window_end > prev_wm
            )
            if prev_stats is not None:
                stats = self.open_windows.combine(batch_stats.unionByName(prev_stats))

            shots = analytics.running_xg(
                facts,
                self.xg_totals.read(batch.number, only=batch.matches),
                batch.order,
            )
            self.side_by_side(
                lambda: self.feed.append(
                    analytics.analytics_feed(filter_windows(stats, closing), shots),
                    batch.number,
                ),
                lambda: self.late.append(
                    filter_windows(batch_stats, was_closed), batch.number
                ),
                lambda: self.open_windows.merge(
                    batch_stats, batch.number, forget=window_end <= new_wm
                ),
                lambda: self.xg_totals.merge(
                    get_latest_match_values(shots, "home_xg", "away_xg"), batch.number
                ),
            )

    def _advance(
        self, batch: MicroBatch, facts: DataFrame
    ) -> tuple[int, int, DataFrame]:
        """Advance the global watermark and return its values before and after this batch, in microseconds.

        Also return the per-match watermarks, as `closed_before` and `closed`, for matches that are further ahead.
        """
        previous = self.ahead.newest(batch.number)
        max_ts, prev_median, prev_wm = (
            [_MIN_TIMESTAMP] * 3
            if previous is None
            else self.ahead.note(previous, "marks")
        )
        ts = unix_micros("occurred_at")
        lateness = latency.ALLOWED_LATENESS_SECONDS["analytics"] * MICROS_PER_SECOND
        stats = facts.agg(
            greatest(F.max(ts), lit(max_ts)),
            fill_null(percentile_approx(ts, 0.5, 100), prev_wm),
        )
        max_ts, median = stats.first()
        if batch.final:
            durations = (
                seconds * MICROS_PER_SECOND for seconds in self.windows.values()
            )
            new_wm = max((max_ts // duration + 1) * duration for duration in durations)
        else:
            new_wm = prev_wm if batch.backlog else min(prev_median, median) - lateness

        candidates = facts.filter(lit(not batch.backlog)).select(
            "match_id",
            lit(None).cast("long").alias("closed_before"),
            (ts - lateness).alias("closed"),
        )
        if previous is not None:
            still_ahead = self.ahead.read_load(previous).filter(col("closed") > prev_wm)
            candidates = candidates.union(
                still_ahead.select("match_id", "closed", "closed")
            )
        by_match = candidates.groupBy("match_id").agg(
            *(F.max(c).alias(c) for c in ("closed_before", "closed"))
        )
        self.ahead.append(
            by_match, batch.number, marks=[max_ts, median, max(prev_wm, new_wm)]
        )
        return (
            prev_wm,
            self.ahead.note(batch.number, "marks")[-1],
            self.ahead.read_load(batch.number),
        )

    def result(self) -> DataFrame:
        return self.feed.read()


class OnTimeWindowJob(AppendOnlyJob):
    """Maintains `windows`: one-minute counts of on-time and dropped late events, using a per-match watermark.

    Lateness is evaluated per event, so it does not depend on batch boundaries.
    """

    columns = (*ARRIVAL_COLUMNS, "occurred_at")

    def open_tables(self) -> None:
        self.windows = SummingTable(
            self.spark, f"{self.output}/windows", ["match_id", "window_start"]
        )
        self.frontiers = UpsertTable(self.spark, f"{self.restart}/frontiers", MATCH)

    def apply(self, batch: MicroBatch) -> None:
        facts = latency.arrival_facts(batch.rows)
        prev_max_times = self.frontiers.read(batch.number, only=batch.matches)
        event_times = union_all(
            facts.selectExpr("match_id", "occurred_at AS frontier"), prev_max_times
        )
        max_times = event_times.groupBy("match_id").agg(
            F.max("frontier").alias("frontier")
        )
        self.side_by_side(
            lambda: self.windows.merge(
                latency.on_time_counts(facts, prev_max_times), batch.number
            ),
            lambda: self.frontiers.merge(max_times, batch.number),
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class ThroughputJob(UpsertJob):
    """Maintains `rates`: events received, produced and redelivered per second, over sliding windows."""

    columns = ("event_id", "received_at", "published_at")

    def open_tables(self) -> None:
        self.rates = SummingTable(
            self.spark,
            f"{self.output}/rates",
            ["metric", "window_start"],
            alive="events > 0",
            derived={
                "per_second": col("events")
                / map_lookup("metric", monitoring.RATE_WINDOW_SECONDS)
            },
        )

    def facts(self, events: DataFrame, rank: Column) -> DataFrame:
        return select_deduplicated_events(events, "received_at", "published_at", rank)

    def revise(self, batch: MicroBatch, changes: DataFrame) -> None:
        self.rates.merge(
            monitoring.throughput_counts(batch.rows, changes), batch.number
        )

    def result(self) -> DataFrame:
        return self.rates.read()


class DeliveryRateJob(Job):
    """Maintains `rates`: push successes, failures and alerts per platform and five-minute window.

    Counts are partially aggregated on the map side, so this job can use Spark's state store. With a `lateness`
    such as "1 hour", older windows are evicted and late attempts for them are dropped. By default nothing expires.
    """

    reads = "push_attempts"
    output_mode = "update"

    def __init__(self, *args, lateness: str | None = None, **kwargs):
        super().__init__(*args, **kwargs)
        self.lateness = lateness

    def open_tables(self) -> None:
        self.rates = UpsertTable(
            self.spark, f"{self.output}/rates", ["platform", "window_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.lateness:
            stream = stream.withWatermark("attempted_at", self.lateness)
        return monitoring.delivery_rates(stream)

    def process(self, batch: MicroBatch) -> None:
        if self.rates.newest(batch.number + 1) == batch.number:
            # Spark commits its state while computing a batch, so a replayed batch must be recomputed.
            batch.rows.write.format("noop").mode("append").save()
        self.rates.merge(batch.rows, batch.number)

    def result(self) -> DataFrame:
        return self.rates.read()
