"""Restart drills that verify a job recovers its state after being stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_micros

from pitchwire.functions.events import sent_at
from pitchwire.operators.joins import union_all
from pitchwire.sources.store import AppendOnlyTable
from pitchwire.streaming.job import BACKLOG, AVAILABLE_NOW, Job


def replay_with_restart(
    events: DataFrame,
    job_factory: Callable[[], Job],
    topic_dir: str,
    stop_fraction: float = 0.5,
) -> Job:
    """Replay events in arrival order, stop the job after about `stop_fraction` of them, and resume with a new one.

    The two job instances share only their directories. `topic_dir` is a new directory used as the input topic.
    """
    job = job_factory()
    topic = AppendOnlyTable(events.sparkSession, topic_dir)
    arrival_micros = unix_micros(sent_at())
    (cutoff,) = events.agg(
        percentile_approx(arrival_micros, stop_fraction, 100)
    ).first()
    within_cutoff = arrival_micros <= (cutoff or 0)
    # Unpublished duplicates rank after published ones, so defer them if a published one arrives after the cutoff.
    published = events.filter("published_at IS NOT NULL")
    unpublished = events.filter("published_at IS NULL")
    deferred_ids = (
        published.filter(~within_cutoff)
        .selectExpr("event_id", "true AS waits")
        .distinct()
    )
    rows = union_all(published, unpublished.join(deferred_ids, "event_id", "left"))
    before_stop = within_cutoff & col("waits").isNull()

    topic.append(rows.filter(before_stop).select(*job.columns))
    job.run(topic_dir, AVAILABLE_NOW)

    job = job_factory()
    topic.append(rows.filter(~before_stop).select(*job.columns))
    job.run(topic_dir, BACKLOG)
    return job
