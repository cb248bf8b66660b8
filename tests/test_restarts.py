"""Every streaming job must match an uninterrupted run when its input arrives in chunks and it restarts after a crash."""

from __future__ import annotations

from bisect import bisect
from functools import partial
from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from pitchwire.cli import STREAMING_JOBS
from pitchwire.sources.store import KeyedTable
from pitchwire.sources.tables import Tables
from pitchwire.streaming.job import AVAILABLE_NOW, Job, Schedule
from tests.ahead import working_ahead
from tests.compare import assert_matches_sql
from tests.rows import at, write_stream_file


def in_any_order(rows: list[dict]) -> list[int]:
    return Random(0).choices(range(3), k=len(rows))


def by_signal_time(rows: list[dict]) -> list[int]:
    return [bisect([at(202), at(403)], row["signal_at"]) for row in rows]


def _split_by_first_occurrence(rows: list[dict], get_timestamp) -> list[int]:
    """Assign first occurrences to chunks by timestamp, and duplicates to the same chunk or any later one."""
    first_by_id = {}
    for row in sorted(
        rows,
        key=lambda row: (row["published_at"] is None, row["published_at"] or at(0)),
    ):
        first_by_id.setdefault(row["event_id"], row)
    rng = Random(0)
    chunk_ids = (
        bisect([at(700), at(3_900)], get_timestamp(first_by_id[row["event_id"]]))
        for row in rows
    )
    return [
        chunk_id if row is first_by_id[row["event_id"]] else rng.randint(chunk_id, 2)
        for row, chunk_id in zip(rows, chunk_ids)
    ]


def by_arrival(rows: list[dict]) -> list[int]:
    return _split_by_first_occurrence(
        rows, lambda row: row["published_at"] or row["received_at"]
    )


def by_receipt(rows: list[dict]) -> list[int]:
    return _split_by_first_occurrence(rows, lambda row: row["received_at"])


# Job name -> (reference query, function that splits live input in the order the job expects).
CASES = {
    "edge-gateway": ("edge_gateway_job", by_signal_time),
    "eager-fusion": ("signal_fusion_eager", by_signal_time),
    "goal-line": ("goal_line_confirmation", in_any_order),
    "signal-to-push": ("signal_to_push_job", by_signal_time),
    "dead-letters": ("dead_letter_routing_job", in_any_order),
    "analytics-store": ("analytics_store_ingest", in_any_order),
    "content-dedup": ("ttl_dedup_stream", by_receipt),
    "enrichment": ("enrichment_job", by_arrival),
    "match-state": ("match_state_recovery", by_arrival),
    "card-counts": ("running_cards_and_substitutions", by_arrival),
    "feed-silence": ("feed_silence_alerts", by_arrival),
    "odds-triggers": ("odds_trigger_job", by_arrival),
    "notification-router": ("notification_router_job", by_arrival),
    "push-dispatch": ("push_dispatch_job", by_arrival),
    "live-broadcast": ("live_broadcast_job", by_arrival),
    "analytics": ("analytics_aggregator_job", by_arrival),
    "on-time-windows": ("on_time_minute_windows", by_arrival),
    "throughput": ("throughput_rates", in_any_order),
    "delivery-rates": ("push_delivery_rates", in_any_order),
    "match-summary": ("match_summary_upsert", in_any_order),
    "match-timeline": ("match_timeline_merge", in_any_order),
    "live-matches": ("live_match_upsert", in_any_order),
    "video-reviews": ("var_review_pairs", in_any_order),
    "match-serving": ("match_serving_job", in_any_order),
}
# The analytics job is excluded because it drops late events by design in live mode.
LIVE_RUNS = [(name, True) for name in STREAMING_JOBS if name != "analytics"]
# These jobs read a complete backlog from files with overlapping time ranges.
BACKLOG_RUNS = [
    (name, False)
    for name in "signal-to-push edge-gateway eager-fusion content-dedup enrichment analytics on-time-windows".split()
]


def crash_after_first_write(job: Job) -> Job:
    """Inject a failure after the first table commit, before the job records it or any other table commits."""
    call_counter = count()

    def failing_commit(commit, *args, **kwargs) -> None:
        if next(call_counter) == 0:
            commit(*args, **kwargs)
        raise OSError("simulated crash")

    for table in job.own_tables():
        table._commit = partial(failing_commit, table._commit)
    return job


@pytest.fixture(scope="module")
def broken_runs(request, spark, awkward_rows, awkward_dir, tmp_path_factory):
    backlog_schedule = Schedule(complete=True, files_per_load=1)

    def create_job(root: Path, name: str) -> Job:
        job = STREAMING_JOBS[name](
            spark, root / "output", root / "restart", Tables(spark, awkward_dir)
        )
        for table in job.own_tables():
            if isinstance(table, KeyedTable):
                table.loads_per_merge = 2
        return job

    def run_with_crash(name: str, live: bool):
        root = tmp_path_factory.mktemp(f"{name}-{live}")
        table = STREAMING_JOBS[name].reads
        input_dir = root / "inbox"
        job_factory = partial(create_job, root)
        chunk_ids = (CASES[name][1] if live else in_any_order)(awkward_rows[table])
        chunks = [
            [
                row
                for row, chunk_id in zip(awkward_rows[table], chunk_ids)
                if chunk_id == i
            ]
            for i in range(3)
        ]

        if live:
            write_stream_file(input_dir, table, chunks[0])
            job_factory(name).run(input_dir, AVAILABLE_NOW)
            write_stream_file(input_dir, table, chunks[1])
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                crash_after_first_write(job_factory(name)).run(input_dir, AVAILABLE_NOW)
            write_stream_file(input_dir, table, chunks[2])
        else:
            for chunk in chunks:
                write_stream_file(input_dir, table, chunk)
            with pytest.raises(OSError, match="simulated crash"):
                crash_after_first_write(job_factory(name)).run(
                    input_dir, backlog_schedule
                )
        job_factory(name).run(input_dir, backlog_schedule)
        job_factory(name).run(input_dir, AVAILABLE_NOW)
        return job_factory(name).result().toArrow()

    with working_ahead(request, run_with_crash) as results:
        yield results


@pytest.mark.parametrize(("name", "live"), BACKLOG_RUNS + LIVE_RUNS)
def test_chunked_run_matches_reference_after_crash(
    request, broken_runs, awkward_dir, name, live
):
    assert_matches_sql(
        broken_runs[request.node.nodeid].result(), CASES[name][0], awkward_dir
    )


def test_single_batch_backlog_has_no_duplicates_after_crash(
    spark, awkward_dir, tmp_path
):
    def create_job() -> Job:
        return STREAMING_JOBS["eager-fusion"](
            spark, tmp_path / "output", tmp_path / "restart"
        )

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        crash_after_first_write(create_job()).run(f"{awkward_dir}/raw_signals.parquet")
    create_job().run(f"{awkward_dir}/raw_signals.parquet")
    assert_matches_sql(create_job().result(), "signal_fusion_eager", awkward_dir)
