"""Tests for the streaming jobs' side outputs and their behaviour in a live run."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql.functions import count

from pitchwire.domain.schemas import BUILT_IN_SCHEMAS
from pitchwire.maintenance.dead_letters import replay_dead_letters
from pitchwire.sources.schema_files import read_schemas, write_schemas
from pitchwire.sources.store import AppendOnlyTable
from pitchwire.sources.tables import Tables
from pitchwire.streaming.analytics import AnalyticsJob, DeliveryRateJob
from pitchwire.streaming.dedup import (
    KEY_GRACE_SECONDS,
    IdempotencyKeyStore,
    ContentDedupJob,
)
from pitchwire.streaming.job import BACKLOG, AVAILABLE_NOW, MicroBatch, Schedule
from pitchwire.streaming.match_state import EnrichmentJob, FeedSilenceJob
from pitchwire.streaming.records import AnalyticsStoreJob, DeadLetterJob
from pitchwire.streaming.routing import (
    LiveBroadcastJob,
    NotificationRouterJob,
    OddsTriggerJob,
)
from pitchwire.streaming.serving import MatchServingJob
from pitchwire.streaming.signals import EagerFusionJob, EdgeGatewayJob
from pitchwire.streaming.tables import LiveMatchJob, MatchSummaryJob, MatchTimelineJob
from tests.rows import (
    at,
    write_stream_file,
    event,
    fixture,
    create_df,
    records,
    signal,
    collect_sorted_tuples,
    write_tables,
)

HOME_GOAL = {
    "scorer": {"player_id": "p"},
    "team": {"side": "HOME"},
    "match_minute": 1,
    "score_after": {},
}


class JobHarness:
    """Write input files for a streaming job and process each with a new job instance."""

    def __init__(self, spark, base_dir, kind, settings=None, **tables):
        self.folder = base_dir
        lookups = Tables(spark, write_tables(base_dir / "tables", **tables))
        self.new_job = lambda: kind(
            spark, base_dir / "output", base_dir / "restart", lookups, **settings or {}
        )

    def feed(self, *rows, schedule=AVAILABLE_NOW):
        job = self.new_job()
        write_stream_file(self.folder / "inbox", job.reads, list(rows))
        job.run(self.folder / "inbox", schedule)
        return job


def test_gateway_buffers_open_windows_and_publishes_envelopes_with_metadata(
    spark, tmp_path
):
    harness = JobHarness(
        spark, tmp_path, EdgeGatewayJob, {"sources": ["OPTA", "HAWK_EYE"]}
    )
    job = harness.feed(
        signal(1, 0, "HAWK_EYE", "GOAL_LINE_CROSSED"),
        signal(2, 9, "GPS_SENSORS", "POSITION_SAMPLE"),
    )
    assert job.result().isEmpty()

    opta_goal = signal(3, 5, "OPTA", "GOAL_SCORED", data=HOME_GOAL)
    duplicate_goal = signal(4, 60, "OPTA", "GOAL_SCORED", data=HOME_GOAL)
    job = harness.feed(
        opta_goal, duplicate_goal, signal(5, 70, "OPTA", "RED_CARD"), schedule=BACKLOG
    )
    assert collect_sorted_tuples(
        job.result(), "first_signal_id", "sequence_number", "outcome"
    ) == [
        (1, 1, "PUBLISHED"),
        (4, 2, "DUPLICATE"),
        (5, 3, "INVALID"),
    ]
    ((key, value),) = collect_sorted_tuples(
        job.events.read(), "record_key", "record_value"
    )
    envelope = json.loads(value)
    assert (key, envelope["data"], envelope["metadata"]["ttl_seconds"]) == (
        "M",
        HOME_GOAL,
        300,
    )
    assert (
        envelope["metadata"]["correlation_id"]
        == f"corr-{envelope['event_id'][:8]}-goal-1"
    )
    assert (
        envelope["source"]["stadium_gateway_id"] == "gw"
        and envelope["published_at"] > envelope["received_at"]
    )
    assert (
        "$.data.player"
        in records(job.dead_letters.read(), "violations.path")[0]["path"]
    )
    assert ("deduplicated", "", "GOAL_SCORED", 1) in collect_sorted_tuples(
        job.counters.read()
    )

    downstream_job = OddsTriggerJob(spark, tmp_path / "odds", tmp_path / "odds-restart")
    downstream_job.run(tmp_path / "output" / "events")
    assert collect_sorted_tuples(
        downstream_job.result(), "event_id", "suspend_markets"
    ) == [(envelope["event_id"], True)]


def test_eager_fusion_emits_high_confidence_signal_immediately(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, EagerFusionJob)
    job = harness.feed(signal(1, 0), signal(2, 1) | {"confidence": 0.5})
    assert collect_sorted_tuples(job.result(), "first_signal_id", "emit_reason") == [
        (1, "HIGH_CONFIDENCE")
    ]
    job = harness.feed(signal(3, 2, "VAR") | {"confidence": 0.5})
    assert collect_sorted_tuples(job.result(), "first_signal_id", "emit_reason")[
        1:
    ] == [(2, "MULTI_SOURCE")]


def test_running_job_picks_up_lookup_table_changes(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, EnrichmentJob)
    job = harness.new_job()
    input_dir = tmp_path / "inbox"
    write_stream_file(
        input_dir, "match_events", [event("a", "GOAL_SCORED", 0, HOME_GOAL)]
    )
    query = job.start(input_dir, Schedule(every="100 milliseconds"))
    try:
        query.processAllAvailable()
        write_tables(
            tmp_path / "tables", players=[{"player_id": "p", "name": "New Signing"}]
        )
        write_stream_file(
            input_dir,
            "match_events",
            [event(event_id, "GOAL_SCORED", 1, HOME_GOAL) for event_id in "ab"],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        job.enriched.read(), "event_id", "player_name", "home_score", "data"
    ) == [
        ("a", None, 1, json.dumps(HOME_GOAL)),
        ("b", "New Signing", 2, json.dumps(HOME_GOAL)),
    ]


def test_live_windows_allow_five_seconds_of_lateness_and_are_written_once(
    spark, tmp_path
):
    harness = JobHarness(spark, tmp_path, AnalyticsJob)
    assert (
        harness.feed(event("a", second=10), event("b", second=64.999))
        .result()
        .isEmpty()
    )

    job = harness.feed(event("c", second=20), event("d", second=65))
    assert collect_sorted_tuples(
        job.result(), "record_type", "record_at", "events"
    ) == [("MINUTE", at(0), 2)]

    job = harness.feed(event("too late", second=30), schedule=BACKLOG)
    assert collect_sorted_tuples(
        job.late.read(), "record_type", "record_at", "events"
    ) == [("MINUTE", at(0), 1)]
    assert collect_sorted_tuples(
        job.result(), "record_type", "record_at", "events"
    ) == [
        ("MINUTE", at(0), 2),
        ("MINUTE", at(60), 2),
        ("TREND", at(0), 5),
    ]


def test_delivery_rates_ignore_attempts_beyond_allowed_lateness(spark, tmp_path):
    def make_attempt(second: int) -> dict:
        return {"platform": "fcm", "outcome": "DELIVERED", "attempted_at": at(second)}

    harness = JobHarness(spark, tmp_path, DeliveryRateJob, {"lateness": "10 minutes"})
    harness.feed(make_attempt(0), make_attempt(3_000))
    job = harness.feed(make_attempt(1), make_attempt(2_999))
    assert collect_sorted_tuples(job.result(), "window_start", "sent") == [
        (at(0), 1),
        (at(2_700), 1),
        (at(3_000), 1),
    ]


def test_dropped_duplicates_are_counted_by_event_type(spark, tmp_path):
    def make_keyed_event(event_id: str, second: int, key: str) -> dict:
        return event(event_id, second=second, metadata={"idempotency_key": key})

    harness = JobHarness(spark, tmp_path, ContentDedupJob)
    harness.feed(make_keyed_event("a", 0, "old"))
    job = harness.feed(
        make_keyed_event("b", 599, "old"),
        make_keyed_event("c", KEY_GRACE_SECONDS + 600, "new"),
    )
    assert collect_sorted_tuples(job.result(), "event_id") == [("a",), ("c",)]
    assert collect_sorted_tuples(job.dropped.read()) == [("FREE_KICK", 1)]


def test_future_dated_event_does_not_expire_idempotency_keys(spark, tmp_path):
    def make_keyed_event(event_id: str, second: int, key: str) -> dict:
        return event(event_id, second=second, metadata={"idempotency_key": key})

    harness = JobHarness(spark, tmp_path, ContentDedupJob)
    harness.feed(
        make_keyed_event("a", 0, "k"),
        make_keyed_event("ahead", 2 * KEY_GRACE_SECONDS, "other"),
    )
    assert collect_sorted_tuples(
        harness.feed(make_keyed_event("b", 5, "k")).result(), "event_id"
    ) == [("a",), ("ahead",)]


def test_idempotency_keys_are_evicted_after_two_batches_past_expiry(spark, tmp_path):
    key_store = IdempotencyKeyStore(spark, str(tmp_path))
    key_store.loads_per_merge = 2
    later_rows = [("new", at(KEY_GRACE_SECONDS + 600))]
    key_snapshots = []
    for batch_id, accepted_rows in enumerate(
        [[("old", at(0)), ("recent", at(1))], later_rows, later_rows, later_rows]
    ):
        batch_df = create_df(spark, "key string, time timestamp", accepted_rows)
        key_store.remember(MicroBatch(batch_id, batch_df), batch_df)
        key_snapshots.append(
            [key for (key,) in collect_sorted_tuples(key_store.read(), "key")]
        )
    assert (key_snapshots[1], key_snapshots[3]) == (
        ["new", "old", "recent"],
        ["new", "recent"],
    )


def test_window_closes_on_processing_time_not_on_signals_from_other_matches(
    spark, tmp_path
):
    job = JobHarness(spark, tmp_path, EdgeGatewayJob, {"window_seconds": 8}).new_job()
    batches = [
        (
            0,
            [
                signal(1, 0, "HAWK_EYE", "GOAL_LINE_CROSSED"),
                signal(2, 60, match_id="other"),
            ],
        ),
        (7, [signal(3, 7, "OPTA", "GOAL_SCORED", data=HOME_GOAL)]),
        (9, []),
    ]
    for batch_id, (second, rows) in enumerate(batches, 1):
        job.process(
            MicroBatch(
                batch_id,
                job.prepare(create_df(spark, "raw_signals", rows)),
                now=second * 1_000_000,
            )
        )
    assert job.outcomes.read(before=3).isEmpty()
    assert collect_sorted_tuples(job.result(), "first_signal_id", "outcome") == [
        (1, "PUBLISHED"),
        (2, "PUBLISHED"),
    ]


def test_eager_gateway_publishes_single_high_confidence_goal_in_same_batch(
    spark, tmp_path
):
    harness = JobHarness(
        spark, tmp_path, EdgeGatewayJob, {"eager": True, "min_confidence": 0.95}
    )
    job = harness.feed(
        signal(1, 0, "OPTA", "GOAL_SCORED", data=HOME_GOAL),
        signal(2, 0) | {"confidence": 0.9},
    )
    assert collect_sorted_tuples(
        job.result(), "first_signal_id", "sequence_number", "outcome"
    ) == [(1, 1, "PUBLISHED")]


def test_future_dated_event_does_not_close_windows_of_other_matches(spark, tmp_path):
    settings = {"windows": {"QUARTER": 900}, "measures": [count("*").alias("seen")]}
    harness = JobHarness(spark, tmp_path, AnalyticsJob, settings)
    harness.feed(event("ahead", second=86_400, match_id="other"))
    job = harness.feed(
        event("a", second=10), event("b", second=20), event("c", second=905)
    )
    assert collect_sorted_tuples(
        job.result(), "record_type", "match_id", "record_at", "seen"
    ) == [("QUARTER", "M", at(0), 2)]
    assert job.late.read().isEmpty()


def test_serving_store_serves_match_queries_from_single_shard(spark, tmp_path, capsys):
    foul = {"match_id": "M", "touched_at": at(1), "action": "FOUL", "side": "AWAY"}
    fixtures = [fixture(), fixture("stored", status="FINISHED", home_score=2)]
    touches = [foul | {"touch_id": touch_id} for touch_id in range(2)]
    job = JobHarness(
        spark, tmp_path, MatchServingJob, match_fixtures=fixtures, ball_touches=touches
    ).feed(
        event("a", "CORNER_KICK", 0, HOME_GOAL, sequence_number=1),
        event("b", "GOAL_SCORED", 30, HOME_GOAL, sequence_number=2),
        event("c", "HALF_TIME", 40, sequence_number=3),
    )
    store = job.store
    assert collect_sorted_tuples(
        store.details("M"), "tier", "status", "home_score"
    ) == [("HOT", "HALF_TIME", 1)]
    assert collect_sorted_tuples(
        store.details("stored"), "tier", "status", "home_score"
    ) == [("WARM", "FINISHED", 2)]
    assert collect_sorted_tuples(
        store.statistics("M"), "home_possession", "home_corners", "away_fouls"
    ) == [(75.0, 1, 1)]
    assert collect_sorted_tuples(
        store.statistics("stored"), "home_possession", "home_xg"
    ) == [(None, 0.0)]
    assert collect_sorted_tuples(
        store.events("M", since_sequence=1, limit=1), "event_id"
    ) == [("b",)]
    assert collect_sorted_tuples(store.events("M", "HALF_TIME"), "event_id") == [("c",)]
    assert collect_sorted_tuples(store.timeline("M"), "event_id") == [("b",)]
    assert store.details("unknown").isEmpty()
    store.details("M").explain("formatted")
    assert re.search(
        r"PartitionFilters: .*shard#\d+ = \d+.*\n.*EqualTo\(match_id,M\)",
        capsys.readouterr().out,
    )


def test_feed_silence_is_reported_while_ongoing_and_closed_on_resume(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, FeedSilenceJob)
    assert (
        harness.feed(event("a", "KICK_OFF"), event("x", second=300, match_id="other"))
        .result()
        .isEmpty()
    )
    job = harness.feed(event("y", second=301, match_id="other"))
    assert collect_sorted_tuples(job.result(), "event_id", "resumed_at") == [
        ("a", None)
    ]
    assert collect_sorted_tuples(
        harness.feed(event("b", "HALF_TIME", 400)).result(), "event_id", "resumed_at"
    ) == [("a", at(400))]


@pytest.fixture
def mixed_records() -> list[dict]:
    valid_event = {
        field: "2025-01-04T13:05:09Z"
        for field in ("event_id", "match_id", "occurred_at", "received_at")
    }
    valid_event |= {"event_type": "OFFSIDE", "event_version": 1}
    # The last two values are synthetic: deliberately corrupt bytes, and the start of an Avro record.
    values = [
        json.dumps(valid_event).encode(),
        json.dumps(valid_event | {"event_version": 0}).encode(),
        b"{\xff",
        b"\0avro",
    ]
    return [
        {"record_id": record_id, "record_value": value}
        for record_id, value in enumerate(values)
    ]


def test_each_record_is_routed_unchanged_to_exactly_one_output(
    spark, tmp_path, mixed_records
):
    job = JobHarness(spark, tmp_path, DeadLetterJob).feed(*mixed_records)
    outputs = [
        collect_sorted_tuples(table.read(), "record_id", "record_value")
        for table in (job.valid, job.dead_letters, job.avro)
    ]
    input_rows = [tuple(row.values()) for row in mixed_records]
    assert outputs == [input_rows[:1], input_rows[1:3], input_rows[3:]]
    assert collect_sorted_tuples(job.dead_letters.read(), "reasons")[0] == (
        ["$.event_version must be at least 1"],
    )
    assert collect_sorted_tuples(job.failures.read()) == [
        ("CORRUPT", None, 1),
        ("INVALID", "OFFSIDE", 1),
    ]


def test_analytics_store_partitions_by_month_and_counts_skipped_records(
    spark, tmp_path, mixed_records
):
    job = JobHarness(spark, tmp_path, AnalyticsStoreJob).feed(*mixed_records)
    assert [
        path.name for path in tmp_path.glob("output/events/*/load=*/occurred*")
    ] == ["occurred_month=202501"]
    assert collect_sorted_tuples(job.counts.read()) == [(False, 2), (True, 2)]


def test_notification_partition_depends_only_on_segments(spark, tmp_path):
    match_ids = [f"m{i}" for i in range(20)]
    preferences = {
        "bet_matches": match_ids,
        "followed_teams": ["H"],
        "followed_competitions": ["C"],
    }
    users = [
        {"user_id": field, field: followed_ids}
        for field, followed_ids in preferences.items()
    ]
    harness = JobHarness(
        spark,
        tmp_path,
        NotificationRouterJob,
        user_preferences=users,
        match_fixtures=[*map(fixture, match_ids)],
    )
    job = harness.feed(
        *(event(match_id, "HALF_TIME", match_id=match_id) for match_id in match_ids)
    )
    partitions = [
        partition
        for _, partition in collect_sorted_tuples(
            job.notifications.read().select("user_id", "partition_no").distinct()
        )
    ]
    assert (
        len(partitions) == len(users)
        and 1 < len(set(partitions))
        and set(partitions) <= set(range(24))
    )


def test_dead_letters_are_replayed_once_after_schema_file_is_edited(
    spark, tmp_path, mixed_records
):
    version_zero_event = json.loads(mixed_records[1]["record_value"]) | {
        "event_id": "new",
        "match_id": "M",
    }
    duplicates = [
        {
            "record_id": record_id,
            "record_value": json.dumps(version_zero_event).encode(),
        }
        for record_id in (5, 6)
    ]
    JobHarness(spark, tmp_path, DeadLetterJob).feed(*mixed_records, *duplicates)
    write_schemas(spark, BUILT_IN_SCHEMAS, tmp_path / "exported")
    assert read_schemas(spark, tmp_path / "exported") == BUILT_IN_SCHEMAS
    schema_path = tmp_path / "exported/envelope.json"
    schema_path.write_text(
        schema_path.read_text().replace('"minimum": 1', '"minimum": 0')
    )

    paths = [str(tmp_path / name) for name in ("output", "exported", "replay")]
    outcomes = collect_sorted_tuples(
        replay_dead_letters(spark, *paths), "record_id", "outcome"
    )
    assert outcomes == [
        (1, "DUPLICATE"),
        (2, "CORRUPT"),
        (5, "REPLAYED"),
        (6, "DUPLICATE"),
    ]
    replay_dead_letters(spark, *paths)
    republished_df = AppendOnlyTable(
        spark, f"{tmp_path}/replay/republished", "partition_no"
    ).read()
    assert collect_sorted_tuples(republished_df, "record_key", "record_value") == [
        ("M", duplicates[0]["record_value"])
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/replay/dead_letters/load=2"), "record_id"
    ) == [(2,)]


def test_broadcast_wraps_event_in_json_message(spark, tmp_path):
    actions = [
        {
            "action_id": action_id,
            "client_id": client_id,
            "action": "connect",
            "match_id": "M",
            "acted_at": at(0),
        }
        for action_id, client_id in enumerate("ab")
    ]
    job = JobHarness(spark, tmp_path, LiveBroadcastJob, socket_actions=actions).feed(
        event("e", "GOAL_SCORED", 0, HOME_GOAL)
    )
    message = json.loads(records(job.deliveries.read())[0]["message"])
    assert (message["type"], message["data"]["event_id"], message["data"]["data"]) == (
        "match_event",
        "e",
        HOME_GOAL,
    )
    assert message["server_timestamp"] > message["data"]["published_at"]
    assert collect_sorted_tuples(job.recipients.read()) == [("e", "M", 2)]


def test_match_summary_is_removed_when_its_only_event_moves_to_another_match(
    spark, tmp_path
):
    harness = JobHarness(spark, tmp_path, MatchSummaryJob)
    (before,) = records(harness.feed(event("e", second=5, match_id="wrong")).result())
    (after,) = records(harness.feed(event("e", second=1, match_id="right")).result())
    assert (before["match_id"], after["match_id"]) == ("wrong", "right")
    assert after["last_updated"] > before["last_updated"]
    assert any(tmp_path.glob("output/summaries/load=*/match_month=202511"))


def test_timeline_aggregates_payload_summary_across_batches(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, MatchTimelineJob)
    harness.feed(event("a", "GOAL_SCORED", data=HOME_GOAL | {"expected_goals": 0.1}))
    (row,) = records(
        harness.feed(
            event("b", "GOAL_SCORED", data=HOME_GOAL | {"expected_goals": 0.2})
        ).result()
    )
    assert json.loads(row["data_json"]) == {"home": 2, "away": 0, "expected_goals": 0.3}


def test_match_table_update_preserves_other_columns_and_rows(spark, tmp_path):
    harness = JobHarness(
        spark,
        tmp_path,
        LiveMatchJob,
        match_fixtures=[fixture(venue="Park"), fixture("idle", venue="Lane")],
    )
    harness.feed(event("a", "KICK_OFF"))
    job = harness.feed(event("b", "GOAL_SCORED", 60, HOME_GOAL))
    assert collect_sorted_tuples(
        job.matches.read(), "match_id", "venue", "status", "home_score"
    ) == [
        ("M", "Park", "LIVE", 1),
        ("idle", "Lane", None, None),
    ]


def test_job_without_input_returns_empty_result(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = OddsTriggerJob(spark, tmp_path / "output", tmp_path / "restart")
    job.run(tmp_path / "inbox")
    assert job.result().isEmpty()


def test_job_rejects_output_written_with_different_checkpoint(spark, tmp_path):
    JobHarness(spark, tmp_path, OddsTriggerJob).feed(event("a", "RED_CARD"))
    with pytest.raises(FileExistsError):
        OddsTriggerJob(spark, tmp_path / "output", tmp_path / "another restart").run(
            tmp_path / "inbox"
        )
