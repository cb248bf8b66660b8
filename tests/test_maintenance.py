"""Tests for the outputs and idempotency of the batch maintenance jobs."""

from __future__ import annotations

import json
from datetime import datetime
from urllib.parse import unquote

import pytest

from pitchwire.functions.times import DAY
from pitchwire.maintenance.push import (
    purge_tokens,
    route_push_attempts,
    write_rendered_texts,
)
from pitchwire.maintenance.retention import RETENTION_POLICIES, sweep
from pitchwire.maintenance.stores import WarmStore, latency_table, load_latencies
from pitchwire.maintenance.topics import publish_market_queues
from pitchwire.maintenance.wal import compact, recover
from pitchwire.plans.push import render_texts
from pitchwire.plans.wal import pending_events, parse_wal_entries
from pitchwire.sources.logs import read_log_files
from pitchwire.sources.store import SnapshotTable
from pitchwire.sources.tables import Tables
from tests.rows import at, event, fixture, create_df, records, collect_sorted_tuples


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


def newest(spark, path):
    return SnapshotTable(spark, str(path)).read()


def test_wal_recovery_publishes_pending_events_once_with_metadata(spark, tmp_path):
    def make_wal_entry(status: str, event_id: str) -> str:
        return json.dumps(
            {
                "status": status,
                "event_id": event_id,
                "event": {"match_id": "M", "data": {"n": 1}},
            }
        )

    # The third line is deliberately truncated to simulate a partial write.
    wal_lines = [
        make_wal_entry("PENDING", "b"),
        make_wal_entry("PENDING", "a"),
        make_wal_entry("ACKNOWLEDGED", "a")[:-5],
        make_wal_entry("ACKNOWLEDGED", "c"),
    ]
    wal_df = create_df(
        spark,
        "wal_lines",
        [
            (n, "gw", line)
            for n, line in enumerate([*wal_lines, make_wal_entry("PENDING", "c")])
        ],
    )
    first_run = recover(wal_df, f"{tmp_path}/out", f"{tmp_path}/restart")
    published = [
        json.loads(value)
        for _, value in collect_sorted_tuples(
            first_run.replayed, "replay_no", "record_value"
        )
    ]
    assert [
        (
            envelope["event_id"],
            envelope["source"]["stadium_gateway_id"],
            envelope["data"],
        )
        for envelope in published
    ] == [
        ("b", "gw", {"n": 1}),
        ("a", "gw", {"n": 1}),
    ]
    assert first_run.skipped_lines == 1 and all(
        envelope["published_at"] for envelope in published
    )
    assert recover(wal_df, f"{tmp_path}/out", f"{tmp_path}/restart").replayed.isEmpty()
    assert recover(
        wal_df, f"{tmp_path}/out", f"{tmp_path}/acknowledgements-lost"
    ).replayed.isEmpty()


def test_wal_compaction_preserves_order_and_is_idempotent(tables, tmp_path):
    first_run = compact(tables["wal_lines"], str(tmp_path))
    written_lines = [
        (unquote(file.parent.name.removeprefix("gateway_id=")), line)
        for file in sorted(tmp_path.glob("logs/load=1/*/*.txt"))
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert written_lines == [
        (gateway_id, line)
        for gateway_id, _, line in collect_sorted_tuples(
            first_run.lines, "gateway_id", "line_id", "line"
        )
    ]
    assert (first_run.remaining, first_run.removed + first_run.remaining) == (
        len(written_lines),
        tables["wal_lines"].count(),
    )

    second_run = compact(
        first_run.lines.select("line_id", "gateway_id", "line"), str(tmp_path)
    )
    assert (second_run.removed, collect_sorted_tuples(second_run.lines)) == (
        0,
        collect_sorted_tuples(first_run.lines),
    )

    recovery = recover(
        read_log_files(tables.spark, tmp_path / "logs/load=2"),
        f"{tmp_path}/out",
        f"{tmp_path}/r",
    )
    sort_columns = ("gateway_id", "replay_no", "event_id")
    assert (
        collect_sorted_tuples(recovery.replayed, *sort_columns)
        == collect_sorted_tuples(
            pending_events(parse_wal_entries(tables["wal_lines"])), *sort_columns
        )
        != []
    )


def test_warm_store_deduplicates_inserts_against_stored_rows(spark, tmp_path):
    def make_keyed_event(event_id: str, second: int, key: str) -> dict:
        return event(
            event_id,
            second=second,
            data={},
            sequence_number=1,
            metadata={"idempotency_key": key},
        )

    store = WarmStore(spark, str(tmp_path))
    fixtures_df = create_df(spark, "match_fixtures", [fixture()])
    store.insert(
        create_df(spark, "match_events", [make_keyed_event("stored", 10, "k")]),
        fixtures_df,
    )
    incoming_df = create_df(
        spark,
        "match_events",
        [
            make_keyed_event("stored", 10, "k"),
            make_keyed_event("earlier", 0, "k"),
            make_keyed_event("new", 20, ""),
        ],
    )
    assert collect_sorted_tuples(
        store.insert(incoming_df, fixtures_df), "event_id", "outcome", "kept_event_id"
    ) == [
        ("earlier", "DUPLICATE_KEY", "stored"),
        ("new", "STORED", None),
        ("stored", "ALREADY_STORED", None),
    ]
    store.insert(incoming_df, fixtures_df)
    assert collect_sorted_tuples(store.events.read(), "event_id", "occurred_month") == [
        ("new", 202511),
        ("stored", 202511),
    ]
    assert collect_sorted_tuples(store.refused.read(), "event_id", "outcome") == [
        ("earlier", "DUPLICATE_KEY")
    ]


def test_reloading_day_overwrites_only_its_partition(spark, tmp_path):
    load_latencies(
        create_df(spark, "match_events", [event("a"), event("b", second=DAY)]),
        str(tmp_path),
    )
    latencies_df = load_latencies(
        create_df(spark, "match_events", [event("c", second=DAY)]), str(tmp_path)
    )
    assert set(collect_sorted_tuples(latencies_df, "event_id", "occurred_day")) == {
        ("a", 20251130),
        ("c", 20251201),
    }


def test_readers_see_each_unexpired_row_once_after_retention_sweep(spark, tmp_path):
    seconds_by_event = {
        "dropped": 0,
        "just expired": DAY,
        "just kept": DAY + 0.001,
        "untouched": 2 * DAY,
    }
    events = [
        event(event_id, second=second, published_at=None)
        for event_id, second in seconds_by_event.items()
    ]
    load_latencies(create_df(spark, "match_events", events), str(tmp_path))
    store = latency_table(spark, str(tmp_path))

    report_df = sweep(store, RETENTION_POLICIES["LATENCY"], at(31 * DAY))
    assert collect_sorted_tuples(report_df) == [
        (20251130, 0, 1, "DROP"),
        (20251201, 1, 1, "TRIM"),
        (20251202, 1, 0, "KEEP"),
    ]
    assert collect_sorted_tuples(store.read(), "event_id") == [
        ("just kept",),
        ("untouched",),
    ]
    assert collect_sorted_tuples(spark.read.parquet(store.folder.path), "event_id") == [
        ("just kept",),
        ("untouched",),
    ]

    assert set(
        collect_sorted_tuples(
            sweep(store, RETENTION_POLICIES["LATENCY"], at(31 * DAY)), "action"
        )
    ) == {("KEEP",)}
    assert store.folder.path == f"{tmp_path}/version=2"
    with pytest.raises(ValueError, match="time zone"):
        sweep(store, RETENTION_POLICIES["LATENCY"], datetime(2026, 1, 1))


def test_purge_tokens_is_idempotent(spark, tables, tmp_path):
    report_df = purge_tokens(
        tables["device_tokens"],
        tables["push_attempts"].filter("attempt_id < 150"),
        str(tmp_path),
    )
    retained_df = newest(spark, tmp_path / "tokens")
    assert (
        0
        < retained_df.count()
        == report_df.filter("NOT removed").count()
        < report_df.count()
    )
    purge_tokens(
        retained_df, tables["push_attempts"].filter("attempt_id < 150"), str(tmp_path)
    )
    assert collect_sorted_tuples(
        newest(spark, tmp_path / "tokens")
    ) == collect_sorted_tuples(retained_df)


def test_push_attempts_are_routed_to_retries_and_dead_letters(spark, tables, tmp_path):
    pushes_df = route_push_attempts(tables["push_attempts"], str(tmp_path))
    assert (
        collect_sorted_tuples(newest(spark, tmp_path / "dead_letters"))
        == collect_sorted_tuples(pushes_df.filter("state = 'DEAD_LETTER'"))
        != []
    )
    retries = records(newest(spark, tmp_path / "retries"))
    backoffs = {
        (
            row["attempts"],
            (row["next_attempt_at"] - row["last_attempt_at"]).total_seconds(),
        )
        for row in retries
    }
    assert backoffs == {(1, 1), (2, 2)}


def test_events_with_missing_template_values_are_reported(spark, tables, tmp_path):
    events = [
        event("whole", "HALF_TIME", data={"current_score": {"home": 2, "away": 1}}),
        event("bare", "HALF_TIME"),
    ]
    fixtures_df = create_df(spark, "match_fixtures", [fixture()])
    texts_df = render_texts(
        create_df(spark, "match_events", events),
        fixtures_df,
        tables["players"],
        tables["teams"],
    )
    stored_df = write_rendered_texts(texts_df, str(tmp_path))
    assert set(collect_sorted_tuples(stored_df, "event_id", "body")) == {
        ("whole", "Hosts 2-1 Guests"),
        ("bare", None),
    }
    assert collect_sorted_tuples(newest(spark, tmp_path / "unfilled")) == [
        ("bare", "HALF_TIME")
    ]


def test_each_market_queue_maps_to_single_partition(spark, tables, tmp_path):
    publish_market_queues(tables["match_events"], str(tmp_path))
    key_partitions = set(
        collect_sorted_tuples(newest(spark, tmp_path), "record_key", "partition_no")
    )
    assert len(key_partitions) == len(
        dict(key_partitions)
    ) and "hot:MATCH_RESULT" in dict(key_partitions)
