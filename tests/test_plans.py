"""Tests for physical plan structure and for parameters that the catalog queries leave at their defaults."""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from pitchwire.functions.times import DAY
from pitchwire.operators.running import count, running
from pitchwire.plans import analytics, audit, live_feed, match_state, push, serving, wal
from pitchwire.queries.catalog import all_queries
from pitchwire.sources.tables import Tables
from tests.compare import assert_matches_sql
from tests.rows import at, event, fixture, create_df, records, collect_sorted_tuples


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_list_matches_filters_by_competition_and_status(spark):
    rows = [
        fixture("a", status="HALF_TIME"),
        fixture("b"),
        fixture("c", status="LIVE", competition_id="other"),
    ]
    fixtures_df = create_df(spark, "match_fixtures", rows)
    assert collect_sorted_tuples(
        serving.list_matches(fixtures_df, status="LIVE"), "match_id"
    ) == [("a",), ("c",)]
    assert collect_sorted_tuples(
        serving.list_matches(fixtures_df, "C", "UPCOMING"), "match_id", "list_count"
    ) == [("b", 1)]
    with pytest.raises(ValueError, match="status"):
        serving.list_matches(fixtures_df, status="SOON")


def test_paginate_applies_event_type_cursor_and_limit(spark):
    rows = [
        event(f"e{n}", "OFFSIDE" if n % 2 else "FREE_KICK", sequence_number=n)
        for n in range(9)
    ]
    events_df = create_df(spark, "match_events", rows)
    pages_df = serving.paginate(
        events_df, event_type="OFFSIDE", since_sequence=1, limit=2
    )
    assert collect_sorted_tuples(pages_df, "page_no", "next_sequence", "event_ids") == [
        (1, 5, ["e3", "e5"]),
        (2, 7, ["e7"]),
    ]
    for limit in (0, 201):
        with pytest.raises(ValueError, match="limit"):
            serving.paginate(events_df, limit=limit)


def test_daily_feed_filters_by_event_type_and_day(spark):
    rows = [
        event("a", "RED_CARD"),
        event("b", "RED_CARD", DAY),
        event("c", "GOAL_SCORED", DAY),
    ]
    feed_df = serving.daily_feed(
        create_df(spark, "match_events", rows),
        create_df(spark, "match_fixtures", [fixture()]),
        "RED_CARD",
        at(DAY).date(),
    )
    assert collect_sorted_tuples(feed_df, "event_id", "day_position") == [("b", 1)]


@pytest.mark.parametrize("users_per_task", [100, 10_000])
def test_every_token_is_in_exactly_one_batch(spark, users_per_task):
    # The device tokens are synthetic.
    registrations = [(f"token-{i}", f"u{i}", "fcm", None) for i in range(1_001)]
    audience_sizes = {"large": 1_001, "exact": 500, "small": 3}
    notifications = [
        (event_id, f"u{i}", "en")
        for event_id, size in audience_sizes.items()
        for i in range(size)
    ]
    batches_df = push.batch_tokens(
        create_df(
            spark, "event_id string, user_id string, language string", notifications
        ),
        create_df(spark, "device_tokens", registrations),
        users_per_task=users_per_task,
    )
    rows = collect_sorted_tuples(
        batches_df, "event_id", "batch_no", "token_count", "tokens"
    )
    expected_sizes = [
        ("exact", 1, 500),
        ("large", 1, 500),
        ("large", 2, 500),
        ("large", 3, 1),
        ("small", 1, 3),
    ]
    assert [row[:3] for row in rows] == expected_sizes
    batched_tokens = sorted(
        (event_id, token) for event_id, _, _, tokens in rows for token in tokens
    )
    assert batched_tokens == sorted(
        (event_id, f"token-{user_id[1:]}") for event_id, user_id, _ in notifications
    )


def test_backlog_levels_change_at_thresholds(spark):
    expected_levels = {
        99: "GREEN",
        100: "YELLOW",
        999: "YELLOW",
        1_000: "RED",
        5_000: "RED",
        5_001: "FAILOVER",
    }
    lines = [
        (
            peak * 10**6 + n * 100,
            str(peak),
            json.dumps({"status": "PENDING", "event_id": str(n)}),
        )
        for peak in expected_levels
        for n in range(peak)
    ]
    backlog_df = wal.backlog_by_gateway(
        wal.parse_wal_entries(create_df(spark, "wal_lines", lines))
    )
    assert (
        dict(collect_sorted_tuples(backlog_df, "peak_pending", "level"))
        == expected_levels
    )


def test_resequence_distributes_large_match_across_partitions(spark):
    rows = [event(f"e{i}", second=10 * i) for i in range(4_000)]
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    resequenced_df = match_state.resequence(
        create_df(no_coalesce_session, "match_events", rows)
    )
    partition_sizes = Counter(
        row["task"]
        for row in records(resequenced_df.withColumn("task", spark_partition_id()))
    )
    assert max(partition_sizes.values()) < len(rows) / 3


@pytest.mark.parametrize(
    "name", ["enrichment_job", "score_reconciliation", "market_trigger_queue"]
)
def test_smaller_chunks_produce_same_result(spark, awkward_dir, name):
    spark.conf.set("spark.pitchwire.chunkSeconds", "3600,5,0")
    try:
        assert_matches_sql(all_queries()[name](spark, awkward_dir), name, awkward_dir)
    finally:
        spark.conf.unset("spark.pitchwire.chunkSeconds")


@pytest.mark.parametrize(
    "name",
    [
        "event_resequence",
        "shot_map",
        "top_scorers",
        "market_state_spans",
        "player_name_match",
    ],
)
def test_events_are_scanned_once_except_for_duplicate_ranking(
    spark, data_dir, capsys, name
):
    plan = get_executed_plan(
        all_queries()[name](spark, str(data_dir / "sf0.01")), capsys
    )
    scan_counts = Counter(
        re.sub(r"#\d+", "", columns)
        for columns in re.findall(r"FileScan parquet \[(event_id[^]]*)", plan)
    )
    assert (
        scan_counts.pop("event_id,event_type,published_at", 0)
        <= 1
        == scan_counts.total()
    )
    assert not re.search("CartesianProduct|NestedLoop|Python|SinglePartition", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, capsys):
    plan = get_executed_plan(
        all_queries()["latency_histogram"](spark, str(data_dir / "sf0.001")), capsys
    )
    assert (
        "ReadSchema: struct<event_id:string,event_type:string,received_at:timestamp,published_at:timestamp>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(published_at\)", plan)


def test_type_day_and_match_filters_are_pushed_down_to_payload_scan(
    spark, awkward_dir, capsys
):
    def get_payload_scan_filters(df) -> str:
        df.explain("formatted")
        return " ".join(
            re.findall(
                r"PushedFilters: (.*)\nReadSchema: .*data:string",
                capsys.readouterr().out,
            )
        )

    tables = Tables(spark, awkward_dir)
    events_df = tables["match_events"]
    fixtures_df = tables["match_fixtures"]
    filters = get_payload_scan_filters(
        serving.daily_feed(events_df, fixtures_df, day=at(0).date())
    )
    assert (
        "EqualTo(event_type,GOAL_SCORED)" in filters
        and "LessThan(occurred_at" in filters
    )
    assert "EqualTo(match_id,m1)" in get_payload_scan_filters(
        analytics.side_statistics(events_df, "m1")
    )
    for view in (
        partial(serving.match_details, events_df, fixtures_df),
        partial(serving.paginate, events_df),
    ):
        assert (
            collect_sorted_tuples(view(match_id="m1"))
            == collect_sorted_tuples(view().filter("match_id = 'm1'"))
            != []
        )


def test_match_with_identical_publish_times_can_be_chunked_by_event_id(spark):
    settings = {
        "spark.pitchwire.chunkSeconds": "300,0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    rows = [("M", at(0), f"{i // 10:08x}-{i}") for i in range(2_000)]
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        events_df = create_df(
            spark, "match_id string, sent_at timestamp, event_id string", rows
        )
        numbered_df = running(
            events_df, ["match_id"], match_state.arrival_order(), place=count()
        )
        actual = collect_sorted_tuples(
            numbered_df.withColumn("task", spark_partition_id()),
            "event_id",
            "place",
            "task",
        )
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert [position for _, position, _ in actual] == list(range(1, 2_001))
    assert (
        max(Counter(partition for _, _, partition in actual).values()) < len(rows) / 3
    )


def test_stalled_consumer_triggers_lag_alert_until_end_of_log(spark):
    events = [event(f"e{i}", second=i) for i in range(200)]
    stage_times = [
        (f"e{i}", stage, i) for i in range(200) for stage in ("INGESTED", "STORED")
    ]
    stage_times += [("e0", "ENRICHED", 0.5), ("another", "INGESTED", 700)]
    log_rows = [
        {"event_id": event_id, "stage": stage, "created_at": at(second)}
        for event_id, stage, second in stage_times
    ]
    lag_df = audit.lag_by_consumer(
        create_df(spark, "match_events", events),
        create_df(spark, "event_processing_log", log_rows),
    )
    assert collect_sorted_tuples(lag_df) == [
        ("ENRICHED", at(second), 199, 199, True) for second in (0, 300, 600)
    ]


def test_client_is_counted_in_every_window_while_connected(spark):
    action_times = [("connect", 0), ("disconnect", 3_600), ("connect", 9_000)]
    actions = [
        {
            "action_id": second,
            "client_id": "c",
            "action": action,
            "acted_at": at(second),
        }
        for action, second in action_times
    ]
    windows = collect_sorted_tuples(
        live_feed.connected_clients(create_df(spark, "socket_actions", actions))
    )
    assert windows == [
        *((at(300 * n), 1, 1) for n in range(12)),
        (at(3_600), 1, 0),
        (at(9_000), 1, 1),
    ]


def test_reconnect_is_assigned_only_buckets_with_missed_events(spark):
    hourly_events = [("M", hour, at(3_600 * hour)) for hour in range(1, 501)]
    events_df = create_df(
        spark, "match_id string, sequence_number int, sent_at timestamp", hourly_events
    )
    sequence_and_hour_by_client = {
        "behind": (200, 203.5),
        "level": (300, 300.5),
        "early": (0, 0),
        "long after": (498, 90_000),
    }
    reconnects_df = create_df(
        spark,
        "client_id string, match_id string, last_sequence int, acted_at timestamp",
        [
            (client_id, "M", last_sequence, at(3_600 * hour))
            for client_id, (last_sequence, hour) in sequence_and_hour_by_client.items()
        ],
    )
    buckets_df, _ = live_feed.assign_replay_buckets(reconnects_df, events_df)
    expected = [
        ("behind", 201),
        ("behind", 202),
        ("behind", 203),
        ("long after", 499),
        ("long after", 500),
    ]
    assert collect_sorted_tuples(buckets_df, "client_id", "zone") == expected


def test_replay_is_complete_despite_sequence_resets_and_gaps(spark):
    rng = Random(2)
    sequence_numbers = [*range(40), -(2**31), 2**31 - 1]
    sent_events, reconnects = (
        [
            (n, rng.choice("MN"), rng.choice(sequence_numbers), 450 * rng.randrange(60))
            for n in range(size)
        ]
        for size in (200, 60)
    )
    events = [
        event(f"e{n}", second=time, match_id=match_id, sequence_number=sequence)
        for n, match_id, sequence, time in sent_events
    ]
    schema = "action_id long, client_id string, action string, match_id string, last_sequence int, acted_at timestamp"
    actions_df = create_df(
        spark,
        schema,
        [
            (n, "c", "connect", match_id, last_sequence, at(time))
            for n, match_id, last_sequence, time in reconnects
        ],
    )
    expected = [
        (action_id, f"e{n}")
        for action_id, match_id, last_sequence, reconnect_time in reconnects
        for n, event_match_id, sequence, time in sent_events
        if match_id == event_match_id
        and sequence > last_sequence
        and time < reconnect_time
    ]
    missed_df = live_feed.missed_events(
        actions_df, create_df(spark, "match_events", events)
    )
    assert collect_sorted_tuples(missed_df, "action_id", "event_id") == sorted(expected)
