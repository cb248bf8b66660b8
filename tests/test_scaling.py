"""Check that plans neither broadcast data that grows with the input nor shuffle redundant data. All rows are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import StreamingQueryException

from pitchwire.operators.running import running
from pitchwire.plans import gateway, match_state, push, signals
from pitchwire.queries.catalog import all_queries
from pitchwire.sources.store import AppendOnlyTable
from pitchwire.sources.tables import Tables
from pitchwire.streaming.job import AVAILABLE_NOW, MicroBatch
from pitchwire.streaming.routing import PushDispatchJob
from tests.rows import (
    write_stream_file,
    event,
    fixture,
    create_df,
    signal,
    collect_sorted_tuples,
    write_tables,
)

GOAL = {
    "scorer": {"player_id": "p"},
    "team": {"side": "HOME"},
    "match_minute": 1,
    "score_after": {},
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    tables_dir = write_tables(
        tmp_path_factory.mktemp("scaling"),
        raw_signals=[
            signal(n, second, "OPTA", "GOAL_SCORED", data=GOAL)
            for n, second in enumerate((0, 2, 60))
        ],
        match_events=[
            event(
                "e",
                "RED_CARD",
                data={"player": {"name": "lee ann"}, "team": {"team_id": "H"}},
            )
        ],
        match_fixtures=[fixture()],
        players=[{"player_id": "p", "name": "Ann Lee", "team_id": "H"}],
        user_preferences=[{"user_id": "u", "followed_teams": ["H"]}],
    )
    return Tables(spark, tables_dir)


def get_node_input_columns(node_type: str, df, capsys) -> list[set[str]]:
    """Return the input column names of each physical plan node of the given type."""
    df.explain("formatted")
    node_inputs = re.findall(
        rf"\(\d+\) {node_type}\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in node_inputs]


def test_gateway_does_not_broadcast_windows_or_deduplicated_events(tables, capsys):
    events_df = gateway.canonical_events(signals.group_signals(tables["raw_signals"]))
    outcomes_df = gateway.classify_outcomes(
        gateway.assign_sequence_numbers(events_df),
        gateway.deduplicate_events(events_df),
    )
    assert get_node_input_columns("BroadcastExchange", outcomes_df, capsys) == []
    assert collect_sorted_tuples(outcomes_df, "sequence_number", "outcome") == [
        (1, "PUBLISHED"),
        (2, "DUPLICATE"),
    ]


def test_gateway_counters_do_not_broadcast_events(spark, tables, capsys):
    counters_df = all_queries()["gateway_counters"](spark, tables.folder)
    assert get_node_input_columns("BroadcastExchange", counters_df, capsys) == []
    assert collect_sorted_tuples(counters_df, "counter", "total") == [
        ("deduplicated", 1),
        ("produced", 1),
        ("received", 3),
    ]


def test_name_matching_does_not_broadcast_players_or_trigrams(spark, tables, capsys):
    matched_df = all_queries()["player_name_match"](spark, tables.folder)
    assert get_node_input_columns("BroadcastExchange", matched_df, capsys) == []
    assert collect_sorted_tuples(matched_df) == [("e", "lee ann", "p", 1.0)]


def test_signal_to_push_does_not_broadcast_events_or_players(spark, tables, capsys):
    result_df = all_queries()["signal_to_push_job"](spark, tables.folder)
    assert get_node_input_columns("BroadcastExchange", result_df, capsys) == []
    assert collect_sorted_tuples(
        result_df, "first_signal_id", "player_name", "home_score", "notified_users"
    ) == [(0, "Ann Lee", 1, 1)]
    enriched_df = match_state.enrich_events(
        tables["match_events"], tables["players"], tables["teams"]
    )
    assert not any(
        "player_name" in columns
        for columns in get_node_input_columns("BroadcastExchange", enriched_df, capsys)
    )


@pytest.fixture(scope="module")
def notified() -> list[tuple]:
    """Return notification rows for two events in the same match with overlapping recipients."""
    return [
        (event_id, "M", f"u{n}", "en", "high")
        for event_id, step in (("all", 1), ("even", 2))
        for n in range(0, 23, step)
    ]


@pytest.fixture(scope="module")
def audience(spark, notified) -> tuple:
    """Return notification and device token DataFrames, with one synthetic token per user."""
    schema = "event_id string, match_id string, user_id string, language string, priority string"
    token_rows = [(f"token-u{n}", f"u{n}", "fcm", None) for n in range(23)]
    return create_df(spark, schema, notified), create_df(
        spark, "device_tokens", token_rows
    )


@pytest.mark.parametrize("users_per_task", [4, 100])
def test_tokens_are_not_shuffled_once_per_event(
    audience, notified, capsys, users_per_task
):
    batches_df = push.batch_tokens(*audience, size=5, users_per_task=users_per_task)
    token_shuffles = [
        columns
        for columns in get_node_input_columns("Exchange", batches_df, capsys)
        if "token" in columns
    ]
    assert token_shuffles and not any(
        "event_id" in columns for columns in token_shuffles
    )
    rows = collect_sorted_tuples(
        batches_df, "event_id", "batch_no", "token_count", "tokens"
    )
    sizes = {"all": [5, 5, 5, 5, 3], "even": [5, 5, 2]}
    assert [row[:3] for row in rows] == [
        (event_id, n, size)
        for event_id in sizes
        for n, size in enumerate(sizes[event_id], 1)
    ]
    batched_tokens = sorted(
        (event_id, token) for event_id, _, _, tokens in rows for token in tokens
    )
    assert batched_tokens == sorted(
        (event_id, f"token-{user}") for event_id, _, user, *_ in notified
    )


def test_running_totals_are_computed_only_for_multi_partition_events(
    spark, audience, monkeypatch, capsys
):
    counted_events = []

    def running_spy(df, *args, **kwargs):
        counted_events.extend(collect_sorted_tuples(df.select("event_id").distinct()))
        return running(df, *args, **kwargs)

    monkeypatch.setattr(push, "running", running_spy)
    notifications_df, tokens_df = audience
    low_volume_df = spark.createDataFrame(
        [("quiet", "Q", "u1", "en", "high")], notifications_df.schema
    )
    batches_df = push.batch_tokens(
        notifications_df.union(low_volume_df), tokens_df, size=5, users_per_task=4
    )
    assert counted_events == [("all",), ("even",)]
    assert len(batches_df.collect()) == 5 + 3 + 1
    batches_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    # Expect one token shuffle for the low-volume match and one for the skewed match.
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(part#.*\n.*Project \[.*\btoken#",
                final_plan,
            )
        )
        == 2
    )


def test_batch_tokens_handles_edge_cases(spark):
    notification_rows = [
        ("moved", "M", "a", "en"),
        ("moved", "N", "b", "en"),
        ("moved", "N", "c", "en"),
        *[("twice", "O", "a", None)] * 2,
        ("twice", "O", "tokenless", None),
        ("unheard", "O", "tokenless", "en"),
        ("unheard", "O", None, "en"),
        ("unheard", "O", "web", "en"),
        (None, None, "b", "fr"),
    ]
    # The device tokens are synthetic.
    token_rows = [
        (f"token-{user}", user, "fcm", None) for user in ("a", "a", "b", "c", None)
    ]
    batches_df = push.batch_tokens(
        create_df(
            spark,
            "event_id string, match_id string, user_id string, language string",
            notification_rows,
        ),
        create_df(
            spark, "device_tokens", [*token_rows, ("token-web", "web", "web", None)]
        ),
    )
    assert collect_sorted_tuples(batches_df) == [
        (None, "fcm", "fr", 1, 1, ["token-b"]),
        ("moved", "fcm", "en", 1, 3, ["token-a", "token-b", "token-c"]),
        ("twice", "fcm", "en", 1, 2, ["token-a", "token-a"]),
    ]


def test_messages_are_not_shuffled_once_per_user(spark, audience, notified, capsys):
    notifications_df, tokens_df = audience
    message_schema = (
        "event_id string, template_language string, title string, body string"
    )
    messages_df = create_df(spark, message_schema, [("all", "en", "Goal", "1-0")])
    requests_df = push.build_push_requests(
        notifications_df, messages_df, tokens_df.hint("merge")
    )
    message_shuffles = [
        columns
        for columns in get_node_input_columns("Exchange", requests_df, capsys)
        if "body" in columns
    ]
    assert message_shuffles and not any(
        "user_id" in columns for columns in message_shuffles
    )
    expected = [
        (event_id, user, [f"token-{user}"], "1-0" if event_id == "all" else None)
        for event_id, _, user, *_ in notified
    ]
    assert collect_sorted_tuples(
        requests_df, "event_id", "user_id", "tokens", "body"
    ) == sorted(expected)


def test_signal_fusion_does_not_broadcast_windows(spark, tables, capsys):
    fused_df = all_queries()["signal_fusion"](spark, tables.folder)
    assert get_node_input_columns("BroadcastExchange", fused_df, capsys) == []
    assert collect_sorted_tuples(fused_df, "first_signal_id", "signals") == [
        (0, 2),
        (2, 1),
    ]


def test_dispatch_reads_payloads_and_notifications_once(
    spark, tables, tmp_path, monkeypatch, capsys
):
    original_write = AppendOnlyTable._write

    def explain_and_write(table, df, path):
        df.explain("formatted")
        original_write(table, df, path)

    monkeypatch.setattr(AppendOnlyTable, "_write", explain_and_write)
    job = PushDispatchJob(spark, tmp_path / "output", tmp_path / "restart", tables)
    job.apply(MicroBatch(1, job.prepare(tables["match_events"]), backlog=True))
    scans = re.findall(
        r"Location: (.*)\n(?:.+\n)*?ReadSchema: (.*)", capsys.readouterr().out
    )
    assert sum("output/notifications" in path for path, _ in scans) == 1
    assert (
        sum("match_events" in path and "data:" in columns for path, columns in scans)
        == 1
    )
    assert sum("user_preferences" in path for path, _ in scans) == 2


def test_dispatch_uses_committed_notifications_after_crash_with_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    # Lower the rows-per-task threshold so the match is treated as skewed.
    monkeypatch.setattr(push, "ROWS_PER_TASK", 10)

    def create_job(*users: str | None) -> PushDispatchJob:
        tables_dir = write_tables(
            tmp_path / "tables",
            match_fixtures=[fixture()],
            user_preferences=[
                {"user_id": user, "followed_teams": ["H", "A", None]} for user in users
            ],
            # The device tokens are synthetic.
            device_tokens=[
                (f"token-{user}", user, "fcm", None)
                for user in ("early", "early", "late", None)
            ],
        )
        return PushDispatchJob(
            spark, tmp_path / "output", tmp_path / "restart", Tables(spark, tables_dir)
        )

    def crash(*_) -> None:
        raise OSError("simulated crash")

    input_dir = tmp_path / "inbox"
    cards = [event(f"e{n:02}", "RED_CARD", n) for n in range(12)]
    edge_cases = [
        event(None, "RED_CARD"),
        event("recoded", "FREE_KICK", 0),
        event("recoded", "RED_CARD", 1),
    ]
    write_stream_file(input_dir, "match_events", cards[:7] * 2 + edge_cases)
    job = create_job("early", "early", "tokenless", None)
    job.dispatch = crash
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.run(input_dir, AVAILABLE_NOW)
    write_stream_file(input_dir, "match_events", cards[5:])
    job = create_job("early", "late")
    job.run(input_dir, AVAILABLE_NOW)
    events_by_user = {"early": range(10), "late": range(7, 12)}
    expected = [
        (f"e{n:02}", user, [f"token-{user}"], None)
        for user in events_by_user
        for n in events_by_user[user]
    ]
    assert collect_sorted_tuples(
        job.result(), "event_id", "user_id", "tokens", "body"
    ) == sorted(expected)
