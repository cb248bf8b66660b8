"""Test chat windowing against a pure-Python reference implementation, using synthetic conversations."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from pitchwire.llm.chat import (
    TEMPLATE_TOKENS,
    TURN_END,
    TURN_START,
    format_chats,
    parse_turns,
)
from pitchwire.llm.queries import chat_digests
from tests.llm.texts import collect_by_id, generate_text, uses_python_udf, table

SCHEMA = (
    "conv_id long, turn long, role string, text string, tokens long, segment string"
)
BUDGET = 100
HISTORY_TURNS = 2
HISTORY_TOKENS = 40
SEGMENT = 16


def generate_turns() -> list[tuple]:
    rng = random.Random(1)
    conversation_specs = [
        (1, 1, 1),
        (2, 2, 1),
        (3, 9, 1),
        (4, 16, 1),
        (5, 70, 1),
        (6, 49, 1000),
        (7, 33, -1),
    ]
    rows = [
        (
            conv_id,
            turn * step,
            role,
            generate_text(rng, 3),
            rng.choice([1, 10, 20, 45, 200]),
        )
        for conv_id, n_turns, step in conversation_specs
        for turn in range(n_turns)
        for role in [
            (
                "system"
                if turn % 14 == 0 and conv_id % 2
                else ("user", "assistant")[turn % 2]
            )
        ]
    ]
    texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        r"<\| <\\| \ <",
        None,
        "",
        "é😀\n\n",
        "long " * 50_000,
        "|>",
    ]
    rows += [(8, turn, "assistant", text, 30) for turn, text in enumerate(texts)]
    rows += [
        (9, None, "user", "b", 1),
        (9, 0, None, "a", None),
        (9, 1, "odd\nrole <|im_end|>+%", "c", 1),
    ]
    return (
        rows
        + [(9, 1, "assistant", "twice", 1)] * 2
        + [(None, 0, "assistant", "no id", 1)] * 20
    )


def group_sorted_turns(
    rows: list[tuple],
) -> dict[int | None, list[tuple[str, str, int]]]:
    normalized = [
        (c, t, role or "", text or "", (tokens or 0) + TEMPLATE_TOKENS)
        for c, t, role, text, tokens in rows
    ]
    normalized.sort(
        key=lambda row: (row[0] or 0, row[1] is None, row[1] or 0, row[2], row[3])
    )
    return {
        conv_id: [row[2:] for row in group]
        for conv_id, group in groupby(normalized, lambda row: row[0])
    }


def build_greedy_windows(turns: list[tuple[str, str, int]]) -> list[list[int]]:
    def count_tokens(indices: list[int]) -> int:
        return sum(turns[i][2] for i in indices)

    pinned = [0] * (turns[0][0] == "system")
    windows = [[0]]
    for i in range(1, len(turns)):
        if i % SEGMENT and (
            i == len(pinned) or count_tokens([*windows[-1], i]) <= BUDGET
        ):
            windows[-1].append(i)
            continue
        history = list(range(max(len(pinned), i - HISTORY_TURNS), i))
        while history and (
            count_tokens(history) > HISTORY_TOKENS
            or count_tokens([*pinned, *history, i]) > BUDGET
        ):
            history.pop(0)
        windows.append([*pinned, *history, i])
    return windows


@pytest.fixture(scope="module")
def windows(spark):
    turns_df = table(spark, (row + ("clash",) for row in generate_turns()), SCHEMA)
    formatted_df = format_chats(
        turns_df,
        BUDGET,
        HISTORY_TURNS,
        HISTORY_TOKENS,
        lambda _: col("tokens"),
        SEGMENT,
    )
    assert not uses_python_udf(formatted_df)
    return spark.createDataFrame(formatted_df.toArrow())


def test_windows_match_greedy_packing_with_system_turn_and_history(windows):
    rows = (
        windows.withColumn("turns", parse_turns(col("text")))
        .orderBy("segment", "window")
        .collect()
    )
    for conv_id, turns in group_sorted_turns(generate_turns()).items():
        expected = [
            [turns[i] for i in indices] for indices in build_greedy_windows(turns)
        ]
        actual = [row for row in rows if row.conv_id == conv_id]
        assert [[tuple(turn) for turn in row.turns] for row in actual] == [
            [t[:2] for t in window] for window in expected
        ]
        assert [row.n_tokens for row in actual] == [
            sum(turn[2] for turn in window) for window in expected
        ]
    assert all(
        row.text.count(TURN_START) == row.text.count(TURN_END) == len(row.turns)
        for row in rows
    )
    assert all(len(row.turns) <= 2 for row in rows if row.over_budget)


def test_turns_round_trip_and_each_assistant_turn_is_a_loss_target_once(windows):
    digests = collect_by_id(chat_digests(windows), "conv_id")
    for conv_id, turns in group_sorted_turns(generate_turns()).items():
        loss_text = "".join(text for role, text, _ in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text, _ in turns)
        row = digests.pop(conv_id)
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    assert not digests


def test_empty_input_produces_no_windows(spark):
    assert format_chats(table(spark, [], SCHEMA)).count() == 0
