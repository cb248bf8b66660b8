from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchwire.llm import substring_dedup
from pitchwire.llm.arrays import flatten_bytes
from pitchwire.llm.cluster import stored
from pitchwire.llm.prefix_free import PrefixFreeParser
from pitchwire.llm.substring_dedup import remove_repeated_substrings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    apply_random_edits,
    generate_text,
)


def brute_force_substring_dedup(
    texts: dict[int, str | None], min_length: int
) -> dict[int, dict]:
    seen, rows = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings, mask = [
            data[pos : pos + min_length] for pos in range(len(data) - min_length + 1)
        ], bytearray(len(data))
        for pos, substring in enumerate(substrings):
            if substring in seen:
                mask[pos : pos + min_length] = b"x" * min_length
        seen.update(substrings)
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        rows[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": removed_spans,
            "kept": retained_bytes,
        }
    return rows


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\0", min_size=30, max_size=90), min_size=1, max_size=4),
    st.integers(12, 30),
)
def test_suffix_ranks_match_naive_suffix_sort(texts, depth):
    parser, (data, offsets) = PrefixFreeParser(depth), flatten_bytes(pa.array(texts))
    phrases = parser.parse(data, offsets)
    rows, leads, ranks = parser.suffix_ranks(parser.contexts(data, phrases))
    starts = phrases.trigger[rows] - leads
    assert sorted(starts) == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - depth + 1)
    ]
    substrings = [data[pos : pos + depth].tobytes() for pos in starts]
    distinct = sorted(set(substrings))
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [
        distinct.index(substring) for substring in substrings
    ]


@pytest.mark.parametrize(("size", "hot_from"), [(50, 4096), (50, 3), (13, 10)])
def test_matches_brute_force(spark, data_dir, size, hot_from):
    rng = random.Random(4)
    base_text = generate_text(rng, 300)
    shared_text = generate_text(rng, 20)
    synthetic_texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(rng, base_text, 4) for _ in range(10)),
        *(
            f"{generate_text(rng, 9)} {shared_text} {generate_text(rng, 9)}"
            for _ in range(30)
        ),
        *("".join(rng.choices("ab", [9, 1], k=200)) for _ in range(10)),
        *(base_text[pos : pos + length] for pos in (0, 77) for length in (49, 50, 51)),
        *("é" * count for count in (24, 25, 5000)),
        generate_text(rng, 30_000) + base_text,
    ]
    texts = (
        synthetic_texts
        + pq.read_table(data_dir / "sf0.001/documents.parquet")["text"].to_pylist()
    )
    texts_by_id = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result_df = remove_repeated_substrings(
        create_corpus_df(spark, texts_by_id, "spans", "phrases", "part"), size, hot_from
    )
    assert collect_by_id(result_df) == brute_force_substring_dedup(texts_by_id, size)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "nothing repeats here"}])
def test_input_without_duplicates(spark, texts):
    assert collect_by_id(
        remove_repeated_substrings(create_corpus_df(spark, texts))
    ) == brute_force_substring_dedup(texts, 50)


def test_text_column_is_not_shuffled_or_broadcast(spark, monkeypatch, capsys):
    def explain_and_store(df, name):
        df.explain("formatted")
        return stored(df, name)

    monkeypatch.setattr(substring_dedup, "stored", explain_and_store)
    shared_text = generate_text(random.Random(5), 200)
    texts = {doc_id: f"{doc_id} {shared_text}" for doc_id in range(20)}
    tables_before = spark.catalog.listTables()
    result_df = remove_repeated_substrings(create_corpus_df(spark, texts))
    result_df.explain("formatted")
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        re.search(r"\btext#", columns) for columns in exchange_inputs
    )
    assert collect_by_id(result_df) == brute_force_substring_dedup(texts, 50)
    assert spark.catalog.listTables() == tables_before


def test_exact_duplicates_and_intra_document_repeats_skip_suffix_sort(
    spark, monkeypatch
):
    original_answers = substring_dedup._answers
    sorted_cell_counts = []

    def answers_spy(cells_df, *args):
        if "contexts" in cells_df.columns:
            sorted_cell_counts.append(cells_df.count())
        return original_answers(cells_df, *args)

    monkeypatch.setattr(substring_dedup, "_answers", answers_spy)
    rng = random.Random(6)
    duplicate_text = rng.randbytes(200).hex()
    repeated_text = rng.randbytes(200).hex()
    texts = {3: duplicate_text, 1: duplicate_text, 2: repeated_text * 3}
    assert collect_by_id(
        remove_repeated_substrings(create_corpus_df(spark, texts))
    ) == brute_force_substring_dedup(texts, 50)
    assert sorted_cell_counts == [0]


def test_handles_invalid_rows_short_duplicates_and_cross_document_repeats(spark):
    rng = random.Random(7)
    below_min = "a" * 49
    at_min = "é" * 25
    rare = rng.randbytes(40).hex()
    frequent = rng.randbytes(40).hex()
    repeated_texts = [
        None,
        None,
        "",
        "",
        below_min,
        below_min,
        at_min,
        at_min,
        rare,
        rare * 3,
        frequent * 40,
        frequent,
    ]
    texts = dict(enumerate(repeated_texts, -3))
    rows = [*texts.items(), *texts.items(), (None, rare), (1, "z" * 60)]
    result_df = remove_repeated_substrings(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert result_df.count() == len(texts) and collect_by_id(
        result_df
    ) == brute_force_substring_dedup(texts, 50)
