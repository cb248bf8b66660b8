from __future__ import annotations

import random
import re

import pytest

from pitchwire.llm import decontamination
from pitchwire.llm.decontamination import find_contamination
from pitchwire.llm.queries import benchmark_contamination
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    apply_random_edits,
    run_reference_sql,
    generate_text,
    table,
)

ITEM_SCHEMA = "item_id string, text string, doc_id long"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    texts: dict[int, str | None], items: list[tuple], containment: float
) -> dict[int, dict]:
    windows = [
        (item_id, words[start : start + 10])
        for item_id, text, _ in items
        if (words := tokenize(text))
        for start in range(max(len(words) - 9, 1))
    ]
    rows = {}
    for doc_id, text in texts.items():
        words, hit_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in (
                range(len(words) - len(window) + 1) if set(window) & set(words) else ()
            ):
                overlap = sum(
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if overlap >= containment * len(offsets):
                    hit_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        matches = {
            "hit_words": sorted(hit_positions),
            "item_ids": sorted(matched_item_ids - {None}),
        }
        rows[doc_id] = {"doc_id": doc_id, "n_words": len(words), **matches}
    return rows


@pytest.mark.parametrize(
    ("containment", "broadcast_bytes"),
    [(1.0, 2**20), (1.0, 200), (0.5, 2**20), (0.5, 200)],
)
def test_contamination_matches_brute_force(spark, containment, broadcast_bytes):
    rng = random.Random(7)
    long_text = generate_text(rng, 25)
    repetitive_text = generate_text(rng, 14, vocabulary=2)
    item_texts = [
        ("10", long_text),
        ("9", long_text[20:]),
        ("9", long_text[20:]),
        ("dull", repetitive_text),
        ("two", "Ünï, 😀!"),
        ("one", "X"),
    ]
    item_texts += [
        ("five", "a b c d e"),
        (None, "no id here"),
        ("null", None),
        ("blank", " ?! "),
    ]
    items = [
        (item_id, text, 0)
        for item_id, text in [*item_texts, ("same", "same words " * 9)]
    ]
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 5)} {apply_random_edits(rng, long_text, edits).upper()}, {generate_text(rng, 5)}"
            for edits in range(5)
        ),
        *(generate_text(rng, 200, vocabulary=2) for _ in range(3)),
        " ".join(long_text.split()[:9]),
        " ".join(long_text.split()[9:]),
        *(
            "a b",
            "c d e",
            "A-b_c.d\ne",
            "so no id here",
            "ünï 😀",
            "filler " * 20_000 + "x",
        ),
    ]
    texts = dict(enumerate(synthetic_texts))
    documents_df = create_corpus_df(spark, texts, "item_id", "hit_words")
    result_df = find_contamination(
        documents_df, table(spark, items, ITEM_SCHEMA), 10, containment, broadcast_bytes
    )
    assert collect_by_id(result_df) == brute_force_contamination(
        texts, items, containment
    )


@pytest.mark.parametrize(
    ("texts", "items"), [({}, [("1", "some item", 0)]), ({1: "some text", 2: None}, [])]
)
def test_empty_tables(spark, texts, items):
    assert collect_by_id(
        find_contamination(
            create_corpus_df(spark, texts), table(spark, items, ITEM_SCHEMA)
        )
    ) == brute_force_contamination(texts, items, 1)


def test_large_benchmark_scans_corpus_twice(spark, monkeypatch):
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(str(number), generate_text(rng, 20), 0) for number in range(8)]
    texts = {1: f"{items[0][1]} and {items[7][1]}", 2: generate_text(rng, 30), 3: ""}

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    documents_df = table(spark, texts.items(), "doc_id long, text string")
    monkeypatch.setattr(
        decontamination,
        "document_texts",
        lambda df: df.mapInArrow(count_rows, df.schema),
    )
    assert collect_by_id(
        find_contamination(documents_df, table(spark, items, ITEM_SCHEMA), 10, 1, 200)
    ) == brute_force_contamination(texts, items, 1)
    assert rows_read.value == 2 * len(texts)


def test_report_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.001"
    expected = run_reference_sql(
        "benchmark_contamination", folder, "documents", "benchmark"
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, str(folder)).toArrow(), expected)
