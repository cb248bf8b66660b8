from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from pitchwire.llm.line_dedup import dedup_lines, drop_repeated_lines, line_chunks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    generate_text,
    uses_python_udf,
    table,
)

RNG = random.Random(2)
PASSAGE = [generate_text(RNG, 6) for _ in range(40)]


def lines(count: int) -> list[str]:
    return [generate_text(RNG, 6) for _ in range(count)]


def is_filled(line: str) -> bool:
    return bool(line.strip())


TEXTS = {
    **{offset: "\n".join([*lines(offset), *PASSAGE, *lines(3)]) for offset in range(6)},
    10: "\n".join(PASSAGE * 3),
    11: "\n".join([*lines(5), PASSAGE[7], *lines(5)]),
    12: "\n".join(lines(30_000)),
    13: "\n" * 200,
    14: "\n" * 200,
    15: "one line\r\nwith Windows line ends\r\n" * 50,
    **dict(enumerate(EDGE_CASE_TEXTS * 2, 20)),
}
TEXTS[99] = TEXTS[3]


@pytest.fixture(scope="module")
def chunks(spark):
    chunks_df = table(spark, TEXTS.items(), "doc_id long, text string").select(
        "doc_id", line_chunks(col("text"))
    )
    return dict(chunks_df.collect())


@pytest.fixture(scope="module")
def result(spark):
    deduplicated_df = dedup_lines(
        create_corpus_df(
            spark, TEXTS, "repeated", "document", "after", "n_removed_chunks"
        )
    )
    assert not uses_python_udf(deduplicated_df)
    return collect_by_id(deduplicated_df)


def test_chunks_reconstruct_text_and_span_multiple_lines(chunks):
    for doc_id, text in TEXTS.items():
        assert (
            chunks[doc_id] is None
            if text is None
            else "\n".join(chunks[doc_id]) == text
        )
        assert "\n" not in (text or "") or all(
            "\n" in chunk for chunk in chunks[doc_id]
        )


def test_chunk_and_line_pair_dedup_matches_reference(chunks, result):
    seen_chunks, seen_pairs = set(), set()
    for doc_id in sorted(TEXTS):
        doc_lines, removed_indices, start, n_removed_chunks = (
            (TEXTS[doc_id] or "").split("\n"),
            set(),
            0,
            0,
        )
        for chunk in chunks[doc_id] or ():
            stop = start + chunk.count("\n") + 1
            if chunk in seen_chunks and sum(map(is_filled, doc_lines[start:stop])) > 1:
                removed_indices.update(range(start, stop))
                n_removed_chunks += 1
            seen_chunks.add(chunk)
            start = stop
        for first, second in pairwise(
            i for i, line in enumerate(doc_lines) if is_filled(line)
        ):
            pair = "\n".join(doc_lines[first : second + 1])
            if pair in seen_pairs:
                removed_indices.update(range(first, second + 1))
            seen_pairs.add(pair)
        retained_lines = [
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        ]
        assert result[doc_id]["text"] == (
            None if TEXTS[doc_id] is None else "\n".join(retained_lines)
        )
        assert result[doc_id]["n_removed_chunks"] == n_removed_chunks
    assert result.keys() == TEXTS.keys()


def test_removes_duplicate_passage_at_any_offset_but_keeps_single_line(result):
    assert all(
        not set(PASSAGE[8:-8]) & set(result[offset]["text"].split("\n"))
        for offset in range(1, 6)
    )
    assert [result[doc_id]["text"] for doc_id in (0, 11, 99)] == [
        TEXTS[0],
        TEXTS[11],
        "",
    ]
    assert (result[1]["repeated"], result[1]["document"], result[1]["after"]) == (
        "repeated",
        "document",
        "after",
    )


@pytest.mark.parametrize("separator", ["\n", "\n\n"])
def test_fully_removes_short_duplicate_passages_at_any_offset(spark, separator):
    rng, texts, expected = random.Random(5), {}, {}
    for n_lines in range(2, 6):
        passage = separator.join(generate_text(rng, 30) for _ in range(n_lines))
        for offset in range(8):
            head, tail = (
                [generate_text(rng, 30) for _ in range(count)]
                for count in (offset, 7 - offset)
            )
            doc_id = 10 * n_lines + offset
            texts[doc_id] = "\n".join([*head, passage, *tail, passage])
            expected[doc_id] = "\n".join([*head, *tail] if offset else [passage, *tail])
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            dedup_lines(create_corpus_df(spark, texts))
        ).items()
    } == expected


def test_consecutive_duplicate_lines_keep_first_occurrence(spark):
    texts = {
        1: "\n".join(["ok"] * 100),
        2: "head\n" + "la\n" * 100 + "tail",
        3: "a\nb\n" * 50 + "c",
        4: "no\nno",
    }
    rows = collect_by_id(dedup_lines(create_corpus_df(spark, texts)))
    assert [rows[doc_id]["text"] for doc_id in texts] == [
        "ok",
        "head\nla\ntail",
        "a\nb\nc",
        "no\nno",
    ]
    assert [rows[doc_id]["n_removed_chars"] for doc_id in texts] == [297, 297, 196, 0]


def test_drops_exact_duplicate_documents_entirely(spark):
    originals = {
        1: "a\nb",
        2: "one line that is longer than the others\nc\nd\ne\nf\ng",
        3: "\n \n\nh\n\ni\n \n\n\n",
    }
    duplicates = {10 + doc_id: text for doc_id, text in originals.items()}
    rows = collect_by_id(
        drop_repeated_lines(create_corpus_df(spark, originals | duplicates))
    )
    assert {doc_id: row["text"] for doc_id, row in rows.items()} == originals


def test_empty_table(spark):
    assert dedup_lines(create_corpus_df(spark, {})).count() == 0
