from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchwire.llm.cluster import workspace
from pitchwire.llm.components import connected_components
from pitchwire.llm.divide_skip import merge_skip
from pitchwire.llm.jaccard import similar_pairs, similarity_classes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    apply_random_edits,
    generate_text,
    table,
)


def generate_texts() -> dict[int, str | None]:
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB",
        "É b",
        "é b",
        "a b c",
        " ".join("abcdefghijk"),
        " ".join("abcdefghijkl"),
    ]
    for n_words, n_copies in [(12, 5), (40, 6), (150, 90), (9000, 3)]:
        base = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randrange(4)) for _ in range(n_copies)
        ] + [base[: len(base) * 9 // 10]]
    texts += [generate_text(rng, rng.randrange(3, 60), vocabulary=2) for _ in range(60)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def brute_force_similar_pairs(
    texts: dict[int, str | None], size: int, threshold: str
) -> tuple[dict, list[tuple[int, int]]]:
    words_by_doc = {
        doc_id: (text or "").encode().lower().split()
        for doc_id, text in sorted(texts.items())
    }
    shingle_sets = {
        doc_id: frozenset(
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        )
        for doc_id, words in words_by_doc.items()
    }
    pairs = combinations([doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2)
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    return shingle_sets, [
        (a, b)
        for a, b, n in overlaps
        if n >= Fraction(threshold) * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def find_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sets(st.integers(0, 15)).map(sorted), max_size=8), st.integers(1, 6))
def test_merge_skip_matches_brute_force_counts(id_lists, threshold):
    counts = Counter(set_id for ids in id_lists for set_id in ids)
    assert list(merge_skip(id_lists, threshold)) == sorted(
        item for item in counts.items() if item[1] >= threshold
    )


@pytest.mark.parametrize(
    ("size", "threshold", "block_sets"), [(3, "0.9", 8), (5, "0.8", 256)]
)
def test_similarity_classes_match_brute_force(spark, size, threshold, block_sets):
    texts = generate_texts()
    shingle_sets, edges = brute_force_similar_pairs(texts, size, threshold)
    labels = find_connected_components(texts, edges)
    result_df = similarity_classes(
        create_corpus_df(spark, texts, "set_id", "shingles", "rank"),
        size,
        float(threshold),
        block_sets,
    )
    assert collect_by_id(result_df) == {
        n: {"doc_id": n, "n_shingles": len(shingle_sets[n]), "component_id": labels[n]}
        for n in texts
    }


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    texts = generate_texts()
    shingle_sets, edges = brute_force_similar_pairs(texts, 3, "0.9")
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    pairs_df, members_df = similar_pairs(
        create_corpus_df(spark, texts), 3, 0.9, block_sets=16
    )
    assert {row.doc_id: row.set_id for row in members_df.collect()} == {
        n: canonical_ids.get(shingle_sets[n], n) for n in texts
    }
    canonical_edges = [
        (a, b)
        for a, b in edges
        if canonical_ids[shingle_sets[a]] == a and canonical_ids[shingle_sets[b]] == b
    ]
    assert sorted(map(tuple, pairs_df.collect())) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in canonical_edges
    ]


def test_connected_components_on_shuffled_chain(spark):
    nodes = random.Random(1).sample(range(100), 24)
    edges = [
        *zip(nodes[:20], nodes[1:20]),
        (nodes[20], nodes[21]),
        (nodes[21], nodes[20]),
        (nodes[22], nodes[22]),
    ]
    with workspace(spark, "test") as checkpoint:
        actual = dict(
            connected_components(
                table(spark, edges, "a long, b long"), checkpoint
            ).collect()
        )
    assert actual == {
        node: label
        for node, label in find_connected_components(nodes, edges).items()
        if node != label
    }
