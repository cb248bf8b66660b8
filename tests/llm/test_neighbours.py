from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from pitchwire.llm.neighbours import CollisionIndex, nearest_neighbours
from pitchwire.llm.queries import embedding_neighbours
from tests.llm.texts import table

SCHEMA = "vec_id long, embedding array<double>, score string"


def compute_recall_at_k(
    rows: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    dot_products = vectors[query_ids] @ vectors.T
    retrieved_pairs = {(row.query_id, row.vec_id) for row in rows}
    assert [row.score for row in rows] == pytest.approx(
        [vectors[r.query_id] @ vectors[r.vec_id] for r in rows], 1e-12
    )
    assert len(retrieved_pairs) == len(rows) == k * len(query_ids)
    dot_products[range(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :k]
    return np.mean(
        [
            (query_id, vec_id) in retrieved_pairs
            for query_id, ids in zip(query_ids, top_k)
            for vec_id in ids
        ]
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    embeddings = pq.read_table(data_dir / "sf0.1/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    rows = embedding_neighbours(spark, str(data_dir / "sf0.1")).collect()
    assert compute_recall_at_k(rows, vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_recall_across_blocks_with_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((3000, 6)) * rng.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = 2 + 0.01 * rng.standard_normal((1000, 6))
    df = table(
        spark,
        [(vec_id, vector, "clash") for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), k=5, block_vectors=1000, block_queries=25
    )
    assert (
        compute_recall_at_k(neighbours_df.collect(), vectors, range(0, 3000, 50), 5)
        >= 0.95
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-5.0, 0.0]),
        (5, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        SCHEMA,
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3, 4)"))
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -5.0),
    ]
    assert (
        nearest_neighbours(df.limit(0), df).count()
        == nearest_neighbours(df, df.limit(0)).count()
        == 0
    )


def test_search_scores_only_a_small_fraction_of_vectors(monkeypatch):
    vectors = np.random.default_rng(0).standard_normal((5000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(
        np.arange(len(vectors)), vectors, k=10, projections=128, recall=0.95, seed=0
    )
    scored_vectors, original_einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, rows, query: scored_vectors.extend(rows)
        or original_einsum(subscripts, rows, query),
    )
    for query_id in range(20):
        index.search(vectors[query_id], query_id)
    assert 20 * 10 <= len(scored_vectors) < 20 * len(vectors) / 10
