"""Approximate maximum inner product search using query-aware LSH with collision counting (Huang et al., 2015).

Vectors are hash-partitioned into blocks of bounded size, and each (vector block, query block) pair is searched in its
own task. An extra coordinate maps the vectors onto a sphere, where a larger inner product means a smaller distance.
The index holds one sorted array per random projection. A vector collides with the query in a projection if it falls
in a window centred on the query, and is scored exactly once it collides in enough projections. Widening the windows
(virtual rehashing) searches a larger radius with the same arrays, until the radius contains enough neighbours.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from pitchwire.llm.arrays import flatten_values, concat_ranges
from pitchwire.llm.corpus import deduplicate_by_key

# Window half-width, in standard deviations of a projected distance equal to the radius. Best separates near from far.
HALF_WINDOW = 1.2
RADIUS_GROWTH = 1.2
# Number of vectors sampled per block to estimate the initial radius from their neighbour distances.
PILOT_VECTORS = 16
# Candidates are scored in batches small enough to fit in the CPU cache.
CACHED_VECTORS = 192


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 128,
    recall: float = 0.95,
    block_vectors: int = 2**14,
    block_queries: int = 2**12,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score` (exact inner product).

    Both inputs need `vec_id` and `embedding`. A query's candidates are all vectors with the same dimension and a
    different id; if there are fewer than `k`, all are returned. Ties go to the smaller id. The collision threshold is
    set so that each true neighbour is found with probability at least `recall`. Vectors that are null, empty or zero,
    or have a null or non-finite component, are excluded. Ids are handled as in `deduplicate_by_key`; other columns
    are ignored.
    """
    if k < 1 or projections < 1 or not 0 < recall < 1:
        raise ValueError(
            "k and projections must be positive, and the recall between 0 and 1"
        )
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_vector_blocks = -(-vectors.count() // block_vectors)
    n_query_blocks = -(-queries.count() // block_queries)

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks or 1)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(max(n_blocks - 1, 0))))

    def search(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        results = {
            "query_id": [np.empty(0, np.int64)],
            "vec_id": [np.empty(0, np.int64)],
            "score": [np.empty(0)],
        }
        if vector_block.num_rows and query_block.num_rows:
            index = CollisionIndex(
                *_to_numpy_arrays(vector_block), k, projections, recall, seed
            )
            for query_id, query in zip(*_to_numpy_arrays(query_block)):
                ids, scores = index.search(query, query_id)
                for column, values in zip(
                    results.values(), (np.full(len(ids), query_id), ids, scores)
                ):
                    column.append(values)
        return pa.table(
            {name: np.concatenate(parts) for name, parts in results.items()}
        )

    group_keys = ("vector_block", "query_block", "length")
    vector_df = vectors.withColumn(
        "vector_block", hash_to_block(n_vector_blocks)
    ).withColumn("query_block", explode_blocks(n_query_blocks))
    query_df = queries.withColumn(
        "vector_block", explode_blocks(n_vector_blocks)
    ).withColumn("query_block", hash_to_block(n_query_blocks))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        vector_df.groupBy(*group_keys)
        .cogroup(query_df.groupBy(*group_keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_key(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid = deduplicated.filter(f"{is_finite} AND exists(embedding, x -> x != 0)")
    return valid.selectExpr(
        "vec_id AS vec_id", "embedding AS embedding", "size(embedding) AS length"
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), flatten_values(table["embedding"]).astype(
        np.float64
    ).reshape(table.num_rows, -1)


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    """Scale one or more vectors so the largest norm is 1. Two steps avoid overflow and underflow when squaring."""
    scaled = vectors / np.abs(vectors).max()
    return scaled / np.linalg.norm(scaled, axis=-1).max()


class CollisionIndex:
    """LSH index holding the sorted random projections of one block of vectors."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        projections: int,
        recall: float,
        seed: int,
    ):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._scaled = scaled = _scale_to_unit_ball(vectors)
        points = np.column_stack(
            [scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))]
        )
        n_points, n_dims = points.shape

        # Orthogonal directions give lower-variance collision counts than independent ones.
        rng = np.random.default_rng(seed)
        n_basis = min(n_dims, projections)
        bases = [
            np.linalg.qr(rng.standard_normal((n_dims, n_basis)))[0].T
            for _ in range(0, projections, n_basis)
        ]
        norms = np.sqrt(rng.chisquare(n_dims, (projections, 1)))
        self._directions = np.concatenate(bases)[:projections] * norms
        projected = self._directions @ points.T
        order = np.argsort(projected, axis=1)
        self._ranks = np.empty(order.shape, np.min_scalar_type(n_points))
        np.put_along_axis(self._ranks, order, np.arange(n_points), axis=1)
        # Offset the sorted arrays along one axis so no window spans two, letting one searchsorted call cover them all.
        self._origins = np.arange(projections) * (2 * norms.max() + 8 * HALF_WINDOW)
        self._sorted = (
            np.take_along_axis(projected, order, axis=1) + self._origins[:, None]
        ).ravel()
        self._order = order.ravel()

        p_collision = 2 * NormalDist().cdf(HALF_WINDOW) - 1
        collision_dist = NormalDist(
            projections * p_collision,
            math.sqrt(projections * p_collision * (1 - p_collision)),
        )
        self._threshold = max(1, int(collision_dist.inv_cdf(1 - recall)))

        sample = points[:: -(-n_points // PILOT_VECTORS)]
        cosines = np.sort(sample @ points.T, axis=1)[:, max(n_points - 1 - k, 0)]
        self._first_radius = math.sqrt(max(2 - 2 * np.median(cosines), 1e-6))

    def search(self, query: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the approximate nearest neighbours, nearest first."""
        direction = _scale_to_unit_ball(query)
        centres = self._directions[:, :-1] @ direction + self._origins
        unvisited = self._ids != query_id
        top_k = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = self._first_radius
        while unvisited.any():
            candidates = np.flatnonzero(unvisited & self._frequent(centres, radius))
            unvisited[candidates] = False
            batches = (
                self._vectors[candidates[i : i + CACHED_VECTORS]]
                for i in range(0, len(candidates), CACHED_VECTORS)
            )
            scores = np.concatenate(
                [scores, *(np.einsum("ij,j->i", batch, query) for batch in batches)]
            )
            top_k = np.append(top_k, candidates)
            if len(top_k) > self._k:
                meets_cutoff = ~(scores < np.partition(scores, -self._k)[-self._k])
                top_k = top_k[meets_cutoff]
                scores = scores[meets_cutoff]
            order = np.lexsort((self._ids[top_k], -scores))[: self._k]
            top_k, scores = top_k[order], scores[order]
            kth_distance = (
                self._distance(top_k[-1], direction)
                if len(top_k) == self._k
                else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * RADIUS_GROWTH, kth_distance)
        return self._ids[top_k], scores

    def _distance(self, vector_index: int, direction: np.ndarray) -> float:
        return math.sqrt(max(2 - 2 * self._scaled[vector_index] @ direction, 0))

    def _frequent(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Return a mask of vectors meeting the collision threshold, or all vectors if `radius` exceeds the diameter."""
        if radius > 2:
            return np.ones(len(self._ids), bool)
        low, high = np.searchsorted(
            self._sorted,
            [centres - HALF_WINDOW * radius, centres + HALF_WINDOW * radius],
        )
        if (high - low).sum() * 16 < self._ranks.size:
            return (
                np.bincount(
                    self._order[concat_ranges(low, high - low)],
                    minlength=len(self._ids),
                )
                >= self._threshold
            )
        # Counting by rank is faster for wide windows. Ranks are unsigned, so those below the window wrap around.
        first_ranks = low - np.arange(len(centres)) * len(self._ids)
        low, widths = (
            values.astype(self._ranks.dtype) for values in (first_ranks, high - low)
        )
        counts = np.zeros(len(self._ids), np.min_scalar_type(len(centres)))
        for ranks, start, width in zip(self._ranks, low, widths):
            counts += (ranks - start < width).view(np.uint8)
        return counts >= self._threshold
