"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join is a T-occurrence search: a document matches those that appear in enough of its shingles' posting lists.
Each task indexes one block of one neighbourhood and searches it with DivideSkip.

1. Deduplicate identical shingle sets.
2. Apply prefix filtering: two similar sets must share a shingle in their prefixes (their rarest few shingles).
   The leader of a prefix shingle is the lowest set ID that has it, and sets are grouped by leader into
   neighbourhoods. Every similar pair therefore shares a neighbourhood, and a set belongs to roughly one
   neighbourhood per cluster of related sets.
3. Split neighbourhoods that are too large for one task into blocks, then search the blocks pairwise.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a
single shingle; a null or blank text has no shingles and matches nothing. Shingles are compared by 64-bit hash.
IDs are handled as in `deduplicate_by_key`, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    row_number,
    struct,
    when,
)

from pitchwire.llm.arrays import (
    flatten_values,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    rebatch_by_text_size,
)
from pitchwire.llm.cluster import MaterializeFn, broadcast_if_small, stored, workspace
from pitchwire.llm.components import connected_components
from pitchwire.llm.corpus import (
    document_texts,
    join_groups,
    deduplicate_by_key,
    with_group_aggregates,
)
from pitchwire.llm.divide_skip import InvertedIndex
from pitchwire.llm.words import ASCII_SPACES, Words

# For block sizing, each set has a weight of 1 + n_shingles / SHINGLES_PER_SET.
SHINGLES_PER_SET = 4096


def similarity_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the lowest ID in its connected component).

    Two documents are linked if their similarity is at least `threshold`. Sets already known to be connected are not
    compared, so a dense cluster of near-duplicates takes linear time. `block_sets` only affects task size.
    """
    with workspace(documents.sparkSession, "jaccard") as materialize:
        join = _SimilarityJoin(
            documents, shingle_words, threshold, block_sets, materialize
        )
        components = connected_components(
            join.spanning_links(join.single_blocks()), materialize
        )
        multi_block = join.neighbours.filter("n_blocks > 1")
        if multi_block.count():
            with_components = multi_block.join(
                components.withColumnRenamed("node", "set_id"), "set_id", "left"
            )
            with_components = with_components.withColumn(
                "component_id", coalesce("component_id", "set_id")
            )
            cells = materialize(
                join.block_pairs(_mark_largest_components(with_components))
            )
            components = connected_components(
                join.spanning_links(cells).union(components), materialize
            )
        classes = join.members.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        component_id = coalesce("component_id", "set_id").alias("component_id")
        return stored(
            classes.select("doc_id", "n_shingles", component_id), "similarity-classes"
        )


def similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The pairs have `set_id` < `other_id` and their `similarity`. The mapping has `doc_id`, `n_shingles` and
    `set_id`, the lowest document ID with the same shingles.
    """
    with workspace(documents.sparkSession, "jaccard") as materialize:
        join = _SimilarityJoin(
            documents, shingle_words, threshold, block_sets, materialize
        )
        singletons = join.neighbours.withColumns(
            {"component_id": col("set_id"), "settled": lit(False)}
        )
        pairs = join.search(join.block_pairs(singletons), every_link=True).distinct()
        return stored(pairs, "similar-pairs"), stored(join.members, "equal-sets")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest ID in each similarity class, preserving all columns."""
    duplicates = similarity_classes(documents, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    deduplicated = deduplicate_by_key(documents)
    duplicate_ids = broadcast_if_small(
        stored(duplicates.select("doc_id"), "near-duplicates")
    )
    return deduplicated.join(
        duplicate_ids, deduplicated["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


class _SimilarityJoin:
    """Materialised tables for one join: `members` (document-to-set mapping), `neighbours` and `shingles`."""

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int,
        threshold: float,
        block_sets: int,
        keep: MaterializeFn,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self.ratio = Fraction(threshold).limit_denominator(10_000)
        self.block_sets = block_sets
        texts = document_texts(documents)

        heads = keep(_build_shingle_sets(texts, shingle_words, self.ratio))
        with_first_id = with_group_aggregates(
            heads, ["digest"], F.min("doc_id").alias("first_id")
        )
        self.members = keep(
            with_first_id.selectExpr(
                "doc_id", "n_shingles", "if(n_shingles > 0, first_id, doc_id) AS set_id"
            )
        )

        duplicate_ids = broadcast_if_small(
            self.members.filter("doc_id != set_id").select("doc_id")
        )
        distinct_sets = heads.join(duplicate_ids, "doc_id", "left_anti")
        prefixes = keep(
            self._shared_prefixes(
                distinct_sets.withColumnRenamed("doc_id", "set_id"), keep
            )
        )
        self.neighbours = keep(self._neighbourhoods(prefixes))

        candidate_texts = texts.join(
            broadcast_if_small(self.neighbours.selectExpr("set_id AS doc_id")),
            "doc_id",
            "left_semi",
        )
        self.shingles = keep(
            _build_shingle_sets(candidate_texts, shingle_words).selectExpr(
                "doc_id AS set_id", "shingles"
            )
        )

    def _shared_prefixes(self, heads: DataFrame, keep: MaterializeFn) -> DataFrame:
        """Return each set's prefix shingles (the rarest in its head) that also appear in another set's head."""
        postings = heads.select("set_id", explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("set_id").alias("set_id")
        )
        # Most shingles appear in only one set, so store just a per-set count for those.
        keyed_frequencies = frequencies.selectExpr(
            "if(holders = 1, set_id, NULL) AS set_id",
            "if(holders > 1, shingle, NULL) AS shingle",
            "holders",
        )
        counts = keep(
            keyed_frequencies.groupBy("set_id", "shingle").agg(
                F.sum("holders").alias("holders")
            )
        )

        prefix_length_sql = f"n_shingles * {self.ratio.denominator - self.ratio.numerator} DIV {self.ratio.denominator} + 1"
        # The counts alone identify prefixes that contain a shared shingle, which avoids shuffling the other heads.
        candidate_sets = keep(
            self.members.filter("doc_id = set_id")
            .join(
                counts.selectExpr("set_id", "holders AS n_unshared"), "set_id", "left"
            )
            .selectExpr(
                "set_id", f"{prefix_length_sql} - coalesce(n_unshared, 0) AS n_shared"
            )
            .filter("n_shared > 0")
        )
        frequency_window = Window.partitionBy("set_id").orderBy("holders", "shingle")
        return (
            heads.join(broadcast_if_small(candidate_sets, "8"), "set_id")
            .select(
                "set_id", "n_shingles", "n_shared", explode("shingles").alias("shingle")
            )
            .join(counts.select("shingle", "holders"), "shingle")
            .withColumn("place", row_number().over(frequency_window))
            .filter("place <= n_shared")
            .select("set_id", "n_shingles", "shingle")
        )

    def _neighbourhoods(self, prefixes: DataFrame) -> DataFrame:
        """Group sets into neighbourhoods by `leader` and add each neighbourhood's block count as `n_blocks`."""
        # Length filter: two sets can only match if they fall in the same or adjacent size bands.
        band = floor(log("n_shingles") / (0.01 - math.log(self.ratio)))
        banded = prefixes.withColumn("band", explode(array(band, band + 1)))
        aggregates = F.min("set_id").alias("leader"), count("*").alias("sets")
        with_leaders = with_group_aggregates(
            banded, ["shingle", "band"], *aggregates, having="sets > 1"
        )
        neighbours = with_leaders.select("leader", "set_id", "n_shingles").distinct()
        return with_group_aggregates(
            neighbours, ["leader"], self._blocks(lit(True)).alias("n_blocks")
        )

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the sets matching `condition`."""
        weight = F.sum(
            when(condition, SHINGLES_PER_SET + col("n_shingles")).otherwise(0)
        )
        return ceil(weight / (SHINGLES_PER_SET * self.block_sets))

    def single_blocks(self) -> DataFrame:
        """Hash-partition each neighbourhood into blocks, with one `cell` per block."""
        cell_sql = "pmod(xxhash64(leader, set_id), n_blocks) AS cell"
        return self.neighbours.selectExpr(
            "leader", cell_sql, "set_id", "set_id AS component_id"
        )

    def block_pairs(self, neighbours: DataFrame) -> DataFrame:
        """Assign a `cell` to each pair of blocks in a neighbourhood, unless both are `settled` (already connected)."""
        settled = col("settled")
        block_counts = self._blocks(~settled).alias("n_open"), self._blocks(
            settled
        ).alias("n_settled")
        block_sql = "if(settled, n_open + pmod(xxhash64(set_id), n_settled), pmod(xxhash64(set_id), n_open))"
        return (
            with_group_aggregates(
                neighbours, ["leader"], *block_counts, having="n_open > 0"
            )
            .withColumn("block", expr(block_sql))
            .withColumn(
                "partner",
                expr("explode(sequence(0, n_open + if(settled, 0, n_settled) - 1))"),
            )
            .filter("partner != block OR n_open + n_settled = 1")
            .withColumn(
                "cell",
                expr(
                    "least(block, partner) * (n_open + n_settled) + greatest(block, partner)"
                ),
            )
            .select("leader", "cell", "set_id", "component_id")
        )

    def search(self, cells: DataFrame, every_link: bool) -> DataFrame:
        threshold = self.ratio
        return (
            cells.join(self.shingles, "set_id")
            .groupBy("leader", "cell")
            .applyInArrow(
                lambda sets: _find_similar_pairs(sets, threshold, every_link),
                "set_id long, other_id long, similarity double",
            )
        )

    def spanning_links(self, cells: DataFrame) -> DataFrame:
        return self.search(cells, every_link=False).select("set_id", "other_id")


def _mark_largest_components(neighbours: DataFrame) -> DataFrame:
    """Add a `settled` column that flags sets in the largest known component of their neighbourhood."""
    sizes = neighbours.groupBy("leader", "component_id").count()
    largest = sizes.groupBy("leader").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("largest")
    )
    return join_groups(neighbours, largest, ["leader"]).withColumn(
        "settled", expr("component_id = largest")
    )


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, head_threshold: Fraction | None = None
) -> DataFrame:
    """Compute each document's `n_shingles`, set `digest` and sorted `shingles`.

    If `head_threshold` is given, `shingles` is truncated to its head: the lowest hashes that can be in the prefix
    at that similarity threshold.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, sizes = _distinct_shingles(
                Words(batch["text"], ASCII_SPACES), shingle_words
            )
            offsets = lengths_to_offsets(sizes)
            digests = [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
            if head_threshold is not None:
                lengths = _head_lengths(shingles, offsets, head_threshold)
                shingles, offsets = shingles[
                    concat_ranges(offsets[:-1], lengths)
                ], lengths_to_offsets(lengths)
            columns = {
                "n_shingles": sizes,
                "digest": digests,
                "shingles": to_list_array(shingles, offsets),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return texts.mapInArrow(
        shingle_batches,
        "doc_id long, n_shingles long, digest binary, shingles array<long>",
    )


def _distinct_shingles(
    words: Words, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the count per text."""
    hashes = words.shingles(shingle_words)
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    hashes[words.offsets[short_texts]] = words.whole_texts(short_texts)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = hashes.view(np.int64)[concat_ranges(words.offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct_indices = find_run_starts(shingles, parent_indices(counts))
    return shingles[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, offsets)
    )


def _head_lengths(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return each set's head length: the number of its lowest hashes that can be in its prefix.

    Prefix filtering is exact under any global shingle order. Here, shingles in a fixed lower fraction of the hash
    range sort first, rarest first, and the rest follow by hash. Only that fraction needs frequency counts.
    """
    hash_fraction = min(1, max(Fraction(3, 10), Fraction(3, 2) * (1 - threshold)))
    low_hash_counts = np.diff(
        lengths_to_offsets(shingles <= int(hash_fraction * (2**64 - 1)) - 2**63)[
            offsets
        ]
    )
    sizes = np.diff(offsets)
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    return np.minimum(sizes, np.maximum(low_hash_counts, prefix_lengths))


def _find_similar_pairs(
    sets: pa.Table, threshold: Fraction, every_link: bool
) -> pa.Table:
    """Find similar pairs in a cell by querying each set against the preceding sets.

    Return all pairs if `every_link` is true, otherwise only those that merge two components.
    """
    ids = sets["set_id"].to_numpy()
    component_ids = sets["component_id"].to_numpy().copy()
    sizes = pc.list_value_length(sets["shingles"]).to_numpy().astype(np.int64)
    index = InvertedIndex(flatten_values(sets["shingles"]), sizes)
    pairs = []
    for query in range(1, len(ids)):
        min_overlaps = -(
            -threshold.numerator
            * (sizes + sizes[query])
            // (threshold.numerator + threshold.denominator)
        )
        candidate_mask = (component_ids != component_ids[query]) & (
            min_overlaps <= index.shared_tokens.clip(max=index.shared_tokens[query])
        )
        candidate_mask[query:] = False
        for other, overlap in index.overlapping(query, min_overlaps, candidate_mask):
            if not candidate_mask[other]:
                continue
            low_id, high_id = sorted((ids[query], ids[other]))
            union_size = sizes[query] + sizes[other] - overlap
            pairs.append(
                {
                    "set_id": low_id,
                    "other_id": high_id,
                    "similarity": overlap / union_size,
                }
            )
            if not every_link:
                merge_mask = component_ids == component_ids[other]
                component_ids[merge_mask], candidate_mask[merge_mask] = (
                    component_ids[query],
                    False,
                )
    schema = pa.schema(
        {"set_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
    )
    return pa.Table.from_pylist(pairs, schema)
