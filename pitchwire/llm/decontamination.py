"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. A document span that contains enough of that set
must contain one of the window's rarest few shingles, its prefix. Documents are joined against the prefixes only.
Each match determines the window's start position; candidates that extend past the document bounds are discarded,
and the rest are verified word by word.

For a small benchmark, the index is broadcast so the corpus is never shuffled. Above the broadcast threshold,
windows, frequencies and prefixes are joined as Spark tables. Both strategies scan the corpus twice: once to count
shingles and once to match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
)

from pitchwire.llm.arrays import (
    as_byte_strings,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rebatch_by_text_size,
    slice_by_weight,
)
from pitchwire.llm.cluster import (
    MaterializeFn,
    broadcast_if_small,
    cache_per_worker,
    estimate_num_partitions,
    stored,
    workspace,
)
from pitchwire.llm.corpus import document_texts, join_groups, deduplicate_by_key
from pitchwire.llm.words import ASCII_NON_ALPHANUMERICS, Words

SHINGLE_WORDS = 3
CANDIDATE_BATCH_SIZE = 2**16
ITEM_BYTES_PER_TASK = 2 * 2**20
# The top bits of a shingle hash select one 64-bit slot of the bitmap filter (16 MB in total).
FILTER_SLOT_BITS = 21


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    max_broadcast_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_words`, `hit_words` (zero-based positions) and matched `item_ids`.

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is `window_words` consecutive words of an item, or the whole item if
    it is shorter. It matches a span of the same length if at least a `containment` fraction of its shingles appear
    at the same positions; 1 requires identical words. `hit_words` includes every word of a matching span.

    Null text has no words. Benchmark items are deduplicated, and an item with a null ID contributes to `hit_words`
    but not `item_ids`. Document IDs are handled as in `deduplicate_by_key`, and other columns are ignored.
    """
    if not 0 < containment <= 1 or window_words < 1:
        raise ValueError(
            "The containment must be above 0 and at most 1, and a window needs a word"
        )
    texts = document_texts(documents)
    items = (
        benchmark.select("item_id", col("text").cast("string"))
        .filter("text != ''")
        .distinct()
    )
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    if n_bytes <= max_broadcast_bytes:
        return _scan(texts, items, window_words, containment)
    repartitioned_items = items.repartition(
        estimate_num_partitions(items.sparkSession, n_bytes, ITEM_BYTES_PER_TASK)
    )
    return _match_with_shuffle_join(
        texts, repartitioned_items, window_words, containment
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the documents that match no benchmark window, preserving all columns."""
    contaminated = find_contamination(documents, benchmark, window_words).filter(
        "size(hit_words) > 0"
    )
    deduplicated = deduplicate_by_key(documents)
    contaminated_ids = broadcast_if_small(
        stored(contaminated.select("doc_id"), "contaminated")
    )
    return deduplicated.join(
        contaminated_ids,
        deduplicated["doc_id"] == contaminated_ids["doc_id"],
        "left_anti",
    )


def _scan(
    texts: DataFrame, items: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Match all texts against a benchmark that is small enough to broadcast."""
    windows = _BenchmarkWindows(items.toArrow().sort_by("item_id"), window_words)
    index = _PrefixIndex(
        windows, _count_corpus_shingles(texts, windows.shingles), containment
    )
    get_index = cache_per_worker(texts.sparkSession, lambda: index)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words(batch["text"], ASCII_NON_ALPHANUMERICS)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    **get_index().hits(words),
                }
            )

    id_type = items.schema["item_id"].dataType.simpleString()
    return texts.mapInArrow(
        match_batches,
        f"doc_id long, n_words long, hit_words array<int>, item_ids array<{id_type}>",
    )


def _count_corpus_shingles(texts: DataFrame, shingles: _ShingleTable) -> np.ndarray:
    """Return the corpus frequency of each benchmark shingle."""
    get_shingle_table = cache_per_worker(texts.sparkSession, lambda: shingles)
    n_shingles = len(shingles.hashes)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_shingles, np.int64)
        for batch in rebatch_by_text_size(batches):
            np.add.at(
                counts,
                get_shingle_table().find(Words(batch["text"], ASCII_NON_ALPHANUMERICS))[
                    1
                ],
                1,
            )
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, uses long"
    )
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        totals["shingle"].to_numpy(), totals["uses"].to_numpy(), n_shingles
    )


def _match_with_shuffle_join(
    texts: DataFrame, items: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Match texts against a benchmark of any size. Join inputs are materialised so Spark can split skewed keys."""
    with workspace(texts.sparkSession, "contamination") as materialize:
        windows = materialize(_build_window_table(items, window_words))
        prefiltered = materialize(_prefilter_shingles(texts, windows))
        doc_shingles = prefiltered.select(
            "doc_id", "n_words", inline(arrays_zip("at", "shingle"))
        )
        prefixes = broadcast_if_small(
            materialize(_build_prefix_table(windows, doc_shingles, containment)), "16"
        )
        candidates = materialize(
            doc_shingles.join(prefixes, "shingle")
            .withColumn("start", col("at") - col("place"))
            .filter("start >= 0 AND start + length <= n_words")
            .select("doc_id", "start", "window_id", "needed")
        )
        matches = materialize(
            _verify_candidates(candidates, texts, windows, window_words, materialize)
        )

        hit_positions = matches.selectExpr(
            "doc_id", "explode(sequence(start, start + length - 1)) AS hit_words"
        )
        matched_windows = (
            matches.select("doc_id", "window_id").distinct().join(windows, "window_id")
        )
        matched_items = materialize(
            matched_windows.select("doc_id", explode("item_ids").alias("item_ids"))
        )
        result = prefiltered.select("doc_id", "n_words")
        for col_name, df in (("hit_words", hit_positions), ("item_ids", matched_items)):
            aggregated = df.groupBy("doc_id").agg(
                sort_array(collect_set(col_name)).alias(col_name)
            )
            result = result.join(aggregated, "doc_id", "left").withColumn(
                col_name, coalesce(col_name, array())
            )
        return stored(result, "hits")


def _with_words(rows: DataFrame, window_words: int) -> DataFrame:
    """Replace `text` with `words` and `shingles`, the shingle hash at each word, using the windows' shingle size."""
    passthrough_schema = rows.drop("text").schema

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words(batch["text"], ASCII_NON_ALPHANUMERICS)
            sizes = np.minimum(words.counts, min(window_words, SHINGLE_WORDS))[
                parent_indices(words.counts)
            ]
            hashes = np.choose(
                sizes - 1,
                [words.shingles(size) for size in range(1, SHINGLE_WORDS + 1)],
            )
            columns = {name: batch[name] for name in passthrough_schema.names}
            columns["words"] = to_list_array(
                words.spelled(np.arange(len(hashes))), words.offsets
            )
            yield pa.record_batch(
                columns
                | {"shingles": to_list_array(hashes.view(np.int64), words.offsets)}
            )

    passthrough_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_schema
    )
    return rows.mapInArrow(
        tokenise_batches,
        f"{passthrough_ddl}, words array<binary>, shingles array<long>",
    )


def _build_window_table(items: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct window: `window_id`, `words`, `length`, `shingles` and its source `item_ids`."""
    length = least(F.size("words"), lit(window_words))

    def slice_window(start: Column) -> Column:
        shingles = F.slice(
            "shingles", start, greatest(length - SHINGLE_WORDS + 1, lit(1))
        )
        return struct(
            F.slice("words", start, length).alias("words"), shingles.alias("shingles")
        )

    return (
        _with_words(items, window_words)
        .filter("size(words) > 0")
        .select(
            "item_id",
            inline(
                transform(sequence(lit(1), F.size("words") - length + 1), slice_window)
            ),
        )
        .groupBy("words", "shingles")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumns(
            {"window_id": monotonically_increasing_id(), "length": F.size("words")}
        )
    )


def _prefilter_shingles(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each text's `n_words` and candidate shingles as parallel arrays `at` (position) and `shingle` (hash).

    A fixed-size bitmap filter drops shingles that are in no window before the shuffle. It allows false positives
    but no false negatives.
    """
    sizes = [
        size
        for (size,) in windows.select(least("length", lit(SHINGLE_WORDS)))
        .distinct()
        .collect()
    ]
    shift = 64 - FILTER_SLOT_BITS
    slots = windows.select(explode("shingles").alias("shingle")).groupBy(
        shiftrightunsigned("shingle", shift)
    )
    slot_indices, bitmasks = (
        slots.agg(expr("bit_or(shiftleft(1L, int(shingle & 63)))")).toArrow().columns
    )
    bitmap = np.zeros(2**FILTER_SLOT_BITS, np.uint64)
    bitmap[slot_indices.to_numpy()] = bitmasks.to_numpy().view(np.uint64)
    get_bitmap = cache_per_worker(texts.sparkSession, lambda: bitmap)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words(batch["text"], ASCII_NON_ALPHANUMERICS)
            candidates = [np.empty((2, 0), np.int64)]
            text_indices = parent_indices(words.counts)
            for size in sizes:
                hashes = words.shingles(size)
                positions = np.flatnonzero(
                    (
                        get_bitmap()[hashes >> np.uint64(shift)]
                        >> (hashes & np.uint64(63))
                    )
                    & np.uint64(1)
                )
                positions = positions[
                    positions + size <= words.offsets[text_indices[positions] + 1]
                ]
                candidates.append(
                    np.stack([positions, hashes[positions].view(np.int64)])
                )
            pairs = np.concatenate(candidates, axis=1)
            positions, shingles = pairs[:, np.argsort(pairs[0])]
            offsets = np.searchsorted(positions, words.offsets)
            doc_positions = (positions - words.offsets[text_indices[positions]]).astype(
                np.int32
            )
            columns = {
                "at": to_list_array(doc_positions, offsets),
                "shingle": to_list_array(shingles, offsets),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": words.counts, **columns}
            )

    return texts.mapInArrow(
        filter_batches, "doc_id long, n_words long, at array<int>, shingle array<long>"
    )


def _build_prefix_table(
    windows: DataFrame, found: DataFrame, containment: float
) -> DataFrame:
    """Return each window's rarest shingles with position (`place`), window `length` and minimum overlap (`needed`)."""
    min_overlap = greatest(ceil(containment * F.size("shingles") - 1e-9), lit(1))
    count_cols = min_overlap.alias("needed"), (
        F.size("shingles") - min_overlap + 1
    ).alias("prefix_length")
    window_shingles = windows.select(
        "window_id",
        "length",
        *count_cols,
        posexplode("shingles").alias("place", "shingle"),
    )
    with_frequencies = join_groups(
        window_shingles,
        found.groupBy("shingle").agg(count("*").alias("uses")),
        ["shingle"],
        "left",
    )
    rank = row_number().over(
        Window.partitionBy("window_id").orderBy(asc_nulls_first("uses"), "place")
    )
    # Shingles absent from the corpus count towards the prefix length but can never match.
    prefixes = with_frequencies.withColumn("rank", rank).filter(
        "rank <= prefix_length AND uses IS NOT NULL"
    )
    return prefixes.select("shingle", "place", "window_id", "length", "needed")


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    windows: DataFrame,
    window_words: int,
    keep: MaterializeFn,
) -> DataFrame:
    """Return candidates whose span meets the minimum positional shingle overlap, using exact byte comparison."""

    def slice_span(start: Column) -> Column:
        return struct(
            start.alias("start"),
            F.slice("words", start + 1, window_words).alias("stretch"),
        )

    def matches_at_position(_: Column, position: Column) -> Column:
        size = least("length", lit(SHINGLE_WORDS))
        return F.slice("stretch", position + 1, size) == F.slice(
            "words", position + 1, size
        )

    starts = keep(
        candidates.groupBy("doc_id").agg(collect_set("start").alias("starts"))
    )
    candidate_docs = _with_words(
        texts.join(broadcast_if_small(starts, "8 * size(starts)"), "doc_id"),
        window_words,
    )
    spans = keep(
        candidate_docs.select("doc_id", inline(transform("starts", slice_span)))
    )
    pairs = candidates.join(spans, ["doc_id", "start"]).join(windows, "window_id")
    verified = pairs.filter(
        F.size(F.filter("shingles", matches_at_position)) >= col("needed")
    )
    return verified.select("doc_id", "start", "length", "window_id")


class _ShingleTable:
    """Lookup table that assigns IDs to benchmark shingles of the given sizes and locates them in texts."""

    def __init__(self, hashes: np.ndarray, sizes: list[int]):
        self.hashes = np.unique(hashes)
        self._sizes = sizes
        # Prefilter on the top bits of the hash so that most shingles skip the binary search.
        bits = (16 * len(self.hashes) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._flags = np.zeros(2**bits, bool)
        self._flags[self.hashes >> self._shift] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and ID of each benchmark shingle found in the texts."""
        matches = [np.empty((2, 0), np.int64)]
        for size in self._sizes:
            hashes = words.shingles(size)
            positions = np.flatnonzero(
                self._flags[(hashes >> self._shift).view(np.int64)]
            )
            shingle_ids = np.searchsorted(self.hashes[:-1], hashes[positions])
            text_ends = words.offsets[
                np.searchsorted(words.offsets, positions, side="right")
            ]
            matches.append(
                np.stack([positions, shingle_ids])[
                    :,
                    (self.hashes[shingle_ids] == hashes[positions])
                    & (positions + size <= text_ends),
                ]
            )
        return tuple(np.concatenate(matches, axis=1))


class _BenchmarkWindows:
    """Distinct benchmark windows, stored as rows of word IDs and shingle IDs padded with -1."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERICS)
        encoded = words.spelled(np.arange(len(words.hashes))).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks().dictionary_encode()

        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_indices = parent_indices(window_counts)
        starts = concat_ranges(words.offsets[:-1], window_counts).astype(np.int32)
        lengths = np.minimum(words.counts, window_words)[item_indices]
        positions = np.arange(window_words, dtype=np.int32)
        word_rows = encoded.indices.to_numpy().take(
            starts[:, None] + positions, mode="clip"
        )
        word_rows[positions >= lengths[:, None]] = -1
        _, first_indices, window_ids = np.unique(
            as_byte_strings(word_rows.view(np.uint8)),
            return_index=True,
            return_inverse=True,
        )
        self.words = word_rows[first_indices]
        self.lengths = lengths[first_indices]
        starts = starts[first_indices]
        self.items = item_indices[np.argsort(window_ids)]
        self.item_offsets = lengths_to_offsets(np.bincount(window_ids))

        sizes = np.minimum(self.lengths, SHINGLE_WORDS)
        self.n_shingles = self.lengths - sizes + 1
        # Hash the three-word shingle at each position. A shorter item is hashed whole, at its start position.
        hashes = words.shingles(SHINGLE_WORDS)
        for size in range(1, SHINGLE_WORDS):
            hashes[starts[sizes == size]] = words.shingles(size)[starts[sizes == size]]
        self.shingles = _ShingleTable(hashes, np.unique(sizes).tolist())
        shingle_ids = np.searchsorted(self.shingles.hashes, hashes).astype(np.int32)
        self.shingle_rows = shingle_ids.take(starts[:, None] + positions, mode="clip")
        self.shingle_rows[positions >= self.n_shingles[:, None]] = -1


class _PrefixIndex:
    """Inverted index from each shingle to the windows whose prefix contains it, with its position in each."""

    def __init__(
        self, windows: _BenchmarkWindows, frequencies: np.ndarray, containment: float
    ):
        self._windows = windows
        self._needed = (
            np.ceil(containment * windows.n_shingles - 1e-9)
            .clip(min=1)
            .astype(np.int64)
        )
        prefix_lengths = windows.n_shingles - self._needed + 1
        frequency_rows = np.append(frequencies, np.inf).astype(np.float32)[
            windows.shingle_rows
        ]
        window_ids = parent_indices(prefix_lengths)
        positions = np.argsort(frequency_rows, axis=1, kind="stable")[
            window_ids, concat_ranges(0, prefix_lengths)
        ]
        shingle_ids = windows.shingle_rows[window_ids, positions]
        order = np.argsort(shingle_ids)
        self._window = window_ids[order]
        self._place = positions[order]
        self._offsets = lengths_to_offsets(
            np.bincount(shingle_ids, minlength=len(frequencies))
        )

    def hits(self, words: Words) -> dict[str, pa.Array]:
        """Compute the `hit_words` and `item_ids` columns for a batch of texts."""
        windows = self._windows
        n_ids = len(self._windows.item_ids.dictionary) or 1
        hit_mask = np.zeros(len(words.hashes), bool)
        text_item_keys = np.empty(0, np.int64)
        for text_indices, starts, window_ids in self._occurrences(words):
            hit_mask[concat_ranges(starts, windows.lengths[window_ids])] = True
            text_indices, window_ids = np.divmod(
                np.unique(text_indices * len(windows.words) + window_ids),
                len(windows.words),
            )
            item_starts = windows.item_offsets[window_ids]
            item_counts = windows.item_offsets[window_ids + 1] - item_starts
            item_codes = (
                windows.item_ids.indices.take(
                    windows.items[concat_ranges(item_starts, item_counts)]
                )
                .fill_null(-1)
                .to_numpy()
            )
            text_item_keys = np.union1d(
                text_item_keys,
                (np.repeat(text_indices, item_counts) * n_ids + item_codes)[
                    item_codes >= 0
                ],
            )

        hit_positions = np.flatnonzero(hit_mask)
        hit_offsets = np.searchsorted(hit_positions, words.offsets)
        hit_positions -= np.repeat(words.offsets[:-1], np.diff(hit_offsets))
        item_offsets = np.searchsorted(
            text_item_keys, np.arange(len(words.offsets)) * n_ids
        )
        return {
            "hit_words": to_list_array(hit_positions.astype(np.int32), hit_offsets),
            "item_ids": to_list_array(
                windows.item_ids.dictionary.take(text_item_keys % n_ids), item_offsets
            ),
        }

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, start position and window ID of each match, in batches of bounded size."""
        positions, shingle_ids = self._windows.shingles.find(words)
        counts = self._offsets[shingle_ids + 1] - self._offsets[shingle_ids]
        for chunk in slice_by_weight(counts, CANDIDATE_BATCH_SIZE):
            posting_indices = concat_ranges(
                self._offsets[shingle_ids[chunk]], counts[chunk]
            )
            match_positions = np.repeat(positions[chunk], counts[chunk])
            text_indices = (
                np.searchsorted(words.offsets, match_positions, side="right") - 1
            )
            window_ids = self._window[posting_indices]
            starts = match_positions - self._place[posting_indices]
            in_bounds = (starts >= words.offsets[text_indices]) & (
                starts + self._windows.lengths[window_ids]
                <= words.offsets[text_indices + 1]
            )
            text_indices = text_indices[in_bounds]
            starts = starts[in_bounds]
            window_ids = window_ids[in_bounds]
            verified = (
                self._overlaps(words, starts, window_ids) >= self._needed[window_ids]
            )
            yield text_indices[verified], starts[verified], window_ids[verified]

    def _overlaps(
        self, words: Words, start: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        """Count positional shingle matches between each window and the span at `start`, using exact byte comparison."""
        expected_ids = self._windows.words[window_ids]
        rows, positions = np.nonzero(expected_ids >= 0)
        word_matches = np.ones(expected_ids.shape, bool)
        expected_words = self._windows.vocabulary.take(expected_ids[rows, positions])
        word_matches[rows, positions] = pc.equal(
            words.spelled(start[rows] + positions), expected_words
        )
        shingle_matches = word_matches & (
            np.arange(expected_ids.shape[1])
            < self._windows.n_shingles[window_ids, None]
        )
        for shift in range(1, SHINGLE_WORDS):
            shingle_matches[:, :-shift] &= word_matches[:, shift:]
        return shingle_matches.sum(axis=1)
