"""Exact substring deduplication across documents, using suffix arrays built from a prefix-free parse.

Suffixes with the same prefix end their phrases with the same trigger. The parse can therefore be partitioned by
trigger, and each task builds the suffix arrays for its own partition of the dictionary and the parse. This avoids
shuffling one row per suffix.

1. Count the triggers. A phrase can only be part of a duplicate if its trigger also occurs in another document.
2. Shuffle the remaining phrases by trigger, sort their suffixes within each partition, and flag each suffix that
   shares its prefix with one from an earlier document.
3. Remove the flagged bytes from the texts.

Duplicates within a batch are resolved map-side before each shuffle, and the suffixes of hot triggers are
partitioned by their own bytes, so a passage shared by most documents does not cause skew.

The texts are shuffled once, into buckets by id, and each step's results are joined back to them. An exact duplicate
of an earlier text is removed entirely and contains no new substrings, so it skips to step 3.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten

from pitchwire.llm.arrays import (
    as_byte_strings,
    to_binary_array,
    hash_byte_windows,
    flatten_bytes,
    flatten_values,
    to_list_array,
    mix64,
    lengths_to_offsets,
    pack_by_key,
    find_run_starts,
    rebatch_by_text_size,
    slice_by_weight,
)
from pitchwire.llm.cluster import (
    materialize_bucketed,
    estimate_num_partitions,
    stored,
    workspace,
)
from pitchwire.llm.corpus import document_texts, with_group_aggregates
from pitchwire.llm.prefix_free import PrefixFreeParser, Phrases, get_lead_bounds

# Batch and task sizing. These settings do not affect results.
BATCH_BYTES = 8 * 2**20
BATCH_CONTEXT_BYTES = 16 * 2**20
TRIGGERS_PER_TASK = 10**6
SUFFIX_BYTES_PER_TASK = 32 * 2**20
MAX_HOT_TRIGGERS = 10**6
# A trigger with more occurrences than this in one batch is pre-aggregated before counting.
MAX_COUNTED_COPIES = 16
# Phrases overlap, so they can be larger in total than a repetitive corpus. This caps the size of each sort pass (wave).
CONTEXT_BYTES_PER_TEXT_BYTE = 1.5

_TRIGGER_SCHEMA = "part int, hashes array<int>, copies array<int>, doc_ids array<long>, phrases array<int>"
_CONTEXT_SCHEMA = "part int, contexts binary, doc_ids array<long>, known array<boolean>, uses array<int>, triggers array<int>"
_MATCH_SCHEMA = "part int, named boolean, doc_ids array<long>, found array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"

# Pairs of (doc_ids, values) arrays. doc_ids is None when the values do not belong to any document.
MatchBatches = Iterator[tuple[np.ndarray | None, np.ndarray]]


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 50, hot_from: int = 4096
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that also occurs in a document with a smaller `doc_id`.

    Returns one row per document: `doc_id`, `n_bytes`, the `removed` spans as byte offsets, and the `kept` bytes,
    which are binary because a span boundary may split a character. Substrings are matched against the original
    input, never cross document boundaries, and are kept if they only repeat within one document. A null text is
    treated as empty. Ids are handled as in `deduplicate_by_key`, and other columns are ignored. To avoid skew, a
    trigger is spread across all tasks if it occurs more than `hot_from` times and accounts for at least a
    millionth of all occurrences.
    """
    spark = documents.sparkSession
    parser = PrefixFreeParser(min_bytes)
    texts = document_texts(documents)
    with workspace(spark, "substrings") as materialize:
        digests = materialize(
            texts.selectExpr(
                "doc_id",
                "octet_length(text) AS n_bytes",
                "unhex(sha2(text, 256)) AS digest",
            )
        )
        n_bytes = digests.agg(F.sum("n_bytes")).first()[0] or 0
        mean_lead = parser.longest_lead // 2
        counting_parts = estimate_num_partitions(
            spark, n_bytes // mean_lead, TRIGGERS_PER_TASK
        )
        hot_from = max(hot_from, n_bytes // mean_lead // MAX_HOT_TRIGGERS)
        duplicates = stored(_find_exact_duplicates(digests, min_bytes), "copies")
        texts = materialize_bucketed(texts, "texts", "doc_id", counting_parts).hint(
            "merge"
        )

        originals = texts.join(duplicates, "doc_id", "left_anti")
        triggers = originals.mapInArrow(
            partial(_partition_triggers, parser, counting_parts), _TRIGGER_SCHEMA
        )
        recurring = materialize(
            _answers(
                triggers,
                counting_parts,
                partial(_find_recurring_triggers, hot_from),
                counting_parts,
            )
        )
        n_phrases, hot_keys = recurring.selectExpr(
            "coalesce(sum(size(found)), 0)",
            "flatten(collect_list(found) FILTER (WHERE doc_id IS NULL))",
        ).first()
        waves = (
            int(
                n_phrases
                * parser.context_bytes
                / (CONTEXT_BYTES_PER_TEXT_BYTE * n_bytes + 1)
            )
            + 1
        )
        sorting_parts = estimate_num_partitions(
            spark, n_phrases * mean_lead * min_bytes // waves, SUFFIX_BYTES_PER_TASK
        )
        partition_wave = partial(
            _partition_contexts,
            parser,
            counting_parts,
            np.array(hot_keys, np.int64),
            sorting_parts,
            waves,
        )
        candidates = texts.join(
            recurring.withColumnRenamed("found", "phrases"), "doc_id"
        )

        def find_repeats(wave: int) -> DataFrame:
            contexts = candidates.mapInArrow(
                partial(partition_wave, wave), _CONTEXT_SCHEMA
            )
            return stored(
                _answers(
                    contexts,
                    sorting_parts,
                    partial(_find_repeated_spans, parser),
                    counting_parts,
                ),
                "repeats",
            )

        repeats = reduce(DataFrame.union, map(find_repeats, range(waves)), duplicates)
    by_document = repeats.repartition(counting_parts, "doc_id").groupBy("doc_id")
    spans = by_document.agg(flatten(collect_list("found")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_exact_duplicates(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Find exact duplicates of earlier documents of at least `min_bytes`. The `found` span covers the whole text."""
    eligible = digests.filter(col("n_bytes") >= min_bytes)
    id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    duplicate_groups = with_group_aggregates(
        eligible, ["digest"], *id_bounds, having="first_id < last_id"
    )
    return duplicate_groups.filter("doc_id > first_id").selectExpr(
        "doc_id", "array(bigint(n_bytes)) AS found"
    )


def _answers(
    cells: DataFrame,
    parts: int,
    find: Callable[[pa.Table], MatchBatches],
    document_parts: int,
) -> DataFrame:
    """Repartition by `part`, apply `find` to each partition, and group its values into one `found` array per `doc_id`.

    Values that do not belong to any document are returned in rows with a null id.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, values in (
            find(pa.Table.from_batches(input_batches))
            if (input_batches := list(batches))
            else ()
        ):
            has_ids = doc_ids is not None
            partition_ids = _hash_to_partition(
                mix64((doc_ids if has_ids else values).view(np.uint64)), document_parts
            )
            part, columns = pack_by_key(
                partition_ids, doc_ids=doc_ids if has_ids else values, found=values
            )
            yield pa.record_batch(
                {"part": part, "named": np.full(len(part), has_ids), **columns}
            )

    def group_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            rows = pa.concat_batches(input_batches)
            keyed = rows.filter(rows["named"])
            unkeyed = rows["found"].filter(pc.invert(rows["named"]))
            doc_ids, columns = pack_by_key(
                flatten_values(keyed["doc_ids"]), found=flatten_values(keyed["found"])
            )
            yield pa.record_batch({"doc_id": doc_ids, **columns})
            yield pa.record_batch(
                {"doc_id": pa.nulls(len(unkeyed), pa.int64()), "found": unkeyed}
            )

    matches = cells.repartitionById(parts, "part").mapInArrow(
        process_partition, _MATCH_SCHEMA
    )
    return matches.repartitionById(document_parts, "part").mapInArrow(
        group_by_document, "doc_id long, found array<long>"
    )


def _hash_to_partition(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(
        np.int32
    )


def _trigger_keys(
    parser: PrefixFreeParser, data: np.ndarray, phrases: Phrases, parts: int
) -> np.ndarray:
    """Pack each trigger's counting partition and 32 more hash bits into a key. Collisions only add extra candidates."""
    hashes = hash_byte_windows(data, phrases.trigger, parser.trigger_bytes)
    return _hash_to_partition(hashes, parts).astype(np.int64) << 32 | hashes.astype(
        np.uint32
    )


def _partition_triggers(
    parser: PrefixFreeParser, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each batch's trigger occurrences to counting partitions, weighted by `copies`.

    A trigger that appears in several documents of the batch, or more than `MAX_COUNTED_COPIES` times, is treated as
    recurring. One occurrence then carries the full count, and the rest get zero and are partitioned by document.
    """
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        phrases = parser.parse(data, offsets)
        keys = _trigger_keys(parser, data, phrases, parts)
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        counts = np.diff(starts, append=len(keys))
        text_idx = phrases.text[order]
        recurs = (
            np.minimum.reduceat(text_idx, starts)
            < np.maximum.reduceat(text_idx, starts)
        ) | (counts > MAX_COUNTED_COPIES)
        weights = np.ones(len(keys), np.int32)
        weights[order[np.repeat(recurs, counts)]] = 0
        weights[order[starts[recurs]]] = counts[recurs]

        doc_ids = batch["doc_id"].to_numpy()
        doc_partition_ids = _hash_to_partition(mix64(doc_ids.view(np.uint64)), parts)[
            phrases.text
        ]
        phrase_idx = (
            np.arange(len(keys))
            - np.searchsorted(phrases.text, np.arange(len(batch)))[phrases.text]
        )
        part, columns = pack_by_key(
            np.where(weights > 0, keys >> 32, doc_partition_ids).astype(np.int32),
            hashes=np.where(weights > 0, keys, 0).astype(np.int32),
            copies=weights,
            doc_ids=doc_ids[phrases.text],
            phrases=phrase_idx.astype(np.int32),
        )
        yield pa.record_batch({"part": part, **columns})


def _find_recurring_triggers(hot_from: int, cells: pa.Table) -> MatchBatches:
    """For one counting partition, yield each document's phrases with a recurring trigger, then the hot trigger keys."""
    weights = flatten_values(cells["copies"])
    doc_ids = flatten_values(cells["doc_ids"])
    hashes, trigger_idx = np.unique(
        flatten_values(cells["hashes"]).view(np.uint32), return_inverse=True
    )
    totals = np.bincount(trigger_idx, weights)
    sample_doc_ids = np.empty(len(hashes), np.int64)
    sample_doc_ids[trigger_idx] = doc_ids
    recurs = (
        np.bincount(
            trigger_idx, (weights != 1) | (doc_ids != sample_doc_ids[trigger_idx])
        )
        > 0
    )[trigger_idx]
    yield doc_ids[recurs], flatten_values(cells["phrases"])[recurs].astype(np.int64)
    yield None, cells["part"][0].as_py() << 32 | hashes[totals > hot_from].astype(
        np.int64
    )


def _partition_contexts(
    parser: PrefixFreeParser,
    counting_parts: int,
    hot_keys: np.ndarray,
    parts: int,
    waves: int,
    wave: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Re-parse the texts and assign the candidate `phrases` whose trigger is in this wave to sorting partitions."""
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        parsed = parser.parse(data, offsets)
        phrase_offsets = np.searchsorted(parsed.text, np.arange(len(batch)))
        candidate_idx = phrase_offsets[
            pc.list_parent_indices(batch["phrases"])
        ] + flatten_values(batch["phrases"])
        recurring = parsed[np.sort(candidate_idx)]
        keys = _trigger_keys(parser, data, recurring, counting_parts)
        in_wave = keys % waves == wave
        recurring = recurring[in_wave]
        hot = np.isin(keys[in_wave], hot_keys)
        weights = np.where(hot, recurring.farthest, 1) * parser.context_bytes
        for chunk in slice_by_weight(weights, BATCH_CONTEXT_BYTES):
            phrases = recurring[chunk].split(hot[chunk])
            contexts = parser.contexts(data, phrases)
            keys = _trigger_keys(parser, data, phrases, counting_parts)
            doc_ids = batch["doc_id"].to_numpy()[phrases.text]
            triggers = phrases.trigger - offsets[phrases.text]
            yield _pack_contexts(
                contexts, doc_ids, triggers, keys, np.isin(keys, hot_keys), parts
            )


def _pack_contexts(
    contexts: np.ndarray,
    doc_ids: np.ndarray,
    triggers: np.ndarray,
    keys: np.ndarray,
    hot: np.ndarray,
    parts: int,
) -> pa.RecordBatch:
    """Pack each document's distinct contexts and the offsets of their occurrences by sorting partition.

    A context that also occurs in an earlier document of the batch is a `known` duplicate, so its text bytes are
    zeroed and it is partitioned by document.
    """
    width = contexts.shape[1]
    hashes = hash_byte_windows(
        contexts.ravel(), np.arange(len(contexts)) * width, width
    )
    order = np.lexsort((doc_ids, hashes))
    starts = find_run_starts(as_byte_strings(contexts)[order], doc_ids[order])
    counts = np.diff(starts, append=len(order))
    distinct_idx = order[starts]
    contexts = contexts[distinct_idx]
    doc_ids = doc_ids[distinct_idx]
    known_dup = np.ones(len(distinct_idx), bool)
    known_dup[find_run_starts(as_byte_strings(contexts))] = False
    contexts[known_dup, :-2] = 0

    partition_keys = np.where(
        known_dup, doc_ids, np.where(hot, hashes.view(np.int64), keys)[distinct_idx]
    )
    partition_ids = _hash_to_partition(mix64(partition_keys.view(np.uint64)), parts)
    part, columns = pack_by_key(
        partition_ids,
        contexts=contexts,
        doc_ids=doc_ids,
        known=known_dup,
        uses=counts.astype(np.int32),
    )
    _, trigger_columns = pack_by_key(
        np.repeat(partition_ids, counts), triggers=triggers[order].astype(np.int32)
    )
    return pa.record_batch({"part": part, **columns, **trigger_columns})


def _find_repeated_spans(parser: PrefixFreeParser, cells: pa.Table) -> MatchBatches:
    """For one sorting partition, yield each document's repeated spans, encoded as `start << 32 | end`."""
    contexts = flatten_bytes(cells["contexts"].combine_chunks())[0].reshape(
        -1, parser.context_bytes + 2
    )
    doc_ids, known_dup, counts, triggers = (
        flatten_values(cells[name]) for name in ("doc_ids", "known", "uses", "triggers")
    )
    min_leads, max_leads = get_lead_bounds(contexts)
    if not known_dup.all():
        min_leads[~known_dup], max_leads[~known_dup] = _repeated_lead_bounds(
            parser, contexts[~known_dup], doc_ids[~known_dup]
        )
    min_leads, max_leads, doc_ids = (
        np.repeat(values, counts) for values in (min_leads, max_leads, doc_ids)
    )
    spans = (triggers - max_leads) << 32 | (triggers - min_leads + parser.depth)
    yield doc_ids[max_leads > 0], spans[max_leads > 0]


def _repeated_lead_bounds(
    parser: PrefixFreeParser, contexts: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's minimum and maximum lead among suffixes whose prefix occurs in an earlier document.

    The maximum is 0 if there are none. A phrase's suffixes overlap, so intermediate leads cover no extra bytes.
    """
    rows, leads, ranks = parser.suffix_ranks(contexts)
    suffix_array = np.argsort(ranks)
    sorted_ids = doc_ids[rows[suffix_array]]
    rank_starts = find_run_starts(ranks[suffix_array])
    min_ids = np.repeat(
        np.minimum.reduceat(sorted_ids, rank_starts),
        np.diff(rank_starts, append=len(ranks)),
    )
    is_repeated = np.zeros(len(ranks), bool)
    is_repeated[suffix_array[sorted_ids > min_ids]] = True
    row_starts = find_run_starts(rows)
    min_leads = np.minimum.reduceat(
        np.where(is_repeated, leads, parser.longest_lead), row_starts
    )
    return min_leads, np.maximum.reduceat(np.where(is_repeated, leads, 0), row_starts)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans and remove them from each text."""
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        spans, text_idx = (
            flatten_values(batch["spans"]),
            pc.list_parent_indices(batch["spans"]).to_numpy(),
        )
        # Leave a one-byte gap between texts so that spans never merge across documents.
        base_offsets = offsets[text_idx] + text_idx
        starts, ends = np.sort(base_offsets + (spans >> 32)), np.sort(
            base_offsets + (spans & 0xFFFFFFFF)
        )
        is_boundary = np.ones(len(spans) + 1, bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1]
        text_idx = text_idx[is_boundary[:-1]]
        starts, ends = (
            starts[is_boundary[:-1]] - text_idx,
            ends[is_boundary[1:]] - text_idx,
        )

        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        merged_spans = [
            (bounds - offsets[text_idx]).astype(np.int32) for bounds in (starts, ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(
                    pa.StructArray.from_arrays(merged_spans, ["start", "end"]),
                    span_offsets,
                ),
                "kept": to_binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
