"""Deduplicate repeated groups of lines using only native column expressions.

Two kinds of groups are compared: content-defined chunks, and every pair of consecutive non-blank lines.
Pairs catch duplicates that chunks miss: a short passage (or the edge of a long one) that shares a chunk with other
lines, and a run of identical lines, which contains no chunk boundary.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pitchwire.llm.cluster import broadcast_if_small, stored, workspace
from pitchwire.llm.corpus import deduplicate_by_key, with_group_aggregates
from pitchwire.llm.expressions import let

_TWO_NON_BLANK_LINES = r"\A\s*+\S[^\n]*+\n\s*+\S"


def line_chunks(text: Column, window: int = 2, radius: int = 1) -> Column:
    """Split text into content-defined chunks of whole lines. Joining the chunks with newlines restores the text.

    Each line gets a rolling hash over the hashes of the last `window` lines. A chunk ends after a line whose
    rolling hash is lower than those of the `radius` lines on either side. Boundaries therefore depend only on nearby
    lines, and a passage is split the same way wherever it appears. Unless the text is shorter, every chunk has more
    than `radius` lines, and the mean chunk size is `2 * radius + 1` lines.
    """

    def split_into_chunks(lines: Column) -> Column:
        return transform(
            _chunk_spans(lines, window, radius), lambda span: _span_text(lines, span)
        )

    return when(text.isNotNull(), let(split(text, "\n"), split_into_chunks))


def _chunk_spans(lines: Column, window: int, radius: int) -> Column:
    if window < 1 or radius < 1:
        raise ValueError("The window and the radius must be at least one line")

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_at(_: Column, index: Column) -> Column:
            lagged = (
                coalesce(get(hashes, index - lag), lit(0).cast("long"))
                for lag in range(window)
            )
            return reduce(
                Column.bitwiseXOR,
                (_rotate_left(value, lag) for lag, value in enumerate(lagged)),
            )

        return transform(hashes, hash_at)

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(stop: Column) -> Column:
            neighbours = (
                get(hashes, stop - 1 + offset)
                for offset in range(-radius, radius + 1)
                if offset
            )
            is_local_min = reduce(
                operator.and_,
                (get(hashes, stop - 1) < neighbour for neighbour in neighbours),
            )
            return (stop == size(hashes)) | (
                stop.between(radius + 1, size(hashes) - radius - 1) & is_local_min
            )

        return F.filter(sequence(lit(1), size(hashes)), is_boundary)

    def to_spans(stops: Column) -> Column:
        starts = F.slice(array_prepend(stops, 0), 1, size(stops))
        return zip_with(
            starts, stops, lambda start, stop: _span(start, stop, is_chunk=True)
        )

    return let(
        let(
            let(transform(lines, lambda x: xxhash64(x)), compute_rolling_hashes),
            find_boundaries,
        ),
        to_spans,
    )


def _pair_spans(lines: Column) -> Column:
    """Return a span for each pair of consecutive non-blank lines, including any blank lines between them."""

    def to_spans(non_blank: Column) -> Column:
        pair_ends = F.slice(non_blank, 2, size(non_blank))
        return transform(
            pair_ends, lambda end, i: _span(get(non_blank, i), end + 1, is_chunk=False)
        )

    return let(
        F.filter(
            sequence(lit(0), size(lines) - 1), lambda i: get(lines, i).rlike(r"\S")
        ),
        to_spans,
    )


def _group_spans(lines: Column, window: int, radius: int) -> Column:
    """Return the chunk spans followed by the pair spans. Groups are identified by their index in this array."""
    return concat(_chunk_spans(lines, window, radius), _pair_spans(lines))


def _span(start: Column, stop: Column, is_chunk: bool) -> Column:
    return struct(
        start.alias("start"), stop.alias("stop"), lit(is_chunk).alias("is_chunk")
    )


def _span_text(lines: Column, span: Column) -> Column:
    return array_join(F.slice(lines, span.start + 1, span.stop - span.start), "\n")


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def repeated_groups(
    documents: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Find duplicate line groups in documents, which must have unique ids.

    Returns one row per document with duplicates: `doc_id`, `repeated` (the duplicate group indices) and `n_chunks`
    (how many of them are chunks). Fingerprints select candidate groups, and only those are shuffled and compared
    byte for byte. Both aggregations combine map-side, so they tolerate skew from very common groups.
    """

    def explode_groups(indices: Column | None = None) -> Column:
        def from_lines(lines: Column) -> Column:
            def from_spans(spans: Column) -> Column:
                def build_group(index: Column) -> Column:
                    span = get(spans, index)
                    passage = _span_text(lines, span).alias("passage")
                    return struct(
                        index.alias("number"), span.is_chunk.alias("is_chunk"), passage
                    )

                return transform(
                    sequence(lit(0), size(spans) - 1) if indices is None else indices,
                    build_group,
                )

            return let(_group_spans(lines, window, radius), from_spans)

        return inline(let(split("text", "\n"), from_lines))

    texts = documents.select("doc_id", "text").filter(col("text").contains("\n"))
    key_cols = ["is_chunk", "passage"]
    with workspace(documents.sparkSession, "line-chunks") as materialize:
        fingerprints = materialize(
            texts.select("doc_id", explode_groups())
            .filter(col("passage").rlike(_TWO_NON_BLANK_LINES))
            .select("doc_id", "number", xxhash64(*key_cols).alias("fingerprint"))
        )
        matches = with_group_aggregates(
            fingerprints, ["fingerprint"], count("*").alias("uses"), having="uses > 1"
        )
        candidates = materialize(
            matches.groupBy("doc_id").agg(collect_list("number").alias("numbers"))
        )
        candidates = broadcast_if_small(candidates, "8 * size(numbers)")

        groups = materialize(
            texts.join(candidates, "doc_id").select(
                "doc_id", explode_groups(col("numbers"))
            )
        )
        pos = struct("doc_id", "number")
        duplicates = with_group_aggregates(
            groups, key_cols, F.min(pos).alias("first")
        ).filter(pos != col("first"))
        aggregates = (
            collect_list("number").alias("repeated"),
            count_if("is_chunk").alias("n_chunks"),
        )
        return stored(duplicates.groupBy("doc_id").agg(*aggregates), "repeated-groups")


def dedup_lines(documents: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Remove line groups from `text` that already occur earlier in the document or in one with a smaller id.

    A group qualifies if it has at least two non-blank lines, however short. A single repeated line is therefore
    always kept, and a run of three or more identical lines keeps only the first. The result has one row per document
    with the input columns plus `n_removed_chunks` (chunks duplicated in full) and `n_removed_chars` (total characters
    removed), overwriting existing columns with those names. Null text stays null, and a text reduced to only blank
    lines becomes empty. Ids are handled as in `deduplicate_by_key`.
    """
    removed_chars = coalesce(length("document.text") - length("after"), lit(0))
    result = (
        col("document")
        .withField("text", col("after"))
        .withField("n_removed_chunks", coalesce("n_chunks", lit(0)).cast("long"))
        .withField("n_removed_chars", removed_chars.cast("long"))
    )
    return (
        _with_deduplicated_text(documents, window, radius)
        .select(result.alias("result"))
        .select("result.*")
    )


def drop_repeated_lines(
    documents: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Deduplicate like `dedup_lines`, but return only the input columns and drop documents that become empty."""
    retained = _with_deduplicated_text(documents, window, radius).filter(
        "repeated IS NULL OR after != ''"
    )
    return retained.select(
        col("document").withField("text", col("after")).alias("result")
    ).select("result.*")


def _with_deduplicated_text(
    documents: DataFrame, window: int, radius: int
) -> DataFrame:
    """Pack each row into a `document` struct, left join `repeated_groups`, and add the deduplicated text as `after`."""
    documents = deduplicate_by_key(documents)
    duplicates = broadcast_if_small(
        repeated_groups(documents, window, radius), "8 + 8 * size(repeated)"
    )

    def remove_duplicates(lines: Column) -> Column:
        def get_duplicate_line_indices(spans: Column) -> Column:
            duplicate_spans = transform("repeated", lambda index: get(spans, index))
            return flatten(
                transform(
                    duplicate_spans, lambda span: sequence(span.start, span.stop - 1)
                )
            )

        removed_indices = let(
            _group_spans(lines, window, radius), get_duplicate_line_indices
        )
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        retained_text = array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )
        return let(
            retained_text, lambda text: when(text.rlike(r"\S"), text).otherwise("")
        )

    original = col("document.text")
    deduplicated = when(isnull("repeated"), original).otherwise(
        let(split(original, "\n"), remove_duplicates)
    )
    joined = documents.select("doc_id", struct("*").alias("document")).join(
        duplicates, "doc_id", "left"
    )
    return joined.withColumn("after", deduplicated)
