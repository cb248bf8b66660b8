"""Train the PII detector and use it to find and redact PII spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exists,
    expr,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from pitchwire.functions.columns import map_lookup
from pitchwire.llm.cluster import stored
from pitchwire.llm.corpus import document_texts, deduplicate_by_key
from pitchwire.llm.expressions import let
from pitchwire.llm.pii.boosting import BoostedTrees
from pitchwire.llm.pii.candidates import KINDS, generate_candidates

# Minimum intersection over union with an annotated span of the same kind for a candidate to be labelled positive.
MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class Detector:
    """A calibrated boosted-tree model and a probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_detector(
    annotated: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> Detector:
    """Train a detector on rows of `doc_id`, `text` and `spans`, an array of PII annotations (`kind`, `start`, `end`).

    Collects a hash-based sample of at most `max_candidates` candidates to the driver. Candidates from two thirds of
    the documents train the trees. The rest are held out to calibrate them and to choose, for each kind, the lowest
    threshold of at least 0.5 that meets `precision`.
    """
    annotated = deduplicate_by_key(annotated.select("doc_id", "text", "spans"))

    def matches_annotation(span: Column) -> Column:
        intersection = least("end", span.end) - greatest("start", span.start)
        union = greatest("end", span.end) - least("start", span.start)
        return (span.kind == col("kind")) & (intersection >= MIN_OVERLAP * union)

    sample = (
        generate_candidates(annotated)
        .filter("NOT certain")
        .join(annotated.select("doc_id", "spans"), "doc_id")
        .withColumns(
            {
                "right": exists("spans", matches_annotation),
                "held_out": expr("pmod(xxhash64(doc_id), 3) = 0"),
            }
        )
        .orderBy(xxhash64("doc_id", "start", "features"))
        .select("features", "kind", col("right").eqNullSafe(True), "held_out")
        .take(max_candidates)
    )
    if len({row.held_out for row in sample}) < 2:
        raise ValueError("The annotated texts hold too few candidates to learn from")
    features, kinds, labels, held_out = map(np.array, zip(*sample))
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probs = trees.probability(features)
    masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    return Detector(
        trees,
        {
            kind: _threshold(probs[masks[kind]], labels[masks[kind]], precision)
            for kind in KINDS
        },
    )


def _threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    thresholds = (percent / 100 for percent in range(50, 100))
    return next(
        (
            t
            for t in thresholds
            if labels[probs >= t].sum() >= precision * (probs >= t).sum()
        ),
        1.0,
    )


def find_pii(documents: DataFrame, detector: Detector) -> DataFrame:
    """Return one row per document with `doc_id` and its PII `spans`, sorted by kind in `KINDS` order, then by start.

    Each span has a `kind`, code point offsets `start` and `end` (exclusive), a `probability` and a `certain` flag.
    Well-formed emails, IPv4 addresses, card numbers and international phone numbers are `certain` and always
    returned, even if they overlap. Other candidates are returned if they meet their kind's threshold and rank
    first among the overlapping candidates that also meet theirs. A null text has no spans. Ids are handled as in
    `deduplicate_by_key`, and other columns are ignored.
    """
    texts = document_texts(documents)
    doc_spans = texts.select("doc_id").join(
        _spans_by_document(texts, detector), "doc_id", "left"
    )
    return doc_spans.withColumn("spans", coalesce("spans", array()))


def redact_pii(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder for its kind, e.g. `[EMAIL]`. Nulls are preserved."""
    documents = deduplicate_by_key(documents)
    doc_spans = stored(
        _spans_by_document(documents.select("doc_id", "text"), detector),
        "personal-data",
    )
    joined = documents.select("doc_id", struct("*").alias("document")).join(
        doc_spans, "doc_id", "left"
    )
    text = col("document.text")
    redacted = when(isnull("spans"), text).otherwise(_redact_spans(text, col("spans")))
    return joined.select(
        col("document").withField("text", redacted).alias("document")
    ).select("document.*")


def _spans_by_document(texts: DataFrame, detector: Detector) -> DataFrame:
    probability = when(col("certain"), 1.0).otherwise(
        expr(detector.trees.probability_sql("features"))
    )
    position_window = Window.partitionBy("doc_id").orderBy(
        "start", "end", "kind", "certain"
    )
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("doc_id", "cluster").orderBy(
        desc("certain"), desc("probability"), col("start") - col("end"), "start", "kind"
    )
    span = struct("kind", "start", "end", "probability", "certain").alias("span")
    sorted_spans = sort_array(
        collect_list(struct(array_position(lit(list(KINDS)), col("kind")), span))
    )
    return (
        generate_candidates(texts)
        .withColumn("probability", probability)
        .filter(col("probability") >= map_lookup("kind", detector.thresholds))
        .withColumn("opens", col("start") >= coalesce(prev_max_end, lit(0)))
        .withColumn("cluster", count_if("opens").over(position_window))
        .withColumn("place", row_number().over(rank_window))
        .filter("certain OR place = 1")
        .groupBy("doc_id")
        .agg(sorted_spans["span"].alias("spans"))
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans in the text with placeholders. Overlapping spans share the placeholder of the first one."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc.end + 1, span.start - acc.end)
        appended = when(
            span.start >= acc.end,
            concat(acc.text, gap, lit("["), upper(span.kind), lit("]")),
        )
        return struct(
            coalesce(appended, acc.text).alias("text"),
            greatest(acc.end, span.end).alias("end"),
        )

    sorted_spans = sort_array(
        transform(spans, lambda span: struct(span.start, span.end, span.kind))
    )
    initial = struct(lit(""), lit(0)).cast("struct<text: string, end: long>")
    redacted = aggregate(
        sorted_spans.cast("array<struct<start: long, end: long, kind: string>>"),
        initial,
        redact_span,
    )
    return let(redacted, lambda acc: concat(acc.text, substr(text, acc.end + 1)))
