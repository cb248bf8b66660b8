"""Predefined reports for the corpus operators. Each takes a session and a data directory and runs on a full table.

When an operator returns texts or lists, its report contains their counts and SHA-256 digests so that two runs can
be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from pitchwire.llm.chat import extract_loss_texts, parse_turns
from pitchwire.llm.corpus import read_table
from pitchwire.llm.decontamination import find_contamination
from pitchwire.llm.expressions import concat_ordered
from pitchwire.llm.jaccard import similarity_classes
from pitchwire.llm.language import identify_language, train_dictionaries
from pitchwire.llm.line_dedup import dedup_lines
from pitchwire.llm.neighbours import nearest_neighbours
from pitchwire.llm.page_labels import label_pages
from pitchwire.llm.pieces import tokenize
from pitchwire.llm.pii.detector import find_pii, fit_detector
from pitchwire.llm.pii.examples import generate_annotated_examples
from pitchwire.llm.substring_dedup import remove_repeated_substrings
from pitchwire.llm.urls import UrlRule, classify_urls, fit_reputation

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def chat_digests(windows: DataFrame) -> DataFrame:
    """Aggregate `format_chats` windows into one row per conversation, with digests of its turns and loss targets.

    A digest needs its full input in one row, so unlike formatting, this audit loads each conversation into one task.
    """
    text = col("text")
    parsed = windows.withColumn(
        "new", F.filter(parse_turns(text), lambda _, index: index >= col("n_repeated"))
    )
    lines = transform(
        "new", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed = parsed.withColumns(
        {
            "n_turns": size("new"),
            "turns": array_join(lines, ""),
            "loss": array_join(extract_loss_texts(text, col("loss_spans")), ""),
            "formatted_chars": length(text),
            "n_windows": lit(1),
        }
    )

    def build_aggregates(order_col: str) -> list[Column]:
        sums = [
            F.sum(name).alias(name)
            for name in ("n_turns", "formatted_chars", "n_windows")
        ]
        return sums + [
            concat_ordered(name, order_col).alias(name) for name in ("turns", "loss")
        ]

    # A segment's windows are already co-located, so only multi-segment conversations are shuffled again.
    segments = parsed.groupBy("conv_id", "segment", "n_segments").agg(
        *build_aggregates("window")
    )
    multi_segment = (
        segments.filter("n_segments > 1")
        .groupBy("conv_id")
        .agg(*build_aggregates("segment"))
    )
    return multi_segment.union(
        segments.filter("n_segments = 1").select(multi_segment.columns)
    ).select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line groups removed, and how much was removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, whether both libraries agree on them, and whether they round-trip."""
    return tokenize(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings shared with earlier documents, and hash the remainder."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the `certain` spans."""
    doc_spans = find_pii(
        read_table(spark, data_dir, "documents"),
        fit_detector(generate_annotated_examples(spark)),
    )

    def format_spans(column: str) -> Column:
        return array_join(
            transform(
                column, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return doc_spans.withColumn(
        "base", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    dictionaries = train_dictionaries(documents.filter("NOT held_out"))
    return identify_language(documents.drop("lang"), dictionaries).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarize the matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to host reputation learned from labelled documents."""
    pages, documents, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    reputation = fit_reputation(label_pages(pages, documents, labels))
    return classify_urls(pages.select("page_id", "url"), reputation, URL_RULES).drop(
        "url"
    )
