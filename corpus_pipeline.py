"""Corpus pipeline: language filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. All but the last preserve the input columns, including any
extra ones, and all return an empty result for empty input. Stages that compare documents with each other drop
rows with a null `doc_id` and deduplicate on `doc_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pitchwire.llm.cluster import stored
from pitchwire.llm.corpus import read_table
from pitchwire.llm.decontamination import drop_contaminated
from pitchwire.llm.jaccard import drop_near_duplicates
from pitchwire.llm.language import drop_unidentified, train_dictionaries
from pitchwire.llm.line_dedup import drop_repeated_lines
from pitchwire.llm.pieces import tokenize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the language labels, then drop texts that are null, have no letters or match no language clearly."""
    return drop_unidentified(docs, train_dictionaries(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate groups of lines, drop documents left empty as a result, and recompute `n_chars`."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Texts without words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its verified token ids, which are null for a null text."""
    return tokenize(docs).drop("text")


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's `documents`, writing each result as Parquet beneath `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
