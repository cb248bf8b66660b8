"""Propagate document labels to their source web pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    xxhash64,
)

from pitchwire.llm.corpus import join_groups

# Entities produced by HTML escaping. The ampersand comes last to avoid unescaping twice.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}


def extract_article_text(html: Column) -> Column:
    """Extract the text after the headline of a page's first article, or the whole page's text if it has neither."""
    article = substring_index(substring_index(html, "</article>", 1), "<article>", -1)
    text = regexp_replace(substring_index(article, "</h1>", -1), "<[^<>]*+>", " ")
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `url` and `bad` for each page whose article matches a labelled document's text, ignoring whitespace.

    Labelled documents do not reference their source page, so the join key is a hash of the text. A page is bad if
    a majority of its text's labels are low `quality` or `toxic`; labels where both are null are ignored.
    """

    def fingerprint(text: Column) -> Column:
        return xxhash64(regexp_replace(text, r"\s+", "")).alias("fingerprint")

    votes = labels.filter("quality IS NOT NULL OR toxic IS NOT NULL").selectExpr(
        "doc_id", "int(quality <=> 0 OR toxic <=> 1) AS bad"
    )
    doc_hashes = documents.filter("text != ''").select(
        "doc_id", fingerprint(col("text"))
    )
    majority_labels = (
        doc_hashes.join(votes, "doc_id")
        .groupBy("fingerprint")
        .agg((avg("bad") > 0.5).alias("bad"))
    )
    page_hashes = pages.select("url", fingerprint(extract_article_text(col("html"))))
    return join_groups(page_hashes, majority_labels, ["fingerprint"]).select(
        "url", "bad"
    )
