"""Message template rendering and trigram extraction for names."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    substring,
    transform,
)

from pitchwire.functions.columns import sql_literal


def render_template_sql(template: str, missing: str | None = None) -> str:
    """Build SQL that replaces each {placeholder} in the template with the verbatim value of that column.

    A null value makes the whole result null, unless `missing` provides a fallback.
    """
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        if literal:
            parts.append(sql_literal(literal))
        if placeholder:
            parts.append(
                f"coalesce(cast({placeholder} AS string), {sql_literal(missing)})"
            )
    return f"concat({', '.join(parts)})"


def trigrams(name: str | Column) -> Column:
    """Return the distinct character trigrams of a name's space-padded words, ignoring case and word order."""

    def word_trigrams(word: Column) -> Column:
        padded = concat(lit("  "), word, lit(" "))
        return transform(
            sequence(lit(1), length(word) + 1), lambda pos: substring(padded, pos, 3)
        )

    words = regexp_extract_all(lower(name), lit(r"[\p{L}\p{Nd}]+"), 0)
    return array_distinct(flatten(transform(words, word_trigrams)))
