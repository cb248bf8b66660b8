"""Compression-based language identification: pick the language whose Zstandard dictionary compresses a text best."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from pitchwire.llm.arrays import iter_with_memory_release, slice_by_text_size
from pitchwire.llm.cluster import cache_per_worker

UNDETERMINED = "und"

EXCERPT_CHARS = 256
# Compress in independent blocks; otherwise back-references within a long text would outweigh any dictionary.
BLOCK_BYTES = 4096
# Zstandard stores a block raw unless compression saves a few bytes, so without padding short texts would always tie.
_PADDING = bytes(64)
_LETTERS_ONLY = bytes(
    code if code >= 128 or chr(code).isalpha() else ord(" ") for code in range(256)
)


def train_dictionaries(
    labelled: DataFrame,
    dictionary_bytes: int = 2**17,
    sample_texts: int = 1000,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per `lang` from `text` excerpts, ordered by descending language frequency.

    Excerpts are sampled by hash from about `sample_texts` distinct texts per language, so the result depends only
    on the texts and labels. Its size is at most `max_languages` * `dictionary_bytes` bytes; exceeding
    `max_languages` raises `ValueError`. Rows with no label or no letters are ignored, and duplicate texts count once.
    """
    valid_rows = labelled.select(col("lang").cast("string"), "text").filter(
        r"lang IS NOT NULL AND text RLIKE '\\pL'"
    )
    text_hash = xxhash64("text")
    counts_df = valid_rows.groupBy("lang").agg(
        approx_count_distinct(text_hash).alias("texts")
    )
    counts = dict(counts_df.orderBy(desc("texts"), "lang").take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    if not counts:
        return {}

    count_by_lang = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
    excerpt_array = regexp_extract_all("text", lit(f"(?s).{{1,{EXCERPT_CHARS}}}"), 0)
    sampling_window = Window.partitionBy("lang").orderBy(xxhash64("excerpt"), "excerpt")
    sampled = (
        valid_rows.filter(pmod(text_hash, count_by_lang[col("lang")]) < sample_texts)
        .select("lang", explode(excerpt_array).alias("excerpt"))
        .distinct()
        .withColumn("place", row_number().over(sampling_window))
        .filter(col("place") <= 3 * dictionary_bytes // (2 * EXCERPT_CHARS) + 1)
        .toArrow()
        .sort_by("place")
    )
    excerpts_by_lang = {
        lang: sampled.filter(pc.field("lang") == lang)["excerpt"] for lang in counts
    }
    return {
        lang: b"".join(_normalise_texts(excerpts))[:dictionary_bytes]
        for lang, excerpts in excerpts_by_lang.items()
    }


def predict_language(
    spark: SparkSession,
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
) -> Column:
    """Return a struct column with the predicted `lang`, its `score` and a `rejected` flag.

    The prediction is the language whose dictionary compresses the full text best. The score is its margin: the
    relative reduction in compressed size compared with the runner-up. Predictions scoring below `min_margin` are
    rejected, as is typical for mixed-language or very short texts. Ties go to the earlier dictionary, and a single
    dictionary is compared against an empty one. If the text is null or has no letters, or `dictionaries` is empty,
    the result is `und` with score 0 and is rejected.
    """
    get_classifier = cache_per_worker(
        spark, lambda: _LanguageClassifier(dictionaries, min_margin)
    )

    @arrow_udf("lang string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            yield from (
                get_classifier().classify(texts[chunk])
                for chunk in slice_by_text_size(texts)
            )

    return classify(text)


def identify_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns based on `text`, replacing any with the same names."""
    prediction = predict_language(
        documents.sparkSession, "text", dictionaries, min_margin
    )
    return documents.withColumns(
        {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "rejected": prediction["rejected"],
        }
    )


def drop_unidentified(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Filter out rows whose language prediction is rejected, leaving the rest unchanged."""
    return documents.filter(
        ~predict_language(documents.sparkSession, "text", dictionaries, min_margin)[
            "rejected"
        ]
    )


def _normalise_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Reduce texts to space-prefixed lowercase words. Case, digits and punctuation carry little language signal."""
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()
    return [
        b" " + b" ".join(text.translate(_LETTERS_ONLY).split()) for text in lowercased
    ]


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._names = pa.array([*dictionaries, UNDETERMINED])
        self._min_margin = min_margin
        contents = [*dictionaries.values(), b"", b""][: max(len(dictionaries), 2)]
        params = zstandard.ZstdCompressionParameters.from_level(
            5,
            source_size=BLOCK_BYTES,
            dict_size=max(map(len, contents)),
            min_match=5,
            write_content_size=0,
            write_dict_id=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        self._compressors = []
        for content in contents:
            dictionary = zstandard.ZstdCompressionDict(
                content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )

    def _sizes(self, text: bytes) -> list[int]:
        blocks = [
            text[start : start + BLOCK_BYTES] + _PADDING
            for start in range(0, len(text), BLOCK_BYTES)
        ]
        return [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._compressors
        ]

    def classify(self, texts: pa.Array) -> pa.StructArray:
        n_languages = len(self._names) - 1
        sizes = np.array(
            [self._sizes(text) for text in _normalise_texts(texts)], np.float64
        )
        rows = np.arange(len(texts))
        best_indices = sizes[:, : n_languages or 1].argmin(axis=1)
        best_sizes = sizes[rows, best_indices]
        sizes[rows, best_indices] = np.inf
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_classifiable = has_letter & (n_languages > 0)
        score = np.where(is_classifiable, 1 - best_sizes / sizes.min(axis=1), 0).clip(
            min=0
        )
        columns = [
            self._names.take(np.where(is_classifiable, best_indices, n_languages)),
            score,
            ~is_classifiable | (score < self._min_margin),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])
