"""SentencePiece encoding and decoding of columns, with the tokenizers library as the encoder.

When the model allows it, texts are split into words and each worker encodes a distinct word only once. This makes it
cheap to verify every word against the sentencepiece library, so parity is checked on all text rather than a sample.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf
from sentencepiece import SentencePieceProcessor

from pitchwire.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_with_memory_release,
    slice_by_text_size,
    slice_by_weight,
)
from pitchwire.llm.cluster import cache_per_worker
from pitchwire.llm.piece_model import CONTROL, WORD_BOUNDARY_MARKER, UNKNOWN, PieceModel

MAX_MODEL_BYTES = 64 * 2**20
# These limit Python worker memory usage and do not affect results.
BATCH_BYTES = 2**20
WORD_BATCH_SIZE = 2**12
REMEMBERED_BYTES = 16 * 2**20


def default_model_path() -> str:
    """Return the path of the 32,000-piece model in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTokenizer:
    """Encodes and decodes columns using the model file at `model_path`, which only needs to exist on the driver.

    Each task encodes with `threads` threads, fixed on first use in a Python worker; match it to `spark.task.cpus`.
    """

    def __init__(
        self, spark: SparkSession, model_path: str | None = None, threads: int = 2
    ):
        with open(model_path or default_model_path(), "rb") as file:
            serialized = file.read(MAX_MODEL_BYTES + 1)
        if len(serialized) > MAX_MODEL_BYTES:
            raise ValueError(f"The model is larger than {MAX_MODEL_BYTES} bytes")
        self.model = model = PieceModel.parse(serialized)
        self._codec = cache_per_worker(spark, lambda: Codec(model, serialized, threads))

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of `token_ids` (without BOS or EOS) and two validation flags; null for null text.

        `parity` is true if both libraries produced the same ids; on a mismatch, the sentencepiece ids are returned.
        `round_trip` is true if the ids decode to the exact input, which fails when normalisation changes the text.
        """
        get_codec = self._codec

        @arrow_udf("token_ids array<int>, parity boolean, round_trip boolean")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_with_memory_release(batches):
                yield from (
                    get_codec().encode(texts[chunk])
                    for chunk in slice_by_text_size(texts, BATCH_BYTES)
                )

        return encode(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode ids to text. Null and out-of-range ids map to the unknown piece; invalid UTF-8 becomes U+FFFD."""
        get_codec = self._codec

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in iter_with_memory_release(batches):
                lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
                yield from (
                    get_codec().decode(rows[chunk])
                    for chunk in slice_by_weight(lengths, SLICE_BYTES)
                )

        return decode(token_ids)


def tokenize(
    documents: DataFrame, model_path: str | None = None, threads: int = 2
) -> DataFrame:
    """Add `token_ids`, `n_tokens`, `parity` and `round_trip`, overwriting existing columns with those names.

    All four are null for a null `text`, and an empty text has no ids. Rows are encoded independently, so duplicate
    rows are preserved.
    """
    encoded = PieceTokenizer(documents.sparkSession, model_path, threads).encode("text")
    return documents.withColumns(
        {
            "token_ids": encoded["token_ids"],
            "n_tokens": array_size(encoded["token_ids"]).cast("long"),
            "parity": encoded["parity"],
            "round_trip": encoded["round_trip"],
        }
    )


class Codec:
    """Encodes and decodes Arrow arrays in one worker, with a bounded cache of encoded words."""

    def __init__(self, model: PieceModel, serialized: bytes, threads: int):
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        self._tokenizer = model.tokenizer()
        self._by_word = model.encodes_words_apart()
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._surfaces = pa.array(
            model.surfaces(opening=False) + model.surfaces(opening=True), pa.binary()
        )
        self._is_text = np.array(model.kinds) != CONTROL
        self._unknown = model.kinds.index(UNKNOWN)
        self._known = pa.table(self._encode_new(pa.array([], pa.binary())))

    def encode(self, texts: pa.Array) -> pa.StructArray:
        words, text_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        entries = self._look_up(dict_encoded.dictionary)
        ids_per_word = entries["ids"].take(dict_encoded.indices)
        ids = to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
        )
        is_mismatch = ~entries["parity"].to_numpy(zero_copy_only=False)[
            dict_encoded.indices.to_numpy()
        ]
        parity = np.diff(lengths_to_offsets(is_mismatch)[text_offsets]) == 0
        decoded = pa.chunked_array(
            [self._decode_bytes(ids[chunk]) for chunk in slice_by_text_size(texts)],
            pa.binary(),
        )
        round_trip = pc.equal(decoded, texts.cast(pa.binary())).combine_chunks()
        names = ["token_ids", "parity", "round_trip"]
        return pa.StructArray.from_arrays(
            [ids, parity, round_trip], names, mask=texts.is_null()
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words, and return it with each text's offset into that array.

        Each split drops the first space of a run; the prefix added when encoding the next word replaces it.
        """
        data, offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data == ord(" ")) if self._by_word else offsets[:0]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[offsets - 1] = True
        preceding = data[spaces - 1]
        splits = spaces[
            ~is_boundary[spaces]
            & (preceding != ord(" "))
            & (preceding != WORD_BOUNDARY_MARKER.encode()[-1])
        ]
        n_prior_splits = np.searchsorted(splits, offsets)
        word_offsets = np.insert(
            splits - np.arange(len(splits)), n_prior_splits, offsets - n_prior_splits
        )
        return to_binary_array(
            np.delete(data, splits), word_offsets
        ), n_prior_splits + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return the cache entries for distinct words, encoding any misses.

        A full cache evicts its newer half, because the older half holds the frequent words.
        """
        while self._known.nbytes > REMEMBERED_BYTES:
            self._known = self._known[: len(self._known) // 2]
        word_indices = pc.index_in(self._known["word"], words)
        hits = self._known.filter(word_indices.is_valid())
        row_indices = np.full(len(words), -1)
        row_indices[word_indices.drop_null().to_numpy()] = np.arange(len(hits))
        misses = words.filter(row_indices < 0)
        row_indices[row_indices < 0] = len(hits) + np.arange(len(misses))
        encoded = [
            self._encode_new(misses[i : i + WORD_BATCH_SIZE])
            for i in range(0, len(misses), WORD_BATCH_SIZE)
        ]
        self._known = pa.Table.from_batches(
            [*self._known.to_batches(), *encoded], self._known.schema
        )
        return pa.concat_batches([*hits.to_batches(), *encoded]).take(row_indices)

    def _encode_new(self, words: pa.Array) -> pa.RecordBatch:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        parity = np.ones(len(texts), bool)
        for i, expected in enumerate(
            self._original.encode(texts, num_threads=1) if texts else ()
        ):
            if encoded[i] != expected:
                encoded[i], parity[i] = expected, False
        return pa.record_batch(
            {
                "word": words,
                "ids": pa.array(encoded, pa.list_(pa.int32())),
                "parity": parity,
            }
        )

    def decode(self, rows: pa.ListArray) -> pa.Array:
        texts = [
            text.decode(errors="replace")
            for text in self._decode_bytes(rows).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False)
        )

    def _decode_bytes(self, rows: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(rows).fill_null(0).to_numpy())
        ids = rows.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._is_text)), ids, self._unknown)
        non_control_indices = np.append(np.flatnonzero(self._is_text[ids]), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += len(self._is_text)
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        return to_binary_array(data, piece_offsets[offsets])
