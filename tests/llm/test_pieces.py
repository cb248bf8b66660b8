"""Test encoding and decoding against the sentencepiece library's output for whole texts."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from pitchwire.llm import pieces
from pitchwire.llm.piece_model import BYTE, UNIGRAM, PieceModel
from pitchwire.llm.pieces import Codec, PieceTokenizer, default_model_path, tokenize
from tests.llm.texts import EDGE_CASE_TEXTS, table

MODEL = Path(default_model_path()).read_bytes()
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 15,
    "\n",
    "\t",
    "the",
    "Über",
    "ing",
    "12",
    "▁",
    "<s>",
    "😀",
    "中",
    "ﬁ",
    "Ａ",
    "\0",
    "ā",
]


def encode_length_delimited(tag: bytes, payload: bytes) -> bytes:
    varint_groups = [
        len(payload) >> shift & 0x7F for shift in range(0, len(payload).bit_length(), 7)
    ]
    return (
        tag
        + bytes([*(group | 0x80 for group in varint_groups[:-1]), varint_groups[-1]])
        + payload
    )


def build_unigram_model(byte_fallback: bool) -> bytes:
    """Build a serialized unigram model from the default model's vocabulary, with random log-probabilities."""
    model = PieceModel.parse(MODEL)
    rng = random.Random(0)
    entries = (
        encode_length_delimited(b"\x0a", piece.encode())
        + struct.pack("<BfBB", 0x15, -rng.uniform(4, 12), 0x18, kind)
        for piece, kind in zip(model.pieces, model.kinds)
        if byte_fallback or kind != BYTE
    )
    settings = (
        b"\x12\x05\x18\x01\x98\x02" + bytes([byte_fallback]) + b"\x1a\x02\x20\x01"
    )
    return (
        b"".join(encode_length_delimited(b"\x0a", entry) for entry in entries)
        + settings
    )


NFKC = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
# Create variants of the default model by appending protobuf fields, which override their earlier values.
MODEL_VARIANTS = {
    "as given": MODEL,
    "no prefix": MODEL + b"\x1a\x02\x18\x00",
    "trimmed": MODEL + b"\x1a\x02\x20\x01",
    "nfkc": MODEL
    + encode_length_delimited(b"\x1a", NFKC + b"\x18\x01\x20\x01\x28\x01"),
    "unigram": build_unigram_model(byte_fallback=True),
    "unigram with unknowns": build_unigram_model(byte_fallback=False),
}


def generate_random_texts() -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)
    ] + [" " * n for n in range(70)]


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_token_ids_and_decoded_texts_match_sentencepiece(
    variant, data_dir, monkeypatch
):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 20_000)
    serialized = MODEL_VARIANTS[variant]
    model = PieceModel.parse(serialized)
    codec = Codec(model, serialized, 2)
    reference = SentencePieceProcessor(model_proto=serialized)
    sample_texts = pq.read_table(data_dir / "sf0.001/documents.parquet")[
        "text"
    ].to_pylist()
    for texts in (generate_random_texts(), sample_texts):
        encoded, expected = codec.encode(pa.array(texts)), reference.encode(texts)
        assert encoded.field("token_ids").to_pylist() == expected
        mismatched_texts = [
            text
            for text, parity in zip(texts, encoded.field("parity").to_pylist())
            if not parity
        ]
        assert not mismatched_texts or model.algorithm == UNIGRAM
        # The libraries may only differ by choosing between unigram paths whose scores are equal up to rounding.
        for text, encoding in zip(
            mismatched_texts, model.tokenizer().encode_batch(mismatched_texts)
        ):
            path_scores = [
                sum(model.scores[piece] for piece in ids)
                for ids in (encoding.ids, reference.encode(text))
            ]
            assert path_scores[0] == pytest.approx(path_scores[1], rel=1e-6)
        ids_without_metaspace = [
            ids for ids, text in zip(expected, texts) if "▁" not in text
        ]
        assert codec.decode(
            pa.array(ids_without_metaspace, pa.list_(pa.int32()))
        ).to_pylist() == reference.decode(ids_without_metaspace)


def test_tokenizer_mismatch_uses_sentencepiece_ids_and_sets_parity_false():
    codec = Codec(PieceModel.parse(MODEL_VARIANTS["trimmed"]), MODEL, 2)
    texts = ["one space", "three   spaces"]
    encoded = codec.encode(pa.array(texts))
    assert encoded.field("token_ids").to_pylist() == SentencePieceProcessor(
        model_proto=MODEL
    ).encode(texts)
    assert encoded.field("parity").to_pylist() == [True, False]


def test_rejects_malformed_model():
    for malformed in (b"", MODEL[:1001], b"\xff" * 20):
        with pytest.raises(ValueError):
            PieceModel.parse(malformed)


def test_columns_round_trip_with_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "many words " * 100_000, "z" * 20_000]
    documents_df = table(
        spark,
        [(None, text, "clash") for text in texts],
        "doc_id long, text string, n_tokens string",
    )
    rows = (
        tokenize(documents_df)
        .withColumn("decoded", PieceTokenizer(spark).decode("token_ids"))
        .collect()
    )
    assert [row.decoded for row in rows] == texts
    assert [(row.round_trip, row.parity) for row in rows] == [(None, None)] + [
        (True, True)
    ] * (len(texts) - 1)
    assert [row.n_tokens for row in rows[:2]] == [None, 0]
    assert tokenize(documents_df.limit(0)).collect() == []


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_characters():
    token_ids = pa.array(
        [[1, 272, 2], [None, 99_999], [3 + 0xFF], [], None], pa.list_(pa.int32())
    )
    assert Codec(PieceModel.parse(MODEL), MODEL, 2).decode(token_ids).to_pylist() == [
        "the",
        " ⁇  ⁇ ",
        "\ufffd",
        "",
        None,
    ]
