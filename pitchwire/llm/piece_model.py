"""Parse a SentencePiece model file and convert it for the tokenizers library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

WORD_BOUNDARY_MARKER = "▁"

# Enum values from the SentencePiece protobuf schema: model types, then piece types.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """The model fields needed for encoding and decoding. A piece's id is its index in the three lists."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @staticmethod
    def parse(serialized: bytes) -> PieceModel:
        """Parse the bytes of a `.model` file. The numeric keys are field numbers from its published protobuf schema."""
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for n, value in fields if n == spec_field)
                )
            )
            for spec_field in (2, 3)
        )
        algorithm = trainer.get(3, UNIGRAM)
        marks_word_ends = trainer.get(24)
        escapes_spaces = normalizer.get(5, True)
        if (
            not entries
            or algorithm not in (UNIGRAM, BPE)
            or marks_word_ends
            or not escapes_spaces
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the starts of words are supported"
            )
        return PieceModel(
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            algorithm=algorithm,
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer[44].decode() if 44 in trainer else " ⁇ ",
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, True)),
            trims_spaces=bool(normalizer.get(4, True)),
        )

    def encodes_words_apart(self) -> bool:
        """Return whether encoding each space-separated word independently gives the same ids as the whole text.

        Always false for unigram models, where rounding of the cumulative score breaks ties between paths.
        """
        if self.algorithm != BPE:
            return False
        spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )
        keeps_mapped_spaces = self.character_map and not self.trims_spaces
        return (
            self.adds_prefix
            and WORD_BOUNDARY_MARKER in self.pieces
            and not spans_words
            and not keeps_mapped_spaces
        )

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent `tokenizers.Tokenizer`. It treats control pieces such as `<s>` as ordinary text."""
        tokenizer = Tokenizer(self._bpe() if self.algorithm == BPE else self._unigram())
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|[ {WORD_BOUNDARY_MARKER}]+\z|(?<= ) +"), ""
                )
            )
        if self.adds_prefix:
            steps.append(normalizers.Prepend(" "))
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, prepend_scheme="never", split=False
        )
        return tokenizer

    def _bpe(self) -> models.BPE:
        """Build the BPE model. The file stores no merges, so any two pieces forming a third merge, by its score."""
        vocabulary = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        scores = {
            piece: score
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == NORMAL
        }
        splits = (
            (piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        # On tied scores (e.g. runs of spaces) the leftmost merge applies first, so prefer the longer left piece.
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        unk_token = self.pieces[self.kinds.index(UNKNOWN)]
        return models.BPE(
            vocabulary,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unigram(self) -> models.Unigram:
        # Pre-tokenized text contains no spaces, so prefixing special pieces with one prevents them from matching.
        vocabulary = [
            (f" {piece}" if kind in (UNKNOWN, CONTROL, UNUSED) else piece, score)
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(vocabulary, self.kinds.index(UNKNOWN), self.byte_fallback)

    def surfaces(self, opening: bool) -> list[bytes]:
        """Return the decoded bytes for each id: at the start of a text if `opening`, otherwise mid-text."""

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            if opening and (self.adds_prefix or self.trims_spaces):
                piece = piece.removeprefix(WORD_BOUNDARY_MARKER)
            return (
                {CONTROL: "", UNKNOWN: self.unknown_surface}
                .get(kind, piece.replace(WORD_BOUNDARY_MARKER, " "))
                .encode()
            )

        return [
            decode_piece(piece, kind) for piece, kind in zip(self.pieces, self.kinds)
        ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs. Varints are integers; all other values are bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if length is None or offset + length > len(message):
                raise ValueError("Not a SentencePiece model")
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("Not a SentencePiece model")
