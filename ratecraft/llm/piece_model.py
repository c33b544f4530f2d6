"""Parsing of SentencePiece model files and conversion to `tokenizers` components."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNIGRAM, BPE = 1, 2

# Protobuf field numbers from SentencePiece's public model schema.
MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer"}
PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
TRAINER_FIELDS = {
    3: "algorithm",
    24: "marks_word_ends",
    35: "byte_fallback",
    44: "unknown_text",
}
NORMALIZER_FIELDS = {
    2: "character_map",
    3: "adds_marker",
    4: "squeezes_spaces",
    5: "marks_spaces",
}


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its encoding settings. Token IDs index into `pieces`."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_text: str
    character_map: bytes
    adds_marker: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model with word-start markers; raise `ValueError` otherwise."""
        fields = list(_parse_fields(serialized, MODEL_FIELDS))
        trainer = dict(_parse_fields(dict(fields).get("trainer", b""), TRAINER_FIELDS))
        normalizer = dict(
            _parse_fields(dict(fields).get("normalizer", b""), NORMALIZER_FIELDS)
        )
        pieces = [_parse_piece(message) for name, message in fields if name == "piece"]
        if not any(piece.kind == PieceKind.UNKNOWN for piece in pieces):
            raise ValueError(
                "This is not a SentencePiece model: it has no unknown piece."
            )
        if trainer.get("algorithm", UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if trainer.get("marks_word_ends") or not normalizer.get("marks_spaces", True):
            raise ValueError("Only models that mark the start of a word are supported.")
        return cls(
            pieces,
            trainer.get("algorithm", UNIGRAM),
            bool(trainer.get("byte_fallback")),
            trainer.get("unknown_text", " \N{DOUBLE QUESTION MARK} ".encode()).decode(),
            normalizer.get("character_map", b""),
            bool(normalizer.get("adds_marker", True)),
            bool(normalizer.get("squeezes_spaces", True)),
        )

    def encoder(self) -> Tokenizer:
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        if self.adds_marker:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(steps)
        pre_tokenizer_steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        if symbols := sorted(
            self._texts(PieceKind.USER_DEFINED), key=len, reverse=True
        ):
            symbol_pattern = Regex("|".join(map(re.escape, symbols)))
            pre_tokenizer_steps.append(pre_tokenizers.Split(symbol_pattern, "isolated"))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(pre_tokenizer_steps)
        return tokenizer

    def decoder(self) -> Tokenizer:
        """Build a decoder that maps space markers to spaces, without stripping the dummy prefix."""
        vocabulary = {
            (
                self.unknown_text
                if kind == PieceKind.UNKNOWN
                else text.replace(SPACE_MARKER, " ")
            ): token_id
            for token_id, (text, _, kind) in enumerate(self.pieces)
            if kind != PieceKind.CONTROL
        }
        tokenizer = Tokenizer(models.WordLevel(vocabulary, self.unknown_text))
        tokenizer.decoder = decoders.ByteFallback()
        return tokenizer

    def encodes_words_alone(self) -> bool:
        """Return whether "a b" always encodes to the IDs of "a" followed by the IDs of "b"."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return self.adds_marker and not spans_words

    def _unigram(self) -> models.Unigram:
        # Score byte pieces low enough that literal text like "<0x00>" is not encoded as that byte.
        min_score = min(piece.score for piece in self.pieces)
        byte_score = len("<0x00>") * min_score - 1
        scores = [
            byte_score if kind == PieceKind.BYTE else score
            for _, score, kind in self.pieces
        ]
        return models.Unigram(
            list(zip(self._names(), scores)), self._unknown(), self.byte_fallback
        )

    def _bpe(self) -> models.BPE:
        """Build a BPE model that merges any two pieces forming a third, highest score first.

        Preferring the longer left piece reproduces SentencePiece's left-to-right tie-breaking.
        """
        tokens = self._names()
        normal_tokens = set(self._texts(PieceKind.NORMAL))
        merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score, kind in self.pieces
            for split in range(1, len(text))
            if kind == PieceKind.NORMAL
            and text[:split] in normal_tokens
            and text[split:] in normal_tokens
        )
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [(left, right) for *_, left, right in merges],
            unk_token=tokens[self._unknown()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self._texts(PieceKind.USER_DEFINED)),
        )

    def _names(self) -> list[str]:
        """Return the token strings, prefixing reserved pieces with a space.

        Pre-tokenized text contains no spaces, so input text can never match those pieces.
        """
        reserved_kinds = (PieceKind.UNKNOWN, PieceKind.CONTROL, PieceKind.UNUSED)
        return [
            f" {text}" if kind in reserved_kinds else text
            for text, _, kind in self.pieces
        ]

    def _texts(self, kind: PieceKind) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind == kind]

    def _unknown(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceKind.UNKNOWN)


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_parse_fields(message, PIECE_FIELDS))
    (score,) = struct.unpack("<f", fields.get("score", bytes(4)))
    return Piece(
        fields.get("text", b"").decode(),
        score,
        PieceKind(fields.get("kind", PieceKind.NORMAL)),
    )


def _parse_fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield (name, value) for protobuf fields in `field_names`: ints for varints, else bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if wire_type == 2:
                size, offset = _read_varint(message, offset)
            if size is None or offset + size > len(message):
                raise ValueError("The model file is damaged.")
            value = message[offset : offset + size]
            offset = offset + size
        if field_number in field_names:
            yield field_names[field_number], value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 127) << (7 * index)
        if byte < 128:
            return value, offset + index + 1
    raise ValueError("The model file is damaged.")
