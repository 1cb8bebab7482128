"""Parses a SentencePiece model file and rebuilds it with components from the tokenizers library."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from tillhouse.llm.character_map import CharacterMap

SPACE_MARKER = "▁"

# Field numbers in sentencepiece_model.proto for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARSMAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
# Sizes in bytes of protobuf's fixed-width wire types.
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}
# Score per byte, excluding the first, of a user-defined piece in a unigram model.
_USER_DEFINED_BONUS = 0.1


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
    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_id: int
    unknown_surface: str
    charsmap: bytes
    dummy_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialised unigram or BPE model. Raises ``ValueError`` if it can't be rebuilt exactly."""
        fields = list(_parse_fields(content))
        trainer, normalizer, denormalizer = (
            dict(
                _parse_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            _parse_piece(dict(_parse_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        unsupported = {
            "a word or character model": trainer.get(_MODEL_TYPE, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "markers after words": trainer.get(_MARKER_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "a denormaliser": denormalizer.get(_CHARSMAP),
            "unused pieces": any(piece.kind == PieceKind.UNUSED for piece in pieces),
            "spaces in user-defined pieces": any(
                kind == PieceKind.USER_DEFINED and " " in text
                for text, _, kind in pieces
            ),
        }
        if any(unsupported.values()):
            raise ValueError(
                f"Not supported: {', '.join(name for name, used in unsupported.items() if used)}"
            )
        return cls(
            pieces=pieces,
            is_unigram=trainer.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_id=[piece.kind for piece in pieces].index(PieceKind.UNKNOWN),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            charsmap=normalizer.get(_CHARSMAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            trims_spaces=bool(normalizer.get(_TRIM_SPACES, True)),
        )

    @property
    def is_wordwise(self) -> bool:
        """Whether words can be encoded independently because no piece spans a word and the following space."""
        texts = [piece.text for piece in self.pieces]
        return SPACE_MARKER in texts and not any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in texts
        )

    @property
    def user_defined(self) -> list[str]:
        return [
            piece.text for piece in self.pieces if piece.kind == PieceKind.USER_DEFINED
        ]

    def normalizer(self) -> Callable[[str], str]:
        """Return a function that applies the character map, space trimming and dummy prefix to a whole text."""
        char_map = (
            CharacterMap(self.charsmap, self.user_defined) if self.charsmap else None
        )

        def normalize(text: str) -> str:
            mapped = char_map.apply(text) if char_map else text
            if self.trims_spaces:
                text = mapped = (
                    re.sub("  +", " ", mapped).lstrip(" ").rstrip(f" {SPACE_MARKER}")
                )
            return f" {mapped}" if text and self.dummy_prefix else mapped

        return normalize

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer for normalised text from the metaspace marker, scored pieces and byte fallback."""
        # Spaces in the input are replaced by the marker, so a leading space stops control pieces from matching.
        tokens = [
            f" {text}" if kind in (PieceKind.CONTROL, PieceKind.UNKNOWN) else text
            for text, _, kind in self.pieces
        ]
        steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        if self.is_unigram:
            scores = [
                (token, _unigram_score(piece))
                for token, piece in zip(tokens, self.pieces)
            ]
            model = models.Unigram(scores, self.unknown_id, self.byte_fallback)
            if self.byte_fallback:
                # Byte pieces can't be renamed, so split a literal "<0xNN>" in the input to stop it matching one.
                steps.append(
                    pre_tokenizers.Split(
                        Regex(r"<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                    )
                )
        else:
            vocab = {token: token_id for token_id, token in enumerate(tokens)}
            unk_token = tokens[self.unknown_id]
            model = models.BPE(
                vocab,
                self._merges(),
                unk_token=unk_token,
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        if self.user_defined and not self.is_unigram:
            # User-defined pieces are extracted before any merge and may themselves contain space markers.
            tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
            tokenizer.add_tokens(
                [AddedToken(text, normalized=True) for text in self.user_defined]
            )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each piece decodes to, indexed by id."""
        overrides = {PieceKind.CONTROL: "", PieceKind.UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == PieceKind.BYTE
                else overrides.get(kind, text.replace(SPACE_MARKER, " ")).encode()
            )
            for text, _, kind in self.pieces
        ]

    def _merges(self) -> list[tuple[str, str]]:
        """Return the BPE merges, all pairs of pieces that concatenate to another piece, by descending score.

        SentencePiece breaks ties by taking the leftmost pair. In a run of one repeated character,
        that is the pair with the longest left piece.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceKind.NORMAL
        }
        splits = (
            (text[:pos], text[pos:]) for text in scores for pos in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(
            merges, key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0]))
        )


def _unigram_score(piece: Piece) -> float:
    if piece.kind == PieceKind.USER_DEFINED:
        return _USER_DEFINED_BONUS * (len(piece.text.encode()) - 1)
    return piece.score


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceKind(fields.get(_KIND, PieceKind.NORMAL))
    )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                (_FIXED_WIRE_TYPE_SIZES[wire_type], offset)
                if wire_type in _FIXED_WIRE_TYPE_SIZES
                else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("Not a SentencePiece model")
