"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceType(IntEnum):
    """Piece types, with values matching the SentencePiece protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary with byte fallback. The lists are indexed by piece ID.

    Attributes:
        pieces: Piece strings, with ``SPACE_MARK`` replaced by a plain space.
        adds_prefix: Whether a space is prepended to each text.
        squeezes_spaces: Whether leading, trailing and repeated spaces are removed.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a model file. Raise ``ValueError`` for settings the transducer does not support."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        kinds = [entry.get(_KIND, PieceType.NORMAL) for entry in entries]
        unsupported = {
            "a word or character model": trainer.get(_MODEL_TYPE, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "a character map": normalizer.get(_CHARACTER_MAP),
            "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
            & set(kinds),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"Unsupported SentencePiece model: {', '.join(reasons)}")
        return cls(
            [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries],
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            [int(kind) for kind in kinds],
            trainer.get(_MODEL_TYPE) == _BPE,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            bool(normalizer.get(_SQUEEZE_SPACES, True)),
            trainer.get(
                _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
