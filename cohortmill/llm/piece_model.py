"""Parser for the SentencePiece model fields needed for offset-preserving encoding."""

from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_BPE, _USER_DEFINED = 2, 4


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model with its vocabulary (indexed by id) and normalisation settings."""

    serialised: bytes
    pieces: tuple[str, ...]
    protected: tuple[bytes, ...]
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    is_bpe: bool

    @classmethod
    def parse(cls, serialised: bytes) -> "PieceModel":
        pieces = []
        specs = {_TRAINER: {}, _NORMALISER: {}}
        for field_number, value in _fields(serialised):
            if field_number == _PIECE:
                pieces.append(dict(_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_fields(value))
        trainer = specs[_TRAINER]
        normaliser = specs[_NORMALISER]
        if trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Models that attach white space to the end of a piece are not supported."
            )
        return cls(
            serialised,
            tuple(piece[_PIECE_TEXT].decode() for piece in pieces),
            tuple(
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_KIND) == _USER_DEFINED
            ),
            normaliser.get(_CHARACTER_MAP, b""),
            bool(normaliser.get(_DUMMY_PREFIX, True)),
            bool(normaliser.get(_SQUEEZE_SPACES, True)),
            trainer.get(_MODEL_KIND) == _BPE,
        )

    def for_normalised_text(self) -> bytes:
        """Return the model with a normaliser that only escapes spaces. Later protobuf fields override earlier ones."""
        overrides = bytes(
            [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
        )
        return (
            self.serialised + bytes([_NORMALISER << 3 | 2, len(overrides)]) + overrides
        )

    def segments_words_alone(self) -> bool:
        """Return whether words can be segmented independently, i.e. no BPE merge joins a word to the next space."""
        spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) or " " in piece
            for piece in self.pieces
        )
        return self.is_bpe and SPACE_MARK in self.pieces and not spans_words


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
