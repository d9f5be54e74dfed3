"""Parse a SentencePiece model file into flat lookup tables for the batched Viterbi search."""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chandlery.llm.kernels.merge_rules import MergeRules
from chandlery.llm.kernels.piece_index import PieceIndex

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_UNIGRAM, _BPE = 1, 2
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
# SentencePiece's surface form for the unknown piece, and its penalty relative to the lowest score.
_UNKNOWN_SURFACE, _UNKNOWN_PENALTY = " ⁇ ", 10.0


class PieceModel:
    """A unigram or BPE model with no character normalization or user-defined pieces.

    Other models are rejected because their ids cannot be reproduced.
    """

    def __init__(self, serialized: bytes):
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normalizer_spec = dict(
            _iter_protobuf_fields(dict(fields).get(_NORMALIZER, b""))
        )
        kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or normalizer_spec.get(_CHARACTER_MAP)
            or not {_NORMAL, _UNKNOWN}
            <= set(kinds)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError("not a plain unigram or BPE model without a character map")

        texts = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
        ids = {text: i for i, text in enumerate(texts) if kinds[i] == _NORMAL}
        self.adds_space = bool(normalizer_spec.get(_ADDS_SPACE, True))
        self.squeezes_spaces = bool(normalizer_spec.get(_SQUEEZES_SPACES, True))
        self.unknown_id = kinds.index(_UNKNOWN)
        byte_pieces = sorted(
            (text, i) for i, text in enumerate(texts) if kinds[i] == _BYTE
        )
        self.byte_ids = np.array([i for _, i in byte_pieces], np.int32)
        self.surfaces = pa.array(list(map(_surface_bytes, texts, kinds)))
        self.joins = _build_byte_adjacency(ids)
        self.index = PieceIndex(ids, len(texts))
        self.scores = np.array([entry.get(_SCORE, 0.0) for entry in entries])
        self.scores[self.unknown_id] = (
            self.scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        )
        self.merges = (
            MergeRules(ids, self.scores, self.index) if model_type == _BPE else None
        )

    def gains(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the score of each transition from `previous_ids` to `piece_ids`."""
        if self.merges is None:
            return self.scores[piece_ids]
        return np.where(self.merges.may_follow(previous_ids, piece_ids), 0.0, -np.inf)


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {_NORMAL: text, _UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}[kind].encode()


def _build_byte_adjacency(pieces: dict[str, int]) -> np.ndarray:
    """Mark byte pairs that can occur within a piece or character. The rest are word boundaries."""
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        adjacency[pair] = True
    return adjacency


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs. Supports only varints, byte strings and 32-bit floats."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type == 2:
            length, offset = _read_varint(message, offset)
            value = message[offset : offset + length]
            offset = offset + length
        elif wire_type == 5:
            value = struct.unpack_from("<f", message, offset)[0]
            offset = offset + 4
        else:
            raise ValueError("not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
