"""Encode arrays of texts as lists of piece ids and decode them back to text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chandlery.llm.kernels.arrays import (
    to_code_points,
    build_list_array,
    lengths_to_offsets,
)
from chandlery.llm.kernels.long_words import segment_any_length
from chandlery.llm.kernels.piece_model import SPACE_MARK, PieceModel
from chandlery.llm.kernels.viterbi import NO_PIECE

# Longer words are too rare to batch by exact length, so they are padded to a common length.
_MAX_UNPADDED_LENGTH = 32
# One past the last Unicode code point. No piece contains it, so padding cannot affect segmentation.
_PADDING_CODE_POINT = 0x110000


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode non-null texts as piece ids, segmenting each distinct word only once."""
    words, text_offsets = _split_words(
        _normalize_texts(texts.cast(pa.string()), model), model
    )
    dict_encoded = words.dictionary_encode()
    ids_per_word = _encode_words(dict_encoded.dictionary, model).take(
        dict_encoded.indices
    )
    ids = pa.ListArray.from_arrays(
        ids_per_word.offsets.take(text_offsets), ids_per_word.values
    )
    return ids if len(model.byte_ids) else _fuse_unknown(ids, model.unknown_id)


def decode_ids(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    """Decode non-null lists of piece ids to text."""
    flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown_id
    )
    surfaces = build_list_array(
        model.surfaces.take(valid_ids), ids.value_lengths().to_numpy()
    )
    dummy_prefix = b" " if model.adds_space else b""
    joined = pc.binary_join(surfaces, b"").to_pylist()
    texts = [raw.removeprefix(dummy_prefix).decode(errors="replace") for raw in joined]
    return pa.array(texts, pa.string())


def _normalize_texts(texts: pa.Array, model: PieceModel) -> pa.Array:
    if model.squeezes_spaces:
        texts = pc.replace_substring_regex(pc.utf8_trim(texts, " "), " {2,}", " ")
    if model.adds_space:
        texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
    return pc.replace_substring(texts, SPACE_MARK, " ")


def _split_words(texts: pa.Array, model: PieceModel) -> tuple[pa.Array, np.ndarray]:
    """Split at boundaries no piece can span. Return the words and each text's first word index."""
    raw = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(raw, np.uint8)
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = ~model.joins.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw)
    )
    return words, starts.searchsorted(text_starts)


def _encode_words(words: pa.Array, model: PieceModel) -> pa.ListArray:
    lengths = pc.utf8_length(words).to_numpy()
    buckets = np.where(
        lengths <= _MAX_UNPADDED_LENGTH, lengths, 2 ** np.ceil(np.log2(lengths))
    )
    batches = [pa.array([], pa.list_(pa.int32()))]
    batches += [
        _encode_batch(words.filter(buckets == bucket), model)
        for bucket in np.unique(buckets)
    ]
    return pa.concat_arrays(batches).take(buckets.argsort(kind="stable").argsort())


def _encode_batch(words: pa.Array, model: PieceModel) -> pa.ListArray:
    lengths = pc.utf8_length(words).to_numpy()
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    code_points = np.full(valid_mask.shape, _PADDING_CODE_POINT, np.uint32)
    code_points[valid_mask] = to_code_points(
        pc.binary_join(build_list_array(words, [len(words)]), "")[0].as_py()
    )
    paths = np.where(valid_mask, segment_any_length(code_points, model), NO_PIECE)
    return _paths_to_ids(paths, code_points, model)


def _paths_to_ids(
    paths: np.ndarray, code_points: np.ndarray, model: PieceModel
) -> pa.ListArray:
    """Convert paths to ids, using byte fallback for unknown characters if the model supports it."""
    counts = (paths != NO_PIECE).astype(np.int64)
    needs_fallback = (paths == model.unknown_id) & (len(model.byte_ids) > 0)
    utf8_sequences = [
        chr(code_point).encode() for code_point in code_points[needs_fallback]
    ]
    counts[needs_fallback] = [len(sequence) for sequence in utf8_sequences]
    ids = np.repeat(paths, counts.ravel())
    fallback_bytes = np.frombuffer(b"".join(utf8_sequences), np.uint8)
    ids[np.repeat(needs_fallback, counts.ravel())] = model.byte_ids[fallback_bytes]
    return build_list_array(ids, counts.sum(axis=1))


def _fuse_unknown(ids: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown tokens into one, for models without byte fallback."""
    flat_ids = ids.flatten().to_numpy()
    text_indices = ids.value_parent_indices().to_numpy()
    is_repeat = (np.diff(flat_ids, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    keep_mask = ~(is_repeat & (flat_ids == unknown_id))
    return build_list_array(
        flat_ids[keep_mask], np.bincount(text_indices[keep_mask], minlength=len(ids))
    )
