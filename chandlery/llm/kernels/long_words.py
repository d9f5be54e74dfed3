"""Segment very long words, such as repeated characters or gene sequences, in overlapping chunks.

In a batch by itself, such a word would need one Python iteration per character. Equal-length chunks
can instead be segmented together. A BPE path is valid if every adjacent pair of pieces is valid, so
two paths can be spliced at a shared piece without changing the result.
"""

import numpy as np

from chandlery.llm.kernels.piece_model import PieceModel
from chandlery.llm.kernels.viterbi import NO_PIECE, segment

_STRETCH, _OVERLAP = 512, 128
# Approximate cost of splicing one word, in chunk-length Viterbi searches.
_SEARCHES_PER_WORD = 8


def segment_any_length(code_points: np.ndarray, model: PieceModel) -> np.ndarray:
    """Return the same result as `segment`, splicing chunks when that takes fewer iterations."""
    n_words, length = code_points.shape
    if model.merges is None or length <= n_words * _SEARCHES_PER_WORD * _STRETCH:
        return segment(code_points, model)
    return np.stack([_segment_by_splicing(word, model) for word in code_points])


def _segment_by_splicing(word: np.ndarray, model: PieceModel) -> np.ndarray:
    """Segment one word by splicing its chunks' paths from left to right.

    In repetitive text, a chunk can be misaligned with the path built so far. It is then segmented
    again from a piece boundary on that path. Results are cached for identical chunks.
    """
    starts = range(0, len(word) - _OVERLAP, _STRETCH - _OVERLAP)
    chunk_keys = list(
        {word[start : start + _STRETCH].tobytes() for start in starts[:-1]}
    )
    chunks = np.frombuffer(b"".join(chunk_keys), word.dtype).reshape(-1, _STRETCH)
    cache = dict(zip(chunk_keys, segment(chunks, model), strict=True))

    def segment_chunk(chunk: np.ndarray) -> np.ndarray:
        if (key := chunk.tobytes()) not in cache:
            cache[key] = segment(chunk[None], model)[0]
        return cache[key]

    path = np.full(len(word), NO_PIECE, np.int32)
    path[:_STRETCH] = segment_chunk(word[:_STRETCH])
    for start in starts[1:]:
        stop = start + _STRETCH
        aligned_start = start + (path[start:stop] != NO_PIECE).argmax() + 1
        if not any(
            _try_splice(path[pos:stop], segment_chunk(word[pos:stop]))
            for pos in (start, aligned_start)
        ):
            return segment(word[None], model)[0]
    return path


def _try_splice(path: np.ndarray, next_path: np.ndarray) -> bool:
    """Copy `next_path` into `path` from their first shared piece. Return False if there is none."""
    is_shared = (path == next_path) & (path != NO_PIECE)
    pos = is_shared.argmax()
    if is_shared[pos]:
        path[pos:] = next_path[pos:]
    return bool(is_shared[pos])
