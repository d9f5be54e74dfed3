"""Batched Viterbi segmentation of equal-length words."""

import numpy as np

from chandlery.llm.kernels.piece_index import NOTHING, extend_hashes
from chandlery.llm.kernels.piece_model import PieceModel

NO_PIECE = -1


def segment(code_points: np.ndarray, model: PieceModel) -> np.ndarray:
    """Return the id of the piece ending at each character, given one row of code points per word.

    Positions where no piece ends are set to `NO_PIECE`.
    """
    backpointers = _compute_backpointers(np.ascontiguousarray(code_points.T), model)
    paths = np.full(code_points.shape, NO_PIECE, np.int32)
    word_indices = np.arange(len(code_points))
    ends = np.full(len(code_points), code_points.shape[1])
    while len(word_indices):
        paths[word_indices, ends - 1] = piece_ids = backpointers[ends, word_indices]
        ends = ends - model.index.lengths[piece_ids]
        word_indices = word_indices[ends > 0]
        ends = ends[ends > 0]
    return paths


def _compute_backpointers(columns: np.ndarray, model: PieceModel) -> np.ndarray:
    """Return the last piece on each prefix's best path, indexed by prefix length and word.

    All words advance one character at a time. Substrings ending at the current position are tracked
    as hashes while they remain a prefix of some piece. Ties go to the longest last piece.
    """
    length, n_words = columns.shape
    width = min(length, model.index.longest)
    best_scores = np.zeros((length + 1, n_words))
    backpointers = np.full((length + 1, n_words), model.unknown_id, np.int32)
    all_word_indices = np.arange(n_words)
    empty_hashes = np.zeros(n_words, np.uint64)
    word_indices = all_word_indices[:0]
    starts = all_word_indices[:0]
    hashes = empty_hashes[:0]
    candidate_ids = np.zeros((n_words, width), np.int32)

    for end, code_points in enumerate(columns, start=1):
        word_indices = np.concatenate([word_indices, all_word_indices])
        starts = np.concatenate([starts, np.full(n_words, end - 1)])
        hashes = extend_hashes(
            np.concatenate([hashes, empty_hashes]), code_points[word_indices]
        )
        matches = model.index.probe(hashes)
        is_active = matches != NOTHING
        single_char_ids = matches[-n_words:]
        single_char_ids[single_char_ids < 0] = model.unknown_id

        is_piece = matches >= 0
        piece_ids = matches[is_piece]
        prev_index = (starts[is_piece], word_indices[is_piece])
        candidate_index = prev_index[1], prev_index[0] - end + width
        scores = np.full((n_words, width), -np.inf)
        scores[candidate_index] = best_scores[prev_index] + model.gains(
            backpointers[prev_index], piece_ids
        )
        candidate_ids[candidate_index] = piece_ids
        best_index = all_word_indices, scores.argmax(axis=1)
        best_scores[end], backpointers[end] = (
            scores[best_index],
            candidate_ids[best_index],
        )
        word_indices = word_indices[is_active]
        starts = starts[is_active]
        hashes = hashes[is_active]
    return backpointers
