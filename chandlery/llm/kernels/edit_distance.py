"""Exact bounded edit distance, and q-gram sets for pruning pairs that must exceed the bound."""

import math
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chandlery.llm.kernels.arrays import to_code_points, lengths_to_offsets
from chandlery.llm.kernels.hashing import MULTIPLIER, splitmix64

# Longer q-grams are more selective, but the allowed edits should affect at most this fraction.
_WIDEST_GRAM, _MOST_SPOILED = 3, 0.1
# Maximum number of characters compared at once: per diagonal, and across all diagonals.
_WIDEST_LOOK, _MOST_COMPARED = 4_096, 2**22


class EditDistanceMatcher:
    """Matches pairs of texts whose edit distance is at most `max_share` of the longer length."""

    sets_decide = False

    def __init__(self, texts: pa.Array, max_share: float) -> None:
        self._texts = texts.to_pylist()
        self._max_share = max_share
        self._lengths = np.array([len(text) for text in self._texts], np.int64)
        self._starts = lengths_to_offsets(self._lengths)
        code_points = to_code_points("".join([*self._texts, " " * _WIDEST_LOOK]))
        self._ahead = sliding_window_view(code_points, _WIDEST_LOOK)

        edit_ratio = Fraction(math.ceil(max_share * 10_000), 10_000)
        widths = (
            width
            for width in range(1, _WIDEST_GRAM + 1)
            if width * edit_ratio <= _MOST_SPOILED
        )
        self._width = max(widths, default=1)
        self.threshold = (1 - self._width * edit_ratio) / (1 + self._width * edit_ratio)

    @cached_property
    def sets(self) -> list[np.ndarray]:
        """Each text's `hash_qgrams` set. Matches have a set similarity of at least `threshold`."""
        return [hash_qgrams(text, self._width) for text in self._texts]

    def are_linked(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return whether each pair of texts, given by index, is within the edit distance limit."""
        return self.distances(left_idx, right_idx) >= 0

    def distances(
        self,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
        limits: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each pair's edit distance, or -1 if it exceeds the pair's limit (Ukkonen, 1985).

        A wavefront tracks the furthest position reached on each diagonal of the DP table and widens
        with each edit, so a pair costs about O(length + distance**2). Vectorized across all pairs.
        """
        lengths = self._lengths[left_idx], self._lengths[right_idx]
        if limits is None:
            limits = (self._max_share * np.maximum(*lengths)).astype(np.int64)
        result = np.full(len(left_idx), -1, np.int32)
        pending = np.flatnonzero(abs(lengths[0] - lengths[1]) <= limits)
        furthest = np.zeros((len(pending), 1), np.int64)
        for edits in count():
            if not pending.size:
                return result
            diagonals = np.arange(-edits, edits + 1)
            left_len, right_len = (
                side_lengths[pending, None] for side_lengths in lengths
            )
            ends = np.minimum(left_len, right_len - diagonals)
            furthest = np.minimum(furthest, ends)
            cells = pair_idx, _ = np.nonzero(
                (furthest >= np.maximum(-diagonals, 0)) & (furthest < ends)
            )
            left_pos = self._starts[left_idx[pending]][pair_idx] + furthest[cells]
            right_pos = (
                self._starts[right_idx[pending]][pair_idx]
                + (furthest + diagonals)[cells]
            )
            furthest[cells] += self._equal_run(
                left_pos, right_pos, (ends - furthest)[cells]
            )

            is_done = (
                (furthest == left_len) & (diagonals == right_len - left_len)
            ).any(axis=1)
            result[pending[is_done]] = edits
            is_active = ~is_done & (limits[pending] > edits)
            pending, wavefront = pending[is_active], np.full(
                (is_active.sum(), 2 * edits + 5), -1
            )
            wavefront[:, 2:-2] = furthest[is_active]
            furthest = np.maximum(
                wavefront[:, :-2], np.maximum(wavefront[:, 1:-1], wavefront[:, 2:]) + 1
            )

    def _equal_run(
        self, left_pos: np.ndarray, right_pos: np.ndarray, max_len: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of positions, using a growing lookahead."""
        match_len = (self._ahead[left_pos, 0] == self._ahead[right_pos, 0]).astype(
            np.int64
        )
        active, width = np.flatnonzero((match_len > 0) & (match_len < max_len)), 2
        while active.size:
            width = min(8 * width, _WIDEST_LOOK, max(_MOST_COMPARED // active.size, 1))
            left, right = (
                self._ahead[pos[active] + match_len[active], :width]
                for pos in (left_pos, right_pos)
            )
            mismatches = left != right
            has_mismatch = mismatches.any(axis=1)
            match_len[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), width
            )
            active = active[~has_mismatch & (match_len[active] < max_len[active])]
        return np.minimum(match_len, max_len)


def bounded_edit_distances(
    left: pa.Array, right: pa.Array, max_share: float
) -> pa.Array:
    """Compute the edit distance for each pair of texts.

    Returns null where either is null or the distance exceeds `max_share` of the longer length.
    """
    texts = pa.concat_arrays([left, right])
    indices = np.arange(len(left))
    distances = EditDistanceMatcher(texts.fill_null(""), max_share).distances(
        indices, indices + len(left)
    )
    has_null = texts.is_null().to_numpy(zero_copy_only=False).reshape(2, -1).any(axis=0)
    return pa.array(distances, mask=has_null | (distances < 0))


def hash_qgrams(text: str, width: int) -> np.ndarray:
    """Hash each q-gram of `width` characters, distinguishing repeats by occurrence number.

    A single edit therefore removes at most `width` elements from the set.
    """
    code_points = np.pad(to_code_points(text) + 1, width - 1)
    hashes = np.zeros(len(code_points) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (hashes + code_points[offset : offset + len(hashes)]) * MULTIPLIER
    hashes.sort()
    occurrence_idx = np.arange(len(hashes)) - hashes.searchsorted(hashes)
    return splitmix64(hashes ^ splitmix64(occurrence_idx))
