"""Shingle sets and their one-permutation MinHash sketches.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
(Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe
order (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from chandlery.llm.kernels.arrays import build_list_array, matrix_to_list_array
from chandlery.llm.kernels.hashing import MULTIPLIER, random_table, splitmix64

_BIN_BITS = 8
BINS = 2**_BIN_BITS
SKETCH_TYPE = "struct<n_shingles: long, digest: binary, buckets: array<long>>"
_MAX_MISS_PROBABILITY = 1e-5


def choose_rows_per_band(similarity: float) -> int:
    """Return the largest LSH band size at which pairs of this similarity almost always collide."""
    valid_sizes = (
        r
        for r in range(1, BINS + 1)
        if (1 - similarity**r) ** (BINS // r) <= _MAX_MISS_PROBABILITY
    )
    return max(valid_sizes, default=1)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = hashes * MULTIPLIER + word_hashes[offset : offset + len(hashes)]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def min_hash_per_bin(hashes: np.ndarray) -> np.ndarray:
    """Return each non-empty bin's minimum, as a sorted set with the same signature as `hashes`."""
    bins = (hashes >> (64 - _BIN_BITS)).view(np.int64)
    min_hashes = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, bins, hashes)
    return min_hashes[min_hashes <= hashes.max()]


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return `BINS` hashes per sorted set. The fraction that match estimates Jaccard similarity."""
    hashes = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    flat_indices = set_indices * BINS + (hashes >> (64 - _BIN_BITS)).astype(np.int64)
    is_min = np.diff(flat_indices, prepend=-1) != 0
    signatures = np.zeros((len(sets), BINS), np.uint64)
    is_filled = np.zeros((len(sets), BINS), bool)
    signatures.put(flat_indices[is_min], hashes[is_min])
    is_filled.put(flat_indices[is_min], True)

    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probes in random_table(1, BINS, BINS).argsort(axis=0):
        if not empty_bins.size:
            break
        source_bins = probes[empty_bins]
        can_fill = is_filled[rows, source_bins]
        signatures[rows[can_fill], empty_bins[can_fill]] = signatures[
            rows[can_fill], source_bins[can_fill]
        ]
        rows = rows[~can_fill]
        empty_bins = empty_bins[~can_fill]
    return signatures


def sketch(texts: pa.Array, shingle_words: int, rows: int) -> pa.StructArray:
    """Return each text's shingle set size and digest, and an LSH bucket per band of `rows` bins."""
    sets = _build_shingle_sets(texts, shingle_words)
    n_bands = BINS // rows
    bands = compute_signatures(sets)[:, : n_bands * rows].reshape(
        len(sets), n_bands, rows
    )
    buckets = (
        splitmix64(bands ^ random_table(2, n_bands, rows)).sum(axis=2).view(np.int64)
    )
    return pa.StructArray.from_arrays(
        [
            pa.array([len(shingles) for shingles in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]),
            matrix_to_list_array(buckets),
        ],
        ["n_shingles", "digest", "buckets"],
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return the full set of shingle hashes for each text."""
    sets = _build_shingle_sets(texts, shingle_words)
    return build_list_array(
        np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
    )


class JaccardMatcher:
    """Match texts whose shingle sets have a Jaccard similarity of at least `threshold`."""

    sets_decide = True

    def __init__(
        self, texts: pa.Array, shingle_words: int, threshold: Fraction
    ) -> None:
        self.sets = _build_shingle_sets(texts, shingle_words)
        self.threshold = threshold

    def are_linked(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of texts, given by row index, meets the threshold."""
        return np.fromiter(map(self._is_linked, left_indices, right_indices), bool)

    def _is_linked(self, left_index: int, right_index: int) -> bool:
        a = self.sets[left_index]
        b = self.sets[right_index]
        intersection_size = len(np.intersect1d(a, b, assume_unique=True))
        return intersection_size >= self.threshold * (
            len(a) + len(b) - intersection_size
        )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [
        hash_shingles(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
