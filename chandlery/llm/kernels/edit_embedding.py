"""Random-walk (CGK) embedding of edit distance into Hamming distance.

At each step, a walk emits its current character, and a random bit determined by the step and that
character decides whether it advances. All texts use the same random bits, so two walks misaligned
by an edit drift until they resynchronize, then stay aligned (Chakraborty, Goldenberg and Koucký,
2016). Sampling output positions then estimates their Hamming distance (Zhang and Zhang, 2017).

After many edits, two walks drift too far apart to resynchronize, so a single walk does not work for
long texts. Instead, a walk starts at every character, and each sample specifies a start position
and a step. The start is chosen by MinHash over the characters at each position, so similar texts
pick the same content regardless of its offset. Only the sampled walks are run.
"""

import numpy as np
import pyarrow as pa

from chandlery.llm.kernels.arrays import (
    to_code_points,
    lengths_to_offsets,
    matrix_to_list_array,
)
from chandlery.llm.kernels.hashing import MULTIPLIER, random_table, splitmix64
from chandlery.llm.kernels.minhash import BINS, min_hash_per_bin, compute_signatures

FINGERPRINT_DIGITS = BINS
EMBEDDING_TYPE = "struct<fingerprint: string, buckets: array<long>>"
SLICE_BYTES = 2**19
_START_HASH_CHARS = 12
_MAX_WALK_STEPS = 64
_SAMPLES_PER_BAND = 7
_MULTIPLIER = np.uint32(MULTIPLIER >> 32)
_POSITION_MASK = np.uint64(2**32 - 1)
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def embed(texts: pa.Array) -> pa.Array:
    """Compute each text's fingerprint, using four bits per sample."""
    return _to_hex_fingerprints(sample_walk_hashes(texts))


def embed_and_band(texts: pa.Array) -> pa.StructArray:
    """Compute each text's fingerprint and one LSH bucket key per band of samples."""
    samples = sample_walk_hashes(texts)
    num_bands = FINGERPRINT_DIGITS // _SAMPLES_PER_BAND
    banded = samples[:, : num_bands * _SAMPLES_PER_BAND].reshape(
        len(texts), _SAMPLES_PER_BAND, num_bands
    )
    buckets = matrix_to_list_array(banded.sum(axis=1).view(np.int64))
    return pa.StructArray.from_arrays(
        [_to_hex_fingerprints(samples), buckets], ["fingerprint", "buckets"]
    )


def sample_walk_hashes(texts: pa.Array) -> np.ndarray:
    """For each text and sample, hash the walk's starting q-gram and its sampled output."""
    # Zero-pad each text so walks can start in the leading padding and never overrun the trailing.
    strings = texts.to_pylist()
    lengths = [len(text) + _START_HASH_CHARS for text in strings]
    offsets = lengths_to_offsets([length + _MAX_WALK_STEPS for length in lengths])
    code_points = np.zeros(offsets[-1], np.uint32)
    for offset, length, text in zip(offsets, lengths, strings):
        code_points[offset + _START_HASH_CHARS : offset + length] = (
            to_code_points(text) + 1
        )

    start_keys = _hash_start_positions(code_points).astype(np.uint64) << 32
    start_keys |= np.arange(len(start_keys), dtype=np.uint64)
    signatures = compute_signatures(
        [
            min_hash_per_bin(start_keys[pos : pos + n])
            for pos, n in zip(offsets, lengths)
        ]
    )
    starts = np.ascontiguousarray((signatures & _POSITION_MASK).T, np.intp)
    emitted = code_points[
        run_walks(hash_characters(code_points), starts, get_sample_steps())
    ].T
    return splitmix64(
        (signatures & ~_POSITION_MASK | emitted) ^ random_table(5, FINGERPRINT_DIGITS)
    )


def build_advance_table() -> np.ndarray:
    """Build a lookup table of whether a walk advances, indexed by step and character hash."""
    return random_table(3, _MAX_WALK_STEPS, 256) & 1 == 1


def hash_characters(code_points: np.ndarray) -> np.ndarray:
    """Hash each character to a single byte."""
    return (code_points * _MULTIPLIER >> 24).astype(np.uint8)


def get_sample_steps() -> np.ndarray:
    """Return each sample's step count, increasing evenly up to `_MAX_WALK_STEPS`."""
    return np.arange(FINGERPRINT_DIGITS) * _MAX_WALK_STEPS // FINGERPRINT_DIGITS + 1


def run_walks(
    char_hashes: np.ndarray, starts: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Run each row of `starts` for that row's number of `steps` and return the final positions.

    `steps` must be sorted in ascending order.
    """
    positions = starts.copy()
    for step, advances in enumerate(build_advance_table()):
        active_positions = positions[steps.searchsorted(step, "right") :]
        active_positions += advances.take(char_hashes.take(active_positions))
    return positions


def _hash_start_positions(code_points: np.ndarray) -> np.ndarray:
    """Hash the `_START_HASH_CHARS` characters at each position by combining three 4-gram hashes."""
    hashes = code_points * _MULTIPLIER
    for width in (1, 2):
        hashes = (
            (hashes ^ (hashes >> 15))[:-width] * _MULTIPLIER + hashes[width:]
        ) * _MULTIPLIER
    hashes ^= hashes >> 15
    return (
        (hashes[:-8] * _MULTIPLIER + hashes[4:-4]) * _MULTIPLIER + hashes[8:]
    ) * _MULTIPLIER


def _to_hex_fingerprints(samples: np.ndarray) -> pa.Array:
    digits = np.ascontiguousarray(_HEX_DIGITS[samples & 15])
    return pa.array(digits.view(f"S{FINGERPRINT_DIGITS}").ravel()).cast(pa.string())
