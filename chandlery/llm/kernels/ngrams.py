"""Character n-grams and bit-sliced Bloom filters for language identification."""

import sys
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from chandlery.llm.kernels.arrays import to_code_points, lengths_to_offsets
from chandlery.llm.kernels.hashing import MULTIPLIER

UNDETERMINED = "und"
_ORDERS = (2, 3, 5)
_PROBES = 2
# At least this many bits per n-gram keeps the false positive rate below 1 in 70.
_BITS_PER_NGRAM = 16
_LEAST_FILTER_BITS = 2**12
# Maximum number of planes (eight languages each) whose hit counts a batch holds in memory at once.
_PLANES_AT_ONCE = 64
_BLOCK_CHARACTERS = 2**16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def iter_ngram_blocks(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every n-gram, in blocks of bounded size.

    Letters are lowercased, and each run of non-letters collapses to one word boundary. Trailing
    symbols carry over to the next block, so the n-grams do not depend on the block size.
    """
    is_alpha = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    padded = [f" {text.lower()} " for text in texts]
    joined = "".join(padded)
    offsets = lengths_to_offsets([len(text) for text in padded])
    symbols = np.empty(0, np.uint64)
    text_indices = np.empty(0, np.int64)
    follows_letter = False
    for start in range(0, len(joined), _BLOCK_CHARACTERS):
        code_points = to_code_points(joined[start : start + _BLOCK_CHARACTERS])
        is_letter = is_alpha[code_points]
        text_starts = offsets - start
        keep_mask = is_letter | np.append(follows_letter, is_letter[:-1])
        keep_mask[
            text_starts[(text_starts >= 0) & (text_starts < len(code_points))]
        ] = True
        block_text_indices = np.repeat(
            np.arange(len(texts)), np.diff(text_starts.clip(0, len(code_points)))
        )

        overlap = min(len(symbols), max(_ORDERS) - 1)
        follows_letter = is_letter[-1]
        new_symbols = np.where(is_letter, code_points, ord(" "))[keep_mask]
        symbols = np.append(symbols[len(symbols) - overlap :], new_symbols)
        text_indices = np.append(
            text_indices[len(text_indices) - overlap :], block_text_indices[keep_mask]
        )
        hashes = symbols * MULTIPLIER
        for order in range(2, max(_ORDERS) + 1):
            hashes = (
                (hashes ^ (hashes >> 29))[:-1] + symbols[order - 1 :]
            ) * MULTIPLIER
            if order in _ORDERS:
                emit_mask = text_indices[: len(hashes)] == text_indices[order - 1 :]
                emit_mask[: max(overlap - order + 1, 0)] = False
                if emit_mask.any():
                    yield text_indices[order - 1 :][emit_mask], hashes[emit_mask]


def count_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial counts: each block's distinct n-gram hashes and their frequencies."""
    return (
        np.unique(hashes, return_counts=True) for _, hashes in iter_ngram_blocks(texts)
    )


def filter_bits(ngrams: np.ndarray, bits_per_ngram: int = _BITS_PER_NGRAM) -> bytes:
    """Build a Bloom filter of the n-grams, with its size rounded up to a power of two."""
    min_bits = max(len(ngrams) * bits_per_ngram, _LEAST_FILTER_BITS)
    bits = np.zeros(1 << (min_bits - 1).bit_length(), bool)
    for probe in _probe_hashes(ngrams):
        bits[probe & (len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def bit_slice_filters(filters: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the filters packed eight per byte plane, and each filter's false positive rate.

    A filter shorter than its plane is repeated to fit, which does not affect lookup results.
    """
    planes, false_positive_rates = [], []
    for batch in batched(filters, 8):
        planes.append(plane := np.zeros(8 * max(map(len, batch)), np.uint8))
        for bit_index, packed in enumerate(batch):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
            plane |= np.resize(bits, len(plane)) << bit_index
            false_positive_rates.append(bits.mean() ** _PROBES)
    return planes, np.array(false_positive_rates)


def classify(
    texts: pa.Array,
    languages: Sequence[str],
    slices: list[np.ndarray],
    false_rates: np.ndarray,
) -> pa.StructArray:
    """Return each text's top language and its n-gram hit rate, corrected for false positives."""
    strings = texts.to_pylist()
    best_indices = np.full(len(texts), len(languages))
    best_scores = np.full(len(texts), -np.inf)
    for start in range(0, len(slices), _PLANES_AT_ONCE):
        totals, hits = _count_filter_hits(
            strings, slices[start : start + _PLANES_AT_ONCE]
        )
        baseline_rates = false_rates[8 * start : 8 * (start + _PLANES_AT_ONCE)]
        hit_rates = hits[:, : len(baseline_rates)] / np.maximum(totals, 1)[:, None]
        scores = (hit_rates - baseline_rates) / (1 - baseline_rates)
        is_better = (totals > 0) & (scores.max(axis=1) > best_scores)
        best_indices[is_better] = 8 * start + scores.argmax(axis=1)[is_better]
        best_scores[is_better] = scores.max(axis=1)[is_better]
    labels = pa.array([*languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [labels, pa.array(best_scores.clip(0, 1))], ["lang_pred", "score"]
    )


def _probe_hashes(ngrams: np.ndarray) -> list[np.ndarray]:
    high_bits = ngrams >> 32
    return [high_bits.view(np.int64), (ngrams ^ high_bits).view(np.int64)]


def _count_filter_hits(
    texts: Sequence[str], slices: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total n-gram count and its Bloom filter hit count per language."""
    totals = np.zeros(len(texts))
    hits = np.zeros((len(texts), len(slices), 8))
    for text_indices, ngrams in iter_ngram_blocks(texts):
        start = text_indices[0]
        stop = text_indices[-1] + 1
        probes, row_offsets = _probe_hashes(ngrams), (text_indices - start) * 256
        totals[start:stop] += np.diff(
            np.searchsorted(text_indices, np.arange(start, stop + 1))
        )
        for plane_index, plane in enumerate(slices):
            masks = np.bitwise_and(
                *(plane[probe & (len(plane) - 1)] for probe in probes)
            )
            mask_counts = np.bincount(
                row_offsets + masks, minlength=(stop - start) * 256
            )
            hits[start:stop, plane_index] += (
                mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
            )
    return totals, hits.reshape(len(texts), -1)
