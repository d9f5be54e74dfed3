"""Look up vocabulary pieces by substring hash."""

import numpy as np

from chandlery.llm.kernels.hashing import MULTIPLIER

ONLY_PREFIX, NOTHING = -1, -2


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each polynomial hash by one code point. The empty string hashes to 0."""
    return (hashes + code_points + 1) * MULTIPLIER


class PieceIndex:
    """A sorted index of the hashes of all pieces and their prefixes."""

    def __init__(self, ids: dict[str, int], vocabulary_size: int):
        prefixes = {
            piece[:end]: ONLY_PREFIX for piece in ids for end in range(1, len(piece))
        }
        entries = prefixes | ids
        values = np.fromiter(entries.values(), np.int32)
        lengths = np.fromiter(map(len, entries), np.int64)
        self.longest = int(lengths.max())
        hashes = np.zeros(len(entries), np.uint64)
        padded = np.array(list(entries), f"U{self.longest}").view(np.uint32)
        for pos, code_points in enumerate(padded.reshape(len(entries), -1).T):
            hashes = np.where(pos < lengths, extend_hashes(hashes, code_points), hashes)

        order = hashes.argsort()
        self._keys = hashes[order]
        self._values = values[order]
        is_piece = values >= 0
        self._hashes = np.full(vocabulary_size, 2**63, np.uint64)
        self._hashes[values[is_piece]] = hashes[is_piece]
        self.lengths = np.ones(vocabulary_size, np.int64)
        self.lengths[values[is_piece]] = lengths[is_piece]
        self._shifts = MULTIPLIER ** self.lengths.astype(np.uint64)

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's piece id, `ONLY_PREFIX` for a prefix-only match, or `NOTHING`."""
        indices = self._keys[:-1].searchsorted(hashes)
        return np.where(self._keys[indices] == hashes, self._values[indices], NOTHING)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the concatenation of each pair of pieces with `probe`."""
        return self.probe(
            self._hashes[left] * self._shifts[right] + self._hashes[right]
        )
