"""Express byte-pair encoding as a constraint on adjacent pieces for use in a Viterbi search.

BPE scores are merge priorities, so maximizing their sum does not give the BPE segmentation.
Instead, a sequence of pieces is the BPE segmentation if and only if re-encoding each adjacent pair
from its characters yields the same pair (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Exactly one path through the lattice satisfies this constraint.
"""

from itertools import pairwise

import numpy as np

from chandlery.llm.kernels.piece_index import PieceIndex

# Number of slots in the pair cache, chosen to be prime.
_MEMO_SLOTS = 1_048_573


class MergeRules:
    """The merge sequence of each piece: the priority and the first and last symbols at each step."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray, index: PieceIndex):
        self._scores = scores
        self._index = index
        self._memo = None
        shape = len(scores), index.longest
        self._priority = np.full(shape, -np.inf, np.float32)
        self._first = np.broadcast_to(
            np.arange(len(scores), dtype=np.int32)[:, None], shape
        ).copy()
        self._last = self._first.copy()
        self._is_reachable = np.ones(len(scores), bool)

        priorities = {piece: float(scores[i]) for piece, i in ids.items()}
        for piece, i in ids.items():
            symbols = list(piece)
            for step in range(len(piece) - 1):
                pair_priorities = [
                    priorities.get(a + b, -np.inf) for a, b in pairwise(symbols)
                ]
                pos = pair_priorities.index(max_priority := max(pair_priorities))
                if max_priority == -np.inf:
                    self._is_reachable[i] = False
                    break
                self._priority[i, step] = max_priority
                self._first[i, step], self._last[i, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_memo": None}

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent. Recent results are cached."""
        if self._memo is None:
            self._memo = np.full(_MEMO_SLOTS, -1)
        pair_keys = left.astype(np.int64) * len(self._scores) + right
        entries = self._memo[pair_keys % _MEMO_SLOTS]
        if (is_miss := entries >> 1 != pair_keys).any():
            missing_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            is_valid = self._stay_apart(*np.divmod(missing_keys, len(self._scores)))
            new_entries = missing_keys << 1 | is_valid
            self._memo[missing_keys % _MEMO_SLOTS] = new_entries
            entries[is_miss] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority and check that no cross-boundary merge wins.

        Ties go to the leftmost merge.
        """
        is_valid = self._is_reachable[right]
        active = np.arange(len(left))
        left_step = np.zeros_like(active)
        right_step = np.zeros_like(active)
        while len(active):
            left_index = (left[active], left_step)
            right_index = (right[active], right_step)
            left_priority = self._priority[left_index]
            right_priority = self._priority[right_index]
            boundary_ids = self._index.joined(
                self._last[left_index], self._first[right_index]
            )
            boundary_priority = np.where(
                boundary_ids >= 0, self._scores[boundary_ids], -np.inf
            )
            crosses_boundary = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_valid[active[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            advance_left = left_priority >= right_priority
            active = active[is_active]
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
        return is_valid
