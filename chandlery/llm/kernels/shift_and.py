"""Match many wildcard patterns at once using Shift-And (Baeza-Yates and Gonnet, 1992).

Each pattern position is one bit of a state vector stored in 64-bit words. Reading a character
shifts the state by one bit and keeps the positions that accept that character. A `*` adds a
self-loop to the preceding position. Steps are vectorized across the batch until only the few
longest texts remain. Those are finished individually, with the state held in a Python integer.
"""

from collections.abc import Sequence
from enum import Enum, auto

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chandlery.llm.kernels.arrays import to_code_points, lengths_to_offsets

# Approximate number of state words per batch, sized to fit in a CPU core's cache.
_STATE_WORDS = 2**15
# For up to this many texts, NumPy call overhead exceeds the cost of the step itself.
_SMALL_BATCH_TEXTS = 16


class Wildcard(Enum):
    """Wildcard types: `?` matches one character and `*` matches zero or more."""

    ONE = auto()
    RUN = auto()


# Each token is either a string of accepted characters or a wildcard.
Pattern = Sequence[str | Wildcard]


class ShiftAndAutomaton:
    """A bitmask automaton that matches `patterns` against entire texts.

    Wildcards never match the `separator` character, so it can be used to delimit fields.
    """

    def __init__(self, patterns: Sequence[Pattern], separator: str) -> None:
        literals = (
            token for pattern in patterns for token in pattern if isinstance(token, str)
        )
        alphabet = "".join(sorted({separator}.union(*literals)))
        # The last mask row covers all characters outside the alphabet.
        row_by_char = {char: row for row, char in enumerate(alphabet)}
        wildcard_rows = np.delete(np.arange(len(alphabet) + 1), row_by_char[separator])
        sizes = [
            1 + sum(token is not Wildcard.RUN for token in pattern)
            for pattern in patterns
        ]

        self.alphabet = to_code_points(alphabet)
        self.first_bits = lengths_to_offsets(sizes)
        n_words = self.first_bits[-1] // 64 + 1
        self.enters, self.stays = np.zeros((2, len(alphabet) + 1, n_words), np.uint64)
        self.initial, self.accepting = np.zeros((2, n_words), np.uint64)
        for bit, pattern in zip(self.first_bits[:-1].tolist(), patterns, strict=True):
            _set_bit(self.initial, (), bit)
            for token in pattern:
                if token is Wildcard.RUN:
                    _set_bit(self.stays, (wildcard_rows,), bit)
                else:
                    bit += 1
                    rows = (
                        wildcard_rows
                        if token is Wildcard.ONE
                        else [row_by_char[char] for char in token]
                    )
                    _set_bit(self.enters, (rows,), bit)
            _set_bit(self.accepting, (), bit)
        self.long_masks = [
            tuple(map(_words_to_int, pair)) for pair in zip(self.enters, self.stays)
        ]

    def first_matches(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first matching pattern for each text, or null if none matches."""
        lengths = pc.utf8_length(texts).to_numpy()
        code_points = to_code_points("".join(texts.to_pylist()))
        symbols = self.alphabet.searchsorted(code_points)
        symbols[self.alphabet.take(symbols, mode="clip") != code_points] = len(
            self.alphabet
        )

        starts = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, _STATE_WORDS // len(self.initial))
        matches = np.empty(len(texts), np.int32)
        for offset in range(0, len(texts), batch_size):
            batch = longest_first[offset : offset + batch_size]
            matches[batch] = self._first_accepted(
                self._run(symbols, starts[batch], lengths[batch])
            )
        return pa.array(matches, mask=matches < 0)

    def _run(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final states. Texts must be longest first so the active ones form a prefix."""
        states = np.tile(self.initial, (len(starts), 1))
        vectorized_steps = (
            lengths[_SMALL_BATCH_TEXTS] if len(lengths) > _SMALL_BATCH_TEXTS else 0
        )
        active_counts = np.searchsorted(-lengths, -np.arange(vectorized_steps))
        for step, n_active in enumerate(active_counts):
            state = states[:n_active]
            step_symbols = symbols[starts[:n_active] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self.stays[step_symbols]
            state |= shifted & self.enters[step_symbols]
        for row in np.flatnonzero(lengths > vectorized_steps):
            remaining = symbols[
                starts[row] + vectorized_steps : starts[row] + lengths[row]
            ]
            states[row] = self._run_alone(states[row], remaining)
        return states

    def _run_alone(self, words: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        state = _words_to_int(words)
        for symbol in symbols.tolist():
            transition_mask, self_loop_mask = self.long_masks[symbol]
            state = (state << 1) & transition_mask | state & self_loop_mask
        return np.frombuffer(state.to_bytes(words.nbytes, "little"), "<u8")

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accepting
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        lowest_set_bit = word_index * 64 + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0, self.first_bits.searchsorted(lowest_set_bit, "right") - 1, -1
        )


def _words_to_int(words: np.ndarray) -> int:
    return int.from_bytes(words.astype("<u8").tobytes(), "little")


def _set_bit(masks: np.ndarray, rows: tuple, bit: int) -> None:
    masks[*rows, bit // 64] |= np.uint64(1 << bit % 64)
