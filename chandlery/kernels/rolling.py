"""Trailing windows with data-dependent lengths, which Spark window frames do not support.

Windows are built by doubling, so any length takes a logarithmic number of passes and running
totals are never subtracted. Windows that are incomplete or contain NaN return NaN.
"""

from collections.abc import Iterator

import numpy as np


def trailing_sums(values: np.ndarray, length: int) -> np.ndarray:
    """Sum each value with the preceding `length - 1` values. Integer values sum exactly."""
    totals = values
    for size, added in _doubling_steps(length):
        totals = totals + _lag(totals if added == size else values, size)
    return totals


def trailing_moments(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling mean and sample standard deviation (exactly 0 for a constant window)."""
    means, m2 = values, np.zeros(len(values))
    for size, added in _doubling_steps(length):
        deltas = _lag(means if added == size else values, size) - means
        added_m2 = _lag(m2, size) if added == size else 0.0
        weight = added / (size + added)
        m2 = m2 + added_m2 + deltas * deltas * (size * weight)
        means = means + deltas * weight
    return means, np.sqrt(np.where(np.isinf(m2), np.nan, m2) / (length - 1))


def _doubling_steps(length: int) -> Iterator[tuple[int, int]]:
    """Yield (size, bars added) steps that grow one bar to `length` by doubling or adding one."""
    if length > 1:
        added = 1 if length % 2 else length // 2
        yield from _doubling_steps(length - added)
        yield length - added, added


def _lag(values: np.ndarray, offset: int) -> np.ndarray:
    lagged = np.full(len(values), np.nan)
    lagged[offset:] = values[:-offset]
    return lagged
