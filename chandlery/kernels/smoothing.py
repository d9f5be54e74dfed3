"""Exponentially weighted moving averages (EWMA) per chunk, with summaries to propagate state.

The average is seeded with the first value, and `alpha` is the weight of the latest one. NaN marks
a missing value: the average is carried forward and its weight decays by one bar. An infinite value
propagates to all later averages.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd


class EwmaState(NamedTuple):
    """The EWMA after a bar (NaN before the first value) and the trailing missing-value count."""

    level: float = math.nan
    gap: int = 0


class EwmaResult(NamedTuple):
    """Per-bar results for a chunk: the EWMA after and before each bar, and its state's `gap`."""

    levels: np.ndarray
    previous: np.ndarray
    gaps: np.ndarray


class ChunkSummary(NamedTuple):
    """A summary of how a chunk transforms any initial EWMA state.

    `lead` counts the missing values before the first observed value, `first`, if any. With no
    initial state the EWMA ends at `last`, `gap` bars after the final observed value. `weight` is
    the sensitivity of `last` to a change in the EWMA at `first`.
    """

    alpha: float
    lead: int
    first: float | None
    last: float | None
    weight: float
    gap: int


class PartialEwma(NamedTuple):
    """A chunk-local EWMA. `weights` holds `ChunkSummary.weight` before and after each bar."""

    alone: EwmaResult
    weights: np.ndarray
    summary: ChunkSummary


def compute_ewma(values: np.ndarray, alpha: float, state: EwmaState) -> EwmaResult:
    """Compute the EWMA of `values`, continuing from `state`."""
    valid_idx = np.flatnonzero(~np.isnan(values))
    levels = np.full(len(values) + 1, state.level)
    if valid_idx.size:
        start = valid_idx[0]
        seeded = values[start:].copy()
        seeded[0] = _ewma_step(state, seeded[0], alpha, start)
        smoothed = pd.Series(seeded).ewm(alpha=alpha, adjust=False).mean().to_numpy()
        levels[start + 1 :] = np.where(
            np.logical_or.accumulate(np.isinf(seeded)), np.inf, smoothed
        )

    last_valid = np.full(len(values), -1 - state.gap)
    last_valid[valid_idx] = valid_idx
    return EwmaResult(
        levels[1:],
        levels[:-1],
        np.arange(len(values)) - np.maximum.accumulate(last_valid),
    )


def compute_partial_ewma(values: np.ndarray, alpha: float) -> PartialEwma:
    """Compute the EWMA of a chunk whose initial state is not yet known."""
    valid_idx = np.flatnonzero(~np.isnan(values))
    count = len(values)
    local = compute_ewma(values, alpha, EwmaState())
    decay = (1 - alpha) ** np.diff(valid_idx)
    step_weights = np.ones(count + 1)
    step_weights[valid_idx[1:] + 1] = decay / (decay + alpha)
    weights = np.cumprod(step_weights)
    if not valid_idx.size:
        return PartialEwma(
            local, weights, ChunkSummary(alpha, count, None, None, 1.0, count)
        )
    endpoints = values[valid_idx[0]], local.levels[-1], weights[-1]
    return PartialEwma(
        local, weights, ChunkSummary(alpha, valid_idx[0], *endpoints, local.gaps[-1])
    )


def _ewma_step(state: EwmaState, value: float, alpha: float, n_missing: int) -> float:
    """Apply one EWMA update. Equal inputs skip the arithmetic, so a constant series stays exact."""
    if math.isnan(state.level) or state.level == value:
        return value
    decay = (1 - alpha) ** (state.gap + n_missing + 1)
    return (decay * state.level + alpha * value) / (decay + alpha)
