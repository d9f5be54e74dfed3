"""Forward-backward kernels for a hidden Markov model with Gaussian emissions (Rabiner, 1989).

Consecutive bars act on the state probabilities as a single transfer matrix. Sequences are therefore
split into short segments, processed as one vectorized batch, and combined by recursive doubling.

Observations are arrays with features on the last axis. An observation containing NaN is treated as
missing: it is equally likely under every state, so only the transition is applied.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SEGMENT_BARS = 64
# Floor on each state's likelihood, which keeps products of likelihoods from reaching zero.
_MIN_LIKELIHOOD = 1e-12
# A product of this many likelihoods cannot underflow, so it needs no intermediate rescaling.
_RESCALE_INTERVAL_BARS = 8


class GaussianHmm(NamedTuple):
    """Per-state parameters: marginal probability, transition probabilities, mean and covariance."""

    shares: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def compute_emission_likelihoods(
    model: GaussianHmm, observations: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute each observation's likelihood per state, scaled by its maximum over states.

    Also returns the sum of the logs of those maxima, up to a constant.
    """
    emissions, log_scale = _fits(
        model, _terms(observations.reshape(-1, observations.shape[-1]).T)
    )
    return emissions.T.reshape(*observations.shape[:-1], -1), log_scale


def propagate_boundaries(
    transfers: np.ndarray, prior: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate a sequence's boundary vectors to each of its consecutive blocks.

    A prior is the distribution of a block's first state given all earlier bars. A beta (backward
    message) is the likelihood of all bars after the block, given the state of the first of them.
    """
    return _propagate_batch_boundaries(
        transfers, np.array([len(transfers)]), prior[None], beta[None]
    )


class SequenceBatch:
    """A batch of sequences under one HMM. Only a series' last sequence may end mid-segment.

    Arrays are indexed by (state or term, position in segment, segment), so that each step operates
    on long contiguous rows.
    """

    def __init__(self, model: GaussianHmm, sequences: Sequence[np.ndarray]) -> None:
        n_states, n_features = model.means.shape
        self._transitions = model.transitions
        self._lengths = np.array([len(sequence) for sequence in sequences])
        self._segments = -(-self._lengths // SEGMENT_BARS)
        self._starts = (np.cumsum(self._segments) - self._segments) * SEGMENT_BARS
        bars = np.full((n_features, self._segments.sum() * SEGMENT_BARS), np.nan)
        for start, sequence in zip(self._starts, sequences, strict=True):
            bars[:, start : start + len(sequence)] = sequence.T
        by_position = bars.reshape(n_features, -1, SEGMENT_BARS).swapaxes(1, 2)
        self._terms = _terms(by_position.reshape(n_features, -1))
        emissions, self._best_fit = _fits(model, self._terms)
        self._fits = emissions.reshape(n_states, SEGMENT_BARS, -1)

        # Indexed by (state after the segment, state at its start, segment).
        transfers = np.eye(n_states)[..., None]
        for t in range(SEGMENT_BARS):
            weighted = (transfers * self._fits[:, t, None]).reshape(n_states, -1)
            transfers = (model.transitions.T @ weighted).reshape(n_states, n_states, -1)
            if (t + 1) % _RESCALE_INTERVAL_BARS == 0:
                transfers /= transfers.sum(axis=(0, 1))
        self._transfers = np.ascontiguousarray(transfers.T)

    def transfers(self) -> np.ndarray:
        """Return the matrix mapping each sequence's prior to the next one's, up to scale."""
        per_sequence = np.split(self._transfers, np.cumsum(self._segments)[:-1])
        return np.array([_multiply_all(matrices) for matrices in per_sequence])

    def filtered(self, priors: np.ndarray) -> np.ndarray:
        """Return each bar's state probabilities, given all bars up to and including it."""
        forward, _ = self._forward(
            _propagate_forward(self._transfers, self._segments, priors)
        )
        padded = forward.T.reshape(-1, len(forward))
        spans = zip(self._starts, self._starts + self._lengths, strict=True)
        return np.vstack([padded[start:stop] for start, stop in spans])

    def expected_counts(
        self, priors: np.ndarray, betas: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Run forward-backward for sufficient statistics and the log-likelihood up to a constant.

        Row `s` holds the expected transition counts from state `s`, then the flattened sum of the
        outer products of (1, features) over the bars in `s`: its count, sums and sums of squares.
        """
        priors, betas = _propagate_batch_boundaries(
            self._transfers, self._segments, priors, betas
        )
        forward, log_likelihood = self._forward(priors)
        terms = self._terms.reshape(len(self._terms), SEGMENT_BARS, -1)
        transition_weights = np.zeros_like(self._transitions)
        sums = np.zeros((len(forward), len(terms)))
        # Likelihood of the next bar and all later bars, given the next bar's state.
        next_beta = betas.T
        for t in reversed(range(SEGMENT_BARS)):
            backward = self._transitions @ next_beta
            weights = forward[:, t] * (
                terms[0, t] / (forward[:, t] * backward).sum(axis=0)
            )
            transition_weights += weights @ next_beta.T
            sums += (weights * backward) @ terms[:, t].T
            next_beta = self._fits[:, t] * backward
            next_beta /= next_beta.sum(axis=0)

        size = math.isqrt(2 * len(terms))
        rows, columns = np.triu_indices(size)
        moments = np.empty((len(sums), size, size))
        moments[:, rows, columns] = moments[:, columns, rows] = sums
        counts = np.hstack(
            [transition_weights * self._transitions, moments.reshape(len(sums), -1)]
        )
        return counts, log_likelihood

    def _forward(self, priors: np.ndarray) -> tuple[np.ndarray, float]:
        forward = np.empty_like(self._fits)
        log_likelihood = self._best_fit
        predicted = priors.T
        for t in range(SEGMENT_BARS):
            joint = predicted * self._fits[:, t]
            evidence = joint.sum(axis=0)
            predicted = self._transitions.T @ np.divide(
                joint, evidence, out=forward[:, t]
            )
            log_likelihood += np.log(evidence).sum()
        return forward, log_likelihood


def _terms(features: np.ndarray) -> np.ndarray:
    """Return the upper triangle of each column's (1, features) outer product; 0 if any is NaN."""
    size = len(features) + 1
    pairs = np.transpose(np.triu_indices(size))
    is_observed = ~np.isnan(features).any(axis=0)
    terms = np.empty((len(pairs), len(is_observed)))
    terms[0], terms[1:size] = is_observed, features
    terms[1:size, np.flatnonzero(~is_observed)] = 0
    for term, (i, j) in zip(terms[size:], pairs[size:], strict=True):
        np.multiply(terms[i], terms[j], out=term)
    return terms


def _fits(model: GaussianHmm, terms: np.ndarray) -> tuple[np.ndarray, float]:
    """Compute scaled emission likelihoods, one row per state. Log-density is linear in `_terms`."""
    weights = []
    for mean, covariance in zip(model.means, model.covariances, strict=True):
        centring = np.column_stack([-mean, np.eye(len(mean))])
        quad_form = centring.T @ np.linalg.inv(covariance) @ centring
        quad_form[0, 0] += np.linalg.slogdet(covariance)[1]
        weights.append(
            (quad_form * (np.eye(len(quad_form)) / 2 - 1))[
                np.triu_indices(len(quad_form))
            ]
        )
    log_probs = np.array(weights) @ terms
    max_log_probs = log_probs.max(axis=0)
    log_probs -= max_log_probs
    np.maximum(log_probs, math.log(_MIN_LIKELIHOOD), out=log_probs)
    return np.exp(log_probs, out=log_probs), max_log_probs.sum()


def _propagate_batch_boundaries(
    transfers: np.ndarray,
    block_counts: np.ndarray,
    priors: np.ndarray,
    betas: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Batched `propagate_boundaries` for concatenated sequences of `block_counts` blocks each."""
    backward = _propagate_forward(
        transfers[::-1].swapaxes(1, 2), block_counts[::-1], betas[::-1]
    )
    return _propagate_forward(transfers, block_counts, priors), backward[::-1]


def _propagate_forward(
    transfers: np.ndarray, block_counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Propagate each sequence's prior to the start of each of its blocks with a prefix scan."""
    prefixes = np.concatenate([transfers[:1], transfers[:-1]])
    # A matrix with identical rows resets the scan, which keeps the sequences independent.
    prefixes[np.cumsum(block_counts) - block_counts] = priors[:, None]
    for level in range(int(block_counts.max() - 1).bit_length()):
        stride = 2**level
        prefixes[stride:] = _scaled_product(prefixes[:-stride], prefixes[stride:])
    block_priors = prefixes.sum(axis=1)
    return block_priors / block_priors.sum(axis=1, keepdims=True)


def _multiply_all(matrices: np.ndarray) -> np.ndarray:
    while len(matrices) > 1:
        paired = _scaled_product(matrices[:-1:2], matrices[1::2])
        matrices = np.concatenate([paired, matrices[2 * len(paired) :]])
    return matrices[0]


def _scaled_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left @ right
    product *= 1 / np.einsum("nij->n", product)[:, None, None]
    return product
