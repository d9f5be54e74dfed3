"""Compare the numeric kernels with naive reference implementations on generated input."""

import math
import statistics
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chandlery.kernels.correlation import Tile, correlate
from chandlery.kernels.markov import (
    SEGMENT_BARS,
    GaussianHmm,
    SequenceBatch,
    propagate_boundaries,
    compute_emission_likelihoods,
)
from chandlery.kernels.rolling import trailing_moments, trailing_sums
from chandlery.kernels.smoothing import EwmaState, compute_ewma

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
values_with_nans = st.lists(
    st.just(math.nan) | st.integers(0, 50).map(float), max_size=60
)


def approx_with_nan(expected):
    return pytest.approx(expected, abs=1e-9, nan_ok=True)


def reference_exponential_smoothing(values, alpha):
    level, weight, levels = math.nan, 1.0, []
    for value in values:
        weight *= 1 - alpha
        if not math.isnan(value):
            weighted_mean = (weight * level + alpha * value) / (weight + alpha)
            level = value if math.isnan(level) else weighted_mean
            weight = 1.0
        levels.append(level)
    return levels


@deterministic_settings
@given(
    before=values_with_nans,
    after=st.just([]) | values_with_nans.map(lambda rest: [math.inf, *rest]),
    span=st.sampled_from([2, 3, 20, 27]),
    cuts=st.lists(st.integers(0, 120), max_size=8),
)
def test_ewma_is_independent_of_chunk_boundaries(before, after, span, cuts):
    values = np.array(before + after)
    alpha = 2 / (span + 1)
    state, levels = EwmaState(), []
    for start, stop in pairwise([0, *sorted(cuts), None]):
        chunk = compute_ewma(values[start:stop], alpha, state)
        levels += chunk.levels.tolist()
        state = (
            EwmaState(chunk.levels[-1], chunk.gaps[-1]) if chunk.levels.size else state
        )

    assert levels == approx_with_nan(reference_exponential_smoothing(values, alpha))


@deterministic_settings
@given(values=st.lists(st.integers(0, 40), max_size=60), length=st.integers(2, 23))
def test_trailing_windows(values, length):
    values = np.array([value or math.nan for value in values], dtype=float) + 1e6
    sums, means, stddevs = np.full((3, len(values)), math.nan)
    for end in range(length - 1, len(values)):
        window = values[end + 1 - length : end + 1].tolist()
        if not any(map(math.isnan, window)):
            sums[end], means[end] = sum(window), statistics.mean(window)
            stddevs[end] = statistics.stdev(window)

    np.testing.assert_array_equal(trailing_sums(values, length), sums)
    np.testing.assert_allclose(
        trailing_moments(values, length), [means, stddevs], rtol=1e-9
    )


def test_constant_values_have_exactly_zero_stddev():
    means, stddevs = trailing_moments(np.full(30, 0.1), 21)

    assert set(means[20:]) == {0.1}
    assert set(stddevs[20:]) == {0}


def test_hmm_inference_matches_brute_force_path_enumeration():
    model = GaussianHmm(
        shares=np.array([0.75, 0.25]),
        transitions=np.array([[0.9, 0.1], [0.3, 0.7]]),
        means=np.array([[-1.0], [1.0]]),
        covariances=np.array([[[1.0]], [[2.0]]]),
    )
    observations = np.array([[-1.2], [0.4], [2.0], [-0.3]])
    emissions, log_scale = compute_emission_likelihoods(model, observations)
    transition_weights = np.zeros((2, 2))
    final_state_weights = np.zeros(2)
    for path in product(range(2), repeat=len(observations)):
        path_weight = model.shares[path[0]] * emissions[range(len(path)), path].prod()
        path_weight *= math.prod(model.transitions[step] for step in pairwise(path))
        final_state_weights[path[-1]] += path_weight
        for step in pairwise(path):
            transition_weights[step] += path_weight
    # Include the transition out of the last bar, even though no observation follows it.
    transition_weights += final_state_weights[:, None] * model.transitions

    batch = SequenceBatch(model, [observations])
    counts, log_likelihood = batch.expected_counts(model.shares[None], np.ones((1, 2)))
    assert batch.filtered(model.shares[None])[-1] == approx_with_nan(
        final_state_weights / final_state_weights.sum()
    )
    assert counts[:, :2] == approx_with_nan(
        transition_weights / final_state_weights.sum()
    )
    assert log_likelihood == approx_with_nan(
        log_scale + math.log(final_state_weights.sum())
    )


def test_persistent_states_propagate_across_segments_and_chunks():
    sticky_transitions = np.array([[1 - 1e-7, 1e-7], [1e-7, 1 - 1e-7]])
    model = GaussianHmm(
        np.array([0.5, 0.5]),
        sticky_transitions,
        np.array([[-0.02], [0.02]]),
        np.ones((2, 1, 1)),
    )
    observations = np.random.default_rng(0).normal(size=(1_000, 1))
    expected_filtered, prior = [], model.shares
    for emissions in compute_emission_likelihoods(model, observations)[0]:
        expected_filtered.append(prior * emissions / (prior @ emissions))
        prior = expected_filtered[-1] @ sticky_transitions

    chunked_batch = SequenceBatch(
        model, np.split(observations, [3 * SEGMENT_BARS, 4 * SEGMENT_BARS])
    )
    forward_probs, backward_probs = propagate_boundaries(
        chunked_batch.transfers(), model.shares, np.ones(2)
    )

    unchunked_stats = SequenceBatch(model, [observations]).expected_counts(
        forward_probs[:1], backward_probs[-1:]
    )
    np.testing.assert_allclose(chunked_batch.filtered(forward_probs), expected_filtered)
    for actual, expected in zip(
        chunked_batch.expected_counts(forward_probs, backward_probs),
        unchunked_stats,
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected)


def test_tile_is_memory_efficient_and_correlates_unsorted_series_with_gaps():
    rng = np.random.default_rng(0)
    hours = np.array([rng.permutation(9_000)[:6_000] for _ in range(30)])
    returns = rng.normal(size=hours.shape)
    symbols = [f"{index:02}" for index in range(len(hours))]
    table = pa.table(
        {"symbol": symbols, "hours": list(hours), "returns": list(returns)}
    )
    left_tile = Tile(table[:1])

    tracemalloc.start()
    baseline_bytes = pa.total_allocated_bytes()
    right_tile = Tile(table[1:])
    allocated_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()

    assert allocated_bytes < 12 * returns[1:].size
    (correlations,), (counts,) = correlate(left_tile, right_tile, 100)
    for index in range(1, len(hours)):
        common_hours, left_indices, right_indices = np.intersect1d(
            hours[0], hours[index], return_indices=True
        )
        expected = np.corrcoef(returns[0, left_indices], returns[index, right_indices])[
            0, 1
        ]
        assert (counts[index - 1], correlations[index - 1]) == (
            len(common_hours),
            approx_with_nan(expected),
        )
