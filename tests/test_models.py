"""Tests that validate the models against brute-force reference fits and held-out data."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from chandlery.functions.times import timestamp_literal
from chandlery.models import bar_kinds, layer_odds, market_states
from chandlery.models.direction import (
    FEATURES,
    DirectionModel,
    build_direction_examples,
    train_and_score,
)
from chandlery.models.search import find_split_dates, search_parameters
from chandlery.operators.candles import filter_tradable
from chandlery.operators.strategy import build_event_ledger
from chandlery.operators.trades import extract_closed_trades
from chandlery.operators.vsa_views import AXIS_COLUMNS
from chandlery.parameters import StrategyParams
from chandlery.queries import models
from chandlery.queries.common import CUTOFF_TS, read_stored_bars
from chandlery.queries.common_sql import TRADABLE_BARS
from chandlery.queries.screens_sql import VSA_VECTOR_SPACE
from chandlery.queries.strategy_sql import SIGNALS
from chandlery.session import CHUNK_ROWS_KEY, create_small_df
from chandlery.sources.snapshots import SnapshotStore
from tests.support import (
    approx_equal,
    assert_matches_sql,
    assert_same_rows,
    create_bars_df,
    collect_by_symbol,
    hour,
    run_sql,
    settings,
)


def scatter(points, labels) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def reference_k_means_labels(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(60):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def reference_logistic_weights(features, labels, penalty):
    """Fit logistic regression using a fixed bound on the Hessian, which converges slowly but reliably."""
    inverse_bound = np.linalg.pinv(
        features.T @ features / 4 + penalty * np.eye(features.shape[1])
    )
    weights = np.zeros(features.shape[1])
    for _ in range(500):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights -= inverse_bound @ (features.T @ errors + penalty * weights)
    return weights


def test_cluster_inertia_is_close_to_best_of_ten_reference_runs(spark, awkward_dir):
    labelled_df = models.vsa_clusters(spark, awkward_dir)
    data = np.array(labelled_df.select(*AXIS_COLUMNS, "cluster_id").collect())
    points, labels = data[:, :3], data[:, 3]
    points[:, 2] = points[:, 2].clip(0, 1)

    best_inertia = min(
        scatter(points, reference_k_means_labels(points, seed)) for seed in range(10)
    )
    assert scatter(points, labels) <= 1.1 * best_inertia
    assert set(labels) == set(range(6))
    assert_matches_sql(labelled_df.drop("cluster_id"), VSA_VECTOR_SPACE, awkward_dir)


def test_fitted_centroids_equal_cluster_means(spark):
    points = np.random.default_rng(0).uniform(size=(3_000, 3)) * [4, 4, 1]
    points_df = create_small_df(
        spark, points.tolist(), ", ".join(f"{axis} double" for axis in AXIS_COLUMNS)
    )

    centroids = np.array(bar_kinds.fit_centroids(points_df, restarts=1, tolerance=1e-9))

    labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    np.testing.assert_allclose(
        centroids, [points[labels == label].mean(axis=0) for label in range(6)]
    )


@pytest.mark.parametrize("distinct", [2, 7])
def test_clustering_handles_nearly_identical_points(spark, tmp_path, distinct):
    rows = [(1 + step / 10_000, 0.3, 0.5) for step in range(distinct)] * 3
    points_df = create_small_df(
        spark, rows, ", ".join(f"{axis} double" for axis in AXIS_COLUMNS)
    )
    model_store = SnapshotStore(spark, str(tmp_path))
    bar_kinds.save_centroids(bar_kinds.fit_centroids(points_df), model_store)

    labelled_rows = set(
        bar_kinds.assign_clusters(
            points_df, bar_kinds.load_centroids(model_store)
        ).collect()
    )
    assert len(labelled_rows) == distinct
    assert {row.cluster_id for row in labelled_rows} == set(range(min(distinct, 6)))


def test_direction_scores_match_logistic_regression_trained_before_cutoff(
    spark, awkward_dir, tmp_path
):
    _, rows = run_sql(
        f"""SELECT symbol, timestamp, lead(timestamp) OVER series, lead(close) OVER series > close,
            1, {", ".join(FEATURES)}
        FROM ({SIGNALS}) WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)""",
        awkward_dir,
    )
    rows = [(*row[:-1], min(max(row[-1], 0), 1)) for row in rows if None not in row]
    training_data = np.array(
        [row[3:] for row in rows if row[2] < CUTOFF_TS], dtype=float
    )
    weights = reference_logistic_weights(
        training_data[:, 1:], training_data[:, 0], penalty=0
    )
    expected = {
        row[:2]: (row[3], pytest.approx(1 / (1 + np.exp(-weights @ row[4:])), abs=1e-3))
        for row in rows
        if row[1] >= CUTOFF_TS
    }

    bars = read_stored_bars(spark, awkward_dir)
    model_store = SnapshotStore(spark, str(tmp_path))
    scored_df = train_and_score(bars, CUTOFF_TS, model_store)
    assert {row[:2]: row[2:] for row in scored_df.collect()} == expected
    rescored_df = DirectionModel.load(model_store).score(build_direction_examples(bars))
    assert scored_df.exceptAll(rescored_df.select(scored_df.columns)).isEmpty()


def test_single_class_training_data_predicts_even_odds(spark):
    schema = ", ".join([*(f"{name} double" for name in FEATURES), "went_up boolean"])
    examples_df = create_small_df(
        spark, [(*[value] * len(FEATURES), True) for value in (1, 2)], schema
    )

    scored_df = DirectionModel.train(examples_df).score(examples_df)
    assert [row.prob_up for row in scored_df.collect()] == [0.5, 0.5]


def test_layer_weights_match_reference_fit_on_individual_triggers(spark, awkward_dir):
    _, rows = run_sql(
        f"""SELECT sign(lead(close, 24) OVER series - close) = cross_fast_medium AS success,
            true, regime = cross_fast_medium, if(trigger_long, timing_ok_long, timing_ok_short),
            if(trigger_long, conviction_long, conviction_short)
        FROM ({SIGNALS}) WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
        QUALIFY cross_fast_medium != 0 AND success IS NOT NULL""",
        awkward_dir,
    )
    examples = np.array(rows, dtype=float)

    names, counts, weights = zip(
        *models.layer_weights(spark, awkward_dir).collect(), strict=True
    )

    assert names == ("intercept", "regime", "timing", "conviction")
    assert counts == tuple(examples[:, 1:].sum(axis=0))
    assert weights == approx_equal(
        reference_logistic_weights(examples[:, 1:], examples[:, 0], penalty=1)
    )


def generate_two_regime_market(spark, seed):
    """Return synthetic bars and the true regime of each bar.

    The market alternates every 100 bars between a low-volatility uptrend and a
    high-volatility downtrend.
    """
    rng = np.random.default_rng(seed)
    regimes = np.repeat([1, -1] * 8, 100)
    volatility = np.where(regimes == 1, 0.004, 0.012)
    close = 100 * np.exp(
        np.cumsum(volatility * (0.4 * regimes + rng.normal(size=len(regimes))))
    )
    half_range, volume = volatility * rng.lognormal(0, 0.3, (2, len(regimes)))
    candles = dict(
        high=close * (1 + half_range),
        low=close * (1 - half_range),
        close=close,
        volume=volume,
    )
    candles = {name: values.tolist() for name, values in candles.items()}
    candles["volume"][500:503] = [None, -1.0, 0.0]
    return create_bars_df(spark, AAA=candles), regimes


def test_hmm_recovers_regimes_on_held_out_data(spark, tmp_path):
    train_df, _ = generate_two_regime_market(spark, seed=1)
    model_store = SnapshotStore(spark, str(tmp_path))
    fitted_hmm = market_states.fit_hmm(
        market_states.build_state_features(train_df), states=2
    )
    market_states.save_hmm(fitted_hmm, model_store)

    def predict_states(bars_df):
        hmm = market_states.load_hmm(model_store)
        return market_states.label_states(
            market_states.build_state_features(bars_df), hmm
        )

    test_df, true_regimes = generate_two_regime_market(spark, seed=2)
    labels_df = predict_states(test_df)
    assert (collect_by_symbol(labels_df)["AAA"]["regime"] == true_regimes)[
        200:
    ].mean() > 0.9

    is_early = F.col("timestamp") < timestamp_literal(hour(700))
    with settings(spark, {CHUNK_ROWS_KEY: 100}):
        prefix_labels = predict_states(test_df.where(is_early)).collect()
    assert_same_rows(prefix_labels, labels_df.where(is_early).collect())


def test_hmm_fit_is_independent_of_chunking_and_raises_if_not_converged(spark):
    bars_df, _ = generate_two_regime_market(spark, seed=3)

    def fit_model(**options):
        return market_states.fit_hmm(
            market_states.build_state_features(bars_df), states=2, **options
        )

    with settings(spark, {CHUNK_ROWS_KEY: 100}):
        chunked_hmm = fit_model()
    for actual, expected in zip(chunked_hmm, fit_model(), strict=True):
        np.testing.assert_allclose(actual, expected, rtol=1e-6)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_model(most_passes=2)


def test_training_pass_processes_only_chunked_series_twice(spark, monkeypatch):
    chunks_processed = spark.sparkContext.accumulator(0)
    original_unpack = market_states._unpacked

    def unpack_and_count(batches, hmm):
        for rows, sequences in original_unpack(batches, hmm):
            chunks_processed.add(len(rows))
            yield rows, sequences

    def fit_single_pass():
        return market_states.fit_hmm(
            market_states.build_state_features(bars_df), tolerance=np.inf
        )

    long_series_df, _ = generate_two_regime_market(spark, seed=4)
    short_series_df = long_series_df.where(
        F.col("timestamp") < timestamp_literal(hour(90))
    )
    bars_df = long_series_df.unionByName(
        short_series_df.withColumn("symbol", F.explode(F.lit(list("BCDEF"))))
    )
    unchunked_hmm = fit_single_pass()
    monkeypatch.setattr(market_states, "_unpacked", unpack_and_count)
    with settings(spark, {CHUNK_ROWS_KEY: 640}):
        chunked_hmm = fit_single_pass()

    assert chunks_processed.value == 5 + 2 * 3
    for actual, expected in zip(chunked_hmm, unchunked_hmm, strict=True):
        np.testing.assert_allclose(actual, expected, rtol=1e-6)


def test_every_tradable_bar_gets_a_state_despite_halts_and_invalid_data(
    spark, awkward_dir
):
    labels_df = models.learned_regimes(spark, awkward_dir)

    valid_df = labels_df.where(
        "probability BETWEEN 0.25 AND 1 AND abs(expected_move) < 8"
    )
    expected_sql = f"SELECT symbol, timestamp FROM ({TRADABLE_BARS})"
    assert_matches_sql(
        valid_df.select("symbol", "timestamp"), expected_sql, awkward_dir
    )


def test_best_search_trial_metrics_match_backtest(spark, awkward_dir):
    bars = read_stored_bars(spark, awkward_dir)
    initial_params = {7: StrategyParams((5, 20, 60), vsa_rolls=10), 8: StrategyParams()}
    trials = search_parameters(
        bars, initial_params | {9: initial_params[7]}, per_generation=4
    ).collect()

    assert [row.generation for row in trials] == [0] * 2 + [1] * 4 + [2] * 4
    assert [row.param_id for row in trials] == [7, 8] + [None] * 8
    assert all(trials[row.parent_id].generation < row.generation for row in trials[2:])
    assert len({StrategyParams.from_record(row.asDict()) for row in trials}) == len(
        trials
    )

    (best_trial,) = (row for row in trials if row.is_best)
    validation_start, test_start = find_split_dates(filter_tradable(bars).bars())
    assert test_start - validation_start > timedelta(days=1)
    trades_df = extract_closed_trades(
        build_event_ledger(bars, StrategyParams.from_record(best_trial.asDict()))
    )
    pnls = [
        t.pnl
        for t in trades_df.collect()
        if validation_start <= t.entry_ts and t.exit_ts < test_start
    ]
    assert best_trial.validation_trades == len(pnls)
    assert best_trial.validation_expectancy == approx_equal(np.mean(pnls))


@pytest.mark.exhaustive
def test_models_handle_empty_store(spark, empty_dir):
    for query in (models.vsa_clusters, models.direction_model, models.learned_regimes):
        assert query(spark, empty_dir).collect() == []
    assert {row.weight for row in models.layer_weights(spark, empty_dir).collect()} == {
        0
    }
    assert {
        row.test_trades for row in models.parameter_search(spark, empty_dir).collect()
    } == {0}


def test_logistic_fit_raises_if_not_converged(spark, monkeypatch):
    features = {name: F.rand(seed) for seed, name in enumerate(FEATURES)}
    examples_df = spark.range(99).withColumns(features | {"went_up": F.expr("id < 9")})
    monkeypatch.setattr(layer_odds, "_MOST_STEPS", 1)

    with pytest.raises(RuntimeError, match="not settled"):
        DirectionModel.train(examples_df, most_steps=1)
    with pytest.raises(RuntimeError, match="not settled"):
        layer_odds.fit_ridge_logistic(
            np.ones((1, 1)), np.array([99.0]), np.array([9.0])
        )
