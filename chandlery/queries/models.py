"""Queries that train and apply models on the stored candles."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.models import bar_kinds, direction, market_states
from chandlery.models.layer_odds import fit_layer_weights
from chandlery.models.search import search_parameters
from chandlery.operators.sweep import parse_valid_param_sets
from chandlery.operators.vsa_views import vsa_points
from chandlery.queries.common import CUTOFF_TS, create_output, read_stored_bars
from chandlery.scratch import materialize
from chandlery.sources.inputs import read_input


def vsa_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save six centroids, then assign each volume spread analysis (VSA) point to the nearest."""
    points = materialize(vsa_points(read_stored_bars(spark, data_dir)))
    centroids = bar_kinds.fit_centroids(points)
    bar_kinds.save_centroids(centroids, create_output(spark))
    return bar_kinds.assign_clusters(points, centroids)


def direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on bars before February 2026 and predict the probability of a higher next close for the rest."""
    return direction.train_and_score(
        read_stored_bars(spark, data_dir), CUTOFF_TS, create_output(spark)
    )


def layer_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each layer's effect on the odds that a trigger predicts the price direction 24 bars ahead."""
    return fit_layer_weights(read_stored_bars(spark, data_dir))


def learned_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a hidden Markov model, then label each tradable bar with its state and implied regime."""
    features = market_states.build_state_features(read_stored_bars(spark, data_dir))
    hmm = market_states.fit_hmm(features)
    market_states.save_hmm(hmm, create_output(spark))
    return market_states.label_states(features, hmm)


def parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an adaptive search and return all evaluated parameter sets, with out-of-sample results for the best."""
    param_sets = parse_valid_param_sets(read_input(spark, data_dir, "strategy_params"))
    return search_parameters(read_stored_bars(spark, data_dir), param_sets)
