"""Estimate how much each strategy layer increases the odds that a trigger succeeds."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import alias_columns
from chandlery.indicators import LaterCloses
from chandlery.operators.series import Series
from chandlery.operators.strategy import passes, compute_signals
from chandlery.parameters import DEFAULT_PARAMS, StrategyParams
from chandlery.session import create_small_df

_MOST_STEPS = 200
_SMALLEST_STEP = 1e-10


def fit_layer_weights(
    candles: DataFrame | Series,
    horizon: int = 24,
    params: StrategyParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Fit each layer's `weight` in the log odds of a successful trigger.

    A trigger succeeds if the price moves in its direction over `horizon` bars. Three binary
    features give only eight combinations. Spark counts the trials and successes of each, which
    are sufficient statistics for the regression.
    """
    series = Series.of(candles)
    side = F.col("cross_fast_medium")
    future_col = f"close_after{horizon}"
    features = {
        "intercept": F.lit(True),
        "regime": F.col("regime") == side,
        "timing": passes("timing_ok", side),
        "conviction": passes("conviction", side),
    }
    is_success = F.signum(F.col(future_col) - F.col("close")) == side
    counts = (
        compute_signals(
            series, params, LaterCloses([horizon]), also=[future_col], where=side != 0
        )
        .dropna(subset=future_col)
        .select(*alias_columns(features), is_success.alias("success"))
        .groupBy(*features)
        .agg(F.count("*"), F.count_if("success"))
        .collect()
    )
    table = np.array(sorted(counts), dtype=float).reshape(-1, len(features) + 2)
    design_matrix = table[:, :-2]
    trials = table[:, -2]
    successes = table[:, -1]
    weights = fit_ridge_logistic(design_matrix, trials, successes)
    rows = zip(
        features,
        (trials @ design_matrix).astype(int).tolist(),
        weights.tolist(),
        strict=True,
    )
    schema = "feature string, example_count bigint, weight double"
    return create_small_df(series.rows.sparkSession, list(rows), schema)


def fit_ridge_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimize total log loss plus half the weights' squared L2 norm with damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MOST_STEPS):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (trials * probs - successes) + weights
        hessian = (features.T * trials * probs * (1 - probs)) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).sum()
        weights -= step / max(1.0, step_norm)
        if step_norm < _SMALLEST_STEP:
            return weights
    raise RuntimeError(f"the weights have not settled in {_MOST_STEPS} steps")
