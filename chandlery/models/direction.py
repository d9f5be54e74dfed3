"""Logistic regression on the current indicators to predict whether the next close is higher."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import sum_of
from chandlery.functions.numbers import clamp
from chandlery.functions.times import timestamp_literal
from chandlery.indicators import NextBar
from chandlery.operators.series import Series
from chandlery.operators.strategy import compute_signals
from chandlery.parameters import DEFAULT_PARAMS, StrategyParams
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import materialize
from chandlery.sources.snapshots import SnapshotStore

_INDICATORS = (
    "signal_fast_medium",
    "rsi",
    "signal_bb",
    "spread_z",
    "volume_z",
    "vsa_momentum",
    "close_loc",
)
FEATURES = ("regime", *_INDICATORS)


def build_direction_examples(
    candles: DataFrame | Series, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return tradable bars with all `FEATURES` and a next bar, adding `next_ts` and `went_up`."""
    return (
        compute_signals(
            candles, params, NextBar(), also=[*_INDICATORS, "next_ts", "next_close"]
        )
        .withColumn("close_loc", clamp(F.col("close_loc"), 0.0, 1.0))
        .selectExpr(*KEY_COLUMNS, *FEATURES, "next_ts", "next_close > close AS went_up")
        .dropna()
    )


@dataclass(frozen=True)
class DirectionModel:
    """Logistic model of a price increase, with an intercept and a weight for each of `FEATURES`."""

    intercept: float = 0.0
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)

    @classmethod
    def train(cls, examples: DataFrame, most_steps: int = 1_000) -> Self:
        """Fit without regularization. If either class is missing, the model always predicts 0.5.

        Raises `RuntimeError` if the fit does not converge within `most_steps` iterations.
        """
        if examples.select("went_up").distinct().count() < 2:
            return cls()
        labelled = examples.withColumn("label", F.col("went_up").cast("double"))
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LogisticRegression(maxIter=most_steps).fit(
            assembler.transform(labelled)
        )
        if model.summary.totalIterations >= most_steps:
            raise RuntimeError(f"the weights have not settled in {most_steps} steps")
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    @classmethod
    def load(cls, table: SnapshotStore) -> Self:
        """Load a model written by `save`."""
        weights = dict(table.read().collect())
        return cls(weights["intercept"], tuple(weights[name] for name in FEATURES))

    def save(self, table: SnapshotStore) -> None:
        """Save the model as one row per feature, plus one for the intercept."""
        rows = [
            ("intercept", self.intercept),
            *zip(FEATURES, self.weights, strict=True),
        ]
        table.write_rows(rows, "feature string, weight double")

    def score(self, bars: DataFrame) -> DataFrame:
        """Add `prob_up` to bars that have the `FEATURES` columns."""
        coefficients = zip(FEATURES, self.weights, strict=True)
        log_odds = (
            sum_of(F.col(name) * weight for name, weight in coefficients)
            + self.intercept
        )
        return bars.withColumn("prob_up", 1 / (1 + F.exp(-log_odds)))


def train_and_score(
    candles: DataFrame | Series, cutoff: datetime, model_table: SnapshotStore
) -> DataFrame:
    """Train on outcomes known before `cutoff`, save the model, and score bars from `cutoff` on."""
    examples = materialize(build_direction_examples(candles))
    model = DirectionModel.train(
        examples.where(F.col("next_ts") < timestamp_literal(cutoff))
    )
    model.save(model_table)
    holdout = examples.where(F.col("timestamp") >= timestamp_literal(cutoff))
    return model.score(holdout).select(*KEY_COLUMNS, "went_up", "prob_up")
