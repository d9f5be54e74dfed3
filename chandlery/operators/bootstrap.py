"""Bootstrap confidence interval for the mean profit per trade, to assess its significance."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import sum_of
from chandlery.scratch import materialize

# A Poisson weight with mean 1 exceeds this less than once in 10**14 draws.
_MAX_POISSON_WEIGHT = 16


def bootstrap_expectancy_interval(
    trades: DataFrame, confidence: float = 0.95, resamples: int = 2_000, seed: int = 0
) -> DataFrame:
    """Compute the mean profit of the closed `trades` and its bootstrap percentile interval.

    Uses the Poisson bootstrap: each resample weights every trade by a Poisson count derived from a
    hash of the trade's key (Chamandy et al., "Estimating Uncertainty for Massive Data Streams",
    2012). Each task pre-aggregates its trades to one row per resample, so the method and the result
    are the same at any scale and under any partitioning.
    """
    trade_hash = F.xxhash64("symbol", "entry_ts", F.lit(seed)).alias("identity")
    trades = materialize(trades.select(trade_hash, "pnl"))
    trade_count, min_pnl, max_pnl = trades.agg(
        F.count("*"), F.min("pnl"), F.max("pnl")
    ).first()

    is_resampled = F.col("resample") > 0
    tail_prob = (1 - confidence) / 2
    means = (
        trades.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("draw", F.xxhash64("identity", "resample"))
        .withColumn(
            "weight", F.when(is_resampled, _sample_poisson(F.col("draw"))).otherwise(1)
        )
        .groupBy("resample")
        .agg(F.try_divide(F.sum(F.expr("weight * pnl")), F.sum("weight")).alias("mean"))
    )
    estimates = {
        "expectancy": F.max(F.when(~is_resampled, F.col("mean"))),
        "ci_low": F.percentile(F.when(is_resampled, F.col("mean")), tail_prob),
        "ci_high": F.percentile(F.when(is_resampled, F.col("mean")), 1 - tail_prob),
    }
    clamped_estimates = [
        F.least(
            F.greatest(_round_significant_digits(estimate), F.lit(min_pnl)),
            F.lit(max_pnl),
        ).alias(name)
        for name, estimate in estimates.items()
    ]
    return means.agg(
        F.lit(trade_count).cast("long").alias("total_trades"), *clamped_estimates
    )


def _sample_poisson(draw: Column) -> Column:
    """Convert a uniform 64-bit integer to a Poisson(1) count by inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_WEIGHT)
    )
    return sum_of((draw > int((prob - 0.5) * 2**64)).cast("int") for prob in cdf)


def _round_significant_digits(value: Column) -> Column:
    """Round `value` to 12 significant digits, dropping those that depend on summation order."""
    return F.format_string("%.11e", value).try_cast("double")
