"""Market-wide screens: crossovers, latest indicator values, breadth and trend periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.indicators import Crosses, NextBar
from chandlery.operators.candles import get_daily_last_rows, filter_tradable
from chandlery.operators.indicators import with_indicators
from chandlery.operators.ordering import latest_rows
from chandlery.operators.series import Series
from chandlery.operators.strategy import (
    compute_sparse_signals,
    build_indicator_families,
    regime,
)
from chandlery.parameters import DEFAULT_PARAMS, StrategyParams
from chandlery.schema import KEY_COLUMNS

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def find_golden_death_crosses(
    averages: DataFrame, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return the bars of a `Crosses` DataFrame where the medium SMA crosses the slow SMA.

    `kind` is `golden` for an upward cross and `death` for a downward cross.
    """
    cross = F.col("cross_medium_slow")
    kind = F.when(cross == 1, "golden").otherwise("death")
    return averages.where(cross != 0).select(
        *KEY_COLUMNS, kind.alias("kind"), f"sma{params.medium}"
    )


def get_latest_indicators(
    candles: DataFrame | Series, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return the indicators, regime and signal for each symbol's latest tradable bar."""
    sma_cols = [f"sma{length}" for length in dict.fromkeys(params.sma_rolls)]
    indicators = compute_sparse_signals(candles, params, also=sma_cols).select(
        *KEY_COLUMNS,
        "close",
        *sma_cols,
        "rsi",
        "signal_bb",
        "vsa_momentum",
        "regime",
        "entry_signal",
    )
    last_signal_ts = F.max(F.when(F.col("entry_signal") != 0, F.col("timestamp")))
    return latest_rows(
        indicators, ["symbol"], "timestamp", last_signal_ts=last_signal_ts
    )


def compute_market_breadth(
    candles: DataFrame | Series, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Count symbols closing each day in an uptrend, overbought, oversold or outside their bands."""
    indicator_cols = ("signal_medium_slow", "rsi", "signal_bb")
    bars = with_indicators(
        filter_tradable(candles),
        *build_indicator_families(params),
        columns=indicator_cols,
    )
    return (
        get_daily_last_rows(bars)
        .groupBy("bar_date")
        .agg(
            F.count("*").alias("symbol_count"),
            F.count_if(regime() == 1).alias("long_regime"),
            F.count_if(F.col("rsi") >= params.rsi_high).alias("overbought"),
            F.count_if(F.col("rsi") <= params.rsi_low).alias("oversold"),
            F.count_if(F.col("signal_bb") == -1).alias("above_band"),
            F.count_if(F.col("signal_bb") == 1).alias("below_band"),
        )
    )


def find_trend_periods(
    candles: DataFrame | Series, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return one row per contiguous regime period, with its bar count and price return."""
    series = filter_tradable(candles)
    columns = ("close", "signal_medium_slow", "cross_medium_slow", "next_ts")
    bars = with_indicators(
        series, Crosses(params.sma_rolls), NextBar(), columns=columns
    )
    is_period_start = ~F.col("cross_medium_slow").eqNullSafe(0)
    price_ratio = F.max_by("close", "timestamp") / F.min_by("close", "timestamp")
    return (
        series.running_maxima(
            bars, start_ts=F.when(is_period_start, F.col("timestamp"))
        )
        .groupBy("symbol", "start_ts")
        .agg(
            F.max("timestamp").alias("end_ts"),
            F.max(regime()).alias("regime"),
            F.count("*").alias("bar_count"),
            (price_ratio - 1).alias("price_return"),
            F.bool_or(F.isnull("next_ts")).alias("ongoing"),
        )
    )


def estimate_indicator_quantiles(
    bars: DataFrame | Series,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    params: StrategyParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Compute approximate percentiles of each symbol's RSI, intensity and momentum."""
    measures = ("rsi", "intensity", "vsa_momentum")
    probabilities = [percentile / 100 for percentile in percentiles]
    quantile_aggs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in measures
    ]
    return (
        with_indicators(bars, *build_indicator_families(params), columns=measures)
        .groupBy("symbol")
        .agg(F.array(*quantile_aggs).alias("sketches"))
        .select("symbol", F.inline("sketches"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("place")])
        .select("symbol", "measure", "pct", "value_count", "estimate")
    )
