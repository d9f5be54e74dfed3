"""Strategy analysis: each filter layer's contribution, and performance by symbol and timeframe."""

import operator
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.numbers import rounded
from chandlery.indicators import LaterCloses
from chandlery.operators.candles import resample
from chandlery.operators.ordering import with_running_totals
from chandlery.operators.series import Series
from chandlery.operators.statistics import summarize_by_group
from chandlery.operators.strategy import (
    FILTER_LAYERS,
    compute_sparse_signals,
    entry_signal,
    passes,
    build_event_ledger,
    compute_signals,
)
from chandlery.operators.trades import build_ledger
from chandlery.parameters import DEFAULT_CAPITAL, DEFAULT_PARAMS, StrategyParams
from chandlery.scratch import materialize

# Filter layers enabled in each ablation variant.
_ABLATIONS = {
    "full": FILTER_LAYERS,
    "no_timing": ("trigger", "conviction"),
    "no_conviction": ("trigger", "timing_ok"),
    "sma_only": ("trigger",),
}


def compute_signal_funnel(
    candles: DataFrame | Series, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Count the triggers that pass each filter layer and open a position, per symbol and side."""
    series = Series.of(candles)
    side = F.col("side")
    stages = {
        "triggers": passes("trigger", side),
        "in_regime": F.col("regime") == side,
        "timed": passes("timing_ok", side),
        "convinced": passes("conviction", side),
        "entered": F.col("is_entry"),
    }
    stage_counts = map(F.count_if, accumulate(stages.values(), operator.and_))
    return (
        build_ledger(series.derive(compute_sparse_signals(series, params)))
        .withColumn("side", F.explode(F.lit([1, -1])))
        .groupBy("symbol", "side")
        .agg(
            *(
                count.alias(name)
                for name, count in zip(stages, stage_counts, strict=True)
            )
        )
    )


def compute_forward_returns(
    candles: DataFrame | Series,
    horizons: Sequence[int] = (1, 6, 24),
    params: StrategyParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Summarize forward returns by signal kind and horizon, with `any_bar` as the baseline."""
    cross, band, entry = map(F.col, ("cross_medium_slow", "signal_bb", "entry_signal"))
    signal_kinds = F.array(
        F.lit("any_bar"),
        F.when(cross == 1, "golden").when(cross == -1, "death"),
        F.when(band == 1, "below_band").when(band == -1, "above_band"),
        F.when(entry == 1, "long_entry").when(entry == -1, "short_entry"),
    )
    future_close_cols = {horizon: f"close_after{horizon}" for horizon in horizons}
    forward_returns = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            (F.col(close_col) / F.col("close") - 1).alias("move"),
        )
        for horizon, close_col in future_close_cols.items()
    ]
    return (
        compute_signals(
            candles,
            params,
            LaterCloses(horizons),
            also=list(future_close_cols.values()),
        )
        .withColumn("kind", F.explode(signal_kinds))
        .select("kind", F.inline(F.array(*forward_returns)))
        .where("kind IS NOT NULL AND move IS NOT NULL")
        .groupBy("kind", "horizon")
        .agg(
            F.count("*").alias("bar_count"),
            F.avg("move").alias("mean_return"),
            F.stddev_samp("move").alias("std_return"),
            (F.count_if(F.col("move") > 0) / F.count("*")).alias("up_share"),
        )
    )


def build_leaderboard(
    candles: DataFrame | Series, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Rank all symbols by the strategy's excess return over buy-and-hold.

    Open positions are marked to market at the symbol's last close.
    """
    profit = F.zeroifnull(F.sum("pnl")) + F.max_by("unrealised", "timestamp")
    price_ratio = F.max_by("close", "timestamp") / F.min_by("close", "timestamp")
    returns = (
        build_event_ledger(candles, params, DEFAULT_CAPITAL)
        .groupBy("symbol")
        .agg(
            F.count("pnl").alias("total_trades"),
            (profit / DEFAULT_CAPITAL).alias("strategy_return"),
            (price_ratio - 1).alias("hold_return"),
        )
        .withColumn("excess_return", F.col("strategy_return") - F.col("hold_return"))
    )
    rank_order = [rounded(F.col("excess_return"), 9).desc(), "symbol"]
    ranked = with_running_totals(returns, rank_order, place=F.lit(1))
    return ranked.select("symbol", "place", *returns.columns[1:])


def run_ablation(
    candles: DataFrame | Series,
    params: StrategyParams = DEFAULT_PARAMS,
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Summarize the full strategy and variants with the timing and/or conviction layer disabled.

    Indicators are computed once, and each `variant` is then backtested with its own accounts.
    """
    series = Series.of(candles)
    variants = [
        F.struct(
            F.lit(name).alias("variant"), entry_signal(filters).alias("entry_signal")
        )
        for name, filters in _ABLATIONS.items()
    ]
    signals = compute_sparse_signals(series, params).select(
        *series.partition, "timestamp", "close", "regime", F.inline(F.array(*variants))
    )
    events = build_ledger(series.derive(signals, extra_keys=["variant"]), capital)
    return summarize_by_group(events, "variant", list(_ABLATIONS), capital)


def compare_intervals(
    bars: DataFrame,
    intervals: Sequence[str] = ("1h", "4h", "1d"),
    params: StrategyParams = DEFAULT_PARAMS,
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Resample the bars to each interval and return its strategy summary and bar count."""
    resampled = materialize(
        resample(bars, intervals).where("close > 0").drop("open", "bar_count")
    )
    events = build_event_ledger(
        Series.of(resampled, keys=("symbol", "bar_interval")), params, capital
    )
    summaries = summarize_by_group(events, "bar_interval", intervals, capital)
    return summaries.join(
        resampled.groupBy("bar_interval").count(), "bar_interval", "left"
    ).select(
        "bar_interval", F.zeroifnull("count").alias("bar_count"), *summaries.columns[1:]
    )
