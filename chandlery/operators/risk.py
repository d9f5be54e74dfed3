"""Risk metrics for accounts and trades: drawdowns, excursions and risk-adjusted returns."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.columns import alias_columns
from chandlery.operators.candles import get_daily_last_rows
from chandlery.operators.joins import lookup
from chandlery.operators.series import Series
from chandlery.operators.trades import accounts
from chandlery.parameters import DEFAULT_CAPITAL
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import materialize

# Tolerance for matching a peak or trough, so rounding error cannot shift its timestamp.
_VALUE_TOLERANCE = 1e-4
_MIN_DIVISOR = 1e-9
_TRADING_DAYS_PER_YEAR = 365


def compute_max_drawdowns(
    signals: DataFrame | Series, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Compute each symbol's maximum absolute and relative drawdown, with peak and trough times."""
    series = Series.of(signals)
    value, peak = F.col("value"), F.col("peak")
    curve = series.running_maxima(accounts(series, capital), peak=value)
    curve = materialize(curve.select(*KEY_COLUMNS, "value", "peak"))

    drawdown = peak - value
    drawdown_aggs = {
        "max_drawdown": F.max(drawdown),
        "max_drawdown_ratio": F.max(drawdown / peak),
    }
    troughs = (
        lookup(curve, curve.groupBy("symbol").agg(*alias_columns(drawdown_aggs)))
        .where(drawdown >= F.col("max_drawdown") - _VALUE_TOLERANCE)
        .groupBy("symbol", *drawdown_aggs)
        .agg(F.min("timestamp").alias("trough_ts"), F.min(peak).alias("fallen_from"))
    )
    return (
        lookup(curve, troughs)
        .where(value >= F.col("fallen_from") - _VALUE_TOLERANCE)
        .groupBy("symbol", *drawdown_aggs)
        .agg(F.min("timestamp").alias("peak_ts"), F.min("trough_ts").alias("trough_ts"))
    )


def compute_excursions(ledger: DataFrame) -> DataFrame:
    """Compute each closed trade's best and worst PnL, when each first occurred, and bars held."""
    profit = F.coalesce("pnl", "unrealised")
    timestamp = F.col("timestamp")
    return (
        ledger.where("position != 0 OR is_exit")
        .groupBy("symbol", "entry_ts")
        .agg(
            F.max(timestamp).alias("exit_ts"),
            F.max("pnl").alias("pnl"),
            F.max(profit).alias("best_pnl"),
            F.min_by(timestamp, F.struct(-profit, timestamp)).alias("best_ts"),
            F.min(profit).alias("worst_pnl"),
            F.min_by(timestamp, F.struct(profit, timestamp)).alias("worst_ts"),
            (F.count("*") - 1).alias("bars_held"),
        )
        .where("pnl IS NOT NULL")
    )


def compute_daily_profits(
    accounts: DataFrame, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Compute the change in value (`profit`) and `is_first_day` for each symbol and day with a bar.

    Window partitions hold one row per day, so their size is independent of the bar interval.
    """
    previous_value = F.lag("value").over(
        Window.partitionBy("symbol").orderBy("bar_date")
    )
    return get_daily_last_rows(accounts.select(*KEY_COLUMNS, "value")).select(
        "symbol",
        "bar_date",
        (F.col("value") - F.coalesce(previous_value, F.lit(capital))).alias("profit"),
        previous_value.isNull().alias("is_first_day"),
    )


def compute_risk_ratios(
    accounts: DataFrame, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Compute mean daily return, volatility, and annualized Sharpe and Sortino ratios per symbol."""
    daily_return = F.col("profit") / capital
    downside_return = F.least(daily_return, F.lit(0.0))
    mean = F.avg(daily_return)
    volatility = F.stddev_samp(daily_return)

    def compute_annualized_ratio(risk: Column) -> Column:
        return F.when(
            risk >= _MIN_DIVISOR, mean / risk * math.sqrt(_TRADING_DAYS_PER_YEAR)
        )

    return (
        compute_daily_profits(accounts, capital)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("day_count"),
            mean.alias("mean_return"),
            volatility.alias("volatility"),
            compute_annualized_ratio(volatility).alias("sharpe"),
            compute_annualized_ratio(
                F.sqrt(F.avg(downside_return * downside_return))
            ).alias("sortino"),
        )
    )
