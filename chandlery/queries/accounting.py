"""Trade accounting queries over an external strategy's signal feed."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators import (
    allocation,
    bootstrap,
    fills,
    portfolio,
    risk,
    statistics,
    trades,
)
from chandlery.queries.common import read_feed_signals, read_raw_candles
from chandlery.schema import KEY_COLUMNS


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and its size after each bar."""
    holdings_df = trades.to_holdings(_build_ledger(spark, data_dir))
    return holdings_df.select(
        *KEY_COLUMNS, "close", "regime", "position", "entry_price", "qty"
    )


def position_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side, price and quantity of each entry."""
    entries_df = _build_event_ledger(spark, data_dir).where("is_entry")
    return entries_df.selectExpr(
        "symbol", "entry_ts", "position AS side", "entry_price", "qty"
    )


def closed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round-trip trade with its PnL and return."""
    return trades.extract_closed_trades(_build_event_ledger(spark, data_dir))


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per buy, short, sell or cover."""
    return trades.trade_log(_build_event_ledger(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's account, marked to market at every bar."""
    return _build_accounts(spark, data_dir).select(
        *KEY_COLUMNS, "cash", "unrealised", "value"
    )


def trade_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's final cash and win/loss statistics."""
    return statistics.summary(_build_event_ledger(spark, data_dir), ["symbol"])


def trading_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net PnL after trading costs of 0, 5, 10 and 25 basis points."""
    return statistics.compute_net_pnl(closed_trades(spark, data_dir))


def fill_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-trade slippage from filling at the exchange's next open, not the feed's close."""
    return fills.slippage(
        closed_trades(spark, data_dir), read_raw_candles(spark, data_dir)
    )


def pnl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate realised PnL by symbol, month and side, with subtotals."""
    return statistics.compute_pnl_rollup(closed_trades(spark, data_dir))


def expectancy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean PnL per trade with its 95% bootstrap confidence interval."""
    return bootstrap.bootstrap_expectancy_interval(closed_trades(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each symbol's equity curve."""
    return risk.compute_max_drawdowns(read_feed_signals(spark, data_dir))


def trade_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's maximum favourable and adverse excursions."""
    return risk.compute_excursions(_build_ledger(spark, data_dir))


def risk_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean daily return, volatility, and Sharpe and Sortino ratios."""
    return risk.compute_risk_ratios(_build_accounts(spark, data_dir))


def portfolio_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total daily equity across all accounts."""
    return portfolio.compute_daily_equity(_build_accounts(spark, data_dir))


def concurrent_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of concurrent open positions and the capital committed to them."""
    return portfolio.exposure(_build_event_ledger(spark, data_dir))


def capital_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the trades accepted under a limit of five concurrent positions."""
    return allocation.allocate_trades(
        trades.extract_all_trades(_build_event_ledger(spark, data_dir))
    )


def _build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.build_ledger(read_feed_signals(spark, data_dir))


def _build_event_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.build_ledger(
        trades.filter_change_points(read_feed_signals(spark, data_dir))
    )


def _build_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.accounts(read_feed_signals(spark, data_dir))
