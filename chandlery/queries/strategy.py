"""Queries that backtest and evaluate the four-layer strategy on the stored candles."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators import portfolio, research, statistics, sweep, trades
from chandlery.operators.strategy import (
    FLAG_COLUMNS,
    build_daily_signal_series,
    compute_single_layer,
    build_signal_series,
    build_event_ledger,
    compute_signals,
)
from chandlery.operators.value_at_risk import value_at_risk
from chandlery.plans import backtest
from chandlery.queries.common import (
    FIRST_QUARTER,
    land_and_read_pages,
    read_raw_candles,
    create_seeded_store,
    read_stored_bars,
)
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import new_scratch_path
from chandlery.sources.inputs import read_input


def regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long or short regime of each tradable bar (layer 1)."""
    return compute_single_layer(read_stored_bars(spark, data_dir), "regime")


def entry_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars where the fast moving average crosses the medium one (layer 2)."""
    return compute_single_layer(read_stored_bars(spark, data_dir), "trigger")


def timing_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether RSI and Bollinger Bands allow a long or short entry (layer 3)."""
    return compute_single_layer(read_stored_bars(spark, data_dir), "timing_ok")


def conviction_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether VSA momentum confirms a long or short entry (layer 4)."""
    return compute_single_layer(read_stored_bars(spark, data_dir), "conviction")


def entry_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four layers for each tradable bar, with an entry signal where they agree."""
    signals = compute_signals(read_stored_bars(spark, data_dir))
    return signals.select(
        *KEY_COLUMNS, "close", "regime", *FLAG_COLUMNS, "entry_signal"
    )


def strategy_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of the strategy's open and closed trades."""
    return trades.extract_all_trades(_build_strategy_events(spark, data_dir))


def strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backtest, write its equity, trades and trade log, and return the summary."""
    return backtest.run_backtest(
        read_raw_candles(spark, data_dir), new_scratch_path(spark)
    )


def final_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final cash (initial capital plus realised PnL) and closed trade count per symbol."""
    return _summarize_by_symbol(spark, data_dir, "final_cash")


def win_loss_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rate, average win and average loss per symbol."""
    return _summarize_by_symbol(spark, data_dir, "win_rate", "avg_win", "avg_loss")


def risk_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of average win to average loss per symbol."""
    return _summarize_by_symbol(spark, data_dir, "risk_reward")


def expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's expected profit per trade."""
    return _summarize_by_symbol(spark, data_dir, "expectancy")


def chained_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-bar equity curve of a single account that trades the symbols sequentially."""
    return portfolio.chained_equity(
        trades.accounts(build_signal_series(read_stored_bars(spark, data_dir)))
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily 95% value at risk and expected shortfall of the portfolio of open positions."""
    return value_at_risk(
        trades.build_ledger(
            build_daily_signal_series(read_stored_bars(spark, data_dir))
        )
    )


def backtest_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each requested backtest run, using that run's symbols and capital."""
    runs = read_input(spark, data_dir, "backtest_runs")
    return statistics.summarize_runs(runs, _build_strategy_events(spark, data_dir))


def backtest_run_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily equity curve of each requested run, trading its symbols sequentially."""
    runs = read_input(spark, data_dir, "backtest_runs")
    return backtest.write_run_curves(
        runs, read_raw_candles(spark, data_dir), new_scratch_path(spark)
    )


def load_and_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest Q1 2026, backtest the full stored history and return the results per symbol."""
    store = create_seeded_store(spark, data_dir)
    pages = land_and_read_pages(spark, data_dir)
    return backtest.update_and_backtest(
        store, pages, new_scratch_path(spark), FIRST_QUARTER
    )


def signal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triggers that pass each layer and those that open a position."""
    return research.compute_signal_funnel(read_stored_bars(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward return statistics per signal type at horizons of 1, 6 and 24 bars."""
    return research.compute_forward_returns(read_stored_bars(spark, data_dir))


def symbol_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by the strategy's excess return over buy-and-hold."""
    return research.build_leaderboard(read_stored_bars(spark, data_dir))


def layer_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full strategy with variants that disable the timing layer, the conviction layer or both."""
    return research.run_ablation(read_stored_bars(spark, data_dir))


def interval_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest summaries for hourly, four-hour and daily candles."""
    return research.compare_intervals(read_stored_bars(spark, data_dir).bars())


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a backtest summary for each valid parameter set. Invalid sets are logged."""
    param_sets = sweep.parse_valid_param_sets(
        read_input(spark, data_dir, "strategy_params")
    )
    return sweep.summarize_sweep(read_stored_bars(spark, data_dir), param_sets)


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each week, select the best parameter set over the previous four weeks and evaluate it on that week."""
    param_sets = sweep.parse_valid_param_sets(
        read_input(spark, data_dir, "strategy_params")
    )
    sweep_trades = sweep.compute_sweep_trades(
        read_stored_bars(spark, data_dir), param_sets
    )
    return sweep.select_walk_forward_params(
        sweep_trades, read_raw_candles(spark, data_dir)
    )


def _build_strategy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_event_ledger(read_stored_bars(spark, data_dir))


def _summarize_by_symbol(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    closed_trades = trades.extract_closed_trades(
        _build_strategy_events(spark, data_dir)
    )
    return statistics.summary(closed_trades, ["symbol"]).select(
        "symbol", "total_trades", *columns
    )
