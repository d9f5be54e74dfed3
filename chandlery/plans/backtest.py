"""Jobs that backtest the strategy on stored candles and write the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.candles import (
    to_candle_series,
    filter_symbols,
    filter_tradable,
)
from chandlery.operators.chunking import CHUNK_COLUMNS
from chandlery.operators.joins import lookup
from chandlery.operators.runs import (
    compute_daily_curves,
    build_run_legs,
    filter_valid_runs,
)
from chandlery.operators.statistics import summary
from chandlery.operators.strategy import build_signal_series, build_event_ledger
from chandlery.operators.trades import (
    accounts,
    extract_all_trades,
    extract_closed_trades,
    trade_log,
)
from chandlery.parameters import DEFAULT_CAPITAL, DEFAULT_PARAMS, StrategyParams
from chandlery.plans.loading import ALL_CANDLES, CandleFilter, load_history
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import materialize, staging_area
from chandlery.session import create_small_df
from chandlery.sources.inputs import BACKTEST_RUNS_SCHEMA
from chandlery.sources.snapshots import publish_snapshots
from chandlery.sources.store import CandleStore


def run_backtest(
    candles: DataFrame,
    output_dir: str,
    symbols: Sequence[str] | None = None,
    capital: float = DEFAULT_CAPITAL,
    params: StrategyParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Backtest every symbol from a flat position and return a summary of all closed trades.

    Writes `equity` (each symbol's account after every bar), `trades`, `trade_log` and `summary`.
    Each is derived from a previously written table, which keeps them consistent.

    With `symbols`, one account trades them in order and carries its cash forward; a symbol listed
    twice gets two legs. Trades and events then include their leg's index in `place`, and
    `chained_equity` has that account's value after every bar.
    """
    with staging_area(candles.sparkSession):
        signals = build_signal_series(
            to_candle_series(filter_symbols(candles, symbols)), params
        )
        equity = publish_snapshots(
            output_dir, equity=accounts(signals, capital).drop(*CHUNK_COLUMNS)
        )["equity"]
        outputs = {
            "trades": extract_closed_trades(equity, capital),
            "trade_log": trade_log(equity),
        }
        if symbols is not None:
            outputs = _expand_outputs_by_leg(equity, outputs, symbols, capital)
        tables = publish_snapshots(output_dir, **outputs)
    return publish_snapshots(
        output_dir, summary=summary(tables["trades"], capital=capital)
    )["summary"]


def write_run_curves(
    runs: DataFrame,
    candles: DataFrame,
    output_dir: str,
    params: StrategyParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Write and return `run_curves`, the daily equity curve of every requested run.

    Only symbols referenced by a run are backtested, once each.
    """
    with staging_area(candles.sparkSession):
        run_symbols = (
            filter_valid_runs(runs)
            .select(F.explode("symbols").alias("symbol"))
            .distinct()
        )
        signals = build_signal_series(
            to_candle_series(lookup(candles, run_symbols)), params
        )
        return publish_snapshots(
            output_dir, run_curves=compute_daily_curves(runs, accounts(signals))
        )["run_curves"]


def update_and_backtest(
    store: CandleStore,
    pages: DataFrame,
    output_dir: str,
    selection: CandleFilter = ALL_CANDLES,
    capital: float = DEFAULT_CAPITAL,
    params: StrategyParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Update the store, then backtest the full history of the selected symbols.

    Writes `trades` and `trade_log`. Returns each symbol's bar count, results and final position.
    """
    load_history(store, pages, selection)
    bars = filter_tradable(filter_symbols(store.read(), selection.symbols))
    with staging_area(store.spark):
        events = materialize(build_event_ledger(bars, params, capital))
        tables = publish_snapshots(
            output_dir,
            trades=extract_all_trades(events, capital),
            trade_log=trade_log(events),
        )

    results = (
        tables["trades"]
        .groupBy("symbol")
        .agg(
            F.count("pnl").alias("total_trades"),
            F.sum("pnl").alias("realised_pnl"),
            F.max(F.when(F.isnull("exit_ts"), F.col("side"))).alias("final_position"),
        )
    )
    return (
        bars.bars()
        .groupBy("symbol")
        .agg(F.count("*").alias("bar_count"), F.max("timestamp").alias("last_ts"))
        .join(results, "symbol", "left")
        .fillna(0)
    )


def _expand_outputs_by_leg(
    equity: DataFrame,
    outputs: dict[str, DataFrame],
    symbols: Sequence[str],
    capital: float,
) -> dict[str, DataFrame]:
    """Repeat the outputs per leg and add `chained_equity`. `symbols` bounds the broadcast size."""
    run = create_small_df(
        equity.sparkSession, [(0, list(symbols), float(capital))], BACKTEST_RUNS_SCHEMA
    )
    legs = F.broadcast(materialize(build_run_legs(run, equity, traded_with=capital)))
    chained_equity = equity.join(legs, "symbol").selectExpr(
        "place",
        *KEY_COLUMNS,
        "opening_cash",
        "opening_cash + (realised + unrealised) AS value"
    )
    return {"chained_equity": chained_equity} | {
        name: df.join(legs, "symbol").select("place", *df.columns)
        for name, df in outputs.items()
    }
