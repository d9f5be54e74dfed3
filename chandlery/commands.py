"""Load market candles, screen them with technical indicators and backtest a strategy on them."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators import coverage, paging
from chandlery.operators.candles import filter_symbols
from chandlery.operators.statistics import summarize_by_group
from chandlery.operators.sweep import (
    compute_sweep_trades,
    parse_valid_param_sets,
    select_walk_forward_params,
)
from chandlery.parameters import StrategyParams
from chandlery.plans import loading, maintenance, screener
from chandlery.plans.backtest import run_backtest, update_and_backtest, write_run_curves
from chandlery.plans.reports import count_rows
from chandlery.scratch import materialize
from chandlery.session import create_small_df
from chandlery.sources import inputs, landing
from chandlery.sources.exchange import download_pages
from chandlery.sources.snapshots import publish_snapshots
from chandlery.sources.sqlite import read_sqlite_candles
from chandlery.sources.store import CandleStore
from chandlery.streaming import candles, pages, signals, trading

# Live table name -> (landing directory stream reader, streaming job that updates the table).
LIVE_TABLES = {
    "feed-health": (landing.stream_pages, pages.follow_feed_health),
    "coverage": (landing.stream_candles, candles.follow_coverage),
    "crosses": (landing.stream_candles, candles.follow_crosses),
    "screen": (landing.stream_candles, candles.follow_screen),
    "daily-candles": (landing.stream_candles, candles.follow_daily_candles),
    "accounts": (landing.stream_signals, signals.follow_accounts),
}


def download(spark: SparkSession, options: Namespace) -> DataFrame:
    """Download a time range from the exchange into the landing directory."""
    requests_df = paging.build_range_requests(
        spark, options.symbols, options.interval, options.start, options.end
    )
    responses_df = materialize(download_pages(requests_df, options.endpoint))
    landing.land_pages(responses_df, options.landing)
    return responses_df.groupBy("symbol", "http_status").count()


def import_candles(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the store with the bars from a raw, append-only candle table."""
    return maintenance.compact_raw(
        _open_store(spark, options), _read_raw_candles(spark, options)
    )


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load landed pages up to the end of a time range, and report the store's coverage."""
    return loading.load_history(*_build_load_arguments(spark, options))


def load_ranges(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load every requested range from landed pages, and report the result of each request."""
    requests_df = spark.read.schema(inputs.FETCH_REQUESTS_SCHEMA).parquet(
        options.requests
    )
    pages_df = landing.read_pages(spark, options.landing)
    return loading.load_requests(
        requests_df, pages_df, options.store, options.page_size
    )


def update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append the next page of candles after each symbol's high-water mark."""
    if options.shared_mark:
        return loading.load_next_page_after_shared_mark(
            *_build_load_arguments(spark, options)
        )
    return count_rows(
        bars_added=loading.load_next_page(*_build_load_arguments(spark, options))
    )


def fill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill every landed candle that is missing from the store, regardless of age."""
    return loading.backfill_gaps(*_build_load_arguments(spark, options))


def correct(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert landed candles into the store, replacing those that were corrected."""
    return (
        loading.apply_corrections(*_build_load_arguments(spark, options))
        .groupBy("outcome")
        .count()
    )


def catch_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stream landed pages into the store, resuming from the last checkpoint."""
    store = _open_store(spark, options)
    pages_stream = landing.stream_pages(spark, options.landing)
    job = pages.catch_up(
        pages_stream, options.out, store, _build_selection(options), options.every
    )
    job.query.awaitTermination()
    return store.coverage()


def holes(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the page requests needed to backfill gaps in the store."""
    return paging.build_repair_requests(
        coverage.gaps(_read_stored_candles(spark, options))
    )


def marks(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the bar count and the first and last timestamp for each stored symbol."""
    return filter_symbols(_open_store(spark, options).coverage(), options.symbols)


def adopt(spark: SparkSession, options: Namespace) -> DataFrame:
    """Seed the store's high-water marks from a raw candle table, without importing it."""
    store = _open_store(spark, options)
    store.continue_after(_read_raw_candles(spark, options))
    return store.last_times()


def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact the store into large files, and list the superseded directories."""
    _open_store(spark, options).compact()
    return superseded(spark, options)


def superseded(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the directories that the store no longer needs."""
    superseded_paths = _open_store(spark, options).superseded_paths()
    return create_small_df(spark, [(path,) for path in superseded_paths], "path string")


def families(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write one table per indicator family, bucketed so that they join without a shuffle."""
    candles_df = _read_stored_candles(spark, options)
    return screener.write_indicator_tables(
        candles_df, options.out, _build_strategy_params(options), options.buckets
    )


def screen(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export the data for the moving average, Bollinger Band, RSI and volume spread charts."""
    return screener.export_charts(
        _read_stored_candles(spark, options),
        options.out,
        params=_build_strategy_params(options),
    )


def extend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update an indicator table with the bars stored since its last run."""
    bars_added = screener.append_new_indicators(
        _read_stored_candles(spark, options),
        options.out,
        _build_strategy_params(options),
    )
    return count_rows(bars_added=bars_added)


def backtest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backtest the strategy on the store, and write its equity, trades, trade log and summary."""
    candles_df = _read_stored_candles(spark, options)
    return run_backtest(
        candles_df,
        options.out,
        options.symbols,
        options.capital,
        _build_strategy_params(options),
    )


def curves(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the daily equity curve for each requested run."""
    runs_df = spark.read.schema(inputs.BACKTEST_RUNS_SCHEMA).parquet(options.runs)
    return write_run_curves(
        runs_df,
        _read_stored_candles(spark, options),
        options.out,
        _build_strategy_params(options),
    )


def run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load landed pages, then backtest the strategy on the whole store."""
    store, pages_df, candle_filter = _build_load_arguments(spark, options)
    return update_and_backtest(
        store,
        pages_df,
        options.out,
        candle_filter,
        options.capital,
        _build_strategy_params(options),
    )


def sweep(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a parameter sweep, and write its trades, summaries and walk-forward selections."""
    param_sets = parse_valid_param_sets(
        spark.read.schema(inputs.PARAMETER_SETS_SCHEMA).parquet(options.sets)
    )
    candles_df = _read_stored_candles(spark, options)
    trades_df = publish_snapshots(
        options.out,
        trades=compute_sweep_trades(candles_df, param_sets, options.capital),
    )["trades"]
    return publish_snapshots(
        options.out,
        summaries=summarize_by_group(
            trades_df, "param_id", list(param_sets), options.capital
        ),
        walk_forward=select_walk_forward_params(trades_df, candles_df),
    )["summaries"]


def follow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the streaming job that updates a live table from a landing directory."""
    read_stream, start_job = LIVE_TABLES[options.table]
    return start_job(
        read_stream(spark, options.landing), options.out, options.every
    ).result()


def trade(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the strategy live on candles from a landing directory, logging each trade event once."""
    return trading.trade_live(
        spark,
        options.landing,
        options.out,
        options.every,
        _build_strategy_params(options),
        options.capital,
    ).result()


def _open_store(spark: SparkSession, options: Namespace) -> CandleStore:
    return CandleStore(spark, options.store, options.interval, options.period)


def _read_raw_candles(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.source.endswith((".db", ".sqlite")):
        return read_sqlite_candles(spark, options.source)
    return spark.read.schema(inputs.RAW_CANDLES_SCHEMA).parquet(options.source)


def _read_stored_candles(spark: SparkSession, options: Namespace) -> DataFrame:
    store = _open_store(spark, options)
    if not store.exists():
        raise FileNotFoundError(f"no candles at {store.path}")
    return filter_symbols(store.read(), options.symbols)


def _build_selection(options: Namespace) -> loading.CandleFilter:
    return loading.CandleFilter(options.symbols, options.start, options.end)


def _build_load_arguments(
    spark: SparkSession, options: Namespace
) -> tuple[CandleStore, DataFrame, loading.CandleFilter]:
    return (
        _open_store(spark, options),
        landing.read_pages(spark, options.landing),
        _build_selection(options),
    )


def _build_strategy_params(options: Namespace) -> StrategyParams:
    return StrategyParams.from_record(vars(options))
