"""Queries that run a streaming job until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.times import timestamp_literal
from chandlery.queries import common
from chandlery.scratch import new_scratch_path
from chandlery.sources.inputs import build_input_glob, read_input_stream
from chandlery.sources.landing import land_pages, stream_pages
from chandlery.streaming import candles, pages, signals, trading
from chandlery.streaming.runner import StreamingJob


def catch_up_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Q1 2026 candles from the landing directory into a new store and return its contents.

    Pages fetched before February land first. The job ingests them and terminates, then is
    restarted once the remaining pages have landed.
    """
    store = common.create_empty_store(spark)
    landing_dir = new_scratch_path(spark)
    job_dir = new_scratch_path(spark)
    is_before_cutoff = F.col("fetched_at") < timestamp_literal(common.CUTOFF_TS)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        land_pages(common.pages(spark, data_dir).where(batch_filter), landing_dir)
        job = pages.catch_up(
            stream_pages(spark, landing_dir), job_dir, store, common.FIRST_QUARTER
        )
        job.query.awaitTermination()
    return store.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of failed pages, empty responses and entries in the page feed."""
    return _run_stream_to_completion(
        spark, data_dir, "kline_pages", pages.follow_feed_health
    )


def stream_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the golden and death crosses after applying all late-arriving and corrected candles."""
    return _run_stream_to_completion(
        spark, data_dir, "bronze_candles", candles.follow_crosses
    )


def stream_latest_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest RSI, Bollinger Band signal and VSA momentum."""
    return _run_stream_to_completion(
        spark, data_dir, "bronze_candles", candles.follow_screen
    )


def stream_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strategy on the candle stream and return its trade log. Past decisions are never revised."""
    input_glob = build_input_glob(data_dir, "bronze_candles")
    return trading.trade_live(spark, input_glob, new_scratch_path(spark)).result()


def stream_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into daily candles, deduplicating repeated and corrected bars."""
    return _run_stream_to_completion(
        spark, data_dir, "bronze_candles", candles.follow_daily_candles
    )


def stream_store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest row ID, first and last timestamps, and next load start time."""
    return _run_stream_to_completion(
        spark, data_dir, "bronze_candles", candles.follow_coverage
    )


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's open position and cash after applying the external signal feed."""
    return _run_stream_to_completion(
        spark, data_dir, "signal_feed", signals.follow_accounts
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_job: Callable[[DataFrame, str], StreamingJob],
) -> DataFrame:
    return start_job(
        read_input_stream(spark, data_dir, table_name), new_scratch_path(spark)
    ).result()
