"""Queries that read, validate and transform the raw candle store."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators import coverage, paging
from chandlery.operators.candles import coerce_numbers, with_bar_index
from chandlery.plans import maintenance
from chandlery.queries.common import (
    create_empty_store,
    read_raw_candles,
    read_stored_bars,
)
from chandlery.schema import KEY_COLUMNS, OHLCV_COLUMNS
from chandlery.scratch import new_scratch_path


def coerce_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with their OHLCV strings cast to numbers."""
    return coerce_numbers(read_raw_candles(spark, data_dir)).select(
        "row_id", *KEY_COLUMNS, *OHLCV_COLUMNS
    )


def candle_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's typed, deduplicated bars, indexed in timestamp order."""
    return with_bar_index(read_stored_bars(spark, data_dir)).select(
        *KEY_COLUMNS, "bar_index", *OHLCV_COLUMNS
    )


def compact_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw store into a typed table and return deduplication statistics."""
    return maintenance.compact_raw(
        create_empty_store(spark), read_raw_candles(spark, data_dir)
    )


def candle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid bars to separate tables and return one row per rule violation."""
    return maintenance.validate_raw(
        read_raw_candles(spark, data_dir), new_scratch_path(spark)
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-symbol and global high-water marks for the next incremental load."""
    return coverage.get_high_water_marks(read_raw_candles(spark, data_dir))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's stored time series."""
    return coverage.gaps(read_stored_bars(spark, data_dir))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page requests needed to backfill gaps in the stored candles."""
    return paging.build_repair_requests(candle_gaps(spark, data_dir))


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to four-hour and daily candles, write one table per interval and read them back."""
    raw = read_raw_candles(spark, data_dir)
    resampled = maintenance.derive_intervals(raw, new_scratch_path(spark), ("4h", "1d"))
    return resampled.withColumnRenamed("timestamp", "bucket_start")


def approx_store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of symbols and bars per day, per month and overall."""
    return coverage.estimate_coverage(read_raw_candles(spark, data_dir))
