"""Input readers and scratch outputs shared by the predefined queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators.candles import to_candle_series
from chandlery.operators.pages import deduplicate_pages
from chandlery.operators.series import Series
from chandlery.operators.trades import get_latest_feed_signals
from chandlery.plans.loading import CandleFilter
from chandlery.plans.maintenance import import_raw
from chandlery.scratch import new_scratch_path
from chandlery.sources.inputs import (
    underutilizes_cores,
    repartition_if_small,
    read_input,
)
from chandlery.sources.landing import land_pages, read_pages
from chandlery.sources.snapshots import SnapshotStore
from chandlery.sources.store import CandleStore
from chandlery.sources.table import AppendOnlyTable

# Time range requested by the loading queries.
FIRST_QUARTER = CandleFilter(start=datetime(2026, 1, 1), end=datetime(2026, 4, 1))
# Cutoff for queries that split the bars into an earlier and a later set.
CUTOFF_TS = datetime(2026, 2, 1)


def read_raw_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw candle table unchanged."""
    return read_input(spark, data_dir, "bronze_candles")


def read_stored_bars(spark: SparkSession, data_dir: str) -> Series:
    """Read the raw candles as a series of typed bars."""
    return to_candle_series(read_raw_candles(spark, data_dir))


def read_feed_signals(spark: SparkSession, data_dir: str) -> Series:
    """Read the latest feed signal for each tradable bar."""
    return get_latest_feed_signals(read_input(spark, data_dir, "signal_feed"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exchange's API response pages."""
    return read_input(spark, data_dir, "kline_pages")


def pages_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response pages, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_small(pages(spark, data_dir))


def read_deduplicated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response pages like `pages_to_parse`, dropping duplicate deliveries."""
    pages_df = pages(spark, data_dir)
    return deduplicate_pages(pages_df, deal_out=underutilizes_cores(pages_df))


def land_and_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the response pages to a landing directory as JSON and read them back."""
    landing_dir = new_scratch_path(spark)
    land_pages(pages(spark, data_dir), landing_dir)
    return read_pages(spark, landing_dir)


def create_empty_store(spark: SparkSession) -> CandleStore:
    """Create an empty hourly candle store."""
    return CandleStore(spark, new_scratch_path(spark))


def create_seeded_store(spark: SparkSession, data_dir: str) -> CandleStore:
    """Create an hourly candle store seeded from the raw candle table."""
    store = create_empty_store(spark)
    import_raw(store, read_raw_candles(spark, data_dir))
    return store


def create_quarantine_table(spark: SparkSession) -> AppendOnlyTable:
    """Create an empty quarantine table for pages that cannot be loaded."""
    return AppendOnlyTable(spark, new_scratch_path(spark), time=None)


def create_output(spark: SparkSession) -> SnapshotStore:
    """Create an empty snapshot store for a query's output."""
    return SnapshotStore(spark, new_scratch_path(spark))
