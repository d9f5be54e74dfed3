"""Queries that compute indicators for every stored bar, using the default window lengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.times import timestamp_literal
from chandlery.indicators import (
    Bollinger,
    Crosses,
    Ema,
    Indicator,
    MovingAverages,
    Rsi,
    VolumeSpread,
)
from chandlery.operators.indicators import with_indicators
from chandlery.plans import screener
from chandlery.queries.common import CUTOFF_TS, read_raw_candles, read_stored_bars
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import new_scratch_path

_SMA_COLUMNS = ("sma20", "sma50", "sma200")
_SMA_SIGNAL_COLUMNS = (
    "signal_fast_medium",
    "cross_fast_medium",
    "signal_medium_slow",
    "cross_medium_slow",
)
_GAIN_LOSS_COLUMNS = ("change", "gain", "loss")
_BOLLINGER_COLUMNS = ("bb_mid", "bb_std", "bb_upper", "bb_lower")
_GEOMETRY_COLUMNS = ("spread", "close_loc", "direction")
_Z_SCORE_COLUMNS = ("spread_z", "volume_z")
_DECOMPOSITION_COLUMNS = ("intensity", "health", "churn")
_MOMENTUM_COLUMNS = ("health_smooth", "trend_direction", "vsa_momentum")
_FILTER_INPUT_COLUMNS = ("rsi", "signal_bb", "vsa_momentum")


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20, 50 and 200-bar simple moving averages of the close."""
    return _compute_indicator_columns(
        spark, data_dir, MovingAverages(), "close", *_SMA_COLUMNS
    )


def sma_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three moving averages with their signals and crossovers."""
    return _compute_indicator_columns(
        spark, data_dir, Crosses(), "close", *_SMA_COLUMNS, *_SMA_SIGNAL_COLUMNS
    )


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's close-to-close change, split into gain and loss."""
    return _compute_indicator_columns(
        spark, data_dir, Rsi(), "close", *_GAIN_LOSS_COLUMNS
    )


def wilder_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's 14-bar averages of gain and loss."""
    return _compute_indicator_columns(spark, data_dir, Rsi(), "avg_gain", "avg_loss")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index and its intermediate columns."""
    return _compute_indicator_columns(
        spark,
        data_dir,
        Rsi(),
        "close",
        *_GAIN_LOSS_COLUMNS,
        "avg_gain",
        "avg_loss",
        "rsi"
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar mean and standard deviation of the close, and the two-sigma bands."""
    return _compute_indicator_columns(
        spark, data_dir, Bollinger(), "close", *_BOLLINGER_COLUMNS
    )


def bollinger_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Bollinger Bands and a signal for closes outside them."""
    return _compute_indicator_columns(
        spark, data_dir, Bollinger(), "close", *_BOLLINGER_COLUMNS, "signal_bb"
    )


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 40-bar exponential moving average (EMA) of the close and its direction."""
    return _compute_indicator_columns(
        spark, data_dir, Ema(), "close_ema", "trend_direction"
    )


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the EMA of the close rose, fell or was unchanged at each bar."""
    return _compute_indicator_columns(
        spark, data_dir, Ema(), "close", "trend_direction"
    )


def bar_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's high-low range and the location of the close within it."""
    return _compute_indicator_columns(
        spark, data_dir, VolumeSpread(), *_GEOMETRY_COLUMNS
    )


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-scores of spread and volume over a rolling 20-bar window."""
    return _compute_indicator_columns(
        spark, data_dir, VolumeSpread(), *_Z_SCORE_COLUMNS
    )


def vsa_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the spread and volume z-scores into intensity, health and churn."""
    return _compute_indicator_columns(
        spark, data_dir, VolumeSpread(), *_DECOMPOSITION_COLUMNS
    )


def vsa_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume spread analysis (VSA) momentum and its intermediate columns."""
    columns = (
        *_GEOMETRY_COLUMNS,
        *_Z_SCORE_COLUMNS,
        *_DECOMPOSITION_COLUMNS,
        *_MOMENTUM_COLUMNS,
    )
    return _compute_indicator_columns(spark, data_dir, VolumeSpread(), *columns)


def indicator_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and join the four indicator tables, returning the columns the strategy uses."""
    joined_df = screener.write_indicator_tables(
        read_raw_candles(spark, data_dir), new_scratch_path(spark)
    )
    return joined_df.select(
        *KEY_COLUMNS,
        "close",
        *_SMA_COLUMNS,
        *_SMA_SIGNAL_COLUMNS,
        *_FILTER_INPUT_COLUMNS
    )


def screener_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the screener's chart tables and return the point counts for each symbol."""
    return screener.export_charts(
        read_raw_candles(spark, data_dir), new_scratch_path(spark)
    )


def incremental_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the bars before February 2026, then return the rows an incremental run appends."""
    raw_df = read_raw_candles(spark, data_dir)
    output_dir = new_scratch_path(spark)
    is_before_cutoff = F.col("timestamp") < timestamp_literal(CUTOFF_TS)
    screener.append_new_indicators(raw_df.where(is_before_cutoff), output_dir)
    appended_df = screener.append_new_indicators(
        raw_df.where(~is_before_cutoff), output_dir
    )
    return appended_df.select(
        *KEY_COLUMNS,
        *_SMA_COLUMNS,
        "cross_fast_medium",
        "cross_medium_slow",
        *_FILTER_INPUT_COLUMNS
    )


def _compute_indicator_columns(
    spark: SparkSession, data_dir: str, indicator: Indicator, *columns: str
) -> DataFrame:
    bars = with_indicators(
        read_stored_bars(spark, data_dir), indicator, columns=columns
    )
    return bars.select(*KEY_COLUMNS, *columns)
