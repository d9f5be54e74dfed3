"""Market-wide screening queries."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators import analogues, correlation, screens, vsa_views
from chandlery.queries.common import read_stored_bars
from chandlery.queries.indicators import sma_signals


def golden_death_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of each symbol's 50-bar and 200-bar moving averages."""
    return screens.find_golden_death_crosses(sma_signals(spark, data_dir))


def regime_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's long and short trend periods."""
    return screens.find_trend_periods(read_stored_bars(spark, data_dir))


def latest_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators, regime and signal for each symbol's latest bar."""
    return screens.get_latest_indicators(read_stored_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count symbols per day that are in an uptrend, overbought, oversold or outside their Bollinger Bands."""
    return screens.compute_market_breadth(read_stored_bars(spark, data_dir))


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each symbol's RSI, intensity and momentum."""
    return screens.estimate_indicator_quantiles(read_stored_bars(spark, data_dir))


def vsa_vector_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VSA vector (spread z-score, volume z-score, close location) of each bar that has all three."""
    return vsa_views.vsa_points(read_stored_bars(spark, data_dir))


def recent_vsa_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest 60 VSA vectors."""
    return vsa_views.recent_points(vsa_vector_space(spark, data_dir))


def vsa_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread and volume z-score ranges of each symbol's latest 60 VSA vectors."""
    return vsa_views.compute_axis_ranges(recent_vsa_vectors(spark, data_dir))


def vsa_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five historical windows nearest to each symbol's latest 60 vectors, with forward returns."""
    return analogues.find_nearest_windows(read_stored_bars(spark, data_dir))


def vsa_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count VSA vectors per grid cell across all symbols."""
    return vsa_views.compute_grid_density(vsa_vector_space(spark, data_dir))


def top_vsa_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten bars by VSA intensity."""
    return vsa_views.find_most_intense_bars(read_stored_bars(spark, data_dir))


def effort_result_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of spread z-score on volume z-score for each symbol."""
    return vsa_views.fit_effort_result_regression(vsa_vector_space(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top five peers by correlation of hourly returns."""
    return correlation.find_top_correlated_peers(
        correlation.compute_hourly_returns(read_stored_bars(spark, data_dir))
    )


def symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph."""
    return correlation.cluster_by_correlation(
        correlation.compute_hourly_returns(read_stored_bars(spark, data_dir))
    )
