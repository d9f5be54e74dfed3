"""Volume spread analysis (VSA) views, with each bar as a (spread, volume, close location) point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.numbers import clamp, rounded
from chandlery.functions.times import day_of
from chandlery.indicators import VolumeSpread
from chandlery.operators.indicators import with_indicators
from chandlery.operators.ordering import top_n_per_key
from chandlery.operators.series import Series
from chandlery.schema import KEY_COLUMNS

AXIS_COLUMNS = ("spread_z", "volume_z", "close_loc")

# A z-score whose range is below this tolerance is treated as constant.
_CONSTANT_TOLERANCE = 1e-6


def filter_complete_points(indicators: DataFrame) -> DataFrame:
    """Select the key and coordinates of bars that have all three coordinates."""
    return indicators.select(*KEY_COLUMNS, *AXIS_COLUMNS).dropna(subset=AXIS_COLUMNS)


def vsa_points(bars: DataFrame | Series, length: int = 20) -> DataFrame:
    """Compute VSA points. Incomplete bars are dropped but still count in the rolling windows."""
    return filter_complete_points(
        with_indicators(bars, VolumeSpread(length), columns=AXIS_COLUMNS)
    )


def recent_points(points: DataFrame, count: int = 60) -> DataFrame:
    """Return each symbol's latest `count` points. `recency` is 1 for the most recent."""
    recent = top_n_per_key(
        points, ["symbol"], [F.desc("timestamp")], count, rank="recency"
    )
    return recent.select(*KEY_COLUMNS, "recency", *AXIS_COLUMNS)


def compute_axis_ranges(points: DataFrame) -> DataFrame:
    """Compute each symbol's point count and its min and max on the two z-score axes."""
    return points.groupBy("symbol").agg(
        F.count("*").alias("vector_count"),
        F.min("spread_z").alias("spread_z_min"),
        F.max("spread_z").alias("spread_z_max"),
        F.min("volume_z").alias("volume_z_min"),
        F.max("volume_z").alias("volume_z_max"),
    )


def compute_grid_density(
    points: DataFrame, z_step: float = 0.5, location_bins: int = 4
) -> DataFrame:
    """Count the points and distinct symbols in each cell of a grid over the VSA space.

    A close outside its bar's range is clamped to the nearest bin.
    """
    location_bin = _bin_index(clamp(F.col("close_loc"), 0.0, 1.0), 1 / location_bins)
    return points.groupBy(
        _bin_index(F.col("spread_z"), z_step).alias("spread_bin"),
        _bin_index(F.col("volume_z"), z_step).alias("volume_bin"),
        F.least(location_bin, F.lit(location_bins - 1)).alias("loc_bin"),
    ).agg(
        F.count("*").alias("point_count"),
        F.count_distinct("symbol").alias("symbol_count"),
    )


def find_most_intense_bars(
    bars: DataFrame | Series, per_day: int = 10, length: int = 20
) -> DataFrame:
    """Return each day's top bars by `intensity` across all symbols, with their rank in `place`."""
    metric_columns = ("intensity", "health", "churn")
    scored = (
        with_indicators(bars, VolumeSpread(length), columns=metric_columns)
        .where("health IS NOT NULL")
        .withColumn("bar_date", day_of(F.col("timestamp")))
    )
    order = [rounded(F.col("intensity"), 6).desc(), *KEY_COLUMNS]
    top_bars = top_n_per_key(scored, ["bar_date"], order, per_day, rank="place")
    return top_bars.select("bar_date", "place", *KEY_COLUMNS, *metric_columns)


def fit_effort_result_regression(points: DataFrame) -> DataFrame:
    """Fit a least-squares regression of result (`spread_z`) on effort (`volume_z`) per symbol."""
    spread_z = F.col("spread_z")
    volume_z = F.col("volume_z")
    can_fit = (F.count("*") >= 3) & _is_non_constant(volume_z)
    return points.groupBy("symbol").agg(
        F.count("*").alias("point_count"),
        F.when(can_fit, F.regr_slope(spread_z, volume_z)).alias("slope"),
        F.when(can_fit, F.regr_intercept(spread_z, volume_z)).alias("intercept"),
        F.when(
            can_fit & _is_non_constant(spread_z), F.regr_r2(spread_z, volume_z)
        ).alias("r_squared"),
    )


def _bin_index(value: Column, width: float) -> Column:
    """Return the bin index. Rounding stops floating-point error from shifting bin-edge values."""
    return F.floor(rounded(value, 9) / width).cast("int")


def _is_non_constant(value: Column) -> Column:
    return F.max(value) - F.min(value) >= _CONSTANT_TOLERANCE
