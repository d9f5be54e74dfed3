"""Type casting, indexing, validation and resampling of candles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import any_of
from chandlery.functions.numbers import finite_or_null, parse_number
from chandlery.functions.times import bucket_start, day_of
from chandlery.operators.ordering import latest_rows
from chandlery.operators.series import Series
from chandlery.schema import KEY_COLUMNS, OHLCV_COLUMNS


def coerce_numbers(rows: DataFrame) -> DataFrame:
    """Cast the OHLCV string columns to doubles. Values that are not finite decimals become null."""
    columns = {name: F.col(name) for name in OHLCV_COLUMNS}
    parsed = rows.withColumns(
        {name: parse_number(column) for name, column in columns.items()}
    )
    return parsed.withColumns(
        {name: finite_or_null(column) for name, column in columns.items()}
    )


def filter_symbols(rows: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter to the given symbols, or return all rows if `symbols` is None."""
    return rows if symbols is None else rows.where(F.col("symbol").isin(list(symbols)))


def to_candle_series(candles: DataFrame) -> Series:
    """Build a per-symbol `Series` from a typed candle table or the raw store.

    Input with a `row_id` column is treated as raw and deduplicated, keeping the last appended row.
    """
    if "row_id" in candles.columns:
        return Series.of(candles, version="row_id").transform(coerce_numbers)
    return Series.of(candles)


def filter_tradable(bars: DataFrame | Series) -> Series:
    """Filter to bars where an order can fill, meaning those with a finite, positive close."""
    return Series.of(bars).where(finite_or_null(F.col("close")) > 0)


def with_bar_index(bars: DataFrame | Series) -> DataFrame:
    """Add `bar_index`, the zero-based position of each bar in its series, in time order."""
    series = Series.of(bars)
    return series.running_sums(series.bars(), exclusive=True, bar_index=F.lit(1))


def get_daily_last_rows(bars: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest row per symbol and `bar_date`, plus any `aggregates` over that day."""
    dated = bars.withColumn("bar_date", day_of(F.col("timestamp")))
    return latest_rows(dated, ["symbol", "bar_date"], "timestamp", **aggregates)


def with_rule_violations(candles: DataFrame) -> DataFrame:
    """Add `broken_rules`, the validation rules a typed candle fails. Null comparisons pass."""
    open_, high, low, close, volume = ohlcv = [F.col(name) for name in OHLCV_COLUMNS]
    rules = {
        "missing_number": any_of(column.isNull() for column in ohlcv),
        "price_not_positive": F.least(open_, high, low, close) <= 0,
        "negative_volume": volume < 0,
        "high_below_low": high < low,
        "outside_range": (F.greatest(open_, close) > high)
        | (F.least(open_, close) < low),
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return candles.withColumn("broken_rules", F.array_compact(violations))


def resample(bars: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Downsample bars to each interval, aligned to midnight; `timestamp` is the bucket start.

    OHLCV aggregates ignore nulls. Partial buckets are kept, and empty buckets are not filled.
    """
    timestamp = F.col("timestamp")
    buckets = [
        F.struct(
            F.lit(name).alias("bar_interval"),
            bucket_start(timestamp, name).alias("bucket"),
        )
        for name in dict.fromkeys(intervals)
    ]
    return (
        bars.select(*KEY_COLUMNS, *OHLCV_COLUMNS, F.inline(F.array(*buckets)))
        .groupBy("symbol", "bar_interval", "bucket")
        .agg(
            F.min_by("open", F.when(F.isnotnull("open"), timestamp)).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.when(F.isnotnull("close"), timestamp)).alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
        .withColumnRenamed("bucket", "timestamp")
    )
