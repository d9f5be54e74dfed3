"""Coverage statistics, high-water marks and gap detection for candle tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import alias_columns
from chandlery.functions.times import day_of, epoch_millis, duration_to_micros
from chandlery.operators.joins import lookup
from chandlery.operators.series import Series
from chandlery.scratch import materialize

# 2**14 registers give distinct counts a standard error of about 0.8 percent.
_HLL_LG_CONFIG_K = 14


def last_times(candles: DataFrame) -> DataFrame:
    """Return each symbol's latest timestamp as `last_ts`."""
    return candles.groupBy("symbol").agg(F.max("timestamp").alias("last_ts"))


def with_is_new(candles: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add `is_new`, true if a candle is after its symbol's `last_ts` or the symbol has none."""
    is_new = F.isnull("last_ts") | (F.col("timestamp") > F.col("last_ts"))
    return (
        lookup(candles, watermarks, how="left")
        .withColumn("is_new", is_new)
        .drop("last_ts")
    )


def get_high_water_marks(candles: DataFrame) -> DataFrame:
    """Return the start of each symbol's next load and its lag behind the global high-water mark."""
    watermarks = last_times(candles)
    start_ms, global_start_ms = (
        epoch_millis(F.col(name)) + 1 for name in ("last_ts", "global_last_ts")
    )
    return watermarks.withColumn(
        "global_last_ts", watermarks.agg(F.max("last_ts")).scalar()
    ).select(
        "symbol",
        "last_ts",
        start_ms.alias("next_start_ms"),
        "global_last_ts",
        global_start_ms.alias("global_next_start_ms"),
        (global_start_ms - start_ms).alias("lag_ms"),
    )


def gaps(bars: DataFrame | Series) -> DataFrame:
    """Find consecutive bars that are further apart than their symbol's step.

    The step is the symbol's most frequent interval between consecutive bars, the smallest on ties.
    """
    series = Series.of(bars).select()
    timestamp = F.col("timestamp")
    delta = F.col("distance")
    step = F.col("step")
    deltas = materialize(
        series.running_maxima(series.bars(), exclusive=True, previous=timestamp)
        .where("previous IS NOT NULL")
        .select(
            "symbol", "timestamp", (timestamp - F.col("previous")).alias("distance")
        )
    )
    steps = (
        deltas.groupBy("symbol", "distance")
        .count()
        .groupBy("symbol")
        .agg(F.min_by(delta, F.struct(-F.col("count"), delta)).alias("step"))
    )
    return (
        lookup(deltas, steps)
        .where(delta > step)
        .select(
            "symbol",
            (timestamp - delta).alias("last_before"),
            timestamp.alias("first_after"),
            (duration_to_micros(step) / 1e6).alias("step_seconds"),
            (F.ceil(duration_to_micros(delta) / duration_to_micros(step)) - 1).alias(
                "missing_bars"
            ),
        )
    )


def estimate_coverage(rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars per day, per month and overall (`all`).

    A single scan builds daily HyperLogLog sketches, which are merged for the longer periods.
    """
    sketches = {
        "symbols": F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_LG_CONFIG_K),
        "bars": F.hll_sketch_agg(F.xxhash64("symbol", "timestamp"), _HLL_LG_CONFIG_K),
    }
    row_count = F.sum("day_rows")
    estimates = {
        f"approx_{name}": F.least(
            F.hll_sketch_estimate(F.hll_union_agg(name)), row_count
        )
        for name in sketches
    }
    return (
        rows.groupBy(day_of(F.col("timestamp")).alias("bar_date"))
        .agg(F.count("*").alias("day_rows"), *alias_columns(sketches))
        .withColumn("month", F.date_format("bar_date", "yyyy-MM"))
        .withColumn("day", F.date_format("bar_date", "yyyy-MM-dd"))
        .rollup("month", "day")
        .agg(row_count.alias("raw_rows"), *alias_columns(estimates))
        .where("raw_rows > 0")
        .select(
            F.coalesce("day", "month", F.lit("all")).alias("period"),
            "raw_rows",
            *estimates,
        )
    )
