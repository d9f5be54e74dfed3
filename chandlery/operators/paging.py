"""Build paginated requests for the exchange API."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.times import epoch_millis, timestamp_literal, interval_seconds
from chandlery.operators.pages import PAGE_SIZE
from chandlery.session import create_small_df


def build_range_requests(
    spark: SparkSession,
    symbols: Sequence[str],
    interval: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Build the requests to fetch each symbol from `start` to `end`, inclusive.

    Page bounds are computed up front, so pages can be fetched independently.
    """
    symbols_df = create_small_df(
        spark, [(symbol,) for symbol in dict.fromkeys(symbols)], "symbol string"
    )
    ranges = symbols_df.withColumns(
        {
            "bar_interval": F.lit(interval),
            "start_ms": epoch_millis(timestamp_literal(start)),
            "end_ms": epoch_millis(timestamp_literal(end)),
        }
    )
    return _split_into_pages(ranges, F.lit(interval_seconds(interval))).drop("page")


def build_repair_requests(gaps: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build the requests to backfill `coverage.gaps`, each with its gap count in `holes`.

    Gaps within one page share a request, and a gap that spans pages is split into several.
    """
    gap_ranges = gaps.select(
        "symbol",
        "step_seconds",
        (epoch_millis(F.col("last_before")) + 1).alias("start_ms"),
        (epoch_millis(F.col("first_after")) - 1).alias("end_ms"),
    )
    return (
        _split_into_pages(gap_ranges, F.ceil("step_seconds"), page_size)
        .groupBy("symbol", "step_seconds", "page")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.count("*").alias("holes"),
        )
        .drop("page")
    )


def _split_into_pages(
    ranges: DataFrame, bar_seconds: Column, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split each range into one row per `page` it overlaps, numbering pages from the epoch."""
    page = F.col("page")
    page_ms = bar_seconds.cast("long") * 1_000 * page_size
    first_page, last_page = (
        F.floor(F.col(bound) / page_ms) for bound in ("start_ms", "end_ms")
    )
    return (
        ranges.where("start_ms <= end_ms")
        .withColumn("page", F.explode(F.sequence(first_page, last_page)))
        .withColumn("start_ms", F.greatest("start_ms", page * page_ms))
        .withColumn("end_ms", F.least("end_ms", (page + 1) * page_ms - 1))
    )
