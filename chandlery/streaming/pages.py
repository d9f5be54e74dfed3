"""Streaming ingestion and monitoring of landed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.times import bucket_start
from chandlery.operators.pages import with_entries
from chandlery.plans.loading import ALL_CANDLES, CandleFilter, get_fetched_candles
from chandlery.sources.store import CandleStore
from chandlery.sources.table import KeyedTable, AppendOnlyTable
from chandlery.streaming.periods import log_batch_and_read_affected_periods
from chandlery.streaming.runner import StreamingJob, start_foreach_batch

_FEED_HEALTH_SCHEMA = (
    "hour_start timestamp_ntz, page_count bigint, failed_pages bigint, empty_pages bigint,"
    " entry_count bigint"
)


def catch_up(
    pages: DataFrame,
    folder: str,
    store: CandleStore,
    selection: CandleFilter = ALL_CANDLES,
    every: str | None = None,
) -> StreamingJob:
    """Upsert the candles from each batch of pages into the store, checkpointing under `folder`.

    The store tracks which fetch each candle came from, so out-of-order and duplicate pages are
    safe, and batch retries are idempotent. A batch reads only the month partitions of its candles,
    and rewrites only those in which it updates an existing candle.
    """

    def write_batch(batch_df: DataFrame) -> None:
        store.upsert(get_fetched_candles(store, batch_df, selection))

    return StreamingJob(start_foreach_batch(pages, write_batch, folder, every), store)


def follow_feed_health(
    pages: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain hourly counts of pages, failures, empty pages and entries in `<folder>/feed_health`.

    Each page is counted once, even if it is duplicated or arrives late.
    """
    spark = pages.sparkSession
    entry_count = F.col("delivered")
    hour_column = "hour_start"
    table = KeyedTable(
        spark,
        f"{folder}/feed_health",
        _FEED_HEALTH_SCHEMA,
        hour_column,
        key=[hour_column],
    )
    page_stats_df = with_entries(pages.where("fetched_at IS NOT NULL")).select(
        "page_id",
        bucket_start(F.col("fetched_at"), "1h").alias(hour_column),
        F.array_size("entries").alias("delivered"),
    )
    arrival_log = AppendOnlyTable(
        spark, f"{folder}/arrivals", page_stats_df.schema.toDDL(), hour_column
    )

    def write_batch(batch_df: DataFrame) -> None:
        hourly_df = (
            log_batch_and_read_affected_periods(arrival_log, batch_df)
            .distinct()
            .groupBy(hour_column)
            .agg(
                F.count("*").alias("page_count"),
                F.count_if(entry_count.isNull()).alias("failed_pages"),
                F.count_if(entry_count == 0).alias("empty_pages"),
                F.zeroifnull(F.sum(entry_count)).alias("entry_count"),
            )
        )
        table.merge(hourly_df)

    return StreamingJob(
        start_foreach_batch(page_stats_df, write_batch, folder, every), table
    )
