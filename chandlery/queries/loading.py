"""Queries that parse the exchange's response pages and load them into a candle store."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators import requests
from chandlery.operators.pages import (
    summarize_page_coverage,
    entries,
    get_latest_candles,
    classify_pages,
    parse_pages,
)
from chandlery.plans import loading
from chandlery.queries.common import (
    FIRST_QUARTER,
    read_deduplicated_pages,
    create_empty_store,
    land_and_read_pages,
    create_quarantine_table,
    pages_to_parse,
    read_raw_candles,
    create_seeded_store,
)
from chandlery.scratch import new_scratch_path
from chandlery.sources.inputs import read_input
from chandlery.sources.store import CandleStore

_UNTIL_QUARTER_END = loading.CandleFilter(end=FIRST_QUARTER.end)


def kline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per entry in each valid page. Failed pages are quarantined."""
    deduplicated_df = read_deduplicated_pages(spark, data_dir)
    return entries(
        loading.parse_and_quarantine_pages(
            deduplicated_df, create_quarantine_table(spark)
        )
    )


def page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's validation status. Pages that cannot be loaded are quarantined."""
    parsed_df = loading.parse_and_quarantine_pages(
        pages_to_parse(spark, data_dir), create_quarantine_table(spark)
    )
    return classify_pages(parsed_df)


def clean_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched version of each candle in the pages."""
    deduplicated_df = read_deduplicated_pages(spark, data_dir)
    return get_latest_candles(parse_pages(deduplicated_df)).drop("fetched")


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize page coverage for each symbol and interval."""
    return summarize_page_coverage(parse_pages(pages_to_parse(spark, data_dir)))


def candle_range_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of candles for each request and symbol."""
    requests_df, parsed_df = _read_requests_and_entries(spark, data_dir)
    return requests.answer_requests(requests_df, get_latest_candles(parsed_df))


def ingest_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request's first page reaches its end time or another page is needed."""
    return requests.request_progress(*_read_requests_and_entries(spark, data_dir))


def load_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all requested ranges in full into new stores and return the result for each request."""
    requests_df = read_input(spark, data_dir, "fetch_requests")
    return loading.load_requests(
        requests_df, pages_to_parse(spark, data_dir), new_scratch_path(spark)
    )


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new store with the hourly candles for Q1 2026."""
    return loading.backfill(
        create_empty_store(spark), land_and_read_pages(spark, data_dir), FIRST_QUARTER
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's coverage after a paginated load of Q1 2026."""
    store = create_seeded_store(spark, data_dir)
    return loading.load_history(
        store, land_and_read_pages(spark, data_dir), FIRST_QUARTER
    )


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the next page of candles after each symbol's high watermark."""
    store = _create_store_after_raw(spark, data_dir)
    pages_df = pages_to_parse(spark, data_dir)
    return loading.load_next_page(store, pages_df, _UNTIL_QUARTER_END)


def incremental_update_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one page after the global high watermark and report added, pending and skipped bars."""
    store = _create_store_after_raw(spark, data_dir)
    pages_df = pages_to_parse(spark, data_dir)
    return loading.load_next_page_after_shared_mark(store, pages_df, _UNTIL_QUARTER_END)


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all missing candles and return each symbol's bar counts before and after."""
    return loading.backfill_gaps(
        create_seeded_store(spark, data_dir), pages_to_parse(spark, data_dir)
    )


def candle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched candles and return the store's rows with the merge action for each."""
    return loading.apply_corrections(
        create_seeded_store(spark, data_dir), pages_to_parse(spark, data_dir)
    )


def _create_store_after_raw(spark: SparkSession, data_dir: str) -> CandleStore:
    store = create_empty_store(spark)
    store.continue_after(read_raw_candles(spark, data_dir))
    return store


def _read_requests_and_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests_df = read_input(spark, data_dir, "fetch_requests")
    parsed_df = parse_pages(
        requests.filter_requested_pages(requests_df, pages_to_parse(spark, data_dir))
    )
    return requests_df, parsed_df.where("timestamp IS NOT NULL")
