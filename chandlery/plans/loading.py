"""Jobs that load fetched pages into the candle store.

Every job quarantines pages it cannot load, leaves its input unchanged, and is safe to interrupt
and rerun: each step determines what is still missing from the store. It reads the store's
watermarks and, at most, the stored months that overlap the fetched candles. A `page_size` of None
disables the page size limit.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chandlery.functions.times import timestamp_literal, in_time_range
from chandlery.operators.candles import with_bar_index
from chandlery.operators.coverage import last_times, with_is_new
from chandlery.operators.ordering import top_n_per_key
from chandlery.operators.pages import (
    FAILURE_REASONS,
    PAGE_SIZE,
    failed_pages,
    get_latest_candles,
    parse_pages,
)
from chandlery.operators.requests import (
    compute_request_coverage,
    filter_requested_candles,
    filter_requested_pages,
)
from chandlery.plans.reports import count_rows
from chandlery.schema import KEY_COLUMNS, OHLCV_COLUMNS
from chandlery.scratch import materialize, materialize_with_cleanup, staging_area
from chandlery.sources.store import CandleStore, StoreRoot, encode_interval_name
from chandlery.sources.table import AppendOnlyTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CandleFilter:
    """Filter for the candles to load. Bounds are inclusive, and None means no restriction."""

    symbols: Sequence[str] | None = None
    start: datetime | None = None
    end: datetime | None = None


ALL_CANDLES = CandleFilter()


def parse_and_quarantine_pages(
    pages: DataFrame, quarantine: AppendOnlyTable
) -> DataFrame:
    """Parse pages once, quarantine those that fail, and return the `parse_pages` rows.

    The quarantine is deduplicated by page, while the logged counts include every failed delivery.
    Counts are observed during parsing, so a batch without failures needs no second scan.
    """
    observation = Observation()
    metrics = [
        F.count_if(F.col("failure") == name).alias(name) for name in FAILURE_REASONS
    ]
    parsed = materialize(parse_pages(pages).observe(observation, *metrics))
    if failure_counts := {
        name: count for name, count in observation.get.items() if count
    }:
        quarantine.append_missing(failed_pages(parsed), ["page_id"])
        logger.warning(
            "failed deliveries %s, pages set aside in %s",
            failure_counts,
            quarantine.path,
        )
    return parsed


def get_fetched_candles(
    store: CandleStore,
    pages: DataFrame,
    selection: CandleFilter,
    watermarks: DataFrame | None = None,
) -> DataFrame:
    """Return the latest version of each selected candle in the pages for the store's interval.

    With `watermarks`, candles at or before their symbol's `last_ts` are dropped before the shuffle.
    """
    page_filter = F.col("bar_interval") == store.interval
    if selection.symbols is not None:
        page_filter &= F.col("symbol").isin(list(selection.symbols))
    parsed = parse_and_quarantine_pages(
        pages.where(page_filter | F.isnull("symbol")), store.quarantine
    )
    selected = parsed.where(
        in_time_range(F.col("timestamp"), selection.start, selection.end)
    )
    if watermarks is not None:
        selected = with_is_new(selected, watermarks).where("is_new")
    return get_latest_candles(selected).drop("versions")


def backfill(
    store: CandleStore, pages: DataFrame, selection: CandleFilter = ALL_CANDLES
) -> DataFrame:
    """Load every selected candle that is not stored yet, and return all stored candles."""
    with staging_area(store.spark):
        store.append_missing(get_fetched_candles(store, pages, selection))
    return store.read()


def backfill_gaps(
    store: CandleStore, pages: DataFrame, selection: CandleFilter = ALL_CANDLES
) -> DataFrame:
    """Load like `backfill`, and report per-symbol bar counts: before, fetched, appended and after."""
    fetched = materialize(get_fetched_candles(store, pages, selection))
    coverage_before = store.coverage()
    existing = store.around(fetched)
    appended = store.append_missing(fetched)
    counts = count_rows(
        touched=existing,
        bars_offered=fetched,
        bars_appended=appended,
        written=store.around(fetched),
    )
    return (
        coverage_before.join(counts, "symbol", "full")
        .fillna(0)
        .selectExpr(
            "symbol",
            "bar_count AS bars_before",
            "bars_offered",
            "bars_appended",
            "bar_count - touched + written AS bars_after",
        )
    )


def load_history(
    store: CandleStore,
    pages: DataFrame,
    selection: CandleFilter = ALL_CANDLES,
    page_size: int | None = PAGE_SIZE,
) -> DataFrame:
    """Load each symbol's first page of the range, then all candles after its watermark.

    The second step is equivalent to paginating to the end of the range, so one append covers both.
    Returns each stored symbol's `bars_added`, `bar_count`, first and last time, and `reached_end`.
    """

    def find_missing_candles() -> DataFrame:
        fetched = materialize(get_fetched_candles(store, pages, selection))
        first_page = _get_earliest_candles(fetched, page_size)
        stored_watermarks = store.last_times().withColumnRenamed("last_ts", "timestamp")
        watermarks = last_times(
            stored_watermarks.unionByName(first_page.select(*KEY_COLUMNS))
        )
        later_pages = with_is_new(fetched, watermarks).where("is_new").drop("is_new")
        first_page_missing = first_page.join(
            store.around(fetched), list(KEY_COLUMNS), "left_anti"
        )
        return first_page_missing.unionByName(later_pages)

    new_candles = materialize_with_cleanup(store.spark, find_missing_candles)
    store.append(new_candles)

    end = selection.end
    reached_end = (
        F.lit(False) if end is None else F.col("last_ts") >= timestamp_literal(end)
    )
    coverage = store.coverage().withColumn("reached_end", reached_end)
    added_counts = count_rows(bars_added=new_candles)
    return added_counts.join(coverage, "symbol", "right").fillna(0, ["bars_added"])


def load_next_page(
    store: CandleStore,
    pages: DataFrame,
    selection: CandleFilter = ALL_CANDLES,
    page_size: int | None = PAGE_SIZE,
) -> DataFrame:
    """Append one page after each symbol's watermark, and return the new candles.

    No stored candles are read, regardless of how old the fetched ones are.
    """

    def get_next_page() -> DataFrame:
        return _get_earliest_candles(
            get_fetched_candles(store, pages, selection, store.last_times()), page_size
        )

    page = materialize_with_cleanup(store.spark, get_next_page)
    store.append(page)
    return page.select(*KEY_COLUMNS, *OHLCV_COLUMNS)


def load_next_page_after_shared_mark(
    store: CandleStore,
    pages: DataFrame,
    selection: CandleFilter = ALL_CANDLES,
    page_size: int | None = PAGE_SIZE,
) -> DataFrame:
    """Append one page per symbol after the global watermark, the latest across all symbols.

    A lagging or new symbol misses the candles between its own watermark and the global one. The
    report counts them as `bars_skipped`, and those beyond the page as `bars_pending`.
    """
    fetched = materialize(get_fetched_candles(store, pages, selection))
    symbol_watermarks = materialize(store.last_times())
    (global_watermark,) = symbol_watermarks.agg(F.max("last_ts")).first()
    is_after_watermark = (
        F.lit(True)
        if global_watermark is None
        else F.col("timestamp") > timestamp_literal(global_watermark)
    )
    appended = materialize(
        _get_earliest_candles(fetched.where(is_after_watermark), page_size)
    )
    store.append(appended)

    appended_stats = appended.groupBy("symbol").agg(
        F.count("*").alias("bars_added"),
        F.min("timestamp").alias("first_added"),
        F.max("timestamp").alias("last_added"),
    )
    fetched_stats = (
        with_is_new(fetched, symbol_watermarks)
        .groupBy("symbol")
        .agg(
            F.count_if(is_after_watermark).alias("bars_due"),
            F.count_if(F.col("is_new") & ~is_after_watermark).alias("bars_skipped"),
        )
    )
    return (
        fetched_stats.join(appended_stats, "symbol", "left")
        .fillna(0, ["bars_added"])
        .selectExpr(
            *appended_stats.columns,
            "bars_due - bars_added AS bars_pending",
            "bars_skipped",
        )
    )


def apply_corrections(
    store: CandleStore, pages: DataFrame, selection: CandleFilter = ALL_CANDLES
) -> DataFrame:
    """Upsert fetched candles and return all stored candles, each with its `outcome`."""
    outcomes = store.upsert(get_fetched_candles(store, pages, selection)).where(
        "outcome != 'kept'"
    )
    return (
        store.read()
        .join(outcomes, list(KEY_COLUMNS), "left")
        .fillna("kept", ["outcome"])
    )


def load_requests(
    requests: DataFrame, pages: DataFrame, root: str, page_size: int | None = None
) -> DataFrame:
    """Load all requested candles into one store per interval under `root`.

    One write covers all intervals. Returns `compute_request_coverage` for the updated stores.
    """
    stores = StoreRoot(requests.sparkSession, root)
    with staging_area(requests.sparkSession):
        selected_pages = filter_requested_pages(requests, pages).unionByName(
            pages.where(F.isnull("symbol"))
        )
        fetched = get_latest_candles(
            parse_and_quarantine_pages(selected_pages, stores.quarantine)
        ).drop("versions")
        stores.append_missing(filter_requested_candles(requests, fetched, page_size))
    encoded_requests = requests.withColumn(
        "bar_interval", encode_interval_name(F.col("bar_interval"))
    )
    return compute_request_coverage(encoded_requests, stores.candles.read(), page_size)


def _get_earliest_candles(candles: DataFrame, limit: int | None) -> DataFrame:
    """Return each symbol's earliest `limit` candles.

    Spark applies the limit before the shuffle only when it is at most `PAGE_SIZE`.
    """
    if limit is None:
        return candles
    if limit <= PAGE_SIZE:
        return top_n_per_key(candles, ["symbol"], ["timestamp"], limit)
    return (
        with_bar_index(materialize(candles))
        .where(F.col("bar_index") < limit)
        .select(candles.columns)
    )
