"""Load cost must scale with batch size, not store size. All pages are synthetic."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chandlery.plans import loading
from chandlery.schema import OHLCV_COLUMNS
from chandlery.session import create_small_df
from chandlery.sources import table
from chandlery.sources.inputs import FETCH_REQUESTS_SCHEMA
from chandlery.sources.store import CandleStore
from chandlery.sources.table import KeyedTable, AppendOnlyTable
from tests.support import (
    create_bars_df,
    collect_by_symbol,
    hour,
    count_plan_operators,
    get_formatted_plan,
)
from tests.test_loading import body, create_pages_df

HOURS_PER_DAY = 24


def create_daily_bars_df(spark, days: int):
    """Create one AAA bar per day, at midnight."""
    hourly_df = create_bars_df(
        spark, AAA=dict.fromkeys(OHLCV_COLUMNS, [7] * (days * HOURS_PER_DAY))
    )
    return hourly_df.where("hour(timestamp) = 0")


def collect_symbol_stats(candles):
    agg_exprs = "count(*)", "min(timestamp)", "max(timestamp)"
    return sorted(candles.groupBy("symbol").agg(*map(F.expr, agg_exprs)).collect())


@pytest.fixture
def store(spark, tmp_path):
    """Return a store seeded with daily AAA bars from January through March."""
    store = CandleStore(spark, str(tmp_path))
    store.replace(create_daily_bars_df(spark, 90))
    return store


@pytest.fixture
def scanned(monkeypatch) -> list:
    """Record every candle file scan planned after this fixture is set up."""
    scan_dfs = []
    original_scan = AppendOnlyTable._scan

    def record_scan(self, partitions):
        df = original_scan(self, partitions)
        if "/candles" in self.path and df.inputFiles():
            scan_dfs.append(df)
        return df

    monkeypatch.setattr(AppendOnlyTable, "_scan", record_scan)
    return scan_dfs


@pytest.mark.parametrize(
    "update", [loading.load_next_page, loading.load_next_page_after_shared_mark]
)
def test_incremental_load_scans_no_candles_even_when_new_symbol_has_history(
    spark, store, scanned, update
):
    for last_day in (91, 92):
        hours = [0, 40 * HOURS_PER_DAY, 90 * HOURS_PER_DAY, last_day * HOURS_PER_DAY]
        update(
            store, create_pages_df(spark, ("AAA", body(hours)), ("NEW", body(hours)))
        ).collect()
    coverage = sorted(store.coverage().collect())

    assert not scanned
    assert coverage == collect_symbol_stats(store.read())
    assert coverage[0] == ("AAA", 93, hour(0), hour(92 * HOURS_PER_DAY))


def test_recomputes_watermarks_after_crash_between_candle_and_watermark_writes(
    spark, store, monkeypatch
):
    def append_then_crash(self, rows, append=KeyedTable.append):
        append(self, rows)
        raise KeyboardInterrupt

    pages = create_pages_df(
        spark,
        ("AAA", body([90 * HOURS_PER_DAY, 91 * HOURS_PER_DAY])),
        ("OLD", body([0, 1, 2])),
    )
    store.continue_after(create_bars_df(spark, OLD={"close": [1, 1]}))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "append", append_then_crash)
        loading.load_next_page(store, pages, page_size=1)

    inserted_df = loading.load_next_page(store, pages)

    assert [row[:2] for row in inserted_df.collect()] == [
        ("AAA", hour(91 * HOURS_PER_DAY))
    ]
    assert sorted(store.coverage().collect()) == collect_symbol_stats(store.read())
    store.replace(create_daily_bars_df(spark, 2))
    assert dict(store.last_times().collect()) == {
        "AAA": hour(HOURS_PER_DAY),
        "OLD": hour(1),
    }
    assert store.read().count() == 2


def test_append_lists_only_affected_month_partitions(spark, tmp_path):
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    files_discovered = []
    for days in (31, 3 * 365):
        store = CandleStore(spark, f"{tmp_path}/{days}")
        store.replace(create_daily_bars_df(spark, days))
        count_before = metrics.METRIC_FILES_DISCOVERED().getCount()
        report = loading.backfill_gaps(
            store, create_pages_df(spark, ("AAA", body([0, 1])))
        ).collect()
        files_discovered.append(
            metrics.METRIC_FILES_DISCOVERED().getCount() - count_before
        )
        assert report == [("AAA", days, 2, 1, days + 1)]

    assert files_discovered[0] == files_discovered[1]


def test_correction_rewrites_only_its_partition_without_merge_on_read(spark, store):
    original_df = store.read()
    pages = create_pages_df(
        spark, ("AAA", body([40 * HOURS_PER_DAY, 90 * HOURS_PER_DAY], close="3"))
    )

    loading.apply_corrections(store, pages)
    merged_df = store.read()
    loading.apply_corrections(store, pages)

    (replaced_file,) = set(original_df.inputFiles()) - set(merged_df.inputFiles())
    assert "month=2026-02-01" in replaced_file
    assert sorted(store.read().inputFiles()) == sorted(merged_df.inputFiles())
    assert set(count_plan_operators(get_formatted_plan(merged_df))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }
    assert collect_by_symbol(original_df)["AAA"]["close"] == [7] * 90

    for path in store.superseded_paths():
        shutil.rmtree(path)
    assert not Path(urlparse(replaced_file).path).exists()
    assert collect_by_symbol(store.read())["AAA"]["close"] == [7] * 40 + [3] + [
        7
    ] * 49 + [3]
    assert store.coverage().collect() == collect_symbol_stats(store.read())


def test_unchanged_candle_skips_rewrite_but_supersedes_earlier_fetches(spark, tmp_path):
    store = CandleStore(spark, str(tmp_path))

    def upsert_candle(close, fetched):
        pages = create_pages_df(spark, ("AAA", body([0], close=close)), fetched=fetched)
        upserted_df = store.upsert(
            loading.get_fetched_candles(store, pages, loading.ALL_CANDLES)
        )
        return [row.outcome for row in upserted_df.collect()]

    assert upsert_candle("no number", fetched=1) == ["inserted"]
    files = store.read().inputFiles()
    assert upsert_candle("no number", fetched=5) == ["kept"]
    assert upsert_candle("2", fetched=3) == []
    assert store.read().inputFiles() == files

    store.compact()
    for path in store.superseded_paths():
        shutil.rmtree(path)

    assert not list(tmp_path.glob("refetches/**/*.parquet"))
    assert upsert_candle("2", fetched=4) == []
    assert upsert_candle("2", fetched=6) == ["updated"]
    assert collect_by_symbol(store.read())["AAA"]["close"] == [2]


def test_interrupted_merge_loses_no_data_and_can_be_retried(spark, store, monkeypatch):
    def commit_only_january(session, folder, mark_finished=table.mark_finished):
        if "2026-01" not in folder:
            raise KeyboardInterrupt
        mark_finished(session, folder)

    pages = create_pages_df(spark, ("AAA", body([0, 40 * HOURS_PER_DAY], close="3")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "mark_finished", commit_only_january)
        loading.apply_corrections(store, pages)
    loading.backfill(store, create_pages_df(spark, ("BBB", body([40 * HOURS_PER_DAY]))))
    assert collect_by_symbol(store.read())["AAA"]["close"][1:] == [7] * 89

    merged = collect_by_symbol(loading.apply_corrections(store, pages))

    assert merged["AAA"]["close"] == [3] + [7] * 39 + [3] + [7] * 49
    assert merged["BBB"]["close"] == [1.5]


@pytest.mark.parametrize("batches", [5, pytest.param(50, marks=pytest.mark.exhaustive)])
def test_rows_read_per_batch_stay_constant_as_store_grows(
    spark, tmp_path, scanned, batches
):
    rows_read = []
    for day in range(batches):
        store = CandleStore(spark, str(tmp_path), period="month" if day else "day")
        overlapping_body = body(
            range(max(day * HOURS_PER_DAY - 1, 0), (day + 1) * HOURS_PER_DAY),
            close=str(day),
        )
        pages = create_pages_df(spark, ("AAA", overlapping_body), fetched=day)
        scanned.clear()
        store.upsert(loading.get_fetched_candles(store, pages, loading.ALL_CANDLES))
        rows_read.append(sum(df.count() for df in scanned))

    assert set(rows_read[1:]) == {2 * HOURS_PER_DAY}
    expected = [
        min((h + 1) // HOURS_PER_DAY, batches - 1)
        for h in range(batches * HOURS_PER_DAY)
    ]
    assert collect_by_symbol(store.read())["AAA"]["close"] == expected


def test_stores_arbitrarily_named_intervals_in_single_write(
    spark, tmp_path, monkeypatch
):
    intervals = ["1h", "1d", "1D", "", "../up", "x" * 300]
    written_paths = []

    def record_write(self, *args, write=AppendOnlyTable._write, **kwargs):
        written_paths.append(self.path)
        write(self, *args, **kwargs)

    monkeypatch.setattr(AppendOnlyTable, "_write", record_write)
    page = create_pages_df(spark, ("AAA", body([0, 1])))
    pages = page.withColumn("bar_interval", F.explode(F.lit(intervals)))
    rows = [(i, ["AAA"], interval, None, None) for i, interval in enumerate(intervals)]

    report = loading.load_requests(
        create_small_df(spark, rows, FETCH_REQUESTS_SCHEMA), pages, str(tmp_path)
    )

    assert written_paths == [f"{tmp_path}/candles"]
    assert [row.candle_count for row in report.collect()] == [2] * len(intervals)
    daily_store = CandleStore(spark, str(tmp_path), "1d")
    assert (
        daily_store.coverage().collect()
        == collect_symbol_stats(daily_store.read())
        == [("AAA", 2, hour(0), hour(1))]
    )
