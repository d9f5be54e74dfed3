"""Streaming jobs must match the batch result regardless of batching, restarts and redeliveries."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chandlery.queries import streams_sql
from chandlery.queries.common import FIRST_QUARTER, read_raw_candles
from chandlery.session import BATCH_BYTES_KEY, create_small_df
from chandlery.sources import landing
from chandlery.sources.inputs import SIGNALS_SCHEMA, read_input
from chandlery.sources.store import CandleStore
from chandlery.streaming import candles, pages, signals, trading
from tests.support import assert_matches_sql, hour, settings

# Input name -> (ID column that increases with arrival order, landing writer, stream reader).
FEEDS = {
    "bronze_candles": ("row_id", landing.land_rows, landing.stream_candles),
    "signal_feed": ("signal_id", landing.land_rows, landing.stream_signals),
    "kline_pages": ("page_id", landing.land_pages, landing.stream_pages),
}


def catch_up(stream, folder):
    return pages.catch_up(
        stream, folder, CandleStore(stream.sparkSession, folder), FIRST_QUARTER
    )


def in_arrival_order(rows, arrival):
    p40, p70 = rows.approxQuantile(arrival, [0.4, 0.7], 0)
    batch_index = (F.col(arrival) > p40).cast("int") + (F.col(arrival) > p70).cast(
        "int"
    )
    return [rows.where(batch_index == i) for i in range(3)]


def with_stragglers(rows, arrival):
    """Split rows into three batches, the last containing late and duplicate rows."""
    bucket = F.pmod(F.xxhash64(arrival), F.lit(211))
    first, second, third = in_arrival_order(rows.where(bucket > 0), arrival)
    return [first, third, second.union(rows.where(bucket < 2))]


def run_with_restarts(
    spark, data_dir, input_name, start_job, split_batches, folder: Path
):
    """Restart the job for each batch, simulating a crash just before the second batch commits."""
    arrival_col, write_batch, read_stream = FEEDS[input_name]
    for batch_index, batch_df in enumerate(
        split_batches(read_input(spark, data_dir, input_name), arrival_col)
    ):
        write_batch(batch_df, f"{folder}/inbox")
        result = start_job(
            read_stream(spark, f"{folder}/inbox"), f"{folder}/job"
        ).result()
        if batch_index == 1:
            for commit_file in ("1", ".1.crc"):
                (folder / "job/progress/commits" / commit_file).unlink()
    return result.drop("fetched")


@pytest.mark.parametrize(
    "start, name, sql",
    [
        (catch_up, "kline_pages", streams_sql.CATCH_UP_INGEST),
        (pages.follow_feed_health, "kline_pages", streams_sql.STREAM_FEED_HEALTH),
        (candles.follow_crosses, "bronze_candles", streams_sql.STREAM_CROSSES),
        (candles.follow_screen, "bronze_candles", streams_sql.STREAM_LATEST_SCREEN),
        (
            candles.follow_daily_candles,
            "bronze_candles",
            streams_sql.STREAM_DAILY_CANDLES,
        ),
        (candles.follow_coverage, "bronze_candles", streams_sql.STREAM_STORE_COVERAGE),
        (signals.follow_accounts, "signal_feed", streams_sql.STREAM_POSITIONS),
    ],
    ids=["store", "health", "crosses", "screen", "daily", "coverage", "accounts"],
)
class TestAgainstBatchResult:
    def test_unchunked_series(self, spark, awkward_dir, tmp_path, start, name, sql):
        result = run_with_restarts(
            spark, awkward_dir, name, start, with_stragglers, tmp_path
        )
        assert_matches_sql(result, sql, awkward_dir)

    @pytest.mark.exhaustive
    def test_chunked_series(
        self, spark, awkward_dir, tmp_path, as_if_huge, start, name, sql
    ):
        result = run_with_restarts(
            spark, awkward_dir, name, start, in_arrival_order, tmp_path
        )
        assert_matches_sql(result, sql, awkward_dir)


def test_chunked_live_trading_resumes_after_restarts(
    spark, awkward_dir, tmp_path, as_if_huge
):
    def start_job(_stream, folder):
        return trading.trade_live(spark, f"{tmp_path}/inbox", folder)

    result = run_with_restarts(
        spark, awkward_dir, "bronze_candles", start_job, in_arrival_order, tmp_path
    )

    assert_matches_sql(result, streams_sql.STREAM_TRADE_LOG, awkward_dir)


def test_live_trading_processes_reversed_backlog_in_bounded_steps(
    spark, awkward_dir, tmp_path
):
    raw_df = read_raw_candles(spark, awkward_dir)
    for batch_df in reversed(in_arrival_order(raw_df, "row_id")):
        landing.land_rows(batch_df.coalesce(1), f"{tmp_path}/inbox")
    step_rows = raw_df.count() // 3 + 1

    with settings(spark, {BATCH_BYTES_KEY: 1}):
        job = trading.trade_live(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/job", step_rows=step_rows
        )

    assert_matches_sql(job.result(), streams_sql.STREAM_TRADE_LOG, awkward_dir)
    assert job.query.lastProgress.batchId == 2
    step_ends = sorted(spark.read.parquet(f"{tmp_path}/job/last_row_id/*").collect())
    processed_counts = [
        raw_df.where(F.col("row_id") <= end.row_id).count() for end in step_ends
    ]
    assert processed_counts == pytest.approx(
        [step_rows, 2 * step_rows, raw_df.count()], abs=step_rows / 10
    )


def test_live_trading_ignores_duplicates_but_fails_on_late_rows(
    spark, awkward_dir, tmp_path
):
    def ingest_and_count_trades(condition):
        landing.land_rows(
            read_raw_candles(spark, awkward_dir).where(condition), f"{tmp_path}/inbox"
        )
        return (
            trading.trade_live(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
            .result()
            .count()
        )

    assert (
        ingest_and_count_trades("row_id % 50 != 0")
        == ingest_and_count_trades("row_id % 50 = 1")
        > 0
    )
    with pytest.raises(Exception, match="landed after rows with higher ids"):
        ingest_and_count_trades("row_id % 50 = 0")


def test_running_job_updates_output_after_each_batch(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    signal_stream = landing.stream_signals(spark, str(landing_dir))
    job = signals.follow_accounts(
        signal_stream, str(tmp_path / "job"), every="100 milliseconds"
    )

    def ingest_and_get_accounts(*messages):
        landing.land_rows(
            create_small_df(spark, messages, SIGNALS_SCHEMA).coalesce(1),
            str(landing_dir),
        )
        job.query.processAllAvailable()
        return {
            row.symbol: (row.position, row.value) for row in job.table.read().collect()
        }

    try:
        assert ingest_and_get_accounts(
            (1, "AAA", hour(0), 100, 1, 1),
            (2, "AAA", hour(30), 110, -1, 0),
            (3, "BBB", hour(0), 5, 1, 0),
        ) == {"AAA": (0, 11_000), "BBB": (0, 10_000)}
        assert ingest_and_get_accounts(
            (4, "AAA", hour(30), 120, 1, 0),
            (5, "BBB", hour(0), None, 1, 0),
        ) == {"AAA": (1, 12_000)}
        assert ingest_and_get_accounts((6, "AAA", hour(24 * 99), 150, 1, 0)) == {
            "AAA": (1, 15_000)
        }
    finally:
        job.query.stop()
