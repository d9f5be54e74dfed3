"""Test the output tables and rerun behavior of the batch jobs."""

import pytest
from pyspark.sql import functions as F

from chandlery.operators.indicators import with_indicators
from chandlery.operators.strategy import build_indicator_families
from chandlery.parameters import DEFAULT_PARAMS
from chandlery.plans.backtest import run_backtest
from chandlery.plans.maintenance import compact_raw, validate_raw
from chandlery.plans.screener import (
    append_new_indicators,
    read_indicator_tables,
    write_indicator_tables,
)
from chandlery.queries.common import read_raw_candles
from chandlery.queries.common_sql import (
    CANDLE_COLUMNS,
    STORED_BARS,
    select_trade_log,
    simulate_trades,
)
from chandlery.queries.indicators_sql import INDICATOR_FRAME
from chandlery.queries.strategy_sql import SIGNALS
from chandlery.schema import KEY_COLUMNS, OHLCV_COLUMNS
from chandlery.session import CHUNK_ROWS_KEY
from chandlery.sources.bookmark import ResumeCheckpoint
from chandlery.sources.bucketed import BucketedSnapshotStore
from chandlery.sources.snapshots import SnapshotStore
from chandlery.sources.store import CandleStore
from chandlery.sources.table import AppendOnlyTable
from tests.support import (
    approx_equal,
    assert_matches_sql,
    assert_same_rows,
    create_bars_df,
    count_plan_operators,
    get_formatted_plan,
    run_sql,
    settings,
)


@pytest.fixture
def raw(spark, awkward_dir):
    return read_raw_candles(spark, awkward_dir)


@pytest.fixture
def written(spark, tmp_path):
    return lambda table_name: SnapshotStore(spark, f"{tmp_path}/{table_name}").read()


def test_backtest_writes_consistent_tables(raw, awkward_dir, tmp_path, written):
    summary = run_backtest(
        raw, str(tmp_path), symbols=["AAA", "HOT", "UNKNOWN"]
    ).first()

    account_sql = f"FROM ({simulate_trades(SIGNALS)}) WHERE symbol IN ('AAA', 'HOT')"
    equity_sql = f"SELECT symbol, timestamp, value FROM ({account_sql})"
    assert_matches_sql(
        written("equity").select(*KEY_COLUMNS, "value"), equity_sql, awkward_dir
    )
    assert_matches_sql(
        written("trade_log").drop("place"), select_trade_log(account_sql), awkward_dir
    )
    trade_count, pnl = written("trades").agg(F.count("*"), F.sum("pnl")).first()
    assert (summary.total_trades, summary.final_cash) == (
        trade_count,
        approx_equal(10_000 + pnl),
    )


def test_single_account_trades_listed_symbols_sequentially(raw, tmp_path, written):
    summary = run_backtest(
        raw, str(tmp_path), ["HOT", "UNKNOWN", "AAA", "HOT"], 500
    ).first()

    pnl_by_run = dict(written("trades").groupBy("place").sum("pnl").collect())
    equity_df = written("chained_equity")
    runs_df = equity_df.groupBy("place", "symbol", "opening_cash").agg(
        F.min_by("value", "timestamp")
    )
    opening_balances = [
        500,
        approx_equal(500 + pnl_by_run[1]),
        approx_equal(500 + pnl_by_run[1] + pnl_by_run[3]),
    ]
    expected = zip(
        [1, 3, 4],
        ["HOT", "AAA", "HOT"],
        opening_balances,
        opening_balances,
        strict=True,
    )
    assert sorted(runs_df.collect()) == list(expected)
    assert summary.final_cash == approx_equal(500 + 2 * pnl_by_run[1] + pnl_by_run[3])


def test_validation_routes_each_bar_to_exactly_one_table(
    raw, awkward_dir, tmp_path, written
):
    validate_raw(raw, str(tmp_path))

    all_keys_df = (
        written("sound")
        .select(*KEY_COLUMNS)
        .union(written("quarantine").select(*KEY_COLUMNS))
    )
    assert_matches_sql(
        all_keys_df, f"SELECT symbol, timestamp FROM ({STORED_BARS})", awkward_dir
    )
    assert written("quarantine").select(raw.columns).exceptAll(raw).isEmpty()


def test_repeated_compaction_overwrites_store(spark, raw, awkward_dir, tmp_path):
    store = CandleStore(spark, str(tmp_path))
    for _ in range(2):
        compact_raw(store, raw)

    assert_matches_sql(
        store.read(), f"SELECT {CANDLE_COLUMNS} FROM ({STORED_BARS})", awkward_dir
    )


def test_incremental_indicators_resume_after_interruption(
    spark, raw, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    output_dir = str(tmp_path)
    append_new_indicators(raw.where("timestamp < '2026-01-21'"), output_dir)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ResumeCheckpoint, "advance", raise_interrupt)
        append_new_indicators(raw.where("timestamp < '2026-01-23'"), output_dir)
    append_new_indicators(raw, output_dir)

    assert append_new_indicators(raw, output_dir).isEmpty()
    column_names, expected = run_sql(INDICATOR_FRAME, awkward_dir)
    assert_same_rows(
        AppendOnlyTable(spark, f"{output_dir}/indicators")
        .read()
        .select(column_names)
        .collect(),
        expected,
    )


def test_indicator_tables_join_without_shuffle_after_write_and_reload(
    spark, raw, awkward_dir, tmp_path
):
    output_dir = f"{tmp_path}/it's here"
    column_names, expected = run_sql(INDICATOR_FRAME, awkward_dir)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for joined_df in (
            write_indicator_tables(raw, output_dir, buckets=5),
            read_indicator_tables(spark, output_dir),
        ):
            operator_counts = count_plan_operators(get_formatted_plan(joined_df))
            assert (operator_counts["SortMergeJoin"], operator_counts["Exchange"]) == (
                3,
                0,
            )
            assert_same_rows(joined_df.select(column_names).collect(), expected)

    assert len(joined_df.inputFiles()) == 4 * 5
    assert spark.catalog.listTables() == []


def generate_zigzag_bars(bar_count: int) -> dict[str, list]:
    close = [100.0 + index * 7 % 13 for index in range(bar_count)]
    high = [price + 1 + index % 3 for index, price in enumerate(close)]
    return {
        "high": high,
        "low": [99.0] * bar_count,
        "close": close,
        "volume": close[::-1],
    }


def test_short_series_indicators_are_written_without_staging(spark, tmp_path, stagings):
    bars_df = create_bars_df(
        spark, LONG=generate_zigzag_bars(600), SHORT=generate_zigzag_bars(220)
    )

    with settings(
        spark, {CHUNK_ROWS_KEY: 250, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = write_indicator_tables(bars_df, str(tmp_path))

    assert not [df for df, _ in stagings if "vsa_momentum" in df.columns]
    assert count_plan_operators(get_formatted_plan(joined_df))["Exchange"] == 0
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    chunk_sizes_df = (
        BucketedSnapshotStore(spark, f"{tmp_path}/rsi").read().groupBy("piece").count()
    )
    assert sorted(size for _, size in chunk_sizes_df.collect()) == [100, 220, 250, 250]
    expected_df = with_indicators(bars_df, *build_indicator_families(DEFAULT_PARAMS))
    assert_same_rows(
        joined_df.collect(), expected_df.select(joined_df.columns).collect()
    )


def test_compaction_limits_candles_grouped_per_task(spark, tmp_path, stagings):
    raw_df = spark.range(11_000, numPartitions=1).selectExpr(
        "id AS row_id",
        "if(id < 8000, 'AAA', 'STUCK') AS symbol",
        "timestampadd(HOUR, if(id < 8000, id, 0), TIMESTAMP_NTZ '2025-01-01') AS timestamp",
        *(f"string(id) AS {name}" for name in OHLCV_COLUMNS),
    )
    store = CandleStore(spark, str(tmp_path))

    with settings(spark, {CHUNK_ROWS_KEY: 250}):
        report = compact_raw(store, raw_df).collect()

    assert sorted(report) == [("AAA", 8_000, 8_000, 0, 0), ("STUCK", 3_000, 1, 1, 1)]
    assert store.read().where("symbol = 'STUCK'").first().close == 10_999
    (deduplicated_df,) = (
        staged_df for _, staged_df in stagings if "copies" in staged_df.columns
    )
    assert (
        max(
            size
            for _, size in deduplicated_df.groupBy("_metadata.file_name")
            .count()
            .collect()
        )
        <= 1_000
    )


def test_initial_run_writes_rows_once_and_ranks_only_recent_days(
    spark, tmp_path, stagings, monkeypatch
):
    checkpoint_inputs = []
    monkeypatch.setattr(
        ResumeCheckpoint, "advance", lambda _, df: checkpoint_inputs.append(df)
    )

    appended_df = append_new_indicators(
        create_bars_df(
            spark, OLD=generate_zigzag_bars(960), NEW=generate_zigzag_bars(30)
        ),
        str(tmp_path),
    )

    assert appended_df.count() == 990
    assert not [df for df, _ in stagings if "rsi" in df.columns]
    assert dict(checkpoint_inputs[0].groupBy("symbol").count().collect()) == {
        "OLD": 9 * 24,
        "NEW": 30,
    }
