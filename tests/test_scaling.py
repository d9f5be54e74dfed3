"""Scalability tests for chunking, size-aware joins, query plan efficiency and task retries."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from chandlery.indicators import Bollinger, Crosses
from chandlery.operators.candles import to_candle_series, filter_symbols
from chandlery.operators.components import find_component_roots
from chandlery.operators.correlation import (
    find_top_correlated_peers,
    compute_hourly_returns,
    cluster_by_correlation,
)
from chandlery.operators.indicators import with_indicators
from chandlery.operators.joins import lookup
from chandlery.operators.ordering import with_running_totals
from chandlery.operators.series import Series
from chandlery.plans.backtest import run_backtest
from chandlery.queries import (
    accounting,
    accounting_sql,
    indicators,
    indicators_sql,
    loading,
    loading_sql,
    screens,
    screens_sql,
    strategy,
    strategy_sql,
)
from chandlery.queries.common import read_raw_candles, read_stored_bars
from chandlery.schema import KEY_SCHEMA
from chandlery.session import BROADCAST_ROWS_KEY, CHUNK_ROWS_KEY, create_small_df
from tests.support import (
    assert_matches_sql,
    hour,
    count_plan_operators,
    get_formatted_plan,
    settings,
)


@pytest.mark.parametrize(
    "hours",
    [
        pytest.param(range(3_000), id="steady"),
        pytest.param(
            [second / 3_600 for second in range(3_000)] + [23], id="one burst"
        ),
        pytest.param([7] * 3_000 + list(range(300)), id="copies of one bar"),
    ],
)
def test_chunk_size_is_bounded_for_skewed_symbol(spark, hours):
    rows = [("HOT", hour(offset), row_id) for row_id, offset in enumerate(hours)] + [
        ("CALM", hour(0), -1)
    ]
    with settings(spark, {CHUNK_ROWS_KEY: 100}):
        series = Series.of(
            create_small_df(spark, rows, f"{KEY_SCHEMA}, id bigint"), version="id"
        )
    chunked_rows = sorted(series.rows.collect())

    chunk_ids = [row.chunk for row in chunked_rows]
    assert chunk_ids == sorted(chunk_ids)
    assert max(Counter(chunk_ids).values()) <= 200
    assert {row[:2] for row in chunked_rows} == {row[:2] for row in rows}


def test_sparse_ids_are_chunked_evenly(spark):
    rng = random.Random(0)
    rows = [("HOT", rng.randrange(-(2**63), 2**63)) for _ in range(2_000)]
    with settings(spark, {CHUNK_ROWS_KEY: 100}):
        series = Series.of(
            create_small_df(spark, rows, "symbol string, id bigint"), order="id"
        )

    chunk_ids = [row.chunk for row in sorted(series.rows.collect())]
    assert chunk_ids == sorted(chunk_ids)
    assert max(Counter(chunk_ids).values()) <= 200


@pytest.mark.parametrize(
    "query, sql",
    [
        (strategy.strategy_trades, strategy_sql.STRATEGY_TRADES),
        (strategy.parameter_sweep, strategy_sql.PARAMETER_SWEEP),
        (strategy.portfolio_value_at_risk, strategy_sql.PORTFOLIO_VALUE_AT_RISK),
        (screens.vsa_analogues, screens_sql.VSA_ANALOGUES),
        (screens.regime_spans, screens_sql.REGIME_SPANS),
        (indicators.incremental_indicators, indicators_sql.INCREMENTAL_INDICATORS),
        (accounting.max_drawdown, accounting_sql.MAX_DRAWDOWN),
        (accounting.capital_allocation, accounting_sql.CAPITAL_ALLOCATION),
        (accounting.fill_slippage, accounting_sql.FILL_SLIPPAGE),
        (loading.candle_range_page, loading_sql.CANDLE_RANGE_PAGE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_with_chunking_small_batches_and_no_broadcasts(
    spark, awkward_dir, as_if_huge, query, sql
):
    stress_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with settings(spark, stress_conf):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_correlations_are_independent_of_tile_size(spark, sample_dir):
    returns_df = compute_hourly_returns(read_stored_bars(spark, sample_dir))

    peers_df = find_top_correlated_peers(returns_df, tile_symbols=4)
    groups_df = cluster_by_correlation(returns_df, tile_symbols=4)
    assert_matches_sql(peers_df, screens_sql.CORRELATED_PEERS, sample_dir)
    assert_matches_sql(groups_df, screens_sql.SYMBOL_GROUPS, sample_dir)


def test_connected_components_handle_long_chains(spark):
    chain = random.Random(0).sample(range(10, 40), 30)
    edges = [*zip(chain, chain[1:]), (2, 1), (1, 2), (3, 3)]
    roots_df = find_component_roots(
        create_small_df(spark, edges, "node int, other int")
    )

    assert dict(roots_df.collect()) == {2: 1} | dict.fromkeys(range(11, 40), 10)


@pytest.mark.parametrize("hot_rows", [50, 1])
def test_lookup_join_above_broadcast_threshold(spark, hot_rows):
    symbols = ["HOT"] * hot_rows + ["A", "B", "C", "UNKNOWN", None]
    lookup_values = {"HOT": 1, "A": 2, "B": 3, "C": 4}
    symbols_df = create_small_df(
        spark, [(symbol,) for symbol in symbols], "symbol string"
    )
    lookup_df = create_small_df(
        spark, list(lookup_values.items()), "symbol string, fact int"
    )
    with settings(spark, {BROADCAST_ROWS_KEY: 2}):
        joined_df = lookup(symbols_df, lookup_df, how="left")

    assert Counter(joined_df.collect()) == Counter(
        (symbol, lookup_values.get(symbol)) for symbol in symbols
    )


def test_running_totals_across_range_partitions(spark):
    with settings(
        spark,
        {CHUNK_ROWS_KEY: 10, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        totals = with_running_totals(
            spark.range(200), [F.desc("id")], total=F.col("id")
        ).collect()

    descending_ids = range(199, -1, -1)
    assert dict(totals) == dict(zip(descending_ids, accumulate(descending_ids)))


def test_strategy_plan_has_one_scan_two_shuffles_and_one_map_in_arrow(
    spark, sample_dir
):
    operator_counts = count_plan_operators(
        get_formatted_plan(strategy.strategy_trades(spark, sample_dir))
    )

    assert (
        operator_counts["Scan"],
        operator_counts["Exchange"],
        operator_counts["MapInArrow"],
    ) == (1, 2, 1)


def test_fixed_windows_prune_columns_push_down_filters_and_run_in_jvm(
    spark, sample_dir
):
    series = to_candle_series(
        filter_symbols(read_raw_candles(spark, sample_dir), ["AAA"])
    )
    columns = ["cross_medium_slow", "signal_bb"]
    plan = get_formatted_plan(
        with_indicators(series, Crosses(), Bollinger(), columns=columns)
    )

    operator_counts = count_plan_operators(plan)
    assert (
        operator_counts["Exchange"],
        operator_counts["Sort"],
        operator_counts["MapInArrow"],
    ) == (1, 1, 0)
    assert "EqualTo(symbol,AAA)" in plan
    assert (
        "struct<row_id:bigint,timestamp:timestamp_ntz,close:string,symbol:string>"
        in plan
    )


@pytest.mark.parametrize(
    "query", [strategy.strategy_trades, screens.vsa_density, screens.top_vsa_bars]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, query):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        query(spark, sample_dir).explain("codegen")

    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_backtest_is_correct_after_task_retries(spark, awkward_dir, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for this test")

    raw_df = read_raw_candles(spark, awkward_dir)
    spark.sparkContext.setLogLevel("OFF")
    try:
        summary_df = run_backtest(
            raw_df.mapInArrow(fail_on_first_attempt, raw_df.schema), str(tmp_path)
        )
    finally:
        spark.sparkContext.setLogLevel("ERROR")

    assert_matches_sql(summary_df, strategy_sql.STRATEGY_REPORT, awkward_dir)
