"""Compare the parameter sweep (array-based windows) with the strategy (Spark window functions)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chandlery.kernels.rolling import trailing_moments, trailing_sums
from chandlery.operators import sweep
from chandlery.operators.long_windows import with_long_windows
from chandlery.operators.strategy import build_event_ledger
from chandlery.operators.trades import extract_closed_trades
from chandlery.parameters import StrategyParams
from chandlery.queries.common import read_stored_bars
from chandlery.session import CHUNK_ROWS_KEY, create_small_df
from tests.support import assert_same_rows, settings


def test_sweep_matches_strategy_and_long_windows_add_no_chunk_padding(
    spark, awkward_dir, monkeypatch
):
    rng = random.Random(0)

    def sample_lengths(count, max_length):
        return [rng.randint(2, max_length) for _ in range(count)]

    param_sets = {
        param_id: StrategyParams(
            sample_lengths(3, 40), rsi, 60.0, 45.0, bands, rng.uniform(0.5, 2), vsa
        )
        for param_id, (rsi, bands, vsa) in enumerate(
            sample_lengths(3, 40) for _ in range(3)
        )
    }
    param_sets[3] = StrategyParams((3, 9, 130), 70, 52.0, 48.0, 130, 0.5, 70)
    bars, expected = read_stored_bars(spark, awkward_dir), []
    for param_id, params in param_sets.items():
        trades = extract_closed_trades(build_event_ledger(bars, params))
        expected += trades.select(
            F.lit(param_id), "symbol", "entry_ts", "exit_ts", "pnl"
        ).collect()

    max_chunk_sizes = []
    original_smooth_chunks = sweep.smooth_chunks

    def record_max_chunk_size(series, padded_df, *args):
        chunk_sizes = padded_df.groupBy(*series.partition).count()
        max_chunk_sizes.append(chunk_sizes.agg(F.max("count")).first()[0])
        return original_smooth_chunks(series, padded_df, *args)

    monkeypatch.setattr(sweep, "smooth_chunks", record_max_chunk_size)
    long_window_params = {4: StrategyParams((5, 20, 100_000))}
    with settings(spark, {CHUNK_ROWS_KEY: 60}):
        sweep_trades = sweep.compute_sweep_trades(
            read_stored_bars(spark, awkward_dir), param_sets | long_window_params
        )

    assert {row[0] for row in expected} == set(param_sets)
    assert_same_rows(sweep_trades.collect(), expected)
    assert max(max_chunk_sizes) <= 2.5 * 60


@pytest.mark.parametrize("length", [11, 37])
def test_long_windows_match_unchunked_rolling_windows(spark, length):
    values = np.random.default_rng(length).normal(1e6, 1, 300)
    values[50], values[120], values[200:260] = np.nan, 1e18, 0.1
    rows = [("A", index, value) for index, value in enumerate(values.tolist())]
    bars = create_small_df(spark, rows, "symbol string, bar_index bigint, x double")

    result_df = with_long_windows(
        bars, {"x": F.col("x")}, [("x", length)], block_bars=10
    )

    actual = np.array(
        [row[3:] for row in result_df.orderBy("bar_index").collect()], dtype=float
    )
    expected = [trailing_sums(values, length), *trailing_moments(values, length)]
    np.testing.assert_allclose(actual.T, expected, rtol=1e-8)


def test_parses_param_sets_without_row_limit(spark):
    params_df = spark.range(10_050).selectExpr(
        "id AS param_id", "int(id % 30 + 2) AS rsi_length"
    )

    assert len(sweep.parse_valid_param_sets(params_df)) == 10_050
