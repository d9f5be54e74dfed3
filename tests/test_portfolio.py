"""Tests for portfolio aggregation, position slot allocation and correlations on numerical edge cases."""

import math
import random
from weakref import WeakSet

import numpy as np
import pytest

from chandlery.operators import correlation
from chandlery.operators.chains import traverse_from_zero
from chandlery.operators.fills import slippage
from chandlery.operators.portfolio import chained_equity, compute_daily_equity
from chandlery.operators.trades import accounts
from chandlery.operators.value_at_risk import value_at_risk
from chandlery.schema import KEY_SCHEMA
from chandlery.session import CHUNK_ROWS_KEY, create_small_df
from tests.support import approx_equal, assert_same_rows, create_bars_df, hour, settings

SIGNALS_SCHEMA = f"{KEY_SCHEMA}, close double, regime int, entry_signal int"
RETURNS_SCHEMA = "symbol string, hours array<int>, returns array<double>"


def test_extreme_price_does_not_affect_later_daily_equity(spark):
    closes = [100.0, 1e18, 101.2345, 105.0]
    signals = [("A", hour(24 * day), close, 1, 1) for day, close in enumerate(closes)]
    signals += [("B", hour(24 * 2), 5.0, 1, 0), ("B", hour(24 * 9), 5.0, 1, 0)]

    daily_equity = sorted(
        compute_daily_equity(
            accounts(create_small_df(spark, signals, SIGNALS_SCHEMA))
        ).collect()
    )

    assert [row[1:] for row in daily_equity[2:]] == [
        (2, 2, approx_equal(20_123.45), approx_equal(123.45)),
        (2, 1, approx_equal(20_500), approx_equal(500)),
        (2, 1, approx_equal(20_500), approx_equal(500)),
    ]


def test_extreme_pnl_does_not_affect_opening_cash_of_same_symbol(spark):
    signals = [(symbol, hour(0), 100.0, 1, 1) for symbol in "AB"]
    signals += [("A", hour(1), 101.2345, -1, 0), ("B", hour(1), 1e17, -1, 0)]

    equity_df = chained_equity(
        accounts(create_small_df(spark, signals, SIGNALS_SCHEMA))
    )

    opening_cash = dict(equity_df.select("symbol", "opening_cash").collect())
    assert opening_cash == approx_equal({"A": 10_000, "B": 10_123.45})


@pytest.mark.parametrize("longest_step", [1, 7, 90])
def test_chain_traversal_crosses_block_boundaries(spark, longest_step):
    rng = random.Random(longest_step)
    successors = {
        node: min(node + rng.randint(1, longest_step), 600) for node in range(600)
    }
    expected = [0]
    while successors[expected[-1]] < 600:
        expected.append(successors[expected[-1]])
    edges_df = create_small_df(
        spark, list(successors.items()), "node bigint, successor bigint"
    )

    with settings(spark, {CHUNK_ROWS_KEY: 64}):
        assert (
            sorted(row.node for row in traverse_from_zero(edges_df, 600).collect())
            == expected
        )


def test_correlation_skips_constant_returns_and_is_accurate_for_near_constant_returns(
    spark,
):
    noise = np.random.default_rng(0).normal(size=(3, 200))
    series = {
        "CONSTANT": np.full(200, 1e-5),
        "DRIFT": 1e-5 + 1e-15 * noise[0],
        "DRIFT2": 1e-5 + 1e-15 * (noise[0] + noise[1]),
        "NOISE": noise[2],
        "WILD": 1e200 * (noise[2] + noise[1] / 9),
    }
    rows = [
        (symbol, list(range(200)), values.tolist()) for symbol, values in series.items()
    ]
    returns_df = create_small_df(spark, rows, RETURNS_SCHEMA)
    scaled = {
        symbol: (values - values[0]) / abs(values).max()
        for symbol, values in series.items()
    }

    peers = correlation.find_top_correlated_peers(returns_df, tile_symbols=2).collect()
    groups = correlation.cluster_by_correlation(returns_df, tile_symbols=2).collect()

    assert len(peers) == 4 * 3
    for row in peers:
        assert row.correlation == approx_equal(
            np.corrcoef(scaled[row.symbol], scaled[row.peer])[0, 1]
        )
    group_symbols = [row.group_symbol for row in sorted(groups)]
    assert group_symbols == ["CONSTANT", "DRIFT", "DRIFT", "NOISE", "NOISE"]


def test_tile_pairs_without_enough_time_overlap_are_skipped(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_correlate = correlation.correlate

    def correlate_and_count(*args):
        call_count.add(1)
        return original_correlate(*args)

    sine_wave = [math.sin(step) for step in range(150)]
    start_hours = {"A": 0, "B": 50, "C": 101, "D": 5_000}
    rows = [
        (symbol, list(range(start, start + 150)), sine_wave)
        for symbol, start in start_hours.items()
    ]
    monkeypatch.setattr(correlation, "correlate", correlate_and_count)

    peers = correlation.find_top_correlated_peers(
        create_small_df(spark, rows, RETURNS_SCHEMA), tile_symbols=1
    ).collect()

    assert sorted((row.symbol, row.peer) for row in peers) == [("A", "B"), ("B", "A")]
    assert call_count.value == len(start_hours) + 1


def test_shuffled_copies_per_vector_stay_constant_as_symbol_count_doubles(
    spark, monkeypatch
):
    vectors_received = spark.sparkContext.accumulator(0)
    tile_cls = correlation.Tile

    def create_tile_and_count(symbols):
        vectors_received.add(len(symbols))
        return tile_cls(symbols)

    monkeypatch.setattr(correlation, "Tile", create_tile_and_count)
    monkeypatch.setattr(correlation, "cores", lambda _: 8)
    for num_symbols in (32, 64):
        noise = np.random.default_rng(num_symbols).normal(size=(num_symbols, 120))
        rows = [
            (str(index), list(range(120)), returns.tolist())
            for index, returns in enumerate(noise)
        ]
        vectors_received.value = 0

        peers_df = correlation.find_top_correlated_peers(
            create_small_df(spark, rows, RETURNS_SCHEMA), 1, tile_symbols=3
        )

        expected_peers = (np.corrcoef(noise) - 2 * np.eye(num_symbols)).argmax(axis=1)
        actual = {int(row.symbol): int(row.peer) for row in peers_df.collect()}
        assert actual == dict(enumerate(expected_peers))
        assert vectors_received.value == 4 * num_symbols


def test_task_buffers_one_panel_and_streams_the_other(spark, monkeypatch):
    limit_violations = spark.sparkContext.accumulator(0)
    live_tiles = WeakSet()
    tile_cls = correlation.Tile
    tiles_per_panel = 8

    def create_tracked_tile(symbols):
        live_tiles.add(tile := tile_cls(symbols))
        limit_violations.add(int(len(live_tiles) > tiles_per_panel + 2))
        return tile

    monkeypatch.setattr(correlation, "Tile", create_tracked_tile)
    monkeypatch.setattr(correlation, "cores", lambda _: 8)
    noise = np.random.default_rng(0).normal(size=(32, 120)).tolist()
    rows = [(f"{index:02}", list(range(120)), noise[index % 32]) for index in range(64)]

    groups_df = correlation.cluster_by_correlation(
        create_small_df(spark, rows, RETURNS_SCHEMA), tile_symbols=2
    )

    assert sorted(groups_df.collect()) == [
        (f"{n:02}", f"{n % 32:02}", 2) for n in range(64)
    ]
    assert limit_violations.value == 0


def test_fills_match_reference_implementation(spark, any_chunking):
    rng = random.Random(0)
    opens = {
        symbol: [rng.choice([None, 0, -1, 5, 6, 7]) for _ in range(30)]
        for symbol in "AB"
    }
    trades = [
        (
            symbol,
            hour(offset),
            hour(offset + rng.choice([0.5, 1, 9])),
            rng.choice([1, -1]),
            25.0,
        )
        for symbol in "ABC"
        for offset in (-3, 0, 4.5, 11, 20, 29)
    ]
    schema = "symbol string, entry_ts timestamp_ntz, exit_ts timestamp_ntz, side int, pnl double"

    def find_next_fill(symbol, signal_ts):
        bars = (
            (hour(offset), price)
            for offset, price in enumerate(opens.get(symbol, []))
            if price
        )
        return next(
            ((ts, price) for ts, price in bars if ts > signal_ts and price > 0),
            (None, None),
        )

    expected = []
    for symbol, entry_ts, exit_ts, side, pnl in trades:
        (_, entry_price), (_, exit_price) = fills = find_next_fill(
            symbol, entry_ts
        ), find_next_fill(symbol, exit_ts)
        filled_pnl = (
            entry_price
            and exit_price
            and (exit_price - entry_price) * (10_000 / entry_price) * side
        )
        slippage_cost = None if filled_pnl is None else pnl - filled_pnl
        expected.append(
            (
                symbol,
                entry_ts,
                exit_ts,
                side,
                pnl,
                *fills[0],
                *fills[1],
                filled_pnl,
                slippage_cost,
            )
        )

    candles_df = create_bars_df(
        spark, **{symbol: {"open": prices} for symbol, prices in opens.items()}
    )
    assert_same_rows(
        slippage(create_small_df(spark, trades, schema), candles_df).collect(), expected
    )


def test_value_at_risk_carries_idle_position_forward_and_skips_days_without_returns(
    spark,
):
    closes = {"LONG": {0: 100, 1: 90, 2: 99}, "SHORT": {1: 10, 2: 12, 3: 9, 7: 8}}
    rows = [
        (symbol, hour(24 * day), close, 1 if symbol == "LONG" else -(day < 7), 2)
        for symbol, closes_by_day in closes.items()
        for day, close in closes_by_day.items()
    ]
    ledger_df = create_small_df(
        spark, rows, f"{KEY_SCHEMA}, close double, position int, qty double"
    )

    daily_risk = sorted(
        value_at_risk(ledger_df, confidence=0.5, window_days=3).collect()
    )

    assert [row[1:] for row in daily_risk] == [
        approx_equal((1, 0, None, None, 20)),
        approx_equal((2, 1, 18, 18, -18 + 4)),
        approx_equal((2, 2, 19.8, 19.8, -6)),
        approx_equal((2, 3, -4.5, (19.8 - 4.5) / 2, None)),
        approx_equal((1, 0, None, None, None)),
    ]
