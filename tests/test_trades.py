"""Tests for entry signals, positions, equity and statistics."""

import math
import random
from itertools import product

import pytest

from chandlery.operators import statistics, trades
from chandlery.operators.ordering import latest_rows
from chandlery.operators.portfolio import chained_equity
from chandlery.operators.series import Series
from chandlery.operators.strategy import with_entry_signals
from chandlery.session import CHUNK_ROWS_KEY, create_small_df
from tests.support import approx_equal, create_bars_df, collect_by_symbol, settings

# Covers entries at a regime change and mid-regime, and signals while in a position or on exit bars.
SIGNAL_INPUTS = {
    "close": [100, 100, 110, 120, 125, 120, 130, 100, 100, 80, 88],
    "regime": [-1, 1, 1, -1, -1, -1, 1, -1, 1, 1, 1],
    "entry_signal": [0, 1, 1, -1, -1, 0, 1, -1, 0, 1, 0],
}
EXPECTED_ACCOUNT_VALUES = [
    10_000,
    10_000,
    11_000,
    12_000,
    12_000,
    12_400,
    11_600,
    11_600,
    11_600,
    11_600,
    12_600,
]


def test_entry_signal_requires_all_four_conditions(spark):
    cases = [
        ("plain long", 1, 1, 60, 0, 0.5, 1),
        ("overbought at the level itself", 1, 1, 70, 0, 0.5, 0),
        ("the band overrides the RSI", 1, 1, 75, 1, 0.5, 1),
        ("the band cannot veto", 1, 1, 60, -1, 0.5, 1),
        ("no RSI", 1, 1, None, 0, 0.5, 0),
        ("no RSI, but the band", 1, 1, None, 1, 0.5, 1),
        ("zero momentum", 1, 1, 60, 0, 0, 0),
        ("no momentum", 1, 1, 60, 0, None, 0),
        ("first bar", 1, None, 60, 0, 0.5, 0),
        ("wrong regime", 0, 1, 60, 0, 0.5, 0),
        ("plain short", 0, -1, 40, 0, -0.5, -1),
        ("oversold at the level itself", 0, -1, 30, 0, -0.5, 0),
        ("short, the band overrides", 0, -1, 25, -1, -0.5, -1),
    ]
    schema = (
        "name string, signal_medium_slow int, cross_fast_medium int, rsi double, signal_bb int,"
        " vsa_momentum double, expected int"
    )
    rows = with_entry_signals(create_small_df(spark, cases, schema)).collect()

    assert {row.name: row.entry_signal for row in rows} == {
        row.name: row.expected for row in rows
    }


def test_computes_positions_trade_log_and_equity(spark, any_chunking):
    accounts = trades.accounts(create_bars_df(spark, AAA=SIGNAL_INPUTS))
    curve = collect_by_symbol(accounts)["AAA"]
    log = collect_by_symbol(trades.trade_log(accounts))["AAA"]

    assert curve["position"] == [0, 1, 1, 0, -1, -1, 0, -1, 0, 1, 1]
    assert curve["value"] == approx_equal(EXPECTED_ACCOUNT_VALUES)
    assert log["action"] == ["buy", "sell", "short", "cover", "short", "cover", "buy"]
    assert log["qty"] == [100, None, 80, None, 100, None, 125]
    assert log["pnl"] == [None, 2000, None, -400, None, 0, None]
    assert math.copysign(1, log["pnl"][5]) == 1


def test_ledger_matches_sequential_reference_for_exhaustive_signal_sequences(
    spark, any_chunking
):
    inputs_by_symbol, expected = {}, {}
    for i, signals in enumerate(product(product((1, -1), (0, 1)), repeat=7)):
        if signals[0][0] == -1:
            continue
        position, entry_price, positions = 0, None, []
        for close, (regime, has_signal) in enumerate(signals, start=1):
            if position == 0 and has_signal:
                position, entry_price = regime, close
            elif position != regime:
                position = 0
            positions.append((position, entry_price))
        expected[f"S{i}"] = positions
        inputs_by_symbol[f"S{i}"] = {
            "close": range(1, len(signals) + 1),
            "regime": [regime for regime, _ in signals],
            "entry_signal": [regime * has_signal for regime, has_signal in signals],
        }

    actual = collect_by_symbol(
        trades.build_ledger(create_bars_df(spark, **inputs_by_symbol))
    )

    for symbol, positions in expected.items():
        assert (
            list(zip(actual[symbol]["position"], actual[symbol]["entry_price"]))
            == positions
        )


def reference_totals(signal_inputs: dict[str, list]) -> list[tuple[int, float]]:
    position = 0
    entry_price = None
    trade_count = 0
    realised_pnl = 0.0
    totals = []
    for close, regime, signal in zip(*signal_inputs.values(), strict=True):
        if position == 0 and signal == regime:
            position, entry_price = regime, close
        elif position == -regime:
            realised_pnl += (close - entry_price) * 10_000 / entry_price * position
            position, trade_count = 0, trade_count + 1
        totals.append((trade_count, realised_pnl))
    return totals


@pytest.mark.parametrize("resumed_at", [0, 24])
def test_propagates_positions_and_totals_across_chunks_in_one_staging_step(
    spark, stagings, resumed_at
):
    rng, inputs_by_symbol = random.Random(0), {}
    for symbol_index in range(80):
        flip_probability, regimes = rng.choice([0.03, 0.3, 0.9]), [1]
        for _ in range(rng.randint(25, 90)):
            regimes.append(
                -regimes[-1] if rng.random() < flip_probability else regimes[-1]
            )
        inputs_by_symbol[f"S{symbol_index}"] = {
            "close": [rng.uniform(1, 9) for _ in regimes],
            "regime": regimes,
            "entry_signal": [regime * (rng.random() < 0.7) for regime in regimes],
        }
    bars = create_bars_df(spark, **inputs_by_symbol)
    with settings(spark, {CHUNK_ROWS_KEY: 9}):
        series = Series.of(bars.where("day(timestamp) > 1") if resumed_at else bars)
    if resumed_at:
        first_day_accounts = trades.accounts(bars.where("day(timestamp) = 1"))
        series = series.resume(
            None, latest_rows(first_day_accounts, ["symbol"], "timestamp")
        )
    stagings.clear()

    actual = collect_by_symbol(trades.accounts(series))

    assert len(stagings) == 1
    for symbol, signal_inputs in inputs_by_symbol.items():
        expected_counts, expected_pnl = zip(
            *reference_totals(signal_inputs)[resumed_at:], strict=True
        )
        realised_pnl, is_exit = actual[symbol]["realised"], actual[symbol]["is_exit"]
        assert actual[symbol]["total_trades"] == list(expected_counts)
        assert realised_pnl == approx_equal(list(expected_pnl))
        assert all(
            is_exit[i] or realised_pnl[i] == realised_pnl[i - 1]
            for i in range(1, len(realised_pnl))
        )


def test_chained_equity_carries_over_cash_but_not_positions(spark):
    accounts = trades.accounts(
        create_bars_df(spark, BBB=SIGNAL_INPUTS, CCC=SIGNAL_INPUTS, AAA=SIGNAL_INPUTS)
    )
    curves = collect_by_symbol(chained_equity(accounts, first=["CCC"]))

    for i, symbol in enumerate(["CCC", "AAA", "BBB"]):
        assert curves[symbol]["value"] == approx_equal(
            [value + i * 1_600 for value in EXPECTED_ACCOUNT_VALUES]
        )


def test_computes_summary_statistics(spark):
    pnls = {
        "mixed": [2000, -400, 0],
        "won": [100],
        "lost": [-100],
        "even": [0],
        "idle": [None],
    }
    rows = [(case, pnl) for case, values in pnls.items() for pnl in values]
    summaries = statistics.summary(
        create_small_df(spark, rows, "name string, pnl double"), ["name"]
    )

    assert {name: metrics for name, *metrics in summaries.collect()} == {
        "mixed": approx_equal([11_600, 3, 1 / 3, 2000, 200, 10, 1600 / 3]),
        "won": [10_100, 1, 1, 100, 0, math.inf, 100],
        "lost": [9_900, 1, 0, 0, 100, 0, -100],
        "even": [10_000, 1, 0, 0, 0, math.inf, 0],
        "idle": [10_000, 0, None, None, None, None, None],
    }
