"""Chunking must process a long series in a single pass and add no overhead for short series."""

import math
import random

import pytest
from pyspark.sql import functions as F

from chandlery.indicators import Average
from chandlery.operators import chunking
from chandlery.operators.candles import to_candle_series, with_bar_index
from chandlery.operators.series import Series
from chandlery.operators.smoothing import with_averages
from chandlery.operators.strategy import build_signal_series
from chandlery.operators.trades import accounts
from chandlery.queries.common import read_raw_candles
from chandlery.session import CHUNK_ROWS_KEY
from tests.support import (
    collect_by_symbol,
    create_closes_df,
    hour,
    count_plan_operators,
    get_formatted_plan,
    settings,
)
from tests.test_kernels import reference_exponential_smoothing


@pytest.fixture
def hot_symbol(spark, awkward_dir):
    """Yield the symbol with the most rows, with a chunk size that only it exceeds."""
    row_counts = (
        read_raw_candles(spark, awkward_dir)
        .groupBy("symbol")
        .count()
        .orderBy(F.desc("count"))
    )
    (symbol, _), (_, second_largest_count) = row_counts.take(2)
    with settings(spark, {CHUNK_ROWS_KEY: second_largest_count}):
        yield symbol


def get_backtest_plan(spark, data_dir) -> str:
    return get_formatted_plan(
        accounts(
            build_signal_series(to_candle_series(read_raw_candles(spark, data_dir)))
        )
    )


def test_stages_only_long_series_and_processes_each_bar_once(
    spark, awkward_dir, hot_symbol, stagings
):
    with settings(spark, {CHUNK_ROWS_KEY: 10**9}):
        unchunked_counts = count_plan_operators(get_backtest_plan(spark, awkward_dir))
    assert not stagings

    final_plan = get_backtest_plan(spark, awkward_dir)
    staging_plans = "\n".join(get_formatted_plan(df) for df, _ in stagings)

    staged_symbols = {
        row.symbol
        for _, staged_df in stagings
        for row in staged_df.select("symbol").collect()
    }
    assert staged_symbols == {hot_symbol}
    for operator in ("Exchange", "Sort", "MapInArrow"):
        assert count_plan_operators(final_plan)[operator] == unchunked_counts[operator]
    assert count_plan_operators(staging_plans)["MapInArrow"] == 1
    assert staging_plans.count("var_pop(") == final_plan.count("var_pop(") > 0
    assert "json" not in (staging_plans + final_plan).lower()
    # Each branch scans the prices once, with its symbol filter pushed down to the file scan.
    assert staging_plans.count("close:string") == final_plan.count("close:string") == 1
    assert f"Not(EqualTo(symbol,{hot_symbol}))" in final_plan
    assert f" EqualTo(symbol,{hot_symbol})" in staging_plans


def test_falls_back_to_join_when_long_series_exceed_list_limit(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(chunking, "_MOST_LISTED", 2)
    lengths = {"A": 200, "B": 91, "C": 90, "D": 300, "E": 1, "F": 150}
    bars = create_closes_df(
        spark, **{symbol: [1] * length for symbol, length in lengths.items()}
    )

    indexed_bars = collect_by_symbol(with_bar_index(bars))

    for symbol, length in lengths.items():
        assert indexed_bars[symbol]["bar_index"] == list(range(length))
        assert set(indexed_bars[symbol]["is_cut"]) == {length > 90}


@pytest.mark.parametrize("resumed_at", [0, 25])
def test_chunked_smoothing_matches_sequential_reference(spark, resumed_at):
    rng, closes = random.Random(0), {}
    for i in range(60):
        null_rate = rng.choice([0, 0.3, 0.9])
        values = [rng.randint(0, 50) for _ in range(rng.randint(1, 120))]
        values[rng.randrange(len(values))] = math.inf if i % 5 == 0 else 7
        closes[f"S{i}"] = [None if rng.random() < null_rate else x for x in values]
    averages = [
        Average(f"span{n}", F.col("close"), 2 / (n + 1), True) for n in (2, 4, 20, 27)
    ]
    input_df = create_closes_df(spark, **closes).withColumns(
        {avg.name: avg.value for avg in averages}
    )

    def smooth(series):
        return with_averages(series, series.bars(), averages, resumable=True)

    is_before_resume = F.col("timestamp") < F.lit(hour(resumed_at).isoformat()).cast(
        "timestamp_ntz"
    )
    with settings(spark, {CHUNK_ROWS_KEY: 7}):
        series = Series.of(input_df.where(~is_before_resume))
    if resumed_at:
        grouped_history = smooth(Series.of(input_df.where(is_before_resume))).groupBy(
            "symbol"
        )
        state = grouped_history.agg(
            F.max_by(F.struct("*"), "timestamp").alias("end")
        ).select("end.*")
        series = series.resume(None, state)
    actual = collect_by_symbol(smooth(series))

    assert set(actual) == {
        symbol for symbol, prices in closes.items() if len(prices) > resumed_at
    }
    for symbol, columns in actual.items():
        values = [math.nan if close is None else close for close in closes[symbol]]
        for name, _, alpha, _ in averages:
            reference = [math.nan, *reference_exponential_smoothing(values, alpha)][
                resumed_at:
            ]
            expected = [None if math.isnan(level) else level for level in reference]
            assert columns[name] == pytest.approx(expected[1:], abs=1e-9)
            assert columns[f"{name}_previous"] == pytest.approx(expected[:-1], abs=1e-9)
