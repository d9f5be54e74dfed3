"""Test indicators on series small enough to verify by hand."""

from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from chandlery.functions.windows import trailing_window
from chandlery.indicators import (
    Bollinger,
    Crosses,
    Ema,
    Indicator,
    LaterCloses,
    MovingAverages,
    Rsi,
    VolumeSpread,
)
from chandlery.operators.indicators import combine_indicators, with_indicators
from tests.support import (
    approx_equal,
    create_bars_df,
    collect_by_symbol,
    create_closes_df,
    hour,
)


def test_moving_averages_and_crossovers(spark, any_chunking):
    bars_df = create_closes_df(
        spark, WAVE=[1, 2, 3, 4, 3, 2, 1, 2], HOLED=[1, 2, None, 4, 5, 6]
    )
    result = collect_by_symbol(with_indicators(bars_df, Crosses([4, 2, 3])))

    wave = result["WAVE"]
    assert wave["sma3"] == approx_equal([None, None, 2, 3, 10 / 3, 3, 2, 5 / 3])
    assert wave["signal_fast_medium"] == [0, 0, 1, 1, 1, 0, 0, 0]
    assert wave["cross_fast_medium"] == [None, 0, 1, 0, 0, -1, 0, 0]
    assert wave["signal_medium_slow"] == [0, 0, 0, 1, 1, 0, 0, 0]
    assert wave["cross_medium_slow"] == [None, 0, 0, 1, 0, -1, 0, 0]
    assert result["HOLED"]["sma2"] == [None, 1.5, None, None, 4.5, 5.5]


def test_averages_equal_in_decimal_arithmetic_produce_no_signal(spark):
    bars_df = create_closes_df(
        spark,
        FLAT=[0.1] * 260,
        OFF_GRID=[1 / 3] * 260,
        CYCLE=[0.1, 0.2, 0.7, 0.3, 0.6] * 52,
        ONE_TICK=[69_817.21] * 259 + [69_817.21000001],
    )
    result = collect_by_symbol(with_indicators(bars_df, Crosses()))

    assert result["FLAT"]["sma200"][199:] == [0.1] * 61
    for symbol in ("FLAT", "OFF_GRID", "CYCLE"):
        assert not any(
            result[symbol]["signal_fast_medium"] + result[symbol]["signal_medium_slow"]
        )
    assert result["ONE_TICK"]["signal_medium_slow"] == [0] * 259 + [1]


def test_prices_not_representable_as_ticks_tie_only_within_rounding_error(spark):
    cycles = {
        "LARGE": [98_765_432.1, 98_765_432.7, 98_765_431.9, 98_765_432.3, 98_765_432.2]
        * 52,
        "FINE": [1.1e-9, 1.7e-9, 0.9e-9, 1.3e-9, 1.2e-9] * 52,
    }
    perturbed = {
        f"{symbol}_UP": [*closes[:-1], closes[-1] * (1 + 1e-11)]
        for symbol, closes in cycles.items()
    }
    result = collect_by_symbol(
        with_indicators(create_closes_df(spark, **cycles, **perturbed), Crosses())
    )

    for symbol in cycles:
        assert not any(
            result[symbol]["signal_fast_medium"] + result[symbol]["signal_medium_slow"]
        )
        assert result[f"{symbol}_UP"]["signal_medium_slow"] == [0] * 259 + [1]


def test_outlier_has_no_effect_after_leaving_window(spark):
    bars_df = create_closes_df(spark, AAA=[1e30] + [1.5, 2.5] * 30)
    result = collect_by_symbol(
        with_indicators(bars_df, MovingAverages([50]), Bollinger(4))
    )["AAA"]

    assert result["sma50"][50:] == [2.0] * 11
    assert result["bb_std"][4:] == approx_equal([(1 / 3) ** 0.5] * 57)


def test_rsi(spark, any_chunking):
    zigzag = [100 + i // 2 + 2 * (i % 2) for i in range(17)]
    bars_df = create_closes_df(
        spark,
        ZIGZAG=zigzag,
        RISING=list(range(1, 18)),
        FALLING=list(range(17, 0, -1)),
        FLAT=[5] * 17,
        SHORT=zigzag[:14],
        EARLY_HOLE=[*zigzag[:3], None, *zigzag[4:]],
        LATE_HOLE=[*zigzag[:15], None, *zigzag],
    )
    result = collect_by_symbol(with_indicators(bars_df, Rsi()))

    assert result["ZIGZAG"]["avg_gain"] == approx_equal(
        [None] * 14 + [1, 1.071429, 0.994898]
    )
    assert result["ZIGZAG"]["avg_loss"] == approx_equal(
        [None] * 14 + [0.5, 0.464286, 0.502551]
    )
    assert result["ZIGZAG"]["rsi"] == approx_equal(
        [None] * 14 + [66.666667, 69.767442, 66.439523]
    )
    assert result["RISING"]["rsi"][14:] == [100] * 3
    assert result["FALLING"]["rsi"][14:] == [0] * 3
    assert set(result["FLAT"]["rsi"] + result["SHORT"]["rsi"]) == {None}
    assert result["EARLY_HOLE"]["rsi"] == approx_equal(result["ZIGZAG"]["rsi"])
    assert result["LATE_HOLE"]["rsi"][14:] == approx_equal([66.666667] + [None] * 18)


def test_bollinger_bands(spark, any_chunking):
    flat_closes = [100] * 19
    bars_df = create_closes_df(
        spark, UP=[*flat_closes, 120], DOWN=[*flat_closes, 80], FLAT=[0.1] * 20
    )
    result = collect_by_symbol(with_indicators(bars_df, Bollinger()))

    def get_latest_values(symbol):
        return [result[symbol][name][-1] for name in Bollinger().columns()]

    assert get_latest_values("UP") == approx_equal(
        [101, 4.472136, 109.944272, 92.055728, -1]
    )
    assert get_latest_values("DOWN") == approx_equal(
        [99, 4.472136, 107.944272, 90.055728, 1]
    )
    assert get_latest_values("FLAT") == [0.1, 0, 0.1, 0.1, 0]
    assert result["UP"]["bb_mid"][:19] == [None] * 19
    assert result["UP"]["signal_bb"][:19] == [0] * 19


def test_ema_weight_decays_across_nulls_and_constant_series_is_preserved(
    spark, any_chunking
):
    bars_df = create_closes_df(
        spark, HOLED=[None, 3, 6, None, None, None, None, 9, 1], FLAT=[0.1] * 12
    )
    result = collect_by_symbol(with_indicators(bars_df, Ema(2)))

    ema_after_gap = (5 / 243 + 6) / (1 / 243 + 2 / 3)
    expected_ema = [None, 3, 5, 5, 5, 5, 5, ema_after_gap, (ema_after_gap + 2) / 3]
    assert result["HOLED"]["close_ema"] == approx_equal(expected_ema)
    assert result["HOLED"]["trend_direction"] == [None, None, 1, 0, 0, 0, 0, 1, -1]
    assert result["FLAT"]["close_ema"] == [0.1] * 12
    assert result["FLAT"]["trend_direction"] == [None] + [0] * 11


def test_volume_spread_analysis(spark, any_chunking):
    candles = {
        "high": [11, 14, 12, 11],
        "low": [9, 10, 12, 8],
        "close": [10, 13, 12, 8],
        "volume": [100, 200, 200, 100],
    }
    result = collect_by_symbol(
        with_indicators(create_bars_df(spark, AAA=candles), VolumeSpread(2))
    )["AAA"]

    assert result["close_loc"] == [0.5, 0.75, None, 0]
    assert result["spread_z"] == approx_equal([None, 0.707107, -0.707107, 0.707107])
    assert result["volume_z"] == approx_equal([None, 0.707107, None, -0.707107])
    assert result["intensity"] == approx_equal([None, 1, None, 1])
    assert result["health"] == approx_equal([None, 1, None, 0])
    assert result["churn"] == approx_equal([None, 0, None, -1])
    assert result["vsa_momentum"] == approx_equal([None, 1, 1, -1 / 7])


def test_filter_is_applied_after_computing_indicators(spark):
    bars_df = create_closes_df(spark, AAA=[3, 6, 2, 8])
    filtered_df = with_indicators(
        bars_df, Ema(2), columns=["close", "close_ema"], where=F.col("close") > 5
    )

    assert filtered_df.columns == ["symbol", "timestamp", "close", "close_ema"]
    assert collect_by_symbol(filtered_df)["AAA"]["close_ema"] == approx_equal(
        [5, 19 / 3]
    )


def test_custom_indicator_window_spans_chunk_boundaries(spark, any_chunking):
    @dataclass(frozen=True)
    class RollingMax(Indicator):
        lookback = 4

        def steps(self, window):
            return [{"highest": F.max("close").over(trailing_window(window, 5))}]

        def columns(self):
            return {"highest": F.col("highest")}

    bars_df = create_closes_df(spark, AAA=[9, 1, 2, 3, 4, 5, 0, 0, 0, 0, 0])
    result = collect_by_symbol(
        with_indicators(bars_df, RollingMax(), LaterCloses([7]))
    )["AAA"]

    assert result["highest"] == [9, 9, 9, 9, 9, 5, 5, 5, 5, 5, 0]
    assert result["close_after7"] == [0] * 4 + [None] * 7


def test_rejects_indicators_with_duplicate_output_columns(spark):
    with pytest.raises(ValueError, match="trend_direction"):
        with_indicators(create_closes_df(spark, AAA=[1]), Ema(10), VolumeSpread())


def test_combine_indicators_joins_on_symbol_and_timestamp(spark):
    left_df = create_bars_df(
        spark, AAA={"close": [1, 2], "rsi": [40, 50]}, BBB={"close": [3], "rsi": [60]}
    )
    right_df = create_bars_df(spark, AAA={"close": [7], "bb_mid": [8]})

    assert combine_indicators(left_df, right_df).collect() == [
        ("AAA", hour(0), 1, 40, 8)
    ]


@pytest.mark.parametrize(
    "kind, lengths",
    [
        (Crosses, [50]),
        (MovingAverages, []),
        (MovingAverages, [0]),
        (Rsi, 1),
        (Bollinger, 1),
    ],
)
def test_rejects_invalid_window_lengths(kind, lengths):
    with pytest.raises(ValueError):
        kind(lengths)
