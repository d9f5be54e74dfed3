"""Compute one chunk's regime changes and entry signals for many parameter sets at once.

`operators.strategy` implements the same rules with window functions, whose lengths are fixed in the
query plan. Here the lengths come from a table. A plan with a frame for every length is so wide
that Spark disables code generation, while arrays need only a few passes per distinct length.
"""

import math
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from chandlery.indicators.moving_averages import (
    MAX_EXACT_INTEGER,
    RELATIVE_TOLERANCE,
    TICKS_PER_UNIT,
)
from chandlery.kernels.rolling import trailing_moments, trailing_sums
from chandlery.kernels.smoothing import EwmaResult
from chandlery.parameters import StrategyParams


def get_required_windows(params: StrategyParams) -> set[tuple[str, int]]:
    """Return the (input name, length) of every trailing window that a parameter set needs."""
    return {
        *(("ticks", length) for length in (params.fast, params.medium, params.slow)),
        *((name, params.rsi_length) for name in ("gain", "loss")),
        *((measure, params.vsa_rolls) for measure in ("spread", "volume")),
        ("close", params.bb_rolls),
    }


class SweepWork:
    """The `ChunkTask` for a parameter sweep over tradable bars preceded by lookback context rows.

    The result has a row per regime change or entry signal, with the `kept` columns, `regime`,
    `entry_signal` and `variant` (the parameter set's index). Precomputed windows in the chunk's
    `columns`, as named by `with_long_windows`, are reused.
    """

    candle_inputs = ("high", "low", "close", "volume")

    def __init__(
        self,
        sets: Sequence[StrategyParams],
        kept: Sequence[str],
        columns: Sequence[str],
    ) -> None:
        self.sets, self.kept = sets, list(kept)
        self.inputs = ["close", *(name for name in columns if name not in kept)]
        self.alphas = {}
        for params in sets:
            rsi, vsa = params.rsi_length, params.vsa_rolls
            self.alphas |= {f"gain{rsi}": 1 / rsi, f"loss{rsi}": 1 / rsi}
            self.alphas |= {
                f"health{vsa}": 2 / (vsa + 1),
                f"trend{vsa}": 2 / (2 * vsa + 1),
            }

    def values(self, chunk: pa.Table) -> dict[str, np.ndarray]:
        high, low, close, volume = (
            chunk[name].to_numpy() for name in self.candle_inputs
        )
        is_context = chunk["is_context"].to_numpy()
        change = np.diff(close, prepend=np.nan)
        values = {}
        with np.errstate(all="ignore"):
            for length in {params.rsi_length for params in self.sets}:
                values[f"gain{length}"] = _seed_wilder_input(
                    chunk, "gain", np.maximum(change, 0), length
                )
                values[f"loss{length}"] = _seed_wilder_input(
                    chunk, "loss", np.maximum(-change, 0), length
                )
            for length in {params.vsa_rolls for params in self.sets}:
                z_sum = _z_scores(chunk, "spread", high - low, length)
                z_sum += _z_scores(chunk, "volume", volume, length)
                values |= {
                    f"health{length}": z_sum / math.sqrt(2),
                    f"trend{length}": close,
                }
        return {name: column[~is_context] for name, column in values.items()}

    def result(self, chunk: pa.Table, averages: dict[str, EwmaResult]) -> pa.Table:
        close = chunk["close"].to_numpy()
        row_idx = np.flatnonzero(~chunk["is_context"].to_numpy())
        events = []
        with np.errstate(all="ignore"):
            ticks = _prices_to_ticks(close)
            get_sums = cache(lambda length: _rolling_sums(chunk, ticks, length))
            get_band_signals = cache(
                lambda length, k: _bollinger_signals(chunk, close, length, k)[row_idx]
            )
            for variant, params in enumerate(self.sets):
                fast, medium, slow = params.fast, params.medium, params.slow
                fast_above_medium = _mean_exceeds(
                    get_sums(fast), fast, get_sums(medium), medium
                )
                regimes = (
                    2 * _mean_exceeds(get_sums(medium), medium, get_sums(slow), slow)
                    - 1
                )
                side = regimes[row_idx]
                is_entry = (
                    (_first_differences(fast_above_medium)[row_idx] == side)
                    & (
                        _passes_rsi_filter(side, averages, params)
                        | (get_band_signals(*params.bands) == side)
                    )
                    & (_momentum(averages, params.vsa_rolls) * side > 0)
                )
                signals = np.stack(
                    [row_idx, np.full(len(row_idx), variant), side, side * is_entry]
                )
                events.append(
                    signals[:, is_entry | (_first_differences(regimes)[row_idx] != 0)]
                )

        rows, *signals = np.hstack(events).astype(np.int32)
        columns = chunk.select(self.kept).take(rows).columns + signals
        return pa.table(columns, [*self.kept, "variant", "regime", "entry_signal"])


def _rolling_sums(chunk: pa.Table, ticks: np.ndarray, length: int) -> np.ndarray:
    if (total_col := f"ticks_{length}_total") in chunk.column_names:
        return chunk[total_col].to_numpy()
    return trailing_sums(ticks, length)


def _rolling_moments(
    chunk: pa.Table, name: str, values: np.ndarray, length: int
) -> Sequence[np.ndarray]:
    if f"{name}_{length}_mean" in chunk.column_names:
        return [
            chunk[f"{name}_{length}_{stat}"].to_numpy()
            for stat in ("mean", "deviation")
        ]
    return trailing_moments(values, length)


def _seed_wilder_input(
    chunk: pa.Table, name: str, changes: np.ndarray, length: int
) -> np.ndarray:
    """Return the input for Wilder smoothing, seeded with the mean of the first `length` changes."""
    if (mean_col := f"{name}_{length}_mean") in chunk.column_names:
        return np.where(
            chunk["bar_index"].to_numpy() > length, changes, chunk[mean_col].to_numpy()
        )
    seeded = np.full(len(changes), np.nan)
    if len(changes) > length:
        seeded[length:] = changes[length:]
        seeded[length] = changes[1 : length + 1].mean()
    return seeded


def _z_scores(
    chunk: pa.Table, name: str, values: np.ndarray, length: int
) -> np.ndarray:
    mean, stddev = _rolling_moments(chunk, name, values, length)
    return np.where(stddev > 0, (values - mean) / stddev, np.nan)


def _prices_to_ticks(prices: np.ndarray) -> np.ndarray:
    scaled = prices * TICKS_PER_UNIT
    return np.where(np.rint(scaled) / TICKS_PER_UNIT == prices, np.rint(scaled), scaled)


def _mean_exceeds(
    sums: np.ndarray, length: int, other_sums: np.ndarray, other_length: int
) -> np.ndarray:
    divisor = math.gcd(length, other_length)
    left = sums * (other_length // divisor)
    right = other_sums * (length // divisor)
    is_integer = (sums == np.rint(sums)) & (other_sums == np.rint(other_sums))
    tolerance = np.where(
        is_integer & (other_sums < MAX_EXACT_INTEGER), 0.0, right * RELATIVE_TOLERANCE
    )
    return (left - right > tolerance).astype(int)


def _first_differences(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=values[:1])


def _bollinger_signals(
    chunk: pa.Table, close: np.ndarray, length: int, k: float
) -> np.ndarray:
    mean, stddev = _rolling_moments(chunk, "close", close, length)
    return np.where(close > mean + stddev * k, -1, close < mean - stddev * k)


def _passes_rsi_filter(
    side: np.ndarray, averages: dict[str, EwmaResult], params: StrategyParams
) -> np.ndarray:
    gain, loss = (
        averages[f"{name}{params.rsi_length}"].levels for name in ("gain", "loss")
    )
    rsi = 100 - 100 / (1 + gain / loss)
    return np.where(side == 1, rsi < params.rsi_high, rsi > params.rsi_low)


def _momentum(averages: dict[str, EwmaResult], length: int) -> np.ndarray:
    trend = averages[f"trend{length}"]
    return averages[f"health{length}"].levels * np.sign(trend.levels - trend.previous)
