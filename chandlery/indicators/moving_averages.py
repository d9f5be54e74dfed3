"""Simple moving averages (SMA) of the close price, and their crossovers."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns, all_of, sum_of
from chandlery.functions.numbers import finite_or_null
from chandlery.functions.windows import trailing_window
from chandlery.indicators.base import Indicator, validate_min_lengths

# Exchanges quote at most eight decimal places, so prices are integers when expressed in ticks.
TICKS_PER_UNIT = 1e8
# Integer addition in double precision is exact up to this value.
MAX_EXACT_INTEGER = 2.0**53
# Inexact sums are treated as equal when their relative difference is within this tolerance.
RELATIVE_TOLERANCE = 1e-14

# Spark re-aggregates a sliding frame for every row, so long sums are built from short subwindows.
_SUBWINDOW_BARS = 25
_MAX_SUBWINDOWS = 16


@dataclass(frozen=True)
class MovingAverages(Indicator):
    """Computes `sma<n>`, the mean of the last n closes, for each n in `lengths`.

    Closes are summed as integer ticks, which is exact, so a constant price averages to exactly
    itself. Prices that are not a multiple of the tick size are summed as ordinary doubles.
    """

    lengths: Sequence[int] = (20, 50, 200)

    def __post_init__(self) -> None:
        validate_min_lengths(1, *self.lengths)
        object.__setattr__(self, "lengths", tuple(sorted(self.lengths)))

    @property
    def lookback(self) -> int:
        return max(self.lengths) - 1

    def steps(self, window: WindowSpec) -> list[Columns]:
        # Sums ignore nulls but propagate NaN, so filling with NaN avoids a count per window.
        ticks = F.coalesce(price_to_ticks(F.col("close")), F.lit(math.nan))

        partial_sums = {"bar_number": F.row_number().over(window)}
        totals = {}
        for length in self.lengths:
            terms = []
            for offset, size in _split_window(length):
                sum_col = f"piece{size}"
                if sum_col not in partial_sums:
                    partial_sums[sum_col] = F.sum(ticks).over(
                        trailing_window(window, size)
                    )
                terms.append(
                    F.lag(sum_col, offset).over(window) if offset else F.col(sum_col)
                )
            totals[f"ticks{length}"] = F.when(
                F.col("bar_number") >= length, sum_of(terms)
            )
        return [partial_sums, totals]

    def columns(self) -> Columns:
        return {
            f"sma{n}": finite_or_null(F.col(f"ticks{n}")) / (n * TICKS_PER_UNIT)
            for n in self.lengths
        }


@dataclass(frozen=True)
class Crosses(MovingAverages):
    """Computes the moving averages and their fast/medium and medium/slow crossover signals.

    Fast is the shortest length, medium the second longest and slow the longest.
    `signal_fast_medium` and `signal_medium_slow` are 1 when the faster average exceeds the slower
    one, and 0 otherwise, including on a tie or a missing average.
    `cross_fast_medium` and `cross_medium_slow` are the change in each signal from the previous bar.
    """

    def __post_init__(self) -> None:
        super().__post_init__()
        if len(self.lengths) < 2:
            raise ValueError("crosses need at least two moving averages")

    @property
    def lookback(self) -> int:
        return max(self.lengths)

    def steps(self, window: WindowSpec) -> list[Columns]:
        signals, previous_signals = {}, {}
        for pair, lengths in self._pairs().items():
            signals[f"above_{pair}"] = _mean_exceeds(*lengths)
            previous_signals[f"was_above_{pair}"] = F.lag(f"above_{pair}").over(window)
        return [*super().steps(window), signals, previous_signals]

    def columns(self) -> Columns:
        columns = super().columns()
        for pair in self._pairs():
            columns[f"signal_{pair}"] = signal = F.col(f"above_{pair}")
            columns[f"cross_{pair}"] = signal - F.col(f"was_above_{pair}")
        return columns

    def _pairs(self) -> dict[str, tuple[int, int]]:
        fast, medium, slow = self.lengths[0], *self.lengths[-2:]
        return {"fast_medium": (fast, medium), "medium_slow": (medium, slow)}


def price_to_ticks(price: Column) -> Column:
    """Convert a price to ticks. The result is a whole number for multiples of the tick size."""
    scaled = price * TICKS_PER_UNIT
    return F.when(F.rint(scaled) / TICKS_PER_UNIT == price, F.rint(scaled)).otherwise(
        scaled
    )


def _split_window(length: int) -> list[tuple[int, int]]:
    """Split a window of `length` bars into subwindows, returned as (lag offset, size) pairs."""
    size = max(_SUBWINDOW_BARS, math.ceil(length / _MAX_SUBWINDOWS))
    return [(offset, min(size, length - offset)) for offset in range(0, length, size)]


def _mean_exceeds(short_length: int, long_length: int) -> Column:
    """Return 1 if the short SMA exceeds the long SMA, else 0. Cross-multiplies to preserve ties."""
    totals = F.col(f"ticks{short_length}"), F.col(f"ticks{long_length}")
    gcd = math.gcd(short_length, long_length)
    left = totals[0] * (long_length // gcd)
    right = totals[1] * (short_length // gcd)
    is_exact = all_of(
        (total == F.rint(total)) & (F.abs(total) < MAX_EXACT_INTEGER)
        for total in totals
    )
    tolerance = F.when(is_exact, 0.0).otherwise(F.abs(right) * RELATIVE_TOLERANCE)
    return F.when(finite_or_null(left - right) > tolerance, 1).otherwise(0)
