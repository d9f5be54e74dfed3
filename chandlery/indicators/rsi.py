"""Wilder's relative strength index (RSI)."""

import math
from dataclasses import dataclass

from pyspark.sql import WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns
from chandlery.functions.numbers import finite_or_null
from chandlery.functions.windows import so_far
from chandlery.indicators.base import Average, Indicator, validate_min_lengths

_MOVE_DIRECTIONS = ("rise", "fall")


@dataclass(frozen=True)
class Rsi(Indicator):
    """Computes `rsi` and its components `change`, `gain`, `loss`, `avg_gain` and `avg_loss`.

    The averages are seeded with the simple mean of the first `length` changes. A missing change
    after that makes the averages and the RSI null for the rest of the series.
    """

    length: int = 14

    def __post_init__(self) -> None:
        validate_min_lengths(2, self.length)

    @property
    def lookback(self) -> int:
        return self.length + 1

    def steps(self, window: WindowSpec) -> list[Columns]:
        changes = {
            "bar_number": F.row_number().over(window),
            "close_change": F.col("close") - F.lag("close").over(window),
        }
        change = finite_or_null(F.col("close_change"))
        moves = {
            "rise": F.when(change > 0, change).when(change <= 0, 0.0),
            "fall": F.when(change < 0, -change).when(change >= 0, 0.0),
        }
        means = {
            f"mean_{name}": F.avg(move).over(so_far(window))
            for name, move in moves.items()
        }
        return [changes, moves | means]

    def columns(self) -> Columns:
        change = finite_or_null(F.col("close_change"))
        return {"change": change, "gain": F.col("rise"), "loss": F.col("fall")}

    def averages(self) -> list[Average]:
        change_count = F.col("bar_number") - 1
        averages = []
        for direction in _MOVE_DIRECTIONS:
            seed = F.col(f"mean_{direction}")
            value = F.when(change_count == self.length, seed).otherwise(
                F.col(direction)
            )
            # From the seed onward, replace nulls with infinity to invalidate all later averages.
            value = F.when(
                change_count >= self.length, F.coalesce(value, F.lit(math.inf))
            )
            averages.append(
                Average(f"wilder_{direction}{self.length}", value, 1 / self.length)
            )
        return averages

    def smoothed_columns(self) -> Columns:
        avg_gain, avg_loss = (
            finite_or_null(F.col(f"wilder_{direction}{self.length}"))
            for direction in _MOVE_DIRECTIONS
        )
        rsi = F.when(avg_loss > 0, 100 - 100 / (1 + avg_gain / avg_loss)).when(
            avg_gain > 0, 100.0
        )
        return {"avg_gain": avg_gain, "avg_loss": avg_loss, "rsi": rsi}
