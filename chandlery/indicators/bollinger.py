"""Bollinger Bands."""

from dataclasses import dataclass

from pyspark.sql import WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns
from chandlery.indicators.base import Indicator, validate_min_lengths
from chandlery.indicators.moments import build_moment_steps


@dataclass(frozen=True)
class Bollinger(Indicator):
    """Computes bands `k` sample standard deviations around the mean of the last `length` closes.

    `signal_bb` is 1 for a close below the lower band, -1 for one above the upper band, else 0.
    """

    length: int = 20
    k: float = 2.0

    def __post_init__(self) -> None:
        validate_min_lengths(2, self.length)

    @property
    def lookback(self) -> int:
        return self.length - 1

    def steps(self, window: WindowSpec) -> list[Columns]:
        return build_moment_steps("close", F.col("close"), self.length, window)

    def columns(self) -> Columns:
        close, stddev = F.col("close"), F.col("close_std")
        # Floating-point error in the mean of identical closes could signal a false breakout.
        mean = F.when(stddev > 0, F.col("close_mean")).when(stddev == 0, close)
        upper = mean + stddev * self.k
        lower = mean - stddev * self.k
        return {
            "bb_mid": mean,
            "bb_std": stddev,
            "bb_upper": upper,
            "bb_lower": lower,
            "signal_bb": F.when(close > upper, -1).when(close < lower, 1).otherwise(0),
        }
