"""Volume spread analysis (VSA), which compares a bar's range (result) with its volume (effort)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns
from chandlery.functions.numbers import finite_or_null
from chandlery.indicators.base import (
    Average,
    Indicator,
    validate_min_lengths,
    merge_parallel_steps,
)
from chandlery.indicators.ema import Ema
from chandlery.indicators.moments import build_moment_steps


@dataclass(frozen=True)
class VolumeSpread(Indicator):
    """Computes bar shape metrics, spread and volume z-scores, and the derived momentum.

    `spread` is the high-low range. `close_loc` (0 to 1) and `direction` (-1 to 1) give the position
    of the close within it. `spread_z` and `volume_z` are z-scores over the last `length` bars.
    `intensity` is their Euclidean norm, `health` their sum and `churn` their difference (volume
    minus spread), the last two divided by sqrt(2). `vsa_momentum` is the EMA of `health` multiplied
    by the trend direction of the close.
    """

    length: int = 20
    inputs = ("high", "low", "close", "volume")

    def __post_init__(self) -> None:
        validate_min_lengths(2, self.length)

    @property
    def lookback(self) -> int:
        return self.length - 1

    def steps(self, window: WindowSpec) -> list[Columns]:
        measures = {"result": _spread(), "effort": F.col("volume")}
        moment_steps = (
            build_moment_steps(name, v, self.length, window)
            for name, v in measures.items()
        )
        z_scores = {
            name: F.try_divide(value - F.col(f"{name}_mean"), f"{name}_std")
            for name, value in measures.items()
        }
        return [*merge_parallel_steps(moment_steps), z_scores]

    def columns(self) -> Columns:
        spread_z = F.col("result")
        volume_z = F.col("effort")
        close_loc = finite_or_null(
            F.try_divide(F.col("close") - F.col("low"), _spread())
        )
        return {
            "spread": finite_or_null(_spread()),
            "close_loc": close_loc,
            "direction": close_loc * 2 - 1,
            "spread_z": spread_z,
            "volume_z": volume_z,
            "intensity": F.sqrt(spread_z**2 + volume_z**2),
            "health": _health_score(),
            "churn": (volume_z - spread_z) / math.sqrt(2),
        }

    def averages(self) -> list[Average]:
        health_ema = Average(
            f"ema_health{self.length}", _health_score(), 2 / (self.length + 1)
        )
        return [health_ema, *self._trend.averages()]

    def smoothed_columns(self) -> Columns:
        health_ema = F.col(f"ema_health{self.length}")
        trend = self._trend.smoothed_columns()["trend_direction"]
        return {
            "health_smooth": health_ema,
            "trend_direction": trend,
            "vsa_momentum": health_ema * trend,
        }

    @property
    def _trend(self) -> Ema:
        return Ema(2 * self.length)


def _spread() -> Column:
    return F.col("high") - F.col("low")


def _health_score() -> Column:
    return (F.col("result") + F.col("effort")) / math.sqrt(2)
