"""Exponential moving average (EMA) of the close price."""

from dataclasses import dataclass

from pyspark.sql import functions as F

from chandlery.functions.columns import Columns
from chandlery.indicators.base import Average, Indicator, validate_min_lengths


@dataclass(frozen=True)
class Ema(Indicator):
    """Computes `close_ema` over the full history, and `trend_direction`, the sign of its change."""

    span: int = 40

    def __post_init__(self) -> None:
        validate_min_lengths(2, self.span)

    def averages(self) -> list[Average]:
        return [
            Average(
                self._name, F.col("close"), 2 / (self.span + 1), keeps_previous=True
            )
        ]

    def smoothed_columns(self) -> Columns:
        ema = F.col(self._name)
        previous_ema = F.col(f"{self._name}_previous")
        return {
            "close_ema": ema,
            "trend_direction": F.signum(ema - previous_ema).cast("int"),
        }

    @property
    def _name(self) -> str:
        return f"ema_close{self.span}"
