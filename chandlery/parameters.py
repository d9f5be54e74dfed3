"""Window lengths and thresholds for the four-layer strategy."""

import math
from dataclasses import dataclass, fields
from typing import Self

DEFAULT_CAPITAL = 10_000.0


@dataclass(frozen=True)
class StrategyParams:
    """Validated strategy parameters. Lengths are in bars, regardless of the bar interval.

    `sma_rolls` may be given in any order. Invalid values raise `ValueError`.
    """

    sma_rolls: tuple[int, ...] = (20, 50, 200)
    rsi_length: int = 14
    rsi_high: float = 70.0
    rsi_low: float = 30.0
    bb_rolls: int = 20
    bb_k: float = 2.0
    vsa_rolls: int = 20

    def __post_init__(self) -> None:
        if len(self.sma_rolls) < 2 or None in self.sma_rolls:
            raise ValueError("sma_rolls needs at least two lengths, none of them null")
        if min(*self.sma_rolls, self.rsi_length, self.bb_rolls, self.vsa_rolls) < 2:
            raise ValueError("every length must be at least 2")
        if not all(map(math.isfinite, (self.rsi_high, self.rsi_low, self.bb_k))):
            raise ValueError("rsi_high, rsi_low and bb_k must be finite")
        object.__setattr__(self, "sma_rolls", tuple(sorted(self.sma_rolls)))

    @property
    def fast(self) -> int:
        """The length of the fast (shortest) moving average."""
        return self.sma_rolls[0]

    @property
    def medium(self) -> int:
        """The length of the medium (second longest) moving average."""
        return self.sma_rolls[-2]

    @property
    def slow(self) -> int:
        """The length of the slow (longest) moving average."""
        return self.sma_rolls[-1]

    @property
    def bands(self) -> tuple[int, float]:
        """The length of the Bollinger Bands and their width in standard deviations."""
        return self.bb_rolls, self.bb_k

    @property
    def can_trigger(self) -> bool:
        """Whether the fast and medium lengths differ, so that a crossover is possible."""
        return self.fast != self.medium

    @classmethod
    def from_record(cls, record: dict) -> Self:
        """Build parameters from a table row or parsed options. Null or missing fields use defaults."""
        values = {field.name: record.get(field.name) for field in fields(cls)}
        return cls(
            **{name: value for name, value in values.items() if value is not None}
        )


DEFAULT_PARAMS = StrategyParams()
