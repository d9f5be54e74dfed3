"""Lead and lag columns: future prices and series boundary markers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns
from chandlery.functions.times import day_of
from chandlery.functions.windows import so_far
from chandlery.indicators.base import Indicator, validate_min_lengths


@dataclass(frozen=True)
class LaterCloses(Indicator):
    """Computes `close_after<n>`, the close n bars ahead, used to evaluate signals."""

    horizons: Sequence[int]

    def __post_init__(self) -> None:
        validate_min_lengths(1, *self.horizons)
        object.__setattr__(self, "horizons", tuple(self.horizons))

    @property
    def lookahead(self) -> int:
        return max(self.horizons)

    def steps(self, window: WindowSpec) -> list[Columns]:
        return [
            {f"close_after{n}": F.lead("close", n).over(window) for n in self.horizons}
        ]

    def columns(self) -> Columns:
        return {f"close_after{n}": F.col(f"close_after{n}") for n in self.horizons}


@dataclass(frozen=True)
class NextBar(Indicator):
    """Computes `next_ts` and `next_close`, the timestamp and close of the next bar."""

    lookahead = 1

    def steps(self, window: WindowSpec) -> list[Columns]:
        return [
            {
                "next_ts": F.lead("timestamp").over(window),
                "next_close": F.lead("close").over(window),
            }
        ]

    def columns(self) -> Columns:
        return {"next_ts": F.col("next_ts"), "next_close": F.col("next_close")}


@dataclass(frozen=True)
class Tail(Indicator):
    """Computes `in_tail`, which flags the last `bars` bars of a series and of each of its chunks.

    Jobs that only need the latest rows of a series can use it to filter out most rows early.
    """

    bars: int = 1
    inputs = ()

    def steps(self, window: WindowSpec) -> list[Columns]:
        return [{"in_tail": F.lead("timestamp", self.bars).over(window).isNull()}]

    def columns(self) -> Columns:
        return {"in_tail": F.col("in_tail")}


@dataclass(frozen=True)
class DayEnd(Indicator):
    """Computes `ends_day`, which flags the last bar of each day and, like `Tail`, of each chunk."""

    inputs = ()

    def steps(self, window: WindowSpec) -> list[Columns]:
        day = day_of(F.col("timestamp"))
        return [{"ends_day": ~F.lead(day).over(window).eqNullSafe(day)}]

    def columns(self) -> Columns:
        return {"ends_day": F.col("ends_day")}


@dataclass(frozen=True)
class ContextStart(Indicator):
    """Computes `context_from`, the start of the last `bars` bars, which a resumed run rereads."""

    bars: int
    inputs = ()

    @property
    def lookback(self) -> int:
        return self.bars

    def steps(self, window: WindowSpec) -> list[Columns]:
        lookback_start = F.lag("timestamp", max(self.bars - 1, 0)).over(window)
        return [
            {
                "context_from": F.coalesce(
                    lookback_start, F.first("timestamp").over(so_far(window))
                )
            }
        ]

    def columns(self) -> Columns:
        return {"context_from": F.col("context_from")}
