"""The indicator base class and shared helpers."""

from collections.abc import Iterable
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec

from chandlery.functions.columns import Columns


class Average(NamedTuple):
    """An exponential moving average of `value` with smoothing factor `alpha`.

    The average is seeded with the first value. A null input carries it forward, and an infinite
    input makes it permanently infinite. If `keeps_previous` is set, `<name>_previous` holds the
    previous bar's average.
    """

    name: str
    value: Column
    alpha: float
    keeps_previous: bool = False


class Indicator:
    """Base class for indicators computed over a series of bars.

    The computation is split into phases so that multiple indicators can share window operators and
    a single smoothing pass. Subclasses override the phases they need and must be immutable.

    `inputs` lists the required bar columns. Windows span at most `lookback` preceding bars and
    `lookahead` following bars, while exponential averages depend on the full history.
    """

    inputs: tuple[str, ...] = ("close",)
    lookback: int = 0
    lookahead: int = 0

    def steps(self, window: WindowSpec) -> list[Columns]:
        """Return intermediate columns over `window`. Each step can reference earlier steps."""
        return []

    def columns(self) -> Columns:
        """Return the output columns derived from the inputs and intermediate columns."""
        return {}

    def averages(self) -> list[Average]:
        """Return the exponential averages to compute in the smoothing pass."""
        return []

    def smoothed_columns(self) -> Columns:
        """Return the output columns derived from the exponential averages."""
        return {}


def merge_parallel_steps(step_lists: Iterable[list[Columns]]) -> list[Columns]:
    """Merge independent lists of steps so that each depth runs as a single window operator."""
    return [
        {name: column for step in steps_at_depth for name, column in step.items()}
        for steps_at_depth in zip_longest(*step_lists, fillvalue={})
    ]


def validate_min_lengths(min_length: int, *lengths: int) -> None:
    """Raise ValueError if no window lengths are given or any is below `min_length`."""
    if not lengths or min(lengths) < min_length:
        raise ValueError(f"lengths must be at least {min_length}, got {list(lengths)}")
