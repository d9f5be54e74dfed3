"""Numeric parsing and arithmetic helpers that represent missing values as null rather than NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a decimal number, including ASCII whitespace padding.
_NUMERIC_CHARS_PATTERN = r"\A[0123456789.eE+\-\x20\t\n\x0B\f\r]*\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid.

    Spark's cast validates the syntax but also accepts `NaN`, `1.5d` and hexadecimal, which the
    regex rejects. Overflow still yields infinity, so apply `finite_or_null` to the result.
    """
    return F.when(text.rlike(_NUMERIC_CHARS_PATTERN), text.try_cast("double"))


def rounded(value: Column, decimals: int) -> Column:
    """Round `value` for ranking or binning, avoiding the slow decimal conversion in `round`."""
    scale = 10.0**decimals
    return normalize_negative_zero(F.rint(value * scale) / scale)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def normalize_negative_zero(value: Column) -> Column:
    """Replace -0.0 with 0.0."""
    return value + 0.0
