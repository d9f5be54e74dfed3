"""Prefix scan and binary search over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark's array functions may re-evaluate it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative `combine` function.

    Each pass doubles the stride, so n elements take O(n log n) steps. Appending to an
    accumulator instead would copy it for every element.
    """

    def scan_pass(acc: Column, level: Column) -> Column:
        stride = _power_of_two(level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), _floor_log2_size(array)), array, scan_pass
        )

    return let(values, scan)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""

    def bisect(count: Column, level: Column) -> Column:
        candidate = count + _power_of_two(level)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(_floor_log2_size(sorted_array), F.lit(0)), F.lit(0), bisect
    )


def _floor_log2_size(array: Column) -> Column:
    return F.log2(F.greatest(F.size(array), F.lit(1)) + 0.5).cast("int")


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), exponent)
