"""Helpers for aliasing and combining columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column

Columns = dict[str, Column]


def alias_columns(columns: Columns) -> list[Column]:
    """Alias each column with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def sum_of(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, values)
