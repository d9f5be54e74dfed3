"""Audit filter interactions by measuring what each filter removes under different orderings.

Each filter is evaluated once. Documents are then aggregated map-side into a histogram of failure
bitmasks, and every ordering is simulated on that histogram (`kernels/removal_ranks.py`), so
additional orderings need no extra pass over the corpus.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import alias_columns, sum_of
from chandlery.llm.kernels.removal_ranks import audit_filter_orders

# The histogram for each `part` has at most 2**MAX_FILTERS rows.
MAX_FILTERS = 20
# Above this limit there are too many permutations to enumerate.
MAX_PERMUTED_FILTERS = 8
_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "shapley")


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column | None = None,
    weights: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per `part`, `filter_order` and one-based `step`, including zero counts.

    Args:
        docs: The rows to filter. Only columns referenced by the other arguments are read.
        failures: Maps each filter name to the condition under which a row fails it.
        part: Grouping expression, cast to string. By default all rows are in the group "".
        weights: Boolean or integer expressions, such as a label or token count. Each adds a
            `<name>_lost` column with its sum over the rows removed at that step.
        orders: Orderings to evaluate, each listing every filter once. Defaults to all permutations.

    For each step's `filter`, `removed` counts the rows dropped at that step and `kept` the rows
    remaining. `redundant` counts rows that fail it but were already removed, and `unique_fails`
    counts rows that fail only this filter. `shapley` is `removed` summed over the orderings. With
    all permutations, it equals the filter's Shapley value times the number of orderings.

    A null condition counts as passing, a null weight as 0 and a null `part` as "". Duplicate rows
    are all counted. Empty input returns no rows.
    """
    names, weights = list(failures), weights or {}
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    indexed_orders = _orders_to_indices(names, orders)

    label = F.coalesce(F.lit(part).cast("string"), F.lit(""))
    mask = sum_of(
        F.when(failures[name], 1 << bit).otherwise(0) for bit, name in enumerate(names)
    )
    weight_cols = {
        f"amount{i}": w.cast("long")
        for i, w in enumerate([F.lit(1), *weights.values()])
    }
    histogram = (
        docs.select(
            label.alias("part"), mask.alias("mask"), *alias_columns(weight_cols)
        )
        .groupBy("part", "mask")
        .agg(*alias_columns({name: F.zeroifnull(F.sum(name)) for name in weight_cols}))
    )
    metric_names = [*_COUNT_COLUMNS, *(f"{name}_lost" for name in weights)]
    schema = "part string, filter_order array<string>, step int, filter string, "
    schema += ", ".join(f"`{name}` long" for name in metric_names)
    by_part = histogram.groupBy("part")
    return by_part.applyInArrow(
        lambda table: _build_report(table, names, indexed_orders, metric_names), schema
    )


def _orders_to_indices(
    names: list[str], orders: Sequence[Sequence[str]] | None
) -> np.ndarray:
    if orders is None:
        if len(names) > MAX_PERMUTED_FILTERS:
            raise ValueError(
                f"name the orders to try for more than {MAX_PERMUTED_FILTERS} filters"
            )
        orders = list(permutations(names))
    if not orders or any(sorted(order) != sorted(names) for order in orders):
        raise ValueError("there must be an order, and each must name every filter once")
    distinct_orders = dict.fromkeys(map(tuple, orders))
    return np.array(
        [[names.index(name) for name in order] for order in distinct_orders]
    )


def _build_report(
    histogram: pa.Table, names: list[str], orders: np.ndarray, metric_names: list[str]
) -> pa.Table:
    masks, *weights = (column.to_numpy() for column in histogram.columns[1:])
    *doc_counts, removed_weights = audit_filter_orders(masks, np.stack(weights), orders)
    order_idx, step_idx = np.indices(orders.shape, np.int32).reshape(2, -1)
    named_orders = pa.array([[names[i] for i in order] for order in orders])
    columns = {
        "part": pa.repeat(histogram["part"][0], orders.size),
        "filter_order": named_orders.take(order_idx),
        "step": step_idx + 1,
        "filter": pa.array(names).take(orders.ravel()),
    }
    values = (matrix.ravel() for matrix in (*doc_counts, *removed_weights))
    return pa.table(columns | dict(zip(metric_names, values, strict=True)))
