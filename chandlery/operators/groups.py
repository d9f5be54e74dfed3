"""Applying a Python function to sorted groups of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.columns import all_of

_IS_FIRST = "is_first_of_group"
# Results are buffered and flushed at this size. Sending them one by one would saturate the worker's
# connection in both directions, and in that state a single dropped packet can stall the task.
_MAX_BUFFER_BYTES = 8 * 2**20


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    function: Callable[[pa.Table], pa.Table],
    schema: str,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Group rows by `keys` and apply `function` to each group, sorted by `order`.

    Unlike with `applyInArrow`, many groups share an Arrow batch, which makes the transfer about
    three times cheaper. Rows that come from a window over the same groups are not shuffled again.

    `facts` is a lookup table with at most one row per key, joined to each group's first row only.
    Its array columns are empty on all other rows, since Spark takes quadratic time to write a run
    of nulls.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    rows = rows.withColumn(_IS_FIRST, F.row_number().over(window) == 1)
    if facts is not None:
        aliases = {key: f"{key}_of_facts" for key in keys}
        keys_match = all_of(
            F.col(key) == F.col(alias) for key, alias in aliases.items()
        )
        rows = rows.join(
            facts.withColumnsRenamed(aliases), keys_match & F.col(_IS_FIRST), "left"
        )
        array_columns = [
            name for name, dtype in facts.dtypes if dtype.startswith("array")
        ]
        non_null_arrays = {name: F.coalesce(name, F.array()) for name in array_columns}
        rows = rows.drop(*aliases.values()).withColumns(non_null_arrays)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in map(function, _iter_groups(batches)):
            buffer += result.to_batches()
            buffered_bytes += result.nbytes
            if buffered_bytes >= _MAX_BUFFER_BYTES:
                yield from buffer
                buffer, buffered_bytes = [], 0
        yield from buffer

    return rows.sortWithinPartitions(*keys, order).mapInArrow(process_partition, schema)


def _iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    group_slices = []
    for flagged_batch in batches:
        batch = flagged_batch.drop_columns(_IS_FIRST)
        is_first = flagged_batch[_IS_FIRST].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            np.union1d(np.flatnonzero(is_first), [0, len(batch)])
        ):
            if is_first[start] and group_slices:
                yield pa.Table.from_batches(group_slices)
                group_slices = []
            group_slices.append(batch[start:stop])
    if group_slices:
        yield pa.Table.from_batches(group_slices)
