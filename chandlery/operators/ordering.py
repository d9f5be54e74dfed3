"""Latest-row, top-N and running-total operators that never shuffle a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns, alias_columns
from chandlery.functions.windows import preceding_window, so_far
from chandlery.scratch import materialize
from chandlery.session import get_chunk_rows

SortOrder = Sequence[Column | str]


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order` per key, plus any `aggregates` over the key's rows.

    Rows that tie on `order` must be exact duplicates. Partial aggregation reduces each key's rows
    before the shuffle, regardless of skew.
    """
    latest = {name: F.max_by(name, order) for name in rows.columns if name not in keys}
    return rows.groupBy(*keys).agg(*alias_columns(latest | aggregates))


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, numbered from 1 in column `rank` if given.

    Spark applies a limit of up to `spark.sql.optimizer.windowGroupLimitThreshold` rows (1000 by
    default) in every input task, so only those rows are shuffled.
    """
    rank_col = rank or "row_rank"
    window = Window.partitionBy(*keys).orderBy(*order)
    top_rows = rows.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= limit
    )
    return top_rows if rank else top_rows.drop(rank_col)


def with_running_totals(
    rows: DataFrame, order: SortOrder, exclusive: bool = False, **values: Column
) -> DataFrame:
    """Add a global running total for each non-null column in `values`. `order` must be unique.

    With `exclusive`, the current row is excluded. A table larger than one chunk is
    range-partitioned. Partitions are summed in parallel and offset by the totals of preceding ones.
    """
    rows = materialize(rows)
    sums = {name: F.sum(value) for name, value in values.items()}

    def build_running_sums(window: WindowSpec) -> Columns:
        frame = preceding_window(window) if exclusive else so_far(window)
        return {name: F.zeroifnull(total.over(frame)) for name, total in sums.items()}

    if rows.count() <= get_chunk_rows(rows.sparkSession):
        return rows.withColumns(build_running_sums(Window.orderBy(*order)))

    # Range boundaries are sampled, so materialize to keep the partitioning stable.
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("range_id", F.spark_partition_id())
    )
    preceding_partitions = preceding_window(Window.orderBy("range_id"))
    offsets = {
        name: F.zeroifnull(F.sum(name).over(preceding_partitions)) for name in values
    }
    partition_offsets = (
        partitioned.groupBy("range_id")
        .agg(*alias_columns(sums))
        .select("range_id", F.struct(*alias_columns(offsets)).alias("offsets"))
    )
    local_totals = build_running_sums(Window.partitionBy("range_id").orderBy(*order))
    totals = {
        name: F.col("offsets")[name] + total for name, total in local_totals.items()
    }
    return (
        partitioned.join(partition_offsets, "range_id")
        .withColumns(totals)
        .drop("range_id", "offsets")
    )
