"""Ranks and running offsets within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.windows import preceding_window


def with_offsets(
    rows: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add `offset`, the sum of `amount` over the group's preceding rows by `bucket`, then `order`.

    Buckets are summed in parallel, each starting from the total of the preceding buckets. With
    about √n buckets for a group of n rows, no window partition exceeds about √n rows. The group
    columns and the bucket must not be null.
    """
    rows = rows.withColumn("lane", bucket)
    totals = rows.groupBy(*group_cols, "lane").agg(F.sum(amount).alias("total"))
    preceding_buckets = preceding_window(
        Window.partitionBy(*group_cols).orderBy("lane")
    )
    bucket_starts = totals.select(
        *group_cols, "lane", F.sum("total").over(preceding_buckets).alias("lane_start")
    )
    preceding_rows = preceding_window(
        Window.partitionBy(*group_cols, "lane").orderBy(*order)
    )
    offset = F.zeroifnull("lane_start") + F.zeroifnull(
        F.sum(amount).over(preceding_rows)
    )
    result = rows.join(bucket_starts, [*group_cols, "lane"]).withColumn(
        "offset", offset
    )
    return result.drop("lane", "lane_start")
