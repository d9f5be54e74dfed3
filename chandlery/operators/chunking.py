"""Splitting long series into chunks of roughly equal size, without sorting them.

The rows of a long series are counted per bucket (the `cell` column, usually a day). A row's index
in its series is estimated from the counts of earlier buckets and its offset within its own bucket,
and that index determines its chunk. The estimate never decreases over time, so chunks are
contiguous ranges.

A chunked DataFrame is the union of a short-series and a long-series branch, each with a literal
`is_cut`. Spark pushes a filter on that column down through windows and joins to the union and
prunes the other branch, so operations on the long series never read the short ones.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chandlery.functions.times import bucket_start, day_of
from chandlery.functions.windows import preceding_window
from chandlery.operators.joins import lookup
from chandlery.operators.ordering import latest_rows
from chandlery.scratch import materialize

CHUNK_COLUMNS = IS_CUT, CHUNK = "is_cut", "chunk"

# A bucket larger than this many chunks may contain a spike that would produce an oversized chunk.
_CROWDED_CHUNKS = 4
# Up to this many long series are selected with an IN filter, which can use file statistics.
_MOST_LISTED = 100


def split_into_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    version: str | None,
    chunk_size: int,
) -> DataFrame | None:
    """Add `CHUNK_COLUMNS`, splitting series longer than `chunk_size` into chunks numbered from 1.

    Returns None if no series is that long, which only requires scanning the keys. If a bucket is
    oversized, bars are first deduplicated with a map-side aggregation, and the rows are recounted
    in finer buckets.
    """
    long_counts = (
        rows.groupBy(*keys).count().where(F.col("count") > chunk_size).dropna()
    )
    longest = long_counts.orderBy(F.desc("count")).take(_MOST_LISTED + 1)
    if not longest:
        return None
    if len(keys) == 1 and len(longest) <= _MOST_LISTED:
        is_long = F.col(keys[0]).isin([key for key, _ in longest])
        short_df = rows.where(F.isnull(keys[0]) | ~is_long)
        long_df = rows.where(is_long)
    else:
        flagged = lookup(
            rows, long_counts.select(*keys, F.lit(True).alias(IS_CUT)), keys, "left"
        )
        short_df = flagged.where(F.isnull(IS_CUT)).select(rows.columns)
        long_df = flagged.where(IS_CUT).select(rows.columns)

    # For very long series, chunk size and chunk count both scale with the square root of length.
    chunk_size = max(chunk_size, isqrt(longest[0]["count"]))
    return union_short_and_long(
        short_df, _assign_chunk_ids(long_df, keys, order, version, chunk_size)
    )


def union_short_and_long(short_df: DataFrame, long_df: DataFrame) -> DataFrame:
    """Union the short series, assigned to chunk 0, with the chunked long series."""
    return as_chunk_zero(short_df).unionByName(long_df.withColumn(IS_CUT, F.lit(True)))


def as_chunk_zero(rows: DataFrame, is_cut: bool = False) -> DataFrame:
    """Assign rows to chunk 0, which holds an unsplit series or the rows preceding chunk 1."""
    return rows.withColumns({IS_CUT: F.lit(is_cut), CHUNK: F.lit(0).cast("long")})


def short_series(rows: DataFrame) -> DataFrame:
    """Filter to the series that were not split."""
    return rows.where(~F.col(IS_CUT))


def filter_chunked_series(rows: DataFrame) -> DataFrame:
    """Filter to the series that were split into chunks."""
    return rows.where(IS_CUT)


def _assign_chunk_ids(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    version: str | None,
    chunk_size: int,
) -> DataFrame:
    position = F.col(order)
    bucket, fine_bucket = _build_bucket_columns(rows, order, chunk_size)
    bucket_stats, max_bucket_size = _compute_bucket_stats(rows, keys, position, bucket)
    if max_bucket_size > _CROWDED_CHUNKS * chunk_size:
        if version is not None:
            rows = materialize(latest_rows(rows, [*keys, order], version))
        bucket = fine_bucket
        bucket_stats, _ = _compute_bucket_stats(rows, keys, position, bucket)

    estimated_index = F.col("rows_before") + F.floor(
        F.col("pace") * _offset_in_bucket(position)
    )
    return (
        rows.withColumn("cell", bucket)
        .join(bucket_stats, [*keys, "cell"])
        .select(*rows.columns, (F.floor(estimated_index / chunk_size) + 1).alias(CHUNK))
    )


def _build_bucket_columns(
    rows: DataFrame, order: str, chunk_size: int
) -> tuple[Column, Column]:
    """Return the coarse and fine bucket expressions: day and minute, or integer ranges."""
    position = F.col(order)
    if not isinstance(rows.schema[order].dataType, IntegralType):
        return day_of(position), bucket_start(position, "1m")
    first, last, row_count = rows.agg(
        F.min(position), F.max(position), F.count("*")
    ).first()
    spacing = max((last - first) / row_count, 1)
    return F.floor(position / (chunk_size * spacing)), F.floor(position / chunk_size)


def _compute_bucket_stats(
    rows: DataFrame, keys: Sequence[str], position: Column, cell: Column
) -> tuple[DataFrame, int]:
    """Return each bucket's preceding row count and density (`pace`), and the max bucket size."""
    window = Window.partitionBy(*keys).orderBy("cell")
    size = F.col("cell_rows")
    observation = Observation()
    bucket_stats = materialize(
        rows.groupBy(*keys, cell.alias("cell"))
        .agg(
            F.count("*").alias("cell_rows"),
            F.min(position).alias("cell_first"),
            F.max(position).alias("cell_last"),
        )
        .withColumns(
            {
                "rows_before": F.zeroifnull(F.sum(size).over(preceding_window(window))),
                "pace": F.zeroifnull(
                    F.try_divide(size - 1, _offset_in_bucket(F.col("cell_last")))
                ),
            }
        )
        .observe(observation, F.max(size).alias("fullest"))
    )
    return bucket_stats, observation.get["fullest"]


def _offset_in_bucket(position: Column) -> Column:
    """Return the offset from the bucket's first value, in whole seconds for timestamps."""
    return (position - F.col("cell_first")).cast("long")
