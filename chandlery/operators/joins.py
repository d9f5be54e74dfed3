"""Skew-aware joins and DataFrame unions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.sizes import estimate_variable_bytes
from chandlery.scratch import materialize
from chandlery.session import get_max_broadcast_rows, get_chunk_rows, can_broadcast

_MAX_SKEWED_KEYS = 10_000


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `rows` to `lookup_df`, which has at most one row per key.

    The lookup table is measured and broadcast if it fits. Otherwise, as many of the most skewed
    keys as fit use a broadcast join, and the remaining, less frequent keys use a shuffle join.
    """
    keys = list(keys)
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)

    skewed_keys = _find_skewed_keys(rows, lookup_df, keys)
    if skewed_keys is None:
        return rows.join(lookup_df, keys, how)
    skewed_lookup = F.broadcast(lookup_df.join(skewed_keys, keys, "left_semi"))
    skewed_rows = rows.join(skewed_keys, keys, "left_semi").join(
        skewed_lookup, keys, how
    )
    other_rows = rows.join(skewed_keys, keys, "left_anti").join(lookup_df, keys, how)
    return skewed_rows.unionByName(other_rows)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether row count and uncompressed size are within the session's broadcast limits."""
    spark = df.sparkSession
    row_bytes = estimate_variable_bytes(df.schema)
    row_count, total_bytes = df.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    return can_broadcast(spark, row_count, total_bytes)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Inner join to a lookup table too wide to broadcast, salting skewed keys by a hash of `by`.

    Each lookup row is replicated once per `spark.chandlery.chunkRows` rows with its key.
    """
    rows, keys = materialize(rows), list(keys)
    required_salts = F.ceil(F.count("*") / get_chunk_rows(rows.sparkSession)).alias(
        "salts"
    )
    salt_counts = materialize(
        rows.groupBy(*keys).agg(required_salts).where("salts > 1")
    )
    if salt_counts.isEmpty():
        return rows.join(lookup_df.hint("merge"), keys)
    num_salts = F.coalesce("salts", F.lit(1))
    salted = lookup(rows, salt_counts, keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(by), num_salts)
    )
    salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = (
        lookup(lookup_df, salt_counts, keys, "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    return salted.join(replicated.hint("merge"), [*keys, "salt"]).drop("salt", "salts")


def union_frames(*dfs: DataFrame | None) -> DataFrame | None:
    """Union DataFrames by name, skipping None inputs and filling missing columns with null."""
    result = None
    for df in dfs:
        if df is not None:
            result = (
                df
                if result is None
                else result.unionByName(df, allowMissingColumns=True)
            )
    return result


def _find_skewed_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Return the most frequent repeated keys, halving the set until its lookup fits a broadcast."""
    max_keys = min(get_max_broadcast_rows(rows.sparkSession), _MAX_SKEWED_KEYS)
    sort_order = F.desc("count"), *keys
    repeated_keys = rows.groupBy(*keys).count().where("count > 1")
    candidates = materialize(repeated_keys.orderBy(*sort_order).limit(max_keys))
    num_keys = candidates.count()
    while num_keys:
        skewed_keys = F.broadcast(
            candidates.orderBy(*sort_order).limit(num_keys).select(*keys)
        )
        if fits_broadcast(lookup_df.join(skewed_keys, keys, "left_semi")):
            return skewed_keys
        num_keys //= 2
    return None
