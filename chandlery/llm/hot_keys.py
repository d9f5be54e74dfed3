"""Salted joins for skewed data, where one bucket, shingle or passage may dominate the rows.

Rows with a hot key are spread across several salts, and the matching lookup rows are replicated to
each. Salts are hash-based, so a retried task sends every row to the same partition as before.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.scratch import materialize
from chandlery.session import get_max_broadcast_rows, get_chunk_rows


@dataclass(frozen=True)
class SkewedKeys:
    """Salt counts (`salts`) for the values of `key` with too many rows for one task, if any."""

    key: str
    salts: DataFrame | None

    @classmethod
    def among(cls, counts: DataFrame, key: str, row_cost: int = 1) -> Self:
        """Detect hot keys from a DataFrame with a row `count` per key.

        Each salt gets about `spark.chandlery.chunkRows / row_cost` rows. This threshold scales with
        the data as needed, so that fewer than `spark.chandlery.broadcastRows` keys can exceed it.
        """
        spark, count = counts.sparkSession, F.col("count")
        rows_per_salt = math.ceil(get_chunk_rows(spark) / row_cost)
        (hot_row_count,) = counts.where(count > rows_per_salt).agg(F.sum(count)).first()
        if hot_row_count is None:
            return cls(key, None)
        rows_per_salt = max(
            rows_per_salt,
            math.ceil(hot_row_count / max(get_max_broadcast_rows(spark), 1)),
        )
        hot_keys = counts.where(count > rows_per_salt).select(
            key, F.ceil(count / rows_per_salt).alias("salts")
        )
        return cls(key, materialize(hot_keys))

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, by: str, how: str = "inner"
    ) -> DataFrame:
        """Run an inner, left or semi join on the key, salting hot keys by a hash of column `by`."""
        if self.salts is None:
            return rows.join(lookup_df, self.key, how)
        hot_keys = F.broadcast(self.salts)
        num_salts = F.coalesce("salts", F.lit(1))
        salted = rows.join(hot_keys, self.key, "left").withColumn(
            "salt", F.pmod(F.xxhash64(by), num_salts)
        )
        exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        replicated = lookup_df.join(hot_keys, self.key, "left").withColumn(
            "salt", exploded_salts
        )
        return (
            salted.drop("salts")
            .join(replicated.drop("salts"), [self.key, "salt"], how)
            .drop("salt")
        )
