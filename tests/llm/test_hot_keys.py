from collections import Counter

import pytest
from pyspark.sql import functions as F

from chandlery.llm.hot_keys import SkewedKeys
from chandlery.session import BROADCAST_ROWS_KEY, CHUNK_ROWS_KEY, create_small_df
from tests.support import settings

SALTING_ONLY_CONF = {
    CHUNK_ROWS_KEY: 20,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_skewed_key_and_matches_plain_join(spark, how):
    key = F.expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id END").alias("key")
    skewed_df = spark.range(3000).select(key, "id")
    lookup = [(0, "again"), (None, "null"), *((key, "once") for key in range(2500))]
    lookup = create_small_df(spark, lookup, "key long, fact string")

    with settings(spark, SALTING_ONLY_CONF):
        joined_df = SkewedKeys.among(skewed_df.groupBy("key").count(), "key").join(
            skewed_df, lookup, "id", how
        )
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()

    assert Counter(row[:-1] for row in actual) == Counter(
        skewed_df.join(lookup, "key", how).collect()
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 5


def test_skewed_keys_stay_within_broadcast_limit(spark):
    counts_df = create_small_df(
        spark, list(enumerate([9000, *[100] * 200])), "key long, count long"
    )

    with settings(spark, {CHUNK_ROWS_KEY: 20, BROADCAST_ROWS_KEY: 10}):
        assert SkewedKeys.among(counts_df, "key").salts.collect() == [(0, 4)]
    assert SkewedKeys.among(counts_df, "key").salts is None
    assert SkewedKeys.among(counts_df.limit(0), "key").salts is None
