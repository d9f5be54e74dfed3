"""Compare request results with a brute-force filter over all candles, using broadcast and salted joins."""

import random
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chandlery.functions.arrays import count_below
from chandlery.operators import requests
from chandlery.operators.joins import salted_join
from chandlery.schema import KEY_SCHEMA, OHLCV_SCHEMA
from chandlery.session import BROADCAST_ROWS_KEY, CHUNK_ROWS_KEY, create_small_df
from chandlery.sources.inputs import FETCH_REQUESTS_SCHEMA
from tests.support import (
    hour,
    to_epoch_millis,
    count_plan_operators,
    get_formatted_plan,
    settings,
)

LIMIT = 50
HOURS_BY_SERIES = {
    ("HOT", "1s"): [second / 3_600 for second in range(0, 9_000, 9)],
    ("HOT", "1h"): [offset for offset in range(400) if offset % 100 < 45],
    ("ONE", "1h"): [30],
}


@pytest.fixture(scope="module")
def candles(spark):
    rows = [
        (symbol, hour(offset), *[offset] * 5, interval)
        for (symbol, interval), hours in HOURS_BY_SERIES.items()
        for offset in hours
    ]
    return create_small_df(
        spark, rows, f"{KEY_SCHEMA}, {OHLCV_SCHEMA}, bar_interval string"
    )


@pytest.fixture(scope="module")
def asked() -> list[tuple]:
    rng, rows = random.Random(0), []
    for request_id in range(200):
        interval = rng.choice(["1s", "1h"])
        aligned_bounds = [
            to_epoch_millis(hour(offset))
            for offset in sorted(rng.choices(HOURS_BY_SERIES["HOT", interval], k=2))
        ]
        shifts_ms = [0, 0, 0, -1, 1, 10**8, -(10**10)]
        bounds = [
            rng.choice([None, *(bound + shift for shift in shifts_ms)])
            for bound in aligned_bounds
        ]
        rows.append(
            (request_id, ["HOT", "ONE", "HOT", None, "NONE"], interval, *bounds)
        )
    return rows


@pytest.mark.parametrize("room", [10**6, 3], ids=["broadcast", "salted"])
def test_request_results_match_brute_force_filter(spark, candles, asked, room):
    expected = {}
    for request_id, _, interval, start, end in asked:
        for symbol in ("HOT", "ONE", "NONE"):
            timestamps = map(hour, HOURS_BY_SERIES.get((symbol, interval), []))
            timestamps = [
                ts
                for ts in timestamps
                if (start or 0) <= to_epoch_millis(ts) <= (end or 2**62)
            ]
            expected[request_id, symbol, interval, end] = timestamps[:LIMIT]

    args = create_small_df(spark, asked, FETCH_REQUESTS_SCHEMA), candles, LIMIT
    with settings(spark, {BROADCAST_ROWS_KEY: room, CHUNK_ROWS_KEY: 25}):
        rows = requests.answer_requests(*args).collect()
        coverage = requests.compute_request_coverage(*args).collect()
        requested_candles = requests.filter_requested_candles(*args).collect()

    assert all(hour(row.close) == row.timestamp for row in rows)
    assert sorted(row[:3] for row in rows) == sorted(
        (*key[:2], ts) for key, timestamps in expected.items() for ts in timestamps
    )
    assert Counter(map(tuple, coverage)) == Counter(
        (
            (
                *key[:2],
                len(timestamps),
                timestamps[0],
                timestamps[-1],
                to_epoch_millis(timestamps[-1]) == key[3],
            )
            if timestamps
            else (*key[:2], 0, None, None, False)
        )
        for key, timestamps in expected.items()
    )
    assert sorted(
        (row.symbol, row.bar_interval, row.timestamp) for row in requested_candles
    ) == sorted(
        {(*key[1:3], ts) for key, timestamps in expected.items() for ts in timestamps}
    )


@pytest.mark.parametrize(
    "operator", [requests.answer_requests, requests.request_progress]
)
def test_candles_are_packed_with_one_shuffle_and_no_window(
    spark, candles, asked, stagings, operator
):
    operator(create_small_df(spark, asked, FETCH_REQUESTS_SCHEMA), candles)

    ((packed_df, staged_blocks_df),) = stagings
    operator_counts = count_plan_operators(get_formatted_plan(packed_df))
    assert (operator_counts["Exchange"], operator_counts["Window"]) == (1, 0)
    days = {int(offset) // 24 for offset in HOURS_BY_SERIES["HOT", "1h"]}
    assert staged_blocks_df.count() == 3 + len(days) + 1


def test_binary_search_matches_bisect_at_every_length_and_position(spark):
    cases = [
        (list(range(0, 2 * n, 2)), value)
        for n in range(35)
        for value in range(-1, 2 * n + 1)
    ]
    cases_df = create_small_df(spark, cases, "ascending array<int>, value int")

    actual = cases_df.withColumn(
        "below", count_below(F.col("ascending"), F.col("value"))
    ).collect()

    assert all(
        count == bisect_left(sorted_values, value)
        for sorted_values, value, count in actual
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4_000).selectExpr("id", "IF(id < 10, id, 0) AS key")
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS fact")

    with settings(spark, {CHUNK_ROWS_KEY: 100, "spark.sql.adaptive.enabled": False}):
        joined = salted_join(skewed_df, lookup_df, ["key"], "id").withColumn(
            "task", F.spark_partition_id()
        )
        joined = joined.collect()

    assert len(joined) == 3_995 and all(row.fact == -row.key for row in joined)
    assert max(Counter(row.task for row in joined).values()) < 2_000
