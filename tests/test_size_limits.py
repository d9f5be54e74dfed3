"""Tests for broadcast size limits, checkpoint run limits and arrival log bucket counts."""

import pytest
from pyspark.sql import functions as F

from chandlery.functions.sizes import estimate_variable_bytes
from chandlery.operators.block_index import BlockIndex
from chandlery.operators.joins import fits_broadcast, lookup
from chandlery.operators.series import Series
from chandlery.session import BROADCAST_BYTES_KEY, LOG_BUCKETS_KEY
from chandlery.sources import bookmark
from chandlery.sources.snapshots import SnapshotStore
from chandlery.sources.table import AppendOnlyTable
from chandlery.streaming.runner import open_arrival_log
from tests.support import (
    assert_same_rows,
    collect_by_symbol,
    create_closes_df,
    count_plan_operators,
    get_formatted_plan,
    settings,
)


def test_estimates_variable_bytes_for_strings_and_nested_types(spark):
    expected_sizes = {
        "1.5D": 0,
        "'né'": 3,
        "string(null)": 0,
        "array(1, 2, 3)": 24,
        "array('ab', null)": 18,
        "named_struct('n', 1, 'words', array('abc'))": 27,
        "map('key', 1)": 19,
    }
    for expr, size in expected_sizes.items():
        df = spark.sql(f"SELECT {expr} AS `a.b`")
        assert df.select(estimate_variable_bytes(df.schema)).first()[0] == size, expr


@pytest.mark.parametrize("room, broadcasts", [(2_500, True), (10, False)])
def test_lookup_broadcasts_wide_rows_only_within_byte_limit(spark, room, broadcasts):
    skewed_df = spark.range(120).selectExpr("if(id < 40, 0, id % 12) AS key", "id")
    lookup_df = spark.range(10).selectExpr(
        "id AS key", "repeat(string(id), 1000) AS note"
    )

    with settings(
        spark, {BROADCAST_BYTES_KEY: room, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = lookup(skewed_df, lookup_df, ["key"], "left")
        operator_counts = count_plan_operators(get_formatted_plan(joined_df))
        assert not fits_broadcast(lookup_df)

    assert operator_counts["SortMergeJoin"] == 1
    assert bool(operator_counts["BroadcastHashJoin"]) == broadcasts
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", "left").collect()
    )


@pytest.mark.parametrize("room, broadcasts", [(10_000, True), (1_000, False)])
def test_block_index_broadcasts_wide_candles_only_within_byte_limit(
    spark, room, broadcasts
):
    candles = create_closes_df(spark, AAA=[1, 2, 3]).withColumns(
        {"bar_interval": F.lit("1h"), "note": F.lit("x" * 1_000)}
    )
    range_exprs = (
        "0 AS id",
        "'AAA' AS symbol",
        "'1h' AS bar_interval",
        "1 AS first_bar",
        "3 AS past_bar",
    )

    with settings(spark, {BROADCAST_BYTES_KEY: room}):
        index = BlockIndex(candles, "id", ["close", "note"])
        result_df = index.unpack(spark.range(1).selectExpr(*range_exprs))

    assert ("Broadcast" in get_formatted_plan(result_df)) == broadcasts
    assert collect_by_symbol(result_df)["AAA"]["close"] == [2, 3]


def test_checkpoint_carries_idle_symbols_forward_to_limit_referenced_runs(
    spark, tmp_path, monkeypatch
):
    def resume_from_checkpoint(bars):
        checkpoint = bookmark.ResumeCheckpoint(spark, str(tmp_path), bars=3)
        return checkpoint, checkpoint.resume(Series.of(bars))

    monkeypatch.setattr(bookmark, "_MOST_RUNS", 2)
    closes = {"A": [0, 0, 2], "B": [0], "C": [1], "D": [1], "E": [1, 1], "F": [2]}
    bars = create_closes_df(spark, **closes)
    for run in range(3):
        batch_df = bars.where(F.col("close") == run)
        resume_from_checkpoint(batch_df)[0].advance(batch_df)

    assert (
        SnapshotStore(spark, f"{tmp_path}/index")
        .read()
        .select("run")
        .distinct()
        .count()
        == 2
    )
    assert_same_rows(resume_from_checkpoint(bars)[1].history.collect(), bars.collect())


def test_arrival_log_keeps_original_bucket_count(spark, tmp_path):
    df = create_closes_df(spark, **{f"S{i}": [1] for i in range(12)})
    schema = df.schema.toDDL()
    with settings(spark, {LOG_BUCKETS_KEY: 32}):
        open_arrival_log(spark, f"{tmp_path}/new", schema).append(df)
        AppendOnlyTable(
            spark, f"{tmp_path}/unrecorded/arrivals", schema, buckets=8
        ).append(df)
        assert open_arrival_log(spark, f"{tmp_path}/unrecorded", schema).buckets == 8

    reopened_log = open_arrival_log(spark, f"{tmp_path}/new", schema)

    assert reopened_log.buckets == 32
    assert_same_rows(
        reopened_log.onwards(df, F.col("timestamp")).collect(), df.collect()
    )
