from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chandlery.llm.kernels.hashing import jump_hash, random_table
from chandlery.llm.sharding import (
    find_reshard_moves,
    shard_for_key,
    with_shards,
    write_shards,
)
from chandlery.session import create_small_df
from tests.llm.corpus import collect_by_id, documents
from tests.support import count_plan_operators, get_formatted_plan


def reference_jump_hash(key, buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


@pytest.mark.parametrize("buckets", [1, 2, 24, 100_000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(buckets):
    keys = random_table(0, 500)

    actual = jump_hash(keys.view(np.int64), buckets)

    assert actual.tolist() == [
        reference_jump_hash(key, buckets) for key in keys.tolist()
    ]


def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moved_rows = find_reshard_moves(
        spark.range(30_000).toDF("doc_id"), 24, 30
    ).collect()

    assert len(moved_rows) == pytest.approx(30_000 * 6 / 30, rel=0.05)
    assert {row.new_shard for row in moved_rows} == set(range(24, 30))
    assert {row.shard for row in moved_rows} == set(range(24))


def test_written_shards_contain_each_row_once_in_contiguous_deterministic_slots(
    spark, tmp_path
):
    texts = [None, "", *(f"text {n % 7}" for n in range(1500))]
    docs = documents(spark, texts)

    written_rows = collect_by_id(write_shards(docs, str(tmp_path / "shards"), 5))

    slots_by_shard = defaultdict(list)
    for row in written_rows.values():
        slots_by_shard[row["shard"]].append(row["slot"])
    assert [written_rows[i]["text"] for i in range(len(texts))] == texts
    assert all(
        sorted(slots) == list(range(len(slots))) and len(slots) > 240
        for slots in slots_by_shard.values()
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 5
    assert collect_by_id(with_shards(docs.repartition(8), 5)) == written_rows


def test_slots_are_deterministic_for_rows_with_same_id_and_text(spark):
    rows = [(7, "same", source) for source in ("a", "b", None, "c")]
    forward_df, reversed_df = (
        with_shards(
            create_small_df(
                spark, input_rows, "doc_id long, text string, source string"
            ),
            3,
        )
        for input_rows in (rows, rows[::-1])
    )

    assert count_plan_operators(get_formatted_plan(forward_df))["ArrowEvalPython"] == 2
    assert set(forward_df.collect()) == set(reversed_df.collect())


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        shard_for_key(F.col("doc_id"), 0)
