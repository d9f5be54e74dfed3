import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chandlery.llm.bloom import split_by_uniqueness
from chandlery.llm.exact_duplicates import FILTER_BYTES, drop_copies, find_copies
from tests.llm.corpus import collect_by_id, documents, get_executed_plan


@pytest.mark.parametrize("filter_bytes", [FILTER_BYTES, 0], ids=["roomy", "overfull"])
def test_deduplication_matches_group_by_text_for_any_bloom_filter_size(
    spark, filter_bytes
):
    rng = random.Random(7)
    texts = [f"text {rng.randrange(4000)}" for _ in range(4000)] + ["hot"] * 2000
    texts += [None, "", None, " ", "Hot", "hot ", "e\u0301", "é"]
    rng.shuffle(texts)
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text or ""].append(doc_id)
    docs = documents(spark, texts)

    assert sorted(find_copies(docs, filter_bytes).collect()) == sorted(
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
    assert set(collect_by_id(drop_copies(docs, filter_bytes))) == {
        ids[-1] for ids in ids_by_text.values()
    }


def test_most_unique_rows_skip_the_shuffle(spark):
    df = spark.range(50_000).withColumn("hash", F.xxhash64(F.col("id") % 48_000))

    unique_df, candidates_df = split_by_uniqueness(df, FILTER_BYTES)

    assert unique_df.where("id % 48000 < 2000").isEmpty()
    assert (
        4000
        <= candidates_df.count()
        == 50_000 - unique_df.count()
        < 4000 + 0.05 * 46_000
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)
