from collections import Counter

import pytest

from chandlery.llm import bloom
from chandlery.operators.joins import lookup


@pytest.mark.parametrize(
    "how, max_bytes, most_joined", [("inner", 2**20, 400), ("left", 1, 900)]
)
def test_sparse_lookup_prunes_most_unmatched_rows_and_matches_regular_join(
    spark, as_if_huge, monkeypatch, how, max_bytes, most_joined
):
    def lookup_spy(df, *args):
        join_input_counts.append(df.count())
        return lookup(df, *args)

    join_input_counts = []
    monkeypatch.setattr(bloom, "lookup", lookup_spy)
    input_df = spark.range(6000).selectExpr(
        "int(nullif(id, 7)) AS key", "string(id) AS text"
    )
    lookup_df = spark.range(0, 6000, 20).selectExpr("id AS key", "-id AS fact")

    joined_df = bloom.sparse_lookup(input_df, lookup_df, "key", how, max_bytes)

    assert Counter(joined_df.collect()) == Counter(
        input_df.join(lookup_df, "key", how).collect()
    )
    assert 300 <= join_input_counts[0] <= most_joined
