"""Compare the filter audit with a reference that applies the filters sequentially."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chandlery.llm.filter_audit import audit_filters
from chandlery.llm.kernels import removal_ranks
from chandlery.llm.text_checks import CHECKS, check_texts
from chandlery.session import create_small_df
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, SCHEMA


def reference_sequential_filter(rows: list[tuple[str, int]], orders) -> list[tuple]:
    """Build the expected audit for each filter order from (failed filter names, weight) rows."""
    report, total_removed = [], Counter()
    for order in orders:
        remaining = rows
        for step, name in enumerate(order, start=1):
            removed = [weight for failed, weight in remaining if name in failed]
            remaining = [row for row in remaining if name not in row[0]]
            redundant = sum(name in failed for failed, _ in rows) - len(removed)
            exclusive = sum(failed == name for failed, _ in rows)
            report.append(
                (
                    list(order),
                    step,
                    name,
                    len(remaining),
                    len(removed),
                    redundant,
                    exclusive,
                    removed,
                )
            )
            total_removed[name] += len(removed)
    return [(*row[:-1], total_removed[row[2]], sum(row[-1])) for row in report]


@pytest.mark.parametrize(
    "names, orders", [("abcd", None), ("abcdefghijkl", ["lkjihgfedcba"])]
)
def test_audit_matches_sequential_filtering(spark, names, orders):
    rng = random.Random(0)
    rows = [
        (rng.choice("xxy"), "".join(n for n in names if rng.random() < 0.25), 2**40 + i)
        for i in range(300)
    ]
    docs = create_small_df(spark, rows, "source string, failed string, tokens long")
    failures = {name: F.col("failed").contains(name) for name in names}

    actual = audit_filters(
        docs, failures, F.col("source"), {"tokens": F.col("tokens")}, orders
    )

    audited_orders = orders or list(permutations(names))
    assert sorted(map(tuple, actual.collect())) == sorted(
        (source, *row)
        for source in "xy"
        for row in reference_sequential_filter(
            [row[1:] for row in rows if row[0] == source], audited_orders
        )
    )


def test_audit_is_independent_of_block_size(monkeypatch):
    args = (
        np.arange(16),
        np.arange(32).reshape(2, 16),
        np.array([*permutations(range(4))]),
    )
    expected = removal_ranks.audit_filter_orders(*args)

    monkeypatch.setattr(removal_ranks, "_BLOCK_CELLS", 80)

    assert all(map(np.array_equal, removal_ranks.audit_filter_orders(*args), expected))


def test_handles_nulls_duplicates_column_name_conflicts_and_empty_input(spark):
    rows = [(None, True, None), (None, True, None), ("", None, 4), ("", True, 5)]
    docs = create_small_df(spark, rows, "mask string, part boolean, amount0 int")
    args = {"only": F.col("part")}, F.col("mask"), {"size": F.col("amount0")}

    (row,) = audit_filters(docs, *args).collect()

    assert row == ("", ["only"], 1, "only", 1, 3, 0, 3, 3, 5)
    assert audit_filters(docs.limit(0), *args).collect() == []


@pytest.mark.parametrize(
    "names, orders", [("", None), ("abcdefghi", None), ("ab", ["aa"])]
)
def test_rejects_invalid_filters_and_orders(spark, names, orders):
    with pytest.raises(ValueError):
        audit_filters(spark.range(1), dict.fromkeys(names, F.lit(True)), orders=orders)


def test_each_check_triggers_at_its_threshold(spark):
    def generate_distinct_words(count):
        return "\t".join(f"w{i}" for i in range(count))

    cases = [
        (1, generate_distinct_words(200), []),
        (2, generate_distinct_words(199), ["is_short"]),
        (3, f"{generate_distinct_words(100)} {generate_distinct_words(100)}", []),
        (
            4,
            f"{generate_distinct_words(100)} {generate_distinct_words(100)} w0",
            ["is_repetitive"],
        ),
        (5, "A" + "😀" * 49, ["is_short"]),
        (6, "A" + "É" * 48, ["is_short", "is_shouting"]),
        (7, f"{generate_distinct_words(90_000)}|", ["has_markup"]),
        (8, None, ["is_short"]),
        (8, None, ["is_short"]),
        (9, "", ["is_short", "is_copy"]),
        (None, "", ["is_short"]),
    ]
    docs = create_small_df(
        spark, [(doc_id, text, None, None) for doc_id, text, _ in cases], SCHEMA
    )
    docs = docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, *CHECKS], F.lit(0))
    )

    actual = [
        (row.doc_id, *filter(row.__getitem__, CHECKS))
        for row in check_texts(docs).collect()
    ]

    assert Counter(actual) == Counter((doc_id, *failed) for doc_id, _, failed in cases)
    assert check_texts(docs.limit(0)).collect() == []
