"""Compare the prefix trie with a reference built from full prefixes. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chandlery.llm import conversation_trie
from chandlery.llm.conversation_trie import build_trie, with_turn_positions
from chandlery.llm.digests import compute_id_digests
from chandlery.llm.queries import build_trie_report
from chandlery.session import create_small_df
from tests.support import settings

SCHEMA = "conv_id long, turn long, role string, text string"


def hash_ids(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }

    def build_row(node):
        subtree = [other for other in members if other[: len(node)] == node]
        return (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            sum(
                (len(members[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hash_ids(
                member
                for member in members[node]
                if len(conversations[member]) == len(node)
            ),
        )

    return set(map(build_row, members))


def create_turns_df(spark, conversations, spacing=1):
    rows = [
        (conv_id, index * spacing, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_small_df(spark, rows, SCHEMA)


def generate_branching_conversations(count: int) -> dict:
    rng, chats = random.Random(1), [[]]
    for _ in range(count):
        prefix = rng.choice(chats[-4:])
        prefix = prefix[: max(0, len(prefix) - rng.randint(0, 2))]
        new_turns = [(rng.choice("ua"), rng.choice(["hi", "😀", ""])) for _ in range(4)]
        chats.append(prefix + new_turns[: rng.randint(0 if prefix else 1, 4)])
    return dict(zip(rng.sample(range(-50, 10_000), count), chats[1:], strict=True))


@pytest.mark.parametrize(
    "band_height, spacing", [(3, 1_500), (64, 1)], ids=["lanes", "one band"]
)
def test_trie_matches_reference(spark, as_if_huge, band_height, spacing):
    chats = generate_branching_conversations(50)

    trie = build_trie(create_turns_df(spark, chats, spacing), band_height=band_height)

    assert max(map(len, chats.values())) > 3**2
    nodes = build_trie_report(trie).collect()
    assert len(nodes) == len(set(nodes)) and set(map(tuple, nodes)) == reference_trie(
        chats
    )
    assert sorted(trie.texts().collect()) == sorted(
        (*node[:2], *chats[node.conv_id][node.depth - 1])
        for node in nodes
        if node.depth
    )


def test_deep_conversation_has_bounded_iterations_and_ancestor_lists(
    spark, monkeypatch
):
    max_ancestor_counts = []
    with_ancestors = conversation_trie._with_ancestors

    def with_ancestors_spy(paths, span):
        nodes = with_ancestors(paths, span)
        max_ancestor_counts.append(nodes.agg(F.max(F.size("above"))).first()[0])
        return nodes

    monkeypatch.setattr(conversation_trie, "_with_ancestors", with_ancestors_spy)
    turns = spark.range(20_000).selectExpr(
        "id % 2 AS conv_id", "id DIV 2 AS turn", "'user' AS role", "'abc' AS text"
    )
    nodes = build_trie(turns, band_height=32).nodes

    assert max_ancestor_counts == [32, 32, 9]
    saved_by_depth = dict(nodes.select("depth", "saved_tokens").collect())
    assert saved_by_depth == {
        depth: 3 * min(10_001 - depth, 10_000) for depth in range(10_001)
    }
    bucket_counts = with_turn_positions(turns).groupBy("conv_id", "lane").count()
    assert bucket_counts.agg(F.max("count")).first()[0] == 4_096


def test_edge_case_rows_match_documented_behavior(spark):
    long_text = "x" * 300_000
    rows = [(1, None, None, None), (1, 5, "u", long_text), (1, 5, "u", long_text)]
    rows += [(2, -3, "", ""), (2, 0, "u", long_text), (2, 1, "u", f"{long_text}y")]
    rows += [(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "u", "nobody's")]
    extra_cols = dict.fromkeys(
        ["depth", "digest", "size", "lane", "owner", "a.b"], F.lit("extra")
    )
    turns = create_small_df(spark, rows, SCHEMA).withColumns(extra_cols)
    conv_ids_df = create_small_df(spark, [(0,), (0,), (1,), (None,)], "conv_id long")

    actual = build_trie_report(build_trie(turns, conv_ids_df)).collect()

    prefix = [("", ""), ("u", long_text)]
    expected = {0: [], 1: [*prefix, prefix[1]], 2: [*prefix, ("u", f"{long_text}y")]}
    assert set(map(tuple, actual)) == reference_trie(
        expected | {3: [("ab", "c")], 4: [("a", "bc")]}
    )
    assert build_trie_report(build_trie(turns.limit(0))).collect() == []


def test_breaks_turn_ties_deterministically_and_accepts_custom_size(spark):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 7, "u", "b"), (2, 7, "u", "a")]

    nodes = build_trie(create_small_df(spark, rows, SCHEMA), size=F.lit(10)).nodes

    assert sorted(nodes.select("depth", "n_convs", "saved_tokens").collect()) == [
        (0, 2, 20),
        (1, 2, 20),
        (2, 2, 10),
    ]


def test_digest_accumulates_across_chunks_and_arrow_batches(spark):
    ids = range(-30_000, 30_000, 7)
    df = spark.range(ids.start, ids.stop, ids.step).withColumn(
        "is_even", F.expr("id % 2 = 0")
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = dict(compute_id_digests(df, ["is_even"], "id").collect())

    assert actual == {True: hash_ids(ids[::2]), False: hash_ids(ids[1::2])}
