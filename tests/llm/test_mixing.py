import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from chandlery.llm.mixing import assign_cyclic_weights, mix_sources
from chandlery.llm.schedule import schedule_blocks
from chandlery.session import create_small_df
from tests.llm.corpus import collect_by_id, documents

DOCUMENTS_BY_SOURCE = {"B": 4, "a": 300, "b": 9, "c": 40, "é": 25, None: 30}
SOURCES = [
    source for source, count in DOCUMENTS_BY_SOURCE.items() for _ in range(count)
]
SIZES = [random.Random(i).choice([0, 1, 7, 30, 150]) for i in range(len(SOURCES))]


def create_corpus_df(spark):
    return documents(spark, ["w\n" * size for size in SIZES], sources=SOURCES)


def reference_targets():
    sizes = Counter()
    for source, size in zip(SOURCES, SIZES):
        sizes[source] += size
    weights = dict(zip(DOCUMENTS_BY_SOURCE, cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    docs = create_corpus_df(spark)
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)), block_words=64)


def test_each_source_meets_its_water_filling_target(mix):
    targets = reference_targets()
    sampled_words = Counter()

    for doc_id, row in collect_by_id(mix.usage()).items():
        sampled_words[SOURCES[doc_id]] += row["taken"]
        assert row["size"] == SIZES[doc_id]
        assert row["target"] == pytest.approx(targets[SOURCES[doc_id]])
        assert row["taken"] <= 3 * row["size"]

    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_blocks_are_contiguous_single_source_and_full_except_last_per_source(mix):
    blocks = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "position").collect():
        assert piece.position == sum(previous.words for previous in blocks[piece.slot])
        assert 0 <= piece.first_word < piece.first_word + piece.words <= piece.size
        blocks[piece.slot].append(piece)

    lengths_by_source = defaultdict(list)
    for pieces in blocks.values():
        (source,) = {SOURCES[piece.document.doc_id] for piece in pieces}
        lengths_by_source[source].append(sum(piece.words for piece in pieces))
    assert list(blocks) == list(range(len(blocks)))
    assert all(set(lengths[:-1]) <= {64} for lengths in lengths_by_source.values())


def test_document_repeat_counts_match_usage(mix):
    repeat_counts = Counter(row.doc_id for row in mix.documents().collect())

    for doc_id, row in collect_by_id(mix.usage()).items():
        assert repeat_counts[doc_id] == (
            row["size"] and int(row["taken"] / row["size"] + 0.5)
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, as_if_huge):
    docs = create_corpus_df(spark).repartition(7)
    weights_df = assign_cyclic_weights(docs, (5, 2, 1))

    same_seed_mix, other_seed_mix = (
        mix_sources(docs, weights_df, block_words=64, seed=seed) for seed in (0, 1)
    )

    assert sorted(same_seed_mix.pieces.collect()) == sorted(mix.pieces.collect())
    assert collect_by_id(other_seed_mix.usage()) != collect_by_id(mix.usage())


def test_excludes_unweighted_source_and_caps_oversampling_of_small_source(spark):
    docs = documents(spark, ["a b", "c " * 50], sources=["small", "unlisted"])
    weights_df = create_small_df(
        spark, [("small", 1.0), ("absent", 9.0)], "source string, weight double"
    )

    usage = collect_by_id(mix_sources(docs, weights_df).usage())

    assert [(usage[i]["target"], usage[i]["taken"]) for i in (0, 1)] == [(6, 6), (0, 0)]


def test_every_schedule_prefix_approximates_source_proportions(spark):
    block_counts = [9000, 1, 0, 2500, 499]
    offsets = [0, *accumulate(block_counts)]
    sources_df = create_small_df(
        spark, list(zip(offsets, block_counts)), "first_block long, blocks long"
    )

    order = [row.block for row in schedule_blocks(sources_df).orderBy("slot").collect()]

    assert sorted(order) == list(range(12_000))
    for offset, count in zip(offsets, block_counts):
        source_slots = [
            (slot, n - offset)
            for slot, n in enumerate(order)
            if offset <= n < offset + count
        ]
        assert [rank for _, rank in source_slots] == list(range(count))
        assert all(abs(rank - slot * count / 12_000) < 4 for slot, rank in source_slots)
