import random
import re
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chandlery.llm import near_duplicates, stars, tiles
from chandlery.llm.kernels.linking import overlap_matrix
from chandlery.llm.kernels.minhash import (
    JaccardMatcher,
    choose_rows_per_band,
    hash_shingles,
    compute_signatures,
    sketch,
)
from chandlery.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from chandlery.scratch import materialize
from chandlery.session import BROADCAST_ROWS_KEY, CHUNK_ROWS_KEY, create_small_df
from tests.llm.corpus import (
    collect_by_id,
    reference_connected_components,
    documents,
    generate_text,
    words,
)
from tests.support import settings


def shingles(text, width):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def generate_near_duplicates(seed, num_variants, max_edits):
    """Return a base text and its variants. Some derive from, and match only, other variants."""
    rng = random.Random(seed)
    texts = [words(150, seed)]
    for _ in range(num_variants):
        variant = list(rng.choice([texts[0], rng.choice(texts)]))
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = words(
                rng.randint(0, 1), rng.random()
            )
        texts.append(variant)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "width, similarity, limits",
    [
        (3, "0.85", {}),
        (5, "0.8", {}),
        (3, "0.85", {CHUNK_ROWS_KEY: 8, BROADCAST_ROWS_KEY: 150}),
    ],
)
def test_components_match_all_pairs_reference(spark, width, similarity, limits):
    shared_suffix = generate_text(60, "shared")
    texts = (
        generate_near_duplicates(1, 200, 9)
        + generate_near_duplicates(2, 12, 4)
        + [f"{generate_text(40, n)} {shared_suffix}" for n in range(60)]
    )
    texts += [None, None, "", " \t", "One", "oNE\x0b", "one two", "one two", "É", "é"]
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= Fraction(similarity) * len(left | right)
    ]
    expected = reference_connected_components(range(len(texts)), edges)

    with settings(spark, limits):
        actual = collect_by_id(
            find_near_duplicates(documents(spark, texts), width, float(similarity))
        )

    assert {i: row["component_id"] for i, row in actual.items()} == expected
    assert [actual[i]["n_shingles"] for i in range(len(texts))] == list(
        map(len, shingle_sets)
    )
    assert {i for i, row in actual.items() if row["kept"]} == set(expected.values())


def test_long_texts_just_below_threshold_avoid_pairwise_row_explosion(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = words(3_000, "template")
    texts = []
    for doc_id in range(300):
        variant = texts[-1].split() if doc_id % 10 == 9 else list(template)
        for pos in rng.sample(range(0, 3_000, 3), 70 if doc_id % 10 == 9 else 46):
            variant[pos] = f"own{doc_id}x{pos}"
        texts.append(" ".join(variant))
    shingle_sets = [set(hash_shingles(text.encode(), 3).tolist()) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if 185 * len(a & b) >= 85 * (len(a) + len(b))
    ]
    row_counts, map_groups = [], tiles.map_groups

    def spy_map_groups(input_df, *args):
        output_df = materialize(map_groups(input_df, *args))
        row_counts.append((input_df.count(), output_df.count()))
        return output_df

    monkeypatch.setattr(tiles, "map_groups", spy_map_groups)
    monkeypatch.setattr(near_duplicates, "_BLOCK_CHARACTERS", 2**22)
    actual = collect_by_id(find_near_duplicates(documents(spark, texts), 3, 0.85))

    assert {
        i: row["component_id"] for i, row in actual.items()
    } == reference_connected_components(range(300), edges)
    (star_input_rows, _), (search_input_rows, search_output_rows) = row_counts
    # Each text is shuffled at most once per block, rather than once per pair (44,850 pairs).
    assert (
        max(star_input_rows, search_input_rows) <= 5 * 300
        and search_output_rows <= len(edges) == 30
    )


def test_tiled_bucket_search_matches_all_pairs_components(spark):
    texts = generate_near_duplicates(3, 150, 9)
    shingle_sets = [shingles(text, 3) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    expected_edges = [
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 85 * len(a | b)
    ]
    nodes_df = documents(spark, texts).selectExpr(
        "doc_id AS node", "text", "length(text) AS length"
    )
    matcher_factory = partial(
        JaccardMatcher, shingle_words=3, threshold=Fraction("0.85")
    )

    single_bucket_df = nodes_df.selectExpr("0 AS bucket", "node", "node AS group")
    actual_edges = (
        tiles.TiledComparator(nodes_df, matcher_factory, 60_000)
        .search(single_bucket_df)
        .collect()
    )

    assert reference_connected_components(
        range(151), actual_edges
    ) == reference_connected_components(range(151), expected_edges)


def test_overlap_matrix_matches_pairwise_intersection_sizes():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.geometric(1 / 1_500, size)) for size in range(0, 9_000, 150)]

    actual = overlap_matrix(sets[::3], sets)

    assert actual.tolist() == [
        [len(np.intersect1d(a, b)) for b in sets] for a in sets[::3]
    ]


def test_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 2))

    texts = {7: make_text("a", 100), 3: make_text("a", 85)}
    texts |= {8: make_text("b", 100), 9: make_text("b", 84)}

    assert set(
        collect_by_id(drop_near_duplicates(documents(spark, texts), 3, 0.85))
    ) == {3, 8, 9}


def test_star_edges_connect_bucket_members_to_most_central_node(spark):
    members = [(1, node) for node in range(500)] + [(2, 250), (2, 600), (3, 601)]

    edges = stars.build_star_edges(
        create_small_df(spark, members, "bucket long, node long")
    ).collect()

    assert len(edges) == 499 + 1
    assert {edge.other for edge in edges} == {250}


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_densified_signatures_estimate_jaccard_for_small_and_large_sets(size):
    def hash_range(trial, start, stop):
        return hash_shingles(
            " ".join(f"{trial}:{n}" for n in range(start, stop)).encode(), 1
        )

    left_signatures = compute_signatures(
        [hash_range(trial, 0, size) for trial in range(100)]
    )
    right_signatures = compute_signatures(
        [hash_range(trial, size // 4, size + size // 4) for trial in range(100)]
    )

    assert (left_signatures == right_signatures).mean() == pytest.approx(0.6, abs=0.02)
    assert left_signatures.all()


@pytest.mark.parametrize("size", [20, 400])
def test_pairs_at_threshold_share_an_lsh_bucket(size):
    def compute_buckets(num_words):
        texts = [
            " ".join(f"{pair}:{n}" for n in range(num_words)) for pair in range(2000)
        ]
        return np.array(
            sketch(pa.array(texts), 1, choose_rows_per_band(0.85))
            .field("buckets")
            .to_pylist()
        )

    assert (
        (compute_buckets(size) == compute_buckets(size * 85 // 100)).any(axis=1).all()
    )


def test_rejects_zero_min_similarity(spark):
    with pytest.raises(ValueError, match="min_similarity"):
        find_near_duplicates(documents(spark, ["a"]), min_similarity=0)
