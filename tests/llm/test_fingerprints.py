import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chandlery.llm import fingerprints
from chandlery.llm.fingerprints import (
    edit_distance,
    find_edited_copies,
    fingerprint,
    fingerprint_similarity,
)
from chandlery.llm.kernels import edit_embedding
from chandlery.llm.kernels.arrays import to_code_points
from chandlery.llm.kernels.edit_distance import EditDistanceMatcher, hash_qgrams
from chandlery.session import create_small_df
from tests.llm.corpus import (
    collect_by_id,
    reference_connected_components,
    documents,
    generate_text,
)


def add_typos(text, num_edits, seed):
    """Apply random character insertions, deletions and substitutions to the text."""
    rng, chars = random.Random(seed), list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice(["", "#", f"#{chars[pos]}"])
    return "".join(chars)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_links_brute_force(texts):
    pairs = np.column_stack(np.triu_indices(len(texts), 1))
    return pairs[
        EditDistanceMatcher(pa.array(texts), 0.01).are_linked(*pairs.T)
    ].tolist()


def test_batched_walks_match_step_by_step_reference():
    char_classes = edit_embedding.hash_characters(to_code_points(generate_text(200, 0)))
    advance_table = edit_embedding.build_advance_table()
    steps = edit_embedding.get_sample_steps()
    starts = np.random.default_rng(0).integers(0, 1_000, (len(steps), 3))

    actual = edit_embedding.run_walks(char_classes, starts, steps)

    for (sample_idx, text_idx), pos in np.ndenumerate(starts):
        for step in range(steps[sample_idx]):
            pos += advance_table[step, char_classes[pos]]
        assert actual[sample_idx, text_idx] == pos


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab😀", max_size=25), min_size=2, max_size=4), st.integers(0, 30)
)
def test_bounded_edit_distance_matches_reference_and_satisfies_qgram_bound(
    texts, limit
):
    left_indices, right_indices = np.indices((len(texts), len(texts))).reshape(2, -1)
    limits = (limit + np.arange(len(left_indices))) % 31

    actual = EditDistanceMatcher(pa.array(texts), 0).distances(
        left_indices, right_indices, limits
    )

    for i, j, max_distance, bounded in zip(
        left_indices, right_indices, limits, actual, strict=True
    ):
        distance = reference_edit_distance(left := texts[i], right := texts[j])
        shared_qgrams = set(hash_qgrams(left, 3)) & set(hash_qgrams(right, 3))
        assert bounded == (distance if distance <= max_distance else -1)
        assert len(shared_qgrams) >= max(len(left), len(right)) + 2 - 3 * distance


def test_edit_distance_handles_long_runs_and_nulls(spark):
    long_run = "a" * 20_000
    expected = {
        (long_run, f"{long_run[:9_000]}b{long_run[9_002:]}"): 2,
        (long_run, None): None,
        ("", ""): 0,
    }
    df = create_small_df(spark, list(expected), "one string, other string")

    actual = df.withColumn(
        "edits", edit_distance(F.col("one"), F.col("other"))
    ).collect()

    assert {(left, right): edits for left, right, edits in actual} == expected


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = ["", "\x00", "a", "b", "😀", generate_text(30, 0), generate_text(5000, 1)]

    batched = edit_embedding.embed(pa.array(texts)).to_pylist()

    assert batched == [
        edit_embedding.embed(pa.array([text]))[0].as_py() for text in texts
    ]
    assert len(set(batched)) == len(texts)


def test_similarity_decreases_with_full_text_edit_distance(spark):
    pairs = [("same", None, "")]
    for seed in range(30):
        text = generate_text(2000, seed)
        other = generate_text(2000, f"other{seed}")
        half = len(text) // 2
        pairs += [("same", text, text), ("typos", text, add_typos(text, 5, seed))]
        pairs += [
            ("half", text, text[:half] + other[:half]),
            ("unrelated", text, other),
        ]
    df = create_small_df(spark, pairs, "kind string, one string, other string")
    similarity = fingerprint_similarity(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )

    means = dict(
        df.withColumn("alike", similarity).groupBy("kind").avg("alike").collect()
    )

    assert means["same"] == 1
    assert means["typos"] > 0.8
    assert means["half"] == pytest.approx(0.5, abs=0.1)
    assert 0 <= means["unrelated"] < 0.12


def test_clusters_near_duplicates_only_within_distance_threshold(spark):
    originals = [generate_text(300, seed) for seed in range(20)]
    near_duplicates = [add_typos(text, 2, seed) for seed, text in enumerate(originals)]
    suffix_edited = originals[0][:-80] + "z" * 80
    texts = [
        *originals,
        *near_duplicates,
        suffix_edited,
        suffix_edited[:-1] + "y",
        originals[1],
        "",
        "",
        None,
    ]

    actual = collect_by_id(find_edited_copies(documents(spark, texts)))

    expected = [*range(20), *range(20), 40, 40, 1, 43, 44, 45]
    assert [actual[i]["component_id"] for i in range(len(texts))] == expected


def test_recall_is_at_least_90_percent_for_every_length_range(spark):
    rng, texts, strata = random.Random(0), [], []
    for length_range in (
        (500, 1_000),
        (1_000, 3_000),
        (3_000, 10_000),
        (10_000, 40_000),
    ):
        for edit_rate in (0.005, 0.009) * 40:
            text = generate_text(length_range[1] // 6, len(texts))[
                : rng.randrange(*length_range)
            ]
            texts += [text, add_typos(text, int(edit_rate * len(text)), len(texts))]
            strata += [(length_range, edit_rate)] * 2

    actual = collect_by_id(find_edited_copies(documents(spark, texts)))

    edges = find_links_brute_force(texts)
    components = reference_connected_components(range(len(texts)), edges)
    assert all(
        components[i] == components[row["component_id"]] for i, row in actual.items()
    )
    for stratum in set(strata):
        detected = [
            actual[j]["component_id"] == i for i, j in edges if strata[i] == stratum
        ]
        assert len(detected) == 40 and sum(detected) >= 36


def test_clusters_of_many_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_BLOCK_CHARACTERS", 60_000)
    rng = random.Random(0)
    texts = [generate_text(200, 0)]
    for seed in range(200):
        texts.append(add_typos(rng.choice(texts), rng.choice([2, 8, 12, 25]), seed))
    expected = reference_connected_components(
        range(len(texts)), find_links_brute_force(texts)
    )

    actual = collect_by_id(find_edited_copies(documents(spark, texts)))

    assert 10 < len(set(expected.values())) < 100
    assert {i: row["component_id"] for i, row in actual.items()} == expected
