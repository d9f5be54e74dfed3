"""Test operators and stages on null ids and texts, duplicates, column conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chandlery.llm import tokenization
from chandlery.llm.credentials import find_credentials
from chandlery.llm.exact_duplicates import find_copies
from chandlery.llm.fingerprints import find_edited_copies
from chandlery.llm.language import LanguageModel, identify_languages
from chandlery.llm.mixing import (
    MIX_POSITION_COLUMNS,
    assign_cyclic_weights,
    mix_sources,
)
from chandlery.llm.near_duplicates import find_near_duplicates
from chandlery.llm.passages import remove_repeated_passages
from chandlery.llm.personal_data import find_personal_data, redact_personal_data
from chandlery.llm.sharding import write_shards
from chandlery.scratch import new_scratch_path, materialize
from chandlery.session import create_small_df
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, SCHEMA, generate_text

# The email address and password are synthetic test data.
TEXT = f"{generate_text(30, 1)} ann@mail.example password=made-up"
LONG = generate_text(40_000, 2)
ROWS = [
    (1, TEXT, "xx", "a"),
    (1, TEXT, "xx", "a"),
    (2, TEXT, None, None),
    (3, None, "xx", "a"),
    (4, "", None, "b"),
    (5, LONG, "xx", "b"),
    (None, generate_text(30, 3), "xx", None),
    (None, None, None, None),
]
IDS = [row[0] for row in ROWS]

# Name -> (operator, SQL expression over its output, expected value for each row in `ROWS`).
OPERATORS = {
    "near": (find_near_duplicates, "component_id", [1, 1, 1, 3, 4, 5, None, None]),
    "edited": (find_edited_copies, "component_id", [1, 1, 1, 3, 4, 5, None, None]),
    "exact": (find_copies, "keep_id", [2, 2, 2, 4, 4, 5, None, 4]),
    "personal": (find_personal_data, "size(spans)", [1, 1, 1, 0, 0, 0, 0, 0]),
    "redacted": (
        redact_personal_data,
        "contains(text, '[EMAIL]')",
        [True, True, True, None, False, False, False, None],
    ),
    "credentials": (find_credentials, "size(spans)", [1, 1, 1, 0, 0, 0, 0, 0]),
    "passages": (remove_repeated_passages, "size(removed)", [0, 0, 1, 0, 0, 0, 0, 0]),
    "language": (
        lambda docs: identify_languages(docs, LanguageModel.fit(docs)),
        "lang_pred",
        ["xx", "xx", "xx", "und", "und", "xx", "xx", "und"],
    ),
    "tokens": (
        lambda docs: tokenization.encode(docs, tokenization.load_model()),
        "int(round_trips) + sign(n_tokens)",
        [2, 2, 2, 1, 1, 2, 2, 1],
    ),
    "shards": (
        lambda docs: write_shards(docs, new_scratch_path(docs.sparkSession), 3),
        "row_number() OVER (PARTITION BY shard ORDER BY slot) - slot",
        [1] * 8,
    ),
}
# Expected `doc_id` values in each stage's output.
EXPECTED_IDS_BY_STAGE = {
    "language_id": [1, 1, 2, 5, None],
    "exact_dedup": [2, 4, 5, None],
    "near_dedup": [1, 3, 4, 5, None, None],
    "source_mixing": [1, 2, None] * 3 + [5],
    "sentencepiece": IDS,
}


@pytest.fixture(scope="module")
def odd(spark):
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "a.b c"], F.create_map(F.lit("extra"), F.lit(1))
    )
    return materialize(create_small_df(spark, ROWS, SCHEMA).withColumns(extra_columns))


@pytest.fixture(scope="module")
def empty(odd):
    return materialize(odd.limit(0))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_documented_results_for_edge_cases(odd, empty, name):
    operator, expression, expected = OPERATORS[name]

    actual = operator(odd).selectExpr("doc_id", expression).collect()

    assert Counter(map(tuple, actual)) == Counter(zip(IDS, expected, strict=True))
    assert operator(empty).collect() == []


def test_mixing_counts_duplicate_rows_once(odd, empty):
    def collect_usage(docs):
        return mix_sources(docs, assign_cyclic_weights(docs, [1])).usage().collect()

    assert sorted(row.taken for row in collect_usage(odd)) == [
        0,
        0,
        0,
        90,
        96,
        96,
        40_094 - 282,
    ]
    assert collect_usage(empty) == []


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stage_returns_documented_rows_and_preserves_columns(spark, odd, empty, name):
    stage_fn = dict(corpus_pipeline.STAGES)[name]

    result_df = stage_fn(spark, odd, "")

    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        EXPECTED_IDS_BY_STAGE[name]
    )
    added_dtypes = [
        (column, "bigint") for column in MIX_POSITION_COLUMNS if name == "source_mixing"
    ]
    assert result_df.dtypes == odd.dtypes + added_dtypes or name == "sentencepiece"
    assert stage_fn(spark, empty, "").collect() == []
