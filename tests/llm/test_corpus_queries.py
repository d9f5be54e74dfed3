"""Test the built-in queries on the sample corpus, and the pipeline end to end."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from chandlery.llm import queries, queries_sql, tokenization
from chandlery.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm import test_credentials, test_personal_data
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.support import settings


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return collect_by_id(queries.read_documents(spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "exact_copies",
        "near_duplicate_groups",
        "conversation_prefixes",
        "filter_interactions",
        "url_verdicts",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "labels", "pages", "conversations"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(getattr(queries_sql, name.upper()))
        actual = getattr(queries, name)(spark, sample_dir)

        assert actual.columns == expected.columns
        assert sorted(actual.collect()) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "query, plain",
    [
        (queries.personal_data_report, test_personal_data),
        (queries.credential_report, test_credentials),
    ],
)
def test_span_report_matches_reference_patterns(
    spark, sample_dir, sample, query, plain
):
    report = collect_by_id(query(spark, sample_dir))

    for doc_id, document in sample.items():
        spans, row = plain.plain_spans(document["text"] or ""), report[doc_id]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = Counter({kind: row[f"n_{kind}"] for kind in plain.PLAIN_RULES})
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert counts == Counter(kind for kind, _, _ in spans)
        assert not spans or set(serialized_spans.split(",")) <= set(
            row["spans"].split(",")
        )


def test_language_predictions_are_accurate_on_holdout_set(spark, sample_dir, sample):
    predictions = collect_by_id(queries.language_predictions(spark, sample_dir))
    held_out = {
        doc_id for doc_id in sample if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }

    is_correct = [
        predictions[doc_id]["lang_pred"] == sample[doc_id]["lang"]
        for doc_id in held_out
    ]

    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_shard_manifest_matches_original_texts(spark, sample_dir, sample):
    manifest = collect_by_id(queries.shard_manifest(spark, sample_dir))

    for doc_id, document in sample.items():
        text_bytes = (document["text"] or "").encode()
        row = manifest[doc_id]
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert row["shard"] in range(24) and row["grown_shard"] in (row["shard"], 24)


def test_removed_and_remaining_characters_sum_to_original_length(
    spark, sample_dir, sample
):
    actual = collect_by_id(queries.repeated_passages(spark, sample_dir))

    lengths = {
        doc_id: len(row["text"]) + row["removed_chars"]
        for doc_id, row in actual.items()
    }

    assert lengths == {
        doc_id: len(document["text"]) for doc_id, document in sample.items()
    }
    assert 0 < sum(row["n_removed"] > 0 for row in actual.values()) < len(sample) / 2


def test_pipeline_output_reflects_every_stage(spark, tmp_path):
    texts = [generate_text(100, seed) for seed in range(14)]
    texts += [texts[0], f"{texts[1]} more", "12345", None]
    sources = ["a"] * 5 + ["b"] * 9 + ["a"] * 4
    docs = documents(spark, texts, ["xx"] * len(texts), sources)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    tokens = corpus_pipeline.run(spark, str(tmp_path))

    decoded = tokenization.decode(tokens, tokenization.load_model()).collect()
    doc_counts = Counter(row.doc_id for row in decoded)
    assert all(row.text == texts[row.doc_id] for row in decoded)
    expected_upsampled = dict.fromkeys([1, 2, 3, 4, 14], 2)
    assert {
        i: n for i, n in doc_counts.items() if sources[i] == "a"
    } == expected_upsampled
    assert [n for i, n in doc_counts.items() if sources[i] == "b"] == [1] * 4


def test_training_order_is_preserved_across_partitions(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    docs = queries.read_documents(spark, sample_dir)
    chunks = mix_sources(docs, assign_cyclic_weights(docs, queries.WEIGHT_CYCLE)).pieces
    first_chunks = chunks.where("first_word = 0").orderBy("slot", "position")
    scheduled = list(
        map(tuple, first_chunks.select("document.doc_id", "epoch").collect())
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}

    with settings(spark, {"spark.sql.shuffle.partitions": 16} | no_coalesce_conf):
        tokens = corpus_pipeline.run(spark, sample_dir)

    sorted_df = tokens.orderBy("mix_slot", "mix_position").select("doc_id", "mix_epoch")
    restored = list(map(tuple, sorted_df.collect()))
    assert restored == [entry for entry in scheduled if entry in set(restored)]
    assert len(scheduled) - len(restored) <= docs.select("source").distinct().count()


def test_language_filter_keeps_configured_languages(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)

    with settings(spark, {corpus_pipeline.LANGUAGES: "de, fr"}):
        filtered = (
            corpus_pipeline.filter_languages(spark, docs, sample_dir)
            .select("lang")
            .collect()
        )

    expected_count = docs.where("lang IN ('de', 'fr')").count()
    assert sum(row.lang in ("de", "fr") for row in filtered) > 0.9 * max(
        expected_count, len(filtered)
    )
