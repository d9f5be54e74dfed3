import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chandlery.llm.kernels import ngrams
from chandlery.llm.kernels.hashing import random_table
from chandlery.llm.kernels.ngrams import classify, filter_bits, bit_slice_filters
from chandlery.llm.language import (
    LanguageModel,
    identify_languages,
    keep_known_languages,
)
from tests.llm.corpus import collect_by_id, documents, generate_text

# Ten synthetic languages, so the bitmask needs more than one byte.
SYLLABLES = {
    f"x{n}": random.Random(n).sample(
        [c + v for c in "bdfgklmnprst" for v in "aeiou"], 10
    )
    for n in range(9)
} | {"cyrillic": ["ко", "ра", "ми", "ну", "сё"]}


def sample(lang, seed, num_words=40):
    return generate_text(num_words, f"{lang}{seed}", syllables=SYLLABLES[lang])


def create_labelled_df(spark):
    """Create 30 texts per language, plus one mislabelled text and one null text."""
    langs = list(SYLLABLES) * 30
    texts = [sample(lang, i) for i, lang in enumerate(langs)]
    return documents(
        spark, [*texts, sample("x1", "stray"), None], [*langs, "x0", "ghost"]
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(create_labelled_df(spark))


def predict_languages(spark, model, texts):
    predictions = collect_by_id(identify_languages(documents(spark, texts), model))
    return [
        (predictions[i]["lang_pred"], predictions[i]["score"])
        for i in range(len(texts))
    ]


def test_identifies_language_of_short_unseen_texts(spark, model):
    langs = list(SYLLABLES) * 20
    texts = [sample(lang, f"unseen{i}", 3).upper() for i, lang in enumerate(langs)]

    predictions = predict_languages(spark, model, texts)

    assert [lang for lang, _ in predictions] == langs
    assert all(0.7 < score <= 1 for _, score in predictions)


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{sample('x2', 0, 20_000)} {sample('x3', 0, 30_000)}"

    assert predict_languages(spark, model, [text])[0][0] == "x3"


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(spark, model, [None, "", "12 + 3 … 😀", "字", "q"])

    assert predictions[:3] == [("und", 0.0)] * 3
    assert {lang for lang, _ in predictions[3:]} <= set(SYLLABLES) == set(model.filters)


def test_filter_keeps_known_and_mixed_languages_and_drops_unknown(spark, model):
    mixed_text = f"{sample('x4', 'a')} {sample('cyrillic', 'b')}"
    texts = [
        sample("x5", "c"),
        mixed_text,
        "完全に別の言語です",
        "zzxq qqwj",
        "1234",
        None,
    ]

    assert set(collect_by_id(keep_known_languages(documents(spark, texts), model))) == {
        0,
        1,
    }
    assert set(
        collect_by_id(keep_known_languages(documents(spark, texts), model, keep=["x5"]))
    ) == {0}


def test_score_corrects_for_false_positives_in_saturated_filter():
    slices, false_positive_rates = bit_slice_filters(
        [filter_bits(random_table(9, 2_000_000), 1)]
    )
    letters = np.random.default_rng(0).choice(
        list("abcdefghijklmnopqrstuvwxyzабвгдежз"), 50_000
    )

    (prediction,) = classify(
        pa.array(["".join(letters)]), ["full"], slices, false_positive_rates
    ).to_pylist()

    assert false_positive_rates[0] > 0.7
    assert prediction["score"] < 0.05


def test_training_sample_is_capped_and_ignores_duplicates_and_row_order(spark, model):
    docs = create_labelled_df(spark)

    capped_model = LanguageModel.fit(docs, texts_per_language=5)

    assert capped_model != model
    assert capped_model == LanguageModel.fit(
        docs.union(docs.limit(99)).repartition(5), 5
    )


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))

    assert LanguageModel.load(spark, str(tmp_path / "model")) == model


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, ["words", "123"])
    empty_model = LanguageModel.fit(docs)

    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0.0)]
    assert set(collect_by_id(keep_known_languages(docs, empty_model))) == {0}


def reference_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [
        normalized[i : i + n] for n in (2, 3, 5) for i in range(len(normalized) - n + 1)
    ]


def count_hashed_ngrams(texts):
    return Counter(
        pair for block in ngrams.iter_ngram_blocks(texts) for pair in zip(*block)
    )


@pytest.mark.parametrize("block", [1, 2, 7, 100])
def test_ngrams_are_independent_of_block_size(monkeypatch, block):
    texts = [
        "",
        "A",
        f"{sample('x1', 0)}{' 1' * 99} ΟΔΟΣ, b",
        "7",
        sample("cyrillic", 0),
    ]
    single_block_counts = count_hashed_ngrams(texts)

    monkeypatch.setattr(ngrams, "_BLOCK_CHARACTERS", block)

    assert count_hashed_ngrams(texts) == single_block_counts
    expected = Counter(
        (i, ngram) for i, text in enumerate(texts) for ngram in reference_ngrams(text)
    )
    assert sorted((i, n) for (i, _), n in single_block_counts.items()) == sorted(
        (i, n) for (i, _), n in expected.items()
    )


def test_predictions_match_exact_ngram_reference(spark, model):
    counts_by_lang = {lang: Counter() for lang in SYLLABLES}
    for row in create_labelled_df(spark).dropna(subset="text").collect():
        counts_by_lang[row.lang].update(reference_ngrams(row.text))
    totals = {lang: counts.total() for lang, counts in counts_by_lang.items()}

    def is_typical(ngram, lang):
        freqs = {
            label: counts[ngram] / totals[label]
            for label, counts in counts_by_lang.items()
        }
        return 8 * freqs[lang] >= max(freqs.values()) > 0

    langs = list(SYLLABLES)
    texts = [
        f"{sample(a, 'p', 90)} {sample(b, 'q', 30)}"
        for a, b in zip(langs, langs[3:] + langs)
    ]
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        text_ngrams = reference_ngrams(text)
        hits, lang = max(
            (sum(is_typical(ngram, lang) for ngram in text_ngrams), lang)
            for lang in langs
        )
        assert prediction == (lang, pytest.approx(hits / len(text_ngrams), abs=0.02))


def test_classify_supports_many_languages_and_mixed_filter_sizes():
    texts = [
        "".join(random.Random(n).choices("abcdefgh", k=30 + n)) for n in range(600)
    ]
    ngram_hashes = [
        np.concatenate([hashes for _, hashes in ngrams.iter_ngram_blocks([t])])
        for t in texts[::75]
    ]
    filters = [filter_bits(random_table(n, 50)) for n in range(600)]
    filters[::75] = map(filter_bits, ngram_hashes)
    filters[1] = filter_bits(random_table(1, 1_000_000))
    slices, false_positive_rates = bit_slice_filters(filters)

    predictions = classify(
        pa.array(texts[::75]), list(map(str, range(600))), slices, false_positive_rates
    )

    assert predictions.to_pylist() == [
        {"lang_pred": str(n), "score": 1} for n in range(0, 600, 75)
    ]
    assert false_positive_rates.max() < 0.015
