import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chandlery.llm.passages import remove_repeated_passages
from tests.llm.corpus import collect_by_id, documents, generate_text


def generate_sentences(count, seed):
    return " ".join(f"{generate_text(12, f'{seed}{n}')}." for n in range(count))


def remove_spans(text, spans):
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


def test_line_deduplication_matches_sequential_reference(spark, any_chunking):
    rng = random.Random(3)
    lines = [f"😀 {generate_text(3, n)}" for n in range(300)]
    transforms = [str, str.upper, lambda line: line.replace(" ", " \t")]
    texts = [
        "\n".join(rng.choice(transforms)(line) for line in rng.choices(lines, k=n % 9))
        for n in range(120)
    ]
    seen, expected = set(), [""] * len(texts)
    for i, text in enumerate(texts):
        for line in text.splitlines(keepends=True):
            if (dedup_key := tuple(line.lower().split())) not in seen:
                seen.add(dedup_key)
                expected[i] += line

    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts), "line", min_words=1)
    )

    assert [actual[i]["text"] for i in range(len(texts))] == expected
    assert [
        remove_spans(text, actual[i]["removed"]) for i, text in enumerate(texts)
    ] == expected


def test_removes_duplicate_passage_within_line_and_keeps_short_phrases(spark):
    passage = generate_sentences(5, "passage")
    texts = [
        f"{generate_sentences(2, n)} own{n} {passage} Thank you. {generate_sentences(2, -n)}"
        for n in (1, 2, 3)
    ]
    texts.append(
        f"{generate_sentences(3, 'clean')} Thank you. {generate_sentences(3, 'tidy')}"
    )

    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))

    removed_words = [[span["words"] for span in actual[i]["removed"]] for i in range(4)]
    assert removed_words == [[], [50], [50], []]
    assert [actual[i]["text"] for i in (0, 3)] == [texts[0], texts[3]]


def test_keeps_duplicate_paragraphs_in_best_ranked_document(spark):
    texts = ["a\nb\n\nc", "c\n \na\nb", "a\n\nb"]
    docs = documents(spark, texts, sources=["web", "books", "web"])

    actual = collect_by_id(
        remove_repeated_passages(docs, "paragraph", 1, rank=F.col("source"))
    )

    assert [actual[i]["text"] for i in range(3)] == ["", *texts[1:]]


def test_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="unit"):
        remove_repeated_passages(documents(spark, ["a"]), "page")


def test_default_settings_match_sequential_reference(spark):
    rng = random.Random(4)
    sentence_pool = [generate_text(rng.randint(2, 15), n) for n in range(400)]
    docs = [
        [
            f"{sentence}{rng.choice(['. ', '.\n', '! '])}"
            for sentence in rng.choices(sentence_pool, k=n % 14)
        ]
        for n in range(150)
    ]
    seen, expected = Counter(), []

    def is_duplicate(sentence):
        seen[sentence.strip()] += 1
        return seen[sentence.strip()] > 1

    for sentences in docs:
        runs = [
            (repeated, "".join(run))
            for repeated, run in groupby(sentences, is_duplicate)
        ]
        retained_runs = (
            run for repeated, run in runs if not repeated or len(run.split()) < 20
        )
        expected.append("".join(retained_runs))
    texts = list(map("".join, docs))

    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))

    assert [actual[i]["text"] for i in range(len(texts))] == expected != texts
