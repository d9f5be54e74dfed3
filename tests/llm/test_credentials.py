"""All keys, passwords and hosts in this module are synthetic test data."""

import random
import re

from pyspark.sql import functions as F

from chandlery.llm.credentials import find_credentials, redact_credentials
from tests.llm.corpus import collect_by_id, documents

ACCESS = "AKIA" + "MADEUP0FOR0TESTS"
RANDOM_WORD = "madeUp0ForThe1Test" * 2

PLAIN_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PLAIN_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_credential_spans(spark, texts, **options):
    rows_by_id = collect_by_id(find_credentials(documents(spark, texts), **options))
    return [rows_by_id[i]["spans"] for i in range(len(texts))]


def test_strong_spans_match_reference_patterns(spark):
    rng = random.Random(2)
    fragments = [
        *"=: \"'\n😀",
        " = ",
        "token",
        "PassWord",
        "api_key=",
        "ſecret=",
        "ab12cd34ef56",
        "xy",
    ]
    fragments += ["AKIA", "AKIA12345678", "ABCD5678"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]

    actual = [
        [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in PLAIN_RULES]
        for spans in scan_credential_spans(spark, texts)
    ]

    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(PLAIN_RULES)


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        RANDOM_WORD: [],
        f"{RANDOM_WORD} pwd=abcd": [],
        "user=ann at https://db.example/": [],
        f"{ACCESS}\n{RANDOM_WORD}": ["access", "random_word"],
        f"{ACCESS}\n \n{RANDOM_WORD}": ["access"],
        "[one]\nuser=ann\n[two]\npwd=abcd": [],
        "host=db.example;uid=ann;pwd=abcd": ["host", "account", "loose_secret"],
        "token: abcdef for https://api.example/v1": ["assign", "url"],
        "sql://ann:abcd@db.example/": ["url_password"],
    }

    actual = scan_credential_spans(spark, list(cases))

    assert [[span["kind"] for span in spans] for spans in actual] == list(
        cases.values()
    )
    assert actual[6][2]["partners"] == ["endpoint", "identifier"]


def test_max_link_distance_is_exact_regardless_of_bin_alignment(spark):
    layouts = [
        (offset, gap) for offset in range(0, 120, 7) for gap in (1, 49, 50, 51, 120)
    ]
    texts = [f"{' ' * offset}user=ann{' ' * gap}pwd=abcd" for offset, gap in layouts]

    actual = scan_credential_spans(spark, texts, reach=50)

    assert list(map(len, actual)) == [2 if gap <= 50 else 0 for _, gap in layouts]


def test_redaction_replaces_linked_matches_and_preserves_other_data(spark):
    texts = [f"😀 {ACCESS} and {RANDOM_WORD}!", RANDOM_WORD, "", None]
    expected = ["😀 [ACCESS] and [RANDOM_WORD]!", *texts[1:]]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["spans", "document"], F.lit(7))
    )

    redacted_df = redact_credentials(docs.union(docs))

    assert redacted_df.columns == docs.columns
    rows = redacted_df.orderBy("doc_id").select("text", "spans", "document").collect()
    assert rows == [(text, 7, 7) for text in expected for _ in range(2)]
    assert redact_credentials(docs.limit(0)).isEmpty()


def test_links_credential_dump_without_all_pairs_comparison(spark):
    (spans,) = scan_credential_spans(spark, ["user=ann pwd=abcd\n" * 5000])

    assert len(spans) == 10_000


def test_linking_matches_brute_force(spark):
    roles = {
        ACCESS: "identifier",
        "user=ann": "identifier",
        "host=db.example": "endpoint",
    }
    roles |= {RANDOM_WORD: "secret", "pwd=abcd": "secret"}
    rng, texts, expected = random.Random(5), [], []
    for _ in range(300):
        text, parts = "", []
        for part in rng.choices(list(roles), k=rng.randint(0, 8)):
            parts.append((len(text), len(text) + len(part), text.count("\n\n"), part))
            text += part + rng.choice([" ", " " * 140, " " * 300, " " * 301, "\n\n"])
        spans = []
        for start, end, scope, part in parts:
            gaps = (
                (max(s - end, start - e), other)
                for s, e, other_scope, other in parts
                if other_scope == scope
            )
            nearby_roles = {roles[other] for gap, other in gaps if gap <= 300}
            partners = (
                nearby_roles - {"secret"}
                if roles[part] == "secret"
                else nearby_roles & {"secret"}
            )
            if partners or part == ACCESS:
                spans.append((start, end, sorted(partners)))
        texts.append(text)
        expected.append(spans)

    actual = scan_credential_spans(spark, texts)

    assert [
        [(s["start"], s["end"], s["partners"]) for s in spans] for spans in actual
    ] == expected
