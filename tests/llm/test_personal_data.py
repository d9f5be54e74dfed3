"""Test PII handling. All addresses and numbers are synthetic or published test values."""

import random
import re

from chandlery.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpus import collect_by_id, documents, get_executed_plan

CARD = "4111111111111111"


def is_card(value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PLAIN_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PLAIN_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_pii_spans(spark, texts):
    rows_by_id = collect_by_id(find_personal_data(documents(spark, texts)))
    return [rows_by_id[i]["spans"] for i in range(len(texts))]


def test_core_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"a_.@+- ()\n😀é",
        "1",
        "25",
        "256",
        "0" * 12,
        "b.c",
        "x@y.z",
        "1.2.3.4",
    ]
    fragments += ["+49 30", CARD]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]

    actual = [
        [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in PLAIN_RULES]
        for spans in scan_pii_spans(spark, texts)
    ]

    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(PLAIN_RULES)


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "SSN: 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "(212) 555-0100 is my phone": ["local_phone"],
        "(212) 555-0100 units": [],
        "phone +1 (212) 555-0100": ["phone"],
        f"{CARD} {CARD}": ["card_among_numbers"] * 2,
        "from 2001:db8::1 at 12:30:45": ["ipv6"],
        "Nothing here but 1999 and 3.14.": [],
    }

    actual = scan_pii_spans(spark, list(cases))

    assert [[span["kind"] for span in spans] for spans in actual] == list(
        cases.values()
    )


def test_context_words_adjust_score_without_removing_core_spans(spark):
    texts = [
        "version 10.1.2.3",
        "see 10.1.2.3",
        "IP 10.1.2.3",
        f"IP {'x' * 60} 10.1.2.3",
    ]

    assert [spans[0]["score"] for spans in scan_pii_spans(spark, texts)] == [
        0.4,
        0.6,
        0.9,
        0.6,
    ]


def test_long_runs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "x@y" + ".z" * 100_000,
        "é a@b.c" * 20_000,
    ]

    actual = scan_pii_spans(spark, texts)

    assert list(map(len, actual)) == [0, 0, 1, 20_000]
    assert actual[3][-1]["end"] == len(texts[3])


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    texts = ["😀 a@b.org\ufeff, 10.0.0.1.", f"{CARD}@bank.example!", "clean", "", None]

    actual = collect_by_id(redact_personal_data(documents(spark, texts)))

    expected = ["😀 [EMAIL]\ufeff, [IP].", "[EMAIL]!", *texts[2:]]
    assert [actual[i]["text"] for i in range(5)] == expected


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        find_personal_data(spark.range(1).selectExpr("id doc_id", "string(id) text"))
    )

    assert not re.search("Python|Arrow|Exchange", plan)
