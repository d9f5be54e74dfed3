"""Test the wildcard automaton against a regex reference. All URLs are synthetic."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chandlery.llm.kernels.shift_and import ShiftAndAutomaton, Wildcard
from chandlery.llm.url_filter import (
    classify_urls,
    junk_rules,
    filter_allowed_urls,
    parse_rules,
)
from chandlery.session import create_small_df
from tests.llm.corpus import get_executed_plan

WILDCARD_REGEX = {Wildcard.RUN: "[^#]*", Wildcard.ONE: "[^#]"}
PATTERN_TOKENS = st.sampled_from([*WILDCARD_REGEX, "a", "b", "a😀", "#"])
RULES = parse_rules(r"""
    allow site.example   # with every path, the empty one included
    block site.example/private/
    allow site.example/private/*/index.htm?$
    block CDN[0-9].*.test/
    allow tie.test/a*
    block tie.test/*a
    block plain.test/\*\$
    """.splitlines())


def create_pages_df(spark, urls):
    return create_small_df(spark, list(enumerate(urls)), "page_id long, url string")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(PATTERN_TOKENS, max_size=7), max_size=40),
    st.lists(st.text("ab😀#z", max_size=8), min_size=1, max_size=20),
)
def test_first_match_agrees_with_regex_reference(patterns, texts):
    regexes = [
        "".join(WILDCARD_REGEX.get(token, f"[{token}]") for token in pattern)
        for pattern in patterns
    ]

    actual = ShiftAndAutomaton(patterns, "#").first_matches(pa.array(texts)).to_pylist()

    assert actual == [
        next((i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)), None)
        for text in texts
    ]


def test_state_bits_carry_across_machine_words_with_many_patterns():
    hostnames = [f"{'long' * (i % 40)}host{i}" for i in range(1_000)]
    automaton = ShiftAndAutomaton(
        [[Wildcard.RUN, ".", *name] for name in hostnames], "#"
    )

    actual = automaton.first_matches(
        pa.array([*(f"www.{name}" for name in hostnames), "www.host"])
    )

    assert len(automaton.initial) > 1_000
    assert actual.to_pylist() == [*range(1_000), None]


def test_applies_highest_priority_matching_rule(spark):
    expected = {
        "http://site.example": ("site.example", "allow"),
        "http://WWW.Site.Example/private/x?y#z": ("site.example/private/", "block"),
        "http://site.example/Private/": ("site.example", "allow"),
        "http://site.example?next=/private/": ("site.example", "allow"),
        "http://site.example/private/a/b/index.html?c": (RULES[2].pattern, "allow"),
        "http://site.example/private/a/index.html5": ("site.example/private/", "block"),
        f"http://site.example/private/{'é' * 30_000}/index.htmé": (
            RULES[2].pattern,
            "allow",
        ),
        "http://casino.site.example/": ("site.example", "allow"),
        "http://website.example/private/": (None, "allow"),
        "http://other.test/x://site.example/private/": (None, "allow"),
        "ftp://cdn7.a.b.test/": ("CDN[0-9].*.test/", "block"),
        "ftp://cdn7.a/b.test/": (None, "allow"),
        "http://tie.test/a": ("tie.test/*a", "block"),
        "http://plain.test/*$more": (r"plain.test/\*\$", "block"),
        "http://plain.test/a$": (None, "allow"),
        "http://best-casino.test/": ("*-casino[.-]*", "block"),
        "http://alphabets.test/": (None, "allow"),
        "http://other.test/a/setup.exe": ("*/*.exe$", "block"),
    }

    actual = sorted(
        classify_urls(create_pages_df(spark, expected), RULES + junk_rules()).collect()
    )

    assert [(row.rule, row.verdict) for row in actual] == list(expected.values())


def test_unparseable_urls_get_default_verdict_and_filter_preserves_columns(spark):
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "site.example/"),
        (3, "://site.example"),
    ]
    extra_columns = dict.fromkeys(
        ["host", "path", "rule", "ruling", "verdict"], F.lit(0)
    )
    pages_df = create_small_df(spark, rows, "page_id long, url string").withColumns(
        extra_columns
    )

    classified_df = classify_urls(pages_df, RULES, default="block")

    assert Counter(map(tuple, classified_df.collect())) == Counter(
        [(page_id, "", "", None, None, "block") for page_id, _ in rows[:-1]]
        + [(3, "site.example", "", "site.example", 0, "allow")]
    )
    assert "Exchange" not in get_executed_plan(classified_df)
    assert filter_allowed_urls(pages_df, RULES, default="block").collect() == [
        (*rows[-1], 0, 0, 0, 0, 0)
    ]
    assert filter_allowed_urls(pages_df, []).count() == len(rows)
    assert classify_urls(pages_df.limit(0), RULES).collect() == []


@pytest.mark.parametrize(
    "line", ["deny a.test", "block", "block /path", "block a.test b.test"]
)
def test_rejects_malformed_rule(line):
    with pytest.raises(ValueError):
        parse_rules([line])
