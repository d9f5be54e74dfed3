"""Compare partitioned rule matching with a single automaton of all rules. All URLs are synthetic."""

import random
from collections import Counter
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from chandlery.llm import url_lists
from chandlery.llm.cli import main
from chandlery.llm.url_filter import UrlRule, classify_urls, junk_rules
from chandlery.llm.url_lists import RULES, classify_urls_by_list
from chandlery.session import CHUNK_ROWS_KEY, create_small_df
from tests.support import settings

PAGES_SCHEMA = "page_id long, url string"


def test_partitioned_rules_match_single_automaton(spark):
    rng = random.Random(0)

    def random_address(labels, paths):
        return ".".join(rng.choices(labels, k=rng.randint(1, 6))) + rng.choice(paths)

    glob_parts = ["a", "b", "B", "é", "ab", "a*", "?b", "[a.]b", r"\a"], [
        "",
        "/",
        "/a",
        "/*b$",
        "/?/",
    ]
    rules = junk_rules() + [
        UrlRule(
            rng.choice(["allow", "block"]),
            random_address(*glob_parts),
            int(rng.random() < 0.05),
        )
        for _ in range(150)
    ]
    url_parts = ["a", "A", "b", "é", "ab", "z", "spam"], [
        "",
        "/a/",
        "/x/../ab",
        ":80/%61",
        "./b",
    ]
    urls = [f"http://{random_address(*url_parts)}" for _ in range(1_500)]
    edge_cases = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "a.b"),
        (3, f"://{'a.' * 20_000}b/b"),
    ]
    extra_columns = dict.fromkeys(
        ["form", "domain", "pack", "rule", "verdict"], F.lit(0)
    )
    pages_df = create_small_df(
        spark, [*enumerate(urls), *edge_cases], PAGES_SCHEMA
    ).withColumns(extra_columns)
    rules_df = create_small_df(spark, list(map(astuple, rules)) * 2, RULES)
    rules_df = rules_df.withColumn("priority", F.nullifzero("priority"))

    actual_df = classify_urls_by_list(pages_df, rules_df, default="block", pack_rules=4)

    expected_df = classify_urls(pages_df, rules, default="block")
    expected_rows = expected_df.collect()
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_rows)
    assert len({row.rule for row in expected_rows}) > 30


def test_skewed_domain_is_split_without_replicating_other_urls(spark, monkeypatch):
    match_pack = url_lists._match_pack
    urls_processed = spark.sparkContext.accumulator(0)

    def match_pack_with_size_check(urls, rules):
        assert len(urls) < 200 and len(rules) < 500
        urls_processed.add(len(urls))
        return match_pack(urls, rules)

    monkeypatch.setattr(url_lists, "_match_pack", match_pack_with_size_check)
    address_expr = (
        "if(id < 500, concat('big.test/', id, '/'), concat('site', id, '.test/'))"
    )
    rules_df = spark.range(5_000).selectExpr(
        "'block' verdict", f"{address_expr} pattern", "0 priority"
    )
    pages_df = spark.range(1_000).selectExpr(
        "id AS page_id", f"'http://www.' || {address_expr} AS url"
    )

    with settings(spark, {CHUNK_ROWS_KEY: 100}):
        actual_df = classify_urls_by_list(
            pages_df, rules_df.where("pattern != 'big.test/7/'"), pack_rules=100
        )

    assert [row.page_id for row in actual_df.where("verdict = 'allow'").collect()] == [
        7
    ]
    assert urls_processed.value <= 500 * 5 + 500


def test_cli_reads_lists_from_directory_and_preserves_full_rows(spark, tmp_path):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "sites").write_text("# all of them\n\nblock site?.test\n")
    (tmp_path / "lists" / "exceptions").write_text("  allow site1.test/  # but one\n")
    rows = [*((n, f"http://site{n}.test") for n in (0, 1, 1)), (None, None)]
    extra_columns = dict.fromkeys(["row", "form", "digest", "verdict"], F.lit(0))
    create_small_df(spark, rows, PAGES_SCHEMA).withColumns(extra_columns).write.parquet(
        f"{tmp_path}/in"
    )

    main(
        f"filter-listed-urls {tmp_path}/in {tmp_path}/out --lists {tmp_path}/lists".split()
    )

    allowed_rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert Counter(allowed_rows) == Counter((*row, 0, 0, 0, 0) for row in rows[1:])


def test_empty_rules_use_default_and_empty_pages_return_no_rows(spark):
    pages_df = create_small_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    rules_df = create_small_df(spark, [("block", "a.test", 0)], RULES)

    assert [
        row.verdict
        for row in classify_urls_by_list(pages_df, rules_df.limit(0)).collect()
    ] == ["allow"]
    assert classify_urls_by_list(pages_df.limit(0), rules_df).collect() == []


@pytest.mark.parametrize(
    "rule", [("deny", "a.test"), ("block", None), ("block", "/path")]
)
def test_rejects_malformed_rule_even_without_matching_urls(spark, rule):
    with pytest.raises(ValueError, match="not a verdict and a pattern"):
        classify_urls_by_list(
            create_small_df(spark, [], PAGES_SCHEMA),
            create_small_df(spark, [(*rule, 0)], RULES),
        )
