"""URL filtering with a table of wildcard rules that is too large for a single automaton.

A rule's domain is the trailing literal labels of its host pattern, and the rule can only match hosts
with that suffix. Rules are partitioned by domain into small groups ("packs"), each pack is compiled
into an automaton inside a task, and a URL is routed only to the packs for its host's suffixes. The
cost per URL therefore depends on the rules for its domains, not on the size of the list. A rule with
no literal suffix, such as `*casino*`, has the empty domain and is checked against every URL.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.bloom import sparse_lookup
from chandlery.llm.kernels.arrays import apply_in_slices
from chandlery.llm.url_filter import (
    ALLOW,
    FIELD_SEPARATOR,
    BLOCK,
    RULING_SCHEMA,
    RuleMatcher,
    UrlRule,
    canonicalize_url,
    extract_host,
    extract_path,
    validate_verdict,
)
from chandlery.operators.joins import lookup
from chandlery.scratch import materialize, materialize_with_cleanup
from chandlery.session import get_chunk_rows

RULES = "verdict string, pattern string, priority int"
PACK_RULES = 128
# Domains are truncated to this many labels, which bounds the number of suffix lookups per host.
_MOST_LABELS = 4
_PLAIN_ENDING = r"(?:^|\.)([^*\[\]\\]*+)\z"


def read_rules(spark: SparkSession, path: str, priority: int = 0) -> DataFrame:
    """Read text files in the `parse_rules` format in parallel, returning the `RULES` schema."""
    line = F.substring_index("value", "#", 1)
    fields = F.regexp_extract_all(line, F.lit(r"(?U)\S+"), 0)
    return (
        spark.read.text(path)
        .where(F.size(fields) > 0)
        .select(
            fields[0].alias("verdict"),
            F.when(F.size(fields) == 2, fields[1]).alias("pattern"),
            F.lit(priority).alias("priority"),
        )
    )


def classify_urls_by_list(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    as_spelled: bool = False,
    pack_rules: int = PACK_RULES,
) -> DataFrame:
    """Classify URLs like `classify_urls`, including edge cases, using a `RULES` table of any size.

    A null priority is treated as 0, duplicate rules count once, and a malformed rule raises an
    error. With no rules, every page gets the default verdict. `pack_rules` is the target number of
    rules per pack and does not affect the result.
    """
    validate_verdict(default)
    url = F.col("url")
    url_parts = extract_host(url).alias("host"), extract_path(url).alias("path")
    urls = materialize(
        pages.select(
            "page_id", *url_parts, canonicalize_url(url, as_spelled).alias("form")
        )
    )
    classified = lookup(
        urls, _find_winning_rules(urls, rules, pack_rules), ["form"], "left"
    )
    return classified.drop("form").fillna(default, ["verdict"])


def filter_allowed_urls_by_list(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, as_spelled: bool = False
) -> DataFrame:
    """Return the input rows, unchanged, that `classify_urls_by_list` allows.

    Nearly all rows that get the default verdict avoid a shuffle, however wide they are.
    """
    validate_verdict(default)
    canonical_url = canonicalize_url(F.col("url"), as_spelled).alias("form")
    digest = F.sha2("form", 256).alias("digest")
    urls = pages.select(F.struct("*").alias("row"), canonical_url)
    overrides = _find_winning_rules(urls, rules, PACK_RULES).where(
        F.col("verdict") != default
    )
    verdicts = overrides.select(digest, "verdict")
    classified = sparse_lookup(urls.select("row", digest), verdicts, "digest", "left")
    return classified.where(F.coalesce("verdict", F.lit(default)) == ALLOW).select(
        "row.*"
    )


def _find_winning_rules(
    urls: DataFrame, rules: DataFrame, pack_rules: int
) -> DataFrame:
    """Return the highest-precedence rule, as `RULING_SCHEMA`, for each distinct matched `form`."""
    if pack_rules < 1:
        raise ValueError("a pack holds at least one rule")

    def select_best_matches() -> DataFrame:
        partitioned_rules, domain_index = _partition_rules(rules, pack_rules)
        matches = _match_within_partitions(
            materialize(_route_urls_to_partitions(urls, domain_index)),
            partitioned_rules,
        )
        priority = F.col("priority").cast("long")
        is_allow_rule = F.col("verdict") != BLOCK
        sort_key = F.struct(
            -priority, -F.length("rule"), is_allow_rule, "rule", "priority", "verdict"
        )
        best_matches = matches.groupBy("form").agg(F.min(sort_key).alias("best"))
        return best_matches.select("form", "best.rule", "best.priority", "best.verdict")

    return materialize_with_cleanup(urls.sparkSession, select_best_matches)


def _partition_rules(rules: DataFrame, pack_rules: int) -> tuple[DataFrame, DataFrame]:
    """Return the rules with their assigned `pack`, and an index from each `domain` to its `packs`.

    Domains with few rules share a pack, and large domains are split across as many as they need.
    """
    rules, num_rules = _validate_rules(rules)

    def get_pack_id(salt: Column) -> Column:
        return F.pmod(F.xxhash64("domain", salt), F.lit(num_rules // pack_rules + 1))

    pack_counts = materialize(
        rules.groupBy("domain").agg(F.ceil(F.count("*") / pack_rules).alias("parts"))
    )
    pack_id = get_pack_id(F.pmod(F.xxhash64("pattern"), "parts")).alias("pack")
    pack_ids = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), get_pack_id).alias(
        "packs"
    )
    partitioned_rules = lookup(rules, pack_counts, ["domain"]).select(
        pack_id, "verdict", "pattern", "priority"
    )
    return partitioned_rules, pack_counts.select("domain", pack_ids)


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Validate and deduplicate the rules, and return them with a `domain` column and their count."""
    pattern = F.col("pattern")
    priority = F.zeroifnull("priority").cast("int").alias("priority")
    # Treat the `?` wildcard as `*`, since URL parsing would read it as the end of the host.
    host = extract_host(F.concat(F.lit("://"), F.translate(pattern, "?", "*")))
    domain = F.substring_index(
        F.regexp_extract(host, _PLAIN_ENDING, 1), ".", -_MOST_LABELS
    )
    distinct_rules = rules.select("verdict", pattern, priority).distinct()
    rules = materialize(distinct_rules.withColumn("domain", domain))

    is_valid = F.col("verdict").isin(ALLOW, BLOCK) & pattern.rlike(
        rf"\A(?!/)[^{FIELD_SEPARATOR}]+\z"
    )
    malformed = F.when(~is_valid.eqNullSafe(True), F.struct("verdict", pattern))
    num_rules, invalid_rule = rules.agg(F.count("*"), F.min(malformed)).first()
    if invalid_rule is not None:
        raise ValueError(
            f"{tuple(invalid_rule)} is not a verdict and a pattern that starts with a host"
        )
    return rules, num_rules


def _route_urls_to_partitions(urls: DataFrame, domain_index: DataFrame) -> DataFrame:
    """Pair each distinct canonical URL (`form`) with every `pack` that may hold a matching rule."""
    host = F.substr(F.substring_index("form", FIELD_SEPARATOR, 1), F.lit(2))
    suffixes = [
        F.substring_index(host, ".", -num_labels)
        for num_labels in range(_MOST_LABELS + 1)
    ]
    domain = F.explode(F.array_distinct(F.array(*suffixes))).alias("domain")
    matched = lookup(urls.select("form", domain), domain_index, ["domain"])
    return matched.select("form", F.explode("packs").alias("pack")).distinct()


def _match_within_partitions(
    routed_urls: DataFrame, partitioned_rules: DataFrame
) -> DataFrame:
    """Return each URL's first matching rule in every pack it was routed to.

    Skewed packs are salted, with their rules replicated once per chunk of URLs.
    """
    num_salts = F.ceil(F.count("*") / get_chunk_rows(routed_urls.sparkSession)).alias(
        "salts"
    )
    salt_counts = materialize(routed_urls.groupBy("pack").agg(num_salts))
    salted_urls = lookup(routed_urls, salt_counts, ["pack"]).withColumn(
        "salt", F.pmod(F.xxhash64("form"), "salts")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    replicated_rules = lookup(partitioned_rules, salt_counts, ["pack"]).withColumn(
        "salt", all_salts
    )
    urls, rules = (
        df.drop("salts").groupBy("pack", "salt")
        for df in (salted_urls, replicated_rules)
    )
    return urls.cogroup(rules).applyInArrow(
        _match_pack, f"form string, {RULING_SCHEMA}"
    )


def _match_pack(urls: pa.Table, rules: pa.Table) -> pa.Table:
    rule_columns = rules.select(["verdict", "pattern", "priority"]).to_pydict()
    matcher = RuleMatcher(map(UrlRule, *rule_columns.values()))
    canonical_urls = urls["form"].combine_chunks()
    match_urls = (
        apply_in_slices(matcher.decide) if len(canonical_urls) else matcher.decide
    )
    return (
        pa.Table.from_struct_array(match_urls(canonical_urls))
        .add_column(0, "form", canonical_urls)
        .drop_null()
    )
