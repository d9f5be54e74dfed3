"""Predefined queries over the `documents`, `labels`, `pages` and `conversations` tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm import tokenization
from chandlery.llm.columns import text_or_empty
from chandlery.llm.conversation_trie import PrefixTrie, build_trie
from chandlery.llm.credentials import find_credentials
from chandlery.llm.digests import compute_id_digests
from chandlery.llm.exact_duplicates import find_copies
from chandlery.llm.filter_audit import audit_filters
from chandlery.llm.fingerprints import find_edited_copies
from chandlery.llm.language import LanguageModel, identify_languages
from chandlery.llm.mixing import assign_cyclic_weights, mix_sources
from chandlery.llm.near_duplicates import find_near_duplicates
from chandlery.llm.passages import remove_repeated_passages
from chandlery.llm.personal_data import RECOGNIZERS, find_personal_data
from chandlery.llm.sharding import shard_for_key, write_shards
from chandlery.llm.spans import format_spans
from chandlery.llm.text_checks import CHECKS, check_texts
from chandlery.llm.url_filter import classify_urls, junk_rules, parse_rules
from chandlery.scratch import new_scratch_path

WEIGHT_CYCLE = (5, 2, 1)
SHARDS = 24
SITE_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversation turns: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_documents(spark, data_dir)
    return find_near_duplicates(docs, shingle_words=3, min_similarity=0.85)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP address, card and phone counts, and all its PII spans."""
    detections = find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(
        detections, [recognizer.kind for recognizer in RECOGNIZERS if recognizer.core]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words used per document in a corpus-sized mix of up to 3 epochs."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE)).usage()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with the removed spans."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        F.size("removed").cast("long").alias("n_removed"),
        removed_chars.cast("long").alias("removed_chars"),
        "removed",
        "text",
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret assignment, access key and hex string counts, and its spans."""
    detections = find_credentials(read_documents(spark, data_dir))
    return _build_span_report(detections, ["assign", "access", "hex"])


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return tokenization.encode(
        read_documents(spark, data_dir), tokenization.load_model()
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to shards and return a manifest of the records read back.

    `size` is the text length in bytes plus eight for the id. `grown_shard` is the shard the record
    would be assigned to if one more shard were added.
    """
    written = write_shards(
        read_documents(spark, data_dir), new_scratch_path(spark), SHARDS
    )
    return written.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and group, matching those within 1% edit distance."""
    return find_edited_copies(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that is kept among those with identical text."""
    return find_copies(read_documents(spark, data_dir))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `build_trie_report` output for the conversations table."""
    return build_trie_report(build_trie(read_conversations(spark, data_dir)))


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with `ends_sha256`, a digest of the conversations that end at it."""
    node_keys = ["conv_id", "depth"]
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    with_digests = trie.nodes.join(
        compute_id_digests(trie.ends(), node_keys, "member"), node_keys, "left"
    )
    return with_digests.select(*trie.nodes.columns, digest)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what the five text checks (A to E) remove in every possible order.

    `good_lost` and `toxic_lost` count the removed documents marked good or toxic in `labels`.
    """
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(quality = 1) AS good"),
            F.expr("bool_or(toxic = 1) AS toxic"),
        )
    )
    checked = check_texts(read_documents(spark, data_dir)).join(
        labels, "doc_id", "left"
    )
    failures = dict(zip("ABCDE", map(F.col, CHECKS), strict=True))
    weights = {name: F.col(name) for name in ("good", "toxic")}
    return audit_filters(checked, failures, F.col("source"), weights).select(
        "part",
        F.array_join("filter_order", "").alias("filter_order"),
        *("step", "kept", "removed", "redundant", "unique_fails"),
        *("good_lost", "toxic_lost", "shapley"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by the longest matching `rule` in `SITE_RULES`, falling back to `is_junk`."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    is_site_rule = F.col("priority") == 0
    return classify_urls(
        pages, [*parse_rules(SITE_RULES), *junk_rules()], as_spelled=True
    ).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        is_site_rule.eqNullSafe(False).alias("is_junk"),
    )


def _build_span_report(
    detections: DataFrame, counted_kinds: Sequence[str]
) -> DataFrame:
    """Return counts for each of `counted_kinds`, a digest of their spans, and all spans as text."""
    kinds = F.col("spans")["kind"]
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in counted_kinds
    ]
    counted_spans = F.filter("spans", lambda span: span["kind"].isin(*counted_kinds))
    digest = F.sha2(format_spans(counted_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )
