"""Exact deduplication that shuffles only candidate duplicates.

Texts are compared by SHA-256 without normalization, and null text is treated as empty. Among
duplicates, the row with the largest `doc_id` is kept. Null ids sort lowest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.bloom import FILTER_BYTES, split_by_uniqueness
from chandlery.llm.columns import text_or_empty, row_struct
from chandlery.operators.joins import lookup
from chandlery.scratch import materialize


def find_copies(docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Each text is read once in full, and only digests are shuffled, regardless of text length. Rows
    with the same id and text all count toward `group_size` and get the same `kept` value. Other
    columns are ignored regardless of name. Empty input returns no rows.
    """
    digests = materialize(docs.select("doc_id", _text_sha256()))
    hashed = digests.withColumn("hash", F.xxhash64("text_sha256"))
    unique, candidates = split_by_uniqueness(hashed, filter_bytes)
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return singletons.unionByName(lookup(candidates, groups, ["text_sha256"])).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_copies(docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Deduplicate by text, keeping one input row per distinct text with all its columns.

    Map-side aggregation emits one row per text per task, so duplicate groups can be of any size.
    Ties on id are broken deterministically. Empty input returns no rows.
    """
    rows = docs.select(row_struct(), F.xxhash64(text_or_empty()).alias("hash"))
    unique, candidates = split_by_uniqueness(rows, filter_bytes)
    precedence = F.struct("row.doc_id", F.xxhash64(F.col("row").cast("string")))
    deduplicated = (
        candidates.select("row", "row.text")
        .groupBy(_text_sha256())
        .agg(F.max_by("row", precedence).alias("row"))
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))


def _text_sha256() -> Column:
    return F.sha2(text_or_empty(), 256).alias("text_sha256")
