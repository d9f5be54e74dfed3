"""Bloom filters that prune most rows before a shuffle, built and probed with Spark expressions.

Each hash sets three bits in one 64-bit word. A duplicate filter holds the bits that were set at
least twice, so a hash missing any of its bits is definitely unique. A join key filter holds the
bits of every key, so a row missing any of its bits definitely has no match.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.columns import integer_divide
from chandlery.operators.joins import lookup, union_frames
from chandlery.scratch import materialize
from chandlery.session import get_max_broadcast_rows

# Keeps the false positive rate below 10% for up to about 200 million distinct hashes.
FILTER_BYTES = 256 * 2**20
_PROBES, _BITS_PER_PROBE = 3, 21
_ROWS_PER_WORD = 2
_PAGE_WORDS = 64


def split_by_uniqueness(rows: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split rows by `hash` into definitely unique and possibly duplicate, shuffling neither.

    Only words with repeated bits are kept, folded into at most `max_bytes` (minimum one page) and
    broadcast. An undersized filter produces more false positives, but never classifies a duplicate
    hash as unique.
    """
    word_index = F.pmod("hash", F.lit(rows.count() // _ROWS_PER_WORD + 1))
    repeated = _find_repeated_bits(
        rows.select(word_index.alias("word"), _bloom_mask().alias("mask"))
    )
    return _split_by_bloom_filter(rows, word_index, materialize(repeated), max_bytes)


def sparse_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    max_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Run a `lookup` join optimized for wide rows where only a minority have a match.

    If `lookup_df` is too large to broadcast, a Bloom filter of its keys (at most `max_bytes`) is
    broadcast instead, and only the rows that pass it are shuffled.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= get_max_broadcast_rows(rows.sparkSession):
        return rows.join(F.broadcast(lookup_df), key, how)

    unmatched, candidates = split_by_keys(rows, lookup_df, key, max_bytes)
    joined = lookup(candidates, lookup_df, [key], how)
    return joined if how == "inner" else union_frames(joined, unmatched)


def split_by_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, max_bytes: int = FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split rows by `key` into definite non-matches and possible matches, shuffling neither."""
    key_hash = F.xxhash64(F.col(key).cast("string")).alias("hash")
    word_index = F.pmod("hash", F.lit(lookup_df.count() // _ROWS_PER_WORD + 1))
    words = (
        lookup_df.select(key_hash)
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(_bloom_mask()).alias("bits"))
    )
    unmatched, candidates = _split_by_bloom_filter(
        rows.select("*", key_hash), word_index, materialize(words), max_bytes
    )
    return unmatched.drop("hash"), candidates.drop("hash")


def _split_by_bloom_filter(
    rows: DataFrame, word_index: Column, words: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Probe the filter's `words` and split rows into definite non-matches and possible matches."""
    max_pages = max_bytes // (8 * _PAGE_WORDS)
    n_slots = _PAGE_WORDS * max(
        1, min(math.ceil(words.count() / _PAGE_WORDS), max_pages)
    )

    probed = rows.withColumn(
        "page", integer_divide(word_index % n_slots, _PAGE_WORDS)
    ).join(
        F.broadcast(materialize(_build_filter_pages(words, n_slots))), "page", "left"
    )
    bits = F.zeroifnull(F.get("page_words", (word_index % _PAGE_WORDS).cast("int")))
    is_candidate = bits.bitwiseAND(_bloom_mask()) == _bloom_mask()
    unmatched = probed.where(~is_candidate)
    candidates = probed.where(is_candidate)
    return unmatched.select(*rows.columns), candidates.select(*rows.columns)


def _bloom_mask() -> Column:
    """Build a mask with one bit in each third of the word, so a hash's probes never collide."""

    def probe_bit(probe: int) -> Column:
        offset = (
            F.pmod(F.xxhash64("hash", F.lit(probe)), _BITS_PER_PROBE)
            + probe * _BITS_PER_PROBE
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))

    return reduce(lambda a, b: a.bitwiseOR(b), map(probe_bit, range(_PROBES)))


def _find_repeated_bits(masks: DataFrame) -> DataFrame:
    """Find each word's bits set by multiple rows, using three aggregates that combine map-side.

    A bit that is in the OR but not in the XOR was set an even number of times. If those bits
    account for all repeats, the result is exact. Otherwise some bit was set three or more times,
    and every set bit must be treated as repeated.
    """
    words = masks.groupBy("word").agg(
        F.bit_or("mask").alias("seen"),
        F.bit_xor("mask").alias("odd"),
        F.count("*").alias("rows"),
    )
    even_bits = F.col("seen").bitwiseXOR(F.col("odd"))
    n_repeats = F.col("rows") * _PROBES - F.bit_count("seen")
    repeated_bits = F.when(n_repeats == F.bit_count(even_bits), even_bits).otherwise(
        F.col("seen")
    )
    return words.where(n_repeats >= _PROBES).select("word", repeated_bits.alias("bits"))


def _build_filter_pages(words: DataFrame, n_slots: int) -> DataFrame:
    """Merge the words into `n_slots` slots with bitwise OR and pack them into dense arrays."""
    slot = (F.col("word") % n_slots).alias("slot")
    folded = words.groupBy(slot).agg(F.bit_or("bits").alias("bits"))
    entries = F.collect_list(
        F.struct((F.col("slot") % _PAGE_WORDS).cast("int"), "bits")
    )
    sparse = folded.groupBy(
        integer_divide(F.col("slot"), _PAGE_WORDS).alias("page")
    ).agg(F.map_from_entries(entries).alias("bits"))
    offsets = F.sequence(F.lit(0), F.lit(_PAGE_WORDS - 1))
    dense = F.transform(
        offsets, lambda offset: F.coalesce(F.col("bits")[offset], F.lit(0))
    )
    return sparse.select("page", dense.alias("page_words"))
