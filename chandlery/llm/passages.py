"""Hash-based passage deduplication.

Texts are split into units: paragraphs, lines, or sentences within a line. Units are normalised,
hashed and grouped by digest across the corpus. The first occurrence of each is kept.
"""

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.columns import alias_columns
from chandlery.llm import spans
from chandlery.llm.columns import document_key, text_or_empty, row_struct
from chandlery.llm.hot_keys import SkewedKeys
from chandlery.llm.kernels.arrays import apply_in_slices
from chandlery.scratch import materialize, materialize_with_cleanup

# Patterns that match the end of a unit. Trailing whitespace is part of the unit.
UNIT_DELIMITERS = {
    "paragraph": r"\n[^\S\n]*+\n\s*",
    "line": r"\n\s*",
    "sentence": r"[.!?]\s+|[\n。！？]\s*",
}
_UNITS_DDL = "array<struct<digest: binary, start: int, end: int, words: int>>"
_UNIT_ARROW_TYPE = pa.struct(
    {"digest": pa.binary(), "start": pa.int32(), "end": pa.int32(), "words": pa.int32()}
)


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "sentence",
    min_words: int = 20,
    rank: Column | None = None,
) -> DataFrame:
    """Return each input row with all its columns, the deduplicated `text` and the `removed` spans.

    Occurrences are ordered by `rank` if given, then by `doc_id` (nulls first), then by position, so
    duplicates within a document are also detected. Comparison ignores case, whitespace and Unicode
    compatibility differences. Consecutive duplicate units are removed only if they total at least
    `min_words` words, which preserves short phrases that recur by chance. Each span has `start`,
    `end` and `words`, with offsets in code points of the original text.

    Null and empty texts are unchanged. Rows with the same id and text count as one occurrence and
    get the same result. Remaining ties are broken by a hash of the text. An input column named
    `removed` is replaced. Empty input returns no rows.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {sorted(UNIT_DELIMITERS)}")
    doc_key = document_key().alias("document")
    units = docs.select(
        doc_key,
        (F.lit(0) if rank is None else rank).alias("rank"),
        F.inline(_extract_units(unit)),
    )
    duplicate_spans = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_long_duplicate_runs(
            _find_duplicate_units(materialize(units)), min_words
        ),
    )
    joined = (
        docs.drop("removed")
        .select(doc_key, row_struct())
        .join(duplicate_spans, "document", "left")
    )
    cleaned_text = spans.replace_spans(
        F.col("row.text"), F.col("removed"), lambda span: F.lit("")
    )
    cleaned = joined.withColumn("row", F.col("row").withField("text", cleaned_text))
    return cleaned.select("row.*", F.coalesce("removed", F.array()).alias("removed"))


def split_units(
    text: str, delimiter: re.Pattern
) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield the digest, start, end and word count of each non-blank unit."""
    start = 0
    for end in [*(match.end() for match in delimiter.finditer(text)), len(text)]:
        if words := unicodedata.normalize("NFKC", text[start:end]).casefold().split():
            yield xxhash.xxh3_128_digest(" ".join(words).encode()), start, end, len(
                words
            )
        start = end


def _extract_units(unit: str) -> Column:
    delimiter = re.compile(UNIT_DELIMITERS[unit])

    def split_batch(texts: pa.Array) -> pa.Array:
        units_per_text = [
            list(split_units(text, delimiter)) for text in texts.to_pylist()
        ]
        return pa.array(units_per_text, pa.list_(_UNIT_ARROW_TYPE))

    return F.arrow_udf(apply_in_slices(split_batch), _UNITS_DDL)(text_or_empty())


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return every occurrence of each unit except the first.

    The first occurrence is found with an aggregation rather than a window, and attached with a
    salted join, so a very frequent unit is spread across many tasks.
    """
    occurrence = F.struct("rank", "document", "start")
    first_occurrences = units.groupBy("digest").agg(
        F.min(occurrence).alias("first"), F.count("*").alias("count")
    )
    repeated = materialize(first_occurrences.where("count > 1"))
    joined = SkewedKeys.among(repeated, "digest").join(units, repeated, by="document")
    duplicates = joined.where(occurrence != F.col("first"))
    return duplicates.select("document", "start", "end", "words").distinct()


def _find_long_duplicate_runs(duplicates: DataFrame, min_words: int) -> DataFrame:
    doc_window = Window.partitionBy("document").orderBy("start")
    is_run_start = ~F.col("start").eqNullSafe(F.lag("end").over(doc_window))
    runs = (
        duplicates.withColumn("begins_run", is_run_start)
        .withColumn("run", F.count_if("begins_run").over(doc_window))
        .groupBy("document", "run")
        .agg(
            *alias_columns(
                {"start": F.min("start"), "end": F.max("end"), "words": F.sum("words")}
            )
        )
        .where(F.col("words") >= min_words)
    )
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "end", "words")))
    return runs.groupBy("document").agg(sorted_spans.alias("removed"))
