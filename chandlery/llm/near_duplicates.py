"""Near-duplicate detection with MinHash.

1. Sketch every text in a single pass with one-permutation hashing and split it into LSH bands.
2. Collapse documents with identical shingle sets.
3. Build a star graph of candidate edges per band bucket and verify them against the full sets.
4. Run a tiled exact search on buckets that still span several components, to find missed edges.
5. Group documents by the connected components of the verified edges.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm import stars
from chandlery.llm.bloom import sparse_lookup
from chandlery.llm.columns import text_or_empty, row_struct
from chandlery.llm.kernels.arrays import apply_in_slices
from chandlery.llm.kernels.minhash import (
    SKETCH_TYPE,
    JaccardMatcher,
    choose_rows_per_band,
    shingle_sets,
    sketch,
)
from chandlery.llm.overlap_filter import select_prefix_shingles
from chandlery.operators.joins import lookup
from chandlery.scratch import materialize, materialize_with_cleanup

_BLOCK_CHARACTERS = 2**23


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    A document's shingles are the distinct sequences of `shingle_words` words in its full text,
    after lowercasing A-Z and splitting on ASCII whitespace. A shorter text is a single shingle. Two
    documents match if the exact Jaccard similarity of their shingle sets is at least
    `min_similarity`. Each connected component is identified by its minimum id, and that document is
    kept. There are no false positives. A pair exactly at the threshold shares no LSH bucket with a
    probability of about 1 in 100,000 or less.

    A text that is null or has no words has no shingles and matches nothing. A row with a null id
    also matches nothing, and is kept. Rows with the same id count as one document with the matches
    of all its texts. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_similarity above 0 and at most 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    return materialize_with_cleanup(
        docs.sparkSession,
        partial(_assign_duplicate_groups, docs, shingle_words, threshold),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Return the input rows that `find_near_duplicates` keeps, with all their columns.

    If several rows share a kept id, the one whose text sorts first is retained. Remaining ties are
    broken by the row's JSON representation.
    """
    components = find_near_duplicates(docs, shingle_words, min_similarity)
    duplicates = (
        components.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    rows = docs.select("doc_id", row_struct())
    unique_rows = (
        sparse_lookup(rows, duplicates, "doc_id", "left")
        .where("kept IS NULL")
        .select("row.*")
    )
    repeated_ids = materialize(duplicates.where("kept AND doc_id IS NOT NULL"))
    if repeated_ids.isEmpty():
        return unique_rows
    first_row = F.min_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    deduplicated = (
        lookup(rows, repeated_ids, ["doc_id"]).groupBy("doc_id").agg(first_row)
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    sketch_fn = partial(
        sketch, shingle_words=shingle_words, rows=choose_rows_per_band(float(threshold))
    )
    sketch_col = F.arrow_udf(apply_in_slices(sketch_fn), SKETCH_TYPE)(
        text_or_empty()
    ).alias("sketch")
    sketches = materialize(
        docs.select("doc_id", sketch_col).select("doc_id", "sketch.*")
    )
    nodes = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = nodes.withColumnRenamed("doc_id", "node")

    def apply_prefix_filter(texts: DataFrame) -> DataFrame:
        shingle_fn = apply_in_slices(partial(shingle_sets, shingle_words=shingle_words))
        shingles = F.arrow_udf(shingle_fn, "array<long>")("text").alias("shingles")
        return select_prefix_shingles(
            materialize(texts.select("node", "group", shingles)), threshold
        )

    matcher_factory = partial(
        JaccardMatcher, shingle_words=shingle_words, threshold=threshold
    )
    roots = stars.find_duplicate_components(
        nodes, docs, matcher_factory, _BLOCK_CHARACTERS, apply_prefix_filter
    )
    return stars.with_components(sketches.select("doc_id", "n_shingles"), roots)
