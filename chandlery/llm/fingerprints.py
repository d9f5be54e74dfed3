"""Locality-sensitive document fingerprints: a small edit distance changes only a few digits.

Fingerprints are computed in `kernels/edit_embedding.py`. This module compares them and uses LSH
banding to find documents within a small edit distance of each other.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm import stars
from chandlery.llm.columns import text_or_empty
from chandlery.llm.kernels.arrays import apply_in_slices
from chandlery.llm.kernels.edit_distance import (
    EditDistanceMatcher,
    bounded_edit_distances,
)
from chandlery.llm.kernels.edit_embedding import (
    FINGERPRINT_DIGITS,
    EMBEDDING_TYPE,
    SLICE_BYTES,
    embed,
    embed_and_band,
)
from chandlery.scratch import materialize, materialize_with_cleanup

_CHANCE_AGREEMENT = 1 / 16
_BLOCK_CHARACTERS = 2**21


def fingerprint(text: Column) -> Column:
    """Compute a fingerprint of 256 hex digits sampled from across the text.

    The result depends only on the text. Null text is treated as empty.
    """
    return F.arrow_udf(apply_in_slices(embed, SLICE_BYTES), "string")(
        F.coalesce(text, F.lit(""))
    )


def fingerprint_similarity(first: Column, other: Column) -> Column:
    """Estimate the fraction of content that two texts share (0 to 1) from their fingerprints."""
    digit_matches = F.zip_with(
        F.split(first, ""), F.split(other, ""), lambda a, b: a == b
    )
    agreement = F.size(F.array_remove(digit_matches, False)) / FINGERPRINT_DIGITS
    jaccard = F.greatest(
        (agreement - _CHANCE_AGREEMENT) / (1 - _CHANCE_AGREEMENT), F.lit(0)
    )
    # Convert Jaccard to Dice: samples come from the union, where shared content counts only once.
    return 2 - 2 / (1 + jaccard)


def edit_distance(text: Column, other: Column, max_edit_share: float = 0.01) -> Column:
    """Compute the edit distance between two full texts.

    Returns null if either is null or the distance exceeds `max_edit_share` of the longer length.
    """

    @F.arrow_udf("int")
    def distances(left: pa.Array, right: pa.Array) -> pa.Array:
        return bounded_edit_distances(left, right, max_edit_share)

    return distances(text, other)


def find_edited_copies(docs: DataFrame, max_edit_share: float = 0.01) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `kept` for every input row.

    Documents that share an LSH band are linked if their full-text edit distance is at most
    `max_edit_share` of the longer length. Each connected component is labeled with its minimum id,
    and that document is kept. With 1% scattered edits, over 95% of pairs share a band regardless of
    length. Recall drops quickly at higher edit rates and for texts that only repeat a few lines.
    For rewritten duplicates, use `find_near_duplicates`.

    Rows with null or empty text or a null id are never linked. Rows sharing an id are treated as
    one document with the links of all its texts. Other columns are ignored regardless of name.
    Empty input returns no rows.
    """
    if not 0 <= max_edit_share <= 0.5:
        raise ValueError("max_edit_share must be from 0 to 0.5")
    return materialize_with_cleanup(
        docs.sparkSession, partial(_assign_duplicate_groups, docs, max_edit_share)
    )


def _assign_duplicate_groups(docs: DataFrame, max_edit_share: float) -> DataFrame:
    embedding = F.arrow_udf(
        apply_in_slices(embed_and_band, SLICE_BYTES), EMBEDDING_TYPE
    )(text_or_empty())
    digest = F.unhex(F.sha2(F.nullif("text", F.lit("")), 256)).alias("digest")
    embedded = docs.select("doc_id", digest, embedding.alias("embedding"))
    fingerprints = materialize(embedded.select("doc_id", "digest", "embedding.*"))
    sketches = fingerprints.dropna().selectExpr("doc_id AS node", "digest", "buckets")
    matcher_factory = partial(EditDistanceMatcher, max_share=max_edit_share)
    roots = stars.find_duplicate_components(
        sketches, docs, matcher_factory, _BLOCK_CHARACTERS
    )
    return stars.with_components(fingerprints.select("doc_id", "fingerprint"), roots)
