"""Five common document quality checks, as boolean flags for `audit_filters` to evaluate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.arrays import let
from chandlery.llm.columns import text_or_empty, words
from chandlery.operators.joins import lookup
from chandlery.scratch import materialize

CHECKS = ("is_short", "is_repetitive", "is_shouting", "has_markup", "is_copy")


def check_texts(
    docs: DataFrame,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_uppercase_percent: int = 2,
) -> DataFrame:
    """Return `doc_id`, `source` and the non-null `CHECKS` flags for every input row.

    - `is_short`: the text has fewer than `min_words` words.
    - `is_repetitive`: less than `min_distinct_percent` of its words are distinct (case-sensitive).
    - `is_shouting`: more than `max_uppercase_percent` of its code points are A to Z.
    - `has_markup`: it contains any of `#$%&*|`.
    - `is_copy`: a row with a smaller id has the same text.

    Full texts are read once and never shuffled, and null text is treated as empty. Rows with the
    same id are not duplicates of each other, and a null id is neither smaller nor greater than any
    other. Other columns are not read. Empty input returns no rows.
    """
    text = text_or_empty()

    def check_words(tokens: Column) -> Column:
        num_words, num_distinct = (
            F.size(arr).cast("long") for arr in (tokens, F.array_distinct(tokens))
        )
        return F.struct(
            (num_words < min_words).alias("is_short"),
            (num_distinct * 100 < num_words * min_distinct_percent).alias(
                "is_repetitive"
            ),
        )

    num_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    has_excess_uppercase = (
        num_uppercase * 100 > F.length(text).cast("long") * max_uppercase_percent
    )
    checked = materialize(
        docs.select(
            "doc_id",
            "source",
            let(words(), check_words).alias("wording"),
            has_excess_uppercase.alias("is_shouting"),
            text.rlike("[#$%&*|]").alias("has_markup"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    digest_groups = checked.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
    )
    return (
        lookup(
            checked, digest_groups.where("rows > 1").drop("rows"), ["digest"], "left"
        )
        .selectExpr("*", "wording.*", "coalesce(doc_id > first_id, false) AS is_copy")
        .select("doc_id", "source", *CHECKS)
    )
