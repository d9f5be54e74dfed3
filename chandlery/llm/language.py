"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are bit-sliced, so a single
lookup returns the bitmask of all languages that may contain an n-gram. The predicted language is
the one that matches the most n-grams in the text, after subtracting expected false positives.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.llm.kernels.arrays import apply_in_slices
from chandlery.llm.kernels.ngrams import (
    UNDETERMINED,
    classify,
    count_ngrams,
    filter_bits,
    bit_slice_filters,
)
from chandlery.operators.joins import lookup
from chandlery.scratch import materialize, staging_area
from chandlery.session import create_small_df

# Treat an n-gram as quoted foreign text if another language uses it over this many times as often.
_DOMINANCE_RATIO = 8
# At this histogram resolution, a sample falls less than 10% short of its size limit.
_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier that stores one bit-packed Bloom filter per language."""

    filters: dict[str, bytes]

    @classmethod
    def fit(cls, docs: DataFrame, texts_per_language: int = 1000) -> Self:
        """Train on `text` and `lang`, skipping rows that have no label or contain no letters.

        Each language uses at most `texts_per_language` distinct full texts, sampled by hash, so
        duplicates and row order do not affect the result. This also bounds the model size, at two
        to four bytes per n-gram. Empty input produces a model with no languages.
        """
        labelled = docs.where(F.col("lang").isNotNull() & has_letter()).select(
            "lang", "text"
        )
        with staging_area(docs.sparkSession):
            ngrams = _select_typical_ngrams(
                _sample_per_language(labelled, texts_per_language)
            )
            filters = ngrams.groupBy("lang").applyInArrow(
                _build_bloom_filter_row, "lang string, bits binary"
            )
            return cls._from_table(filters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls._from_table(spark.read.parquet(path))

    @classmethod
    def _from_table(cls, filters: DataFrame) -> Self:
        return cls({lang: bytes(bits) for lang, bits in sorted(filters.collect())})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        rows = list(self.filters.items())
        create_small_df(spark, rows, "lang string, bits binary").write.parquet(path)

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and `score`, the fraction of n-grams in that language.

        The full text is scored. Ties go to the first language in code point order. Returns `und`
        with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        slices, fp_rates = bit_slice_filters(list(self.filters.values()))
        classifier = partial(
            classify, languages=list(self.filters), slices=slices, false_rates=fp_rates
        )
        classify_udf = F.arrow_udf(
            apply_in_slices(classifier), "struct<lang_pred: string, score: double>"
        )
        return classify_udf(F.coalesce(text, F.lit("")))


def has_letter() -> Column:
    """Return whether `text` contains a letter in any script."""
    return F.col("text").rlike(r"\p{L}")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each input row, based only on its text.

    Null ids and duplicate rows pass through. Other columns are ignored regardless of name. Empty
    input returns no rows.
    """
    predictions = docs.select(
        "doc_id", model.predict(F.col("text")).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    keep: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows whose text matches one of the model's languages with at least `min_score`.

    If `keep` is given, the predicted language must be in it. Texts that are null or have no letters
    are always dropped. A model with no languages keeps all other rows, unless `keep` is given.
    """
    if not model.filters and keep is None:
        return docs.where(has_letter())
    prediction = model.predict(F.col("text"))
    language = prediction["lang_pred"]
    is_allowed = F.lit(True) if keep is None else language.isin(list(keep))
    return docs.where(
        (language != UNDETERMINED) & is_allowed & (prediction["score"] >= min_score)
    )


def _sample_per_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample the lowest-hash texts per language, using a histogram cutoff to avoid a sort."""
    log_hash = F.log2(F.shiftrightunsigned("draw", 2) + 1)
    level = F.floor(log_hash * _LEVELS_PER_DOUBLING)
    hashed = labelled.withColumn("draw", F.xxhash64("text")).withColumn("level", level)
    running_count = F.sum("texts").over(Window.partitionBy("lang").orderBy("level"))
    max_level_within_limit = F.max(
        F.when(F.col("so_far") <= texts_per_language, F.col("level"))
    )
    cutoffs = materialize(
        hashed.groupBy("lang", "level")
        .agg(F.count_distinct("draw").alias("texts"))
        .withColumn("so_far", running_count)
        .groupBy("lang")
        .agg(F.coalesce(max_level_within_limit, F.min("level")).alias("cutoff"))
    )
    sampled = lookup(hashed, cutoffs, ["lang"]).where("level <= cutoff")
    return sampled.select("lang", "text").distinct()


def _select_typical_ngrams(sample: DataFrame) -> DataFrame:
    """Return each language's n-grams, excluding those far more frequent in another language."""
    partial_counts = sample.mapInArrow(
        _count_ngram_batches, "lang string, ngram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequencies = lookup(counts, totals, ["lang"]).withColumn(
        "share", F.expr("n / total")
    )
    with_max = frequencies.withColumn(
        "most", F.max("share").over(Window.partitionBy("ngram"))
    )
    return with_max.where(F.col("share") * _DOMINANCE_RATIO >= F.col("most")).select(
        "lang", "ngram"
    )


def _count_ngram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language = pa.table(batch).group_by("lang").aggregate([("text", "list")])
        for lang, texts in zip(
            by_language["lang"], by_language["text_list"], strict=True
        ):
            for ngrams, counts in count_ngrams(texts.as_py()):
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch(
                    {"lang": langs, "ngram": ngrams.view(np.int64), "n": counts}
                )


def _build_bloom_filter_row(ngrams: pa.Table) -> pa.Table:
    bits = filter_bits(ngrams["ngram"].to_numpy().view(np.uint64))
    return pa.table({"lang": ngrams["lang"][:1], "bits": [bits]})
