"""Pipeline that builds a mixed, tokenized training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages accept empty input, and all but the last preserve their input columns, including any
extra ones.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chandlery.llm import tokenization
from chandlery.llm.exact_duplicates import drop_copies
from chandlery.llm.language import LanguageModel, keep_known_languages
from chandlery.llm.mixing import assign_cyclic_weights, mix_sources
from chandlery.llm.near_duplicates import drop_near_duplicates
from chandlery.llm.queries import WEIGHT_CYCLE, read_documents
from chandlery.scratch import materialize_with_cleanup

# Config key for the languages to keep, such as "de,en". Defaults to all known languages.
LANGUAGES = "spark.chandlery.languages"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and filter to the `LANGUAGES` setting.

    Texts that are null or have no letters are dropped. Unlabelled documents are also classified.
    """
    allowed_languages = spark.conf.get(LANGUAGES, "").replace(",", " ").split()
    return keep_known_languages(
        docs, LanguageModel.fit(docs), keep=allowed_languages or None
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the highest ID. Null and empty texts are treated as equal."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or no ID are never matched and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target weight.

    Adds `mix_slot` and `mix_position`, which define the training order, and `mix_epoch`, which
    distinguishes repeats. Null is treated as a separate source. Texts with no words are dropped,
    and duplicate input rows are counted once.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, preserving its position in the mix. Null or empty text has no tokens."""
    return tokenization.encode(docs, tokenization.load_model())


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result in the shared scratch directory."""
    # Fail fast on a missing model file instead of after four stages.
    tokenization.load_model()
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
