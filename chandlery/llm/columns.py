"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column, with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def words() -> Column:
    """Split the `text` column into words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0)


def word_count() -> Column:
    """Count the words in the `text` column, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")


def document_key(*extra_cols: str) -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text", *extra_cols).alias("contents"))


def row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with working columns."""
    return F.struct("*").alias("row")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))
