"""Parse the exchange's JSON pages into typed candles.

A page's body is an array of entries. An entry is an array that starts with the bar's timestamp in
epoch milliseconds, followed by open, high, low, close and volume.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import any_of
from chandlery.functions.times import from_epoch_millis
from chandlery.operators.candles import coerce_numbers
from chandlery.operators.joins import lookup
from chandlery.schema import OHLCV_COLUMNS

# Maximum number of candles the exchange returns per symbol and request.
PAGE_SIZE = 1_000
# Reasons a page can fail to load.
FAILURE_REASONS = ("damaged", "http_error", "unparsable")

_HTTP_OK = 200
_BODY_SCHEMA = "array<array<string>>"
_EPOCH_MILLIS_PATTERN = r"\A[0-9]{1,13}\z"
# The parser would normalize -0 to 0, which would then be accepted as a valid timestamp.
_LEADING_NEGATIVE_ZERO_PATTERN = r"\[\s*-0(?=\s*[,\]])"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
}
_PAGE_METADATA_COLUMNS = ("symbol", "bar_interval", "fetched_at", "http_status")


def deduplicate_pages(pages: DataFrame, deal_out: bool = False) -> DataFrame:
    """Deduplicate pages by `page_id` so that each is parsed only once.

    Rows read from Parquet are identified by file path and row index, so only the ids are
    aggregated. Bodies are not shuffled unless there are too many duplicates to broadcast.
    Rows without this file metadata are shuffled in full.

    Set `deal_out` when the pages need repartitioning across cores anyway. That single shuffle also
    drops the duplicates, most of them map-side.
    """
    if deal_out:
        return pages.dropDuplicates(["page_id"])
    try:
        metadata = pages.metadataColumn("_metadata")
        with_row_id = pages.withColumn(
            "delivery", F.xxhash64(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        return pages.dropDuplicates(["page_id"])
    duplicates = (
        with_row_id.groupBy("page_id")
        .agg(F.min("delivery").alias("chosen"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = lookup(with_row_id, duplicates, ["page_id"], "left")
    return joined.where("chosen IS NULL OR delivery = chosen").select(pages.columns)


def with_entries(pages: DataFrame) -> DataFrame:
    """Add `entries`, null unless the request succeeded and the body is an array of arrays.

    Spark's parser stops after the first JSON value and ignores trailing text. To detect this, the
    body is wrapped in an array ending in a sentinel (its own hash), which is parsed in the expected
    position only if the body is well-formed.
    """
    sentinel = F.xxhash64("body").cast("string")
    sanitized = F.when(~F.col("body").contains("-0"), F.col("body")).otherwise(
        F.regexp_replace("body", _LEADING_NEGATIVE_ZERO_PATTERN, "$0.0")
    )
    wrapped = F.concat(F.lit("["), sanitized, F.lit(",[["), sentinel, F.lit("]]]"))
    payload = F.when(F.col("http_status") == _HTTP_OK, wrapped)
    parsed = pages.withColumn(
        "parsed", F.from_json(payload, f"array<{_BODY_SCHEMA}>", _STRICT_JSON_OPTIONS)
    )
    body = F.get("parsed", 0)
    trailer = F.get("parsed", 1)
    is_well_formed = (
        (F.size("parsed") == 2)
        & (trailer == F.array(F.array(sentinel)))
        & F.forall(body, F.isnotnull)
    )
    return parsed.withColumn("entries", F.when(is_well_formed, body)).drop("parsed")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return one typed row per entry, or one row with a null `entry_index` for a page with none.

    A page that fails to load keeps its `body` and has a `failure`: `http_error`, `unparsable`,
    or `damaged` if its symbol is null. Bodies are not shuffled, so duplicate pages produce
    duplicate rows unless `deduplicate_pages` is applied first.
    """
    failure = (
        F.when(F.isnull("symbol"), "damaged")
        .when(~F.col("http_status").eqNullSafe(_HTTP_OK), "http_error")
        .when(F.isnull("entries"), "unparsable")
    )
    is_valid = F.isnull("failure")
    exploded_entries = F.posexplode_outer(F.when(is_valid, F.col("entries")))
    raw_timestamp = F.get("entry", 0)
    millis = F.when(
        raw_timestamp.rlike(_EPOCH_MILLIS_PATTERN), raw_timestamp.try_cast("long")
    )
    fields = {
        name: F.get("entry", index) for index, name in enumerate(OHLCV_COLUMNS, start=1)
    }
    return (
        with_entries(pages.select("page_id", *_PAGE_METADATA_COLUMNS, "body"))
        .withColumn("failure", failure)
        .withColumn("body", F.when(~is_valid, F.col("body")))
        .select("*", exploded_entries.alias("entry_index", "entry"))
        .withColumns({"timestamp": from_epoch_millis(millis), **fields})
        .drop("entries", "entry")
        .transform(coerce_numbers)
    )


def entries(parsed: DataFrame) -> DataFrame:
    """Return all entries of successfully parsed pages, including duplicate and malformed ones."""
    entry_rows = parsed.where("entry_index IS NOT NULL")
    return entry_rows.select(
        "page_id", "entry_index", "symbol", "bar_interval", "timestamp", *OHLCV_COLUMNS
    )


def failed_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that failed to load, with their `body` and failure reason (`verdict`)."""
    failed = parsed.where("failure IS NOT NULL").withColumnRenamed("failure", "verdict")
    return failed.select(
        "page_id", *_PAGE_METADATA_COLUMNS, "body", "verdict"
    ).distinct()


def classify_pages(parsed: DataFrame) -> DataFrame:
    """Label each page with its failure, or as `empty`, `flawed` (an entry lacks a field) or `ok`."""
    has_null_field = any_of(F.isnull(name) for name in ("timestamp", *OHLCV_COLUMNS))
    entry_count = F.count("entry_index")
    flawed_count = F.count_if(F.isnotnull("entry_index") & has_null_field)
    content_status = (
        F.when(entry_count == 0, "empty")
        .when(flawed_count > 0, "flawed")
        .otherwise("ok")
    )
    copy_count = F.count_if(F.zeroifnull("entry_index") == 0)
    return (
        parsed.groupBy("page_id", "symbol", "failure")
        .agg(
            copy_count.alias("copies"),
            F.coalesce("failure", content_status).alias("verdict"),
            F.when(F.isnull("failure"), entry_count / copy_count)
            .cast("long")
            .alias("entry_count"),
            F.when(F.isnull("failure"), flawed_count / copy_count)
            .cast("long")
            .alias("flawed_entries"),
        )
        .drop("failure")
    )


def get_latest_candles(parsed: DataFrame) -> DataFrame:
    """Return the most recently fetched candle per symbol, interval and timestamp.

    `fetched` identifies the source entry as a struct that sorts by fetch time, and `versions`
    counts the candle's entries. Duplicate pages affect only that count.
    """
    fetched = F.struct("fetched_at", "page_id", "entry_index").alias("fetched")
    versions = F.count("*").alias("versions")
    return (
        parsed.where("timestamp IS NOT NULL")
        .groupBy("symbol", "bar_interval", "timestamp")
        .agg(F.max(F.struct(fetched, *OHLCV_COLUMNS)).alias("latest"), versions)
        .select("symbol", "bar_interval", "timestamp", "latest.*", "versions")
    )


def summarize_page_coverage(parsed: DataFrame) -> DataFrame:
    """Return distinct page, entry and candle counts and the time range per symbol and interval."""
    return (
        parsed.where("timestamp IS NOT NULL")
        .groupBy("symbol", "bar_interval")
        .agg(
            F.count_distinct("page_id").alias("page_count"),
            F.count_distinct("page_id", "entry_index").alias("entry_count"),
            F.count_distinct("timestamp").alias("candle_count"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
