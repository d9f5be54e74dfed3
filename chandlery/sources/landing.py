"""Landing directory I/O: JSON Lines for pages, Parquet for candles and signals."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chandlery.sources.inputs import (
    PAGES_SCHEMA,
    RAW_CANDLES_SCHEMA,
    SIGNALS_SCHEMA,
    create_file_stream_reader,
)

_CORRUPT_RECORD_COLUMN = "damaged_line"
_LANDED_PAGES_SCHEMA = f"{PAGES_SCHEMA}, {_CORRUPT_RECORD_COLUMN} string"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def land_pages(pages: DataFrame, folder: str) -> None:
    """Append pages to a landing directory as JSON Lines."""
    pages.write.mode("append").option("timestampNTZFormat", _TIMESTAMP_FORMAT).json(
        folder
    )


def land_rows(rows: DataFrame, folder: str) -> None:
    """Append raw candles or signals to a landing directory as Parquet."""
    rows.write.mode("append").parquet(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all pages from a landing directory."""
    return _load_pages(spark.read, folder)


def stream_pages(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream pages from a landing directory. `options` are passed to Spark's file source."""
    return _load_pages(create_file_stream_reader(spark, **options), folder)


def stream_candles(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream raw candles from a landing directory."""
    return (
        create_file_stream_reader(spark, **options)
        .schema(RAW_CANDLES_SCHEMA)
        .parquet(folder)
    )


def stream_signals(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream signals from a landing directory."""
    return (
        create_file_stream_reader(spark, **options)
        .schema(SIGNALS_SCHEMA)
        .parquet(folder)
    )


def _load_pages(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Load JSON pages. Corrupt records get a null symbol so they are quarantined downstream."""
    raw_pages = reader.schema(_LANDED_PAGES_SCHEMA).json(
        folder, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    return raw_pages.withColumns(
        {
            "page_id": F.when(corrupt_record.isNull(), F.col("page_id")).otherwise(
                F.xxhash64(corrupt_record)
            ),
            "symbol": F.when(corrupt_record.isNull(), F.col("symbol")),
            "body": F.coalesce(corrupt_record, "body"),
        }
    ).drop(_CORRUPT_RECORD_COLUMN)
