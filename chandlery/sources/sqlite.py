"""Read a SQLite candle store for import."""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.schema import OHLCV_COLUMNS

_TEXT_COLUMNS = ("timestamp", *OHLCV_COLUMNS, "symbol")


def read_sqlite_candles(
    spark: SparkSession,
    path: str,
    table: str = "bronze_candles",
    slice_rows: int = 100_000,
) -> DataFrame:
    """Read a SQLite table into the raw candle schema, with SQLite's `rowid` as `row_id`.

    Tasks read rowid ranges in parallel, so the file must exist at `path` on every executor.
    It is opened read-only. Rows with a null symbol or a null or invalid timestamp are dropped.
    """
    uri = f"{Path(path).resolve().as_uri()}?mode=ro"
    quoted_table = '"{}"'.format(table.replace('"', '""'))
    with closing(sqlite3.connect(uri, uri=True)) as conn:
        min_rowid, max_rowid = (
            conn.execute(
                f"SELECT coalesce({agg_func}(rowid), 0) FROM {quoted_table}"
            ).fetchone()[0]
            for agg_func in ("min", "max")
        )

    cast_exprs = ", ".join(f"CAST({name} AS TEXT)" for name in _TEXT_COLUMNS)
    query = (
        f"SELECT rowid, {cast_exprs} FROM {quoted_table} WHERE rowid >= ? AND rowid < ?"
    )
    arrow_schema = pa.schema(
        [("row_id", pa.int64()), *((name, pa.string()) for name in _TEXT_COLUMNS)]
    )

    def read_rowid_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as conn:
            for batch in batches:
                for start in batch["id"].to_pylist():
                    if rows := conn.execute(
                        query, (start, start + slice_rows)
                    ).fetchall():
                        yield pa.record_batch(
                            list(zip(*rows, strict=True)), schema=arrow_schema
                        )

    schema = ", ".join(["row_id bigint", *(f"{name} string" for name in _TEXT_COLUMNS)])
    return (
        spark.range(min_rowid, max_rowid + 1, slice_rows)
        .mapInArrow(read_rowid_ranges, schema)
        .withColumn("timestamp", F.col("timestamp").try_cast("timestamp_ntz"))
        .dropna(subset=["symbol", "timestamp"])
    )
