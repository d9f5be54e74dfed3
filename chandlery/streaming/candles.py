"""Streaming jobs that incrementally update tables from raw candles.

Each job stores its checkpoint, intermediate tables and output under one `folder`, and resumes from
it on restart. `every` is the trigger interval; see `runner.start_foreach_batch`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.times import bucket_start, day_of, epoch_millis
from chandlery.indicators import Crosses
from chandlery.operators.candles import coerce_numbers, resample, filter_tradable
from chandlery.operators.indicators import with_indicators
from chandlery.operators.joins import lookup
from chandlery.operators.ordering import latest_rows
from chandlery.operators.screens import find_golden_death_crosses
from chandlery.operators.series import Series
from chandlery.operators.strategy import INPUT_COLUMNS, build_indicator_families
from chandlery.parameters import DEFAULT_PARAMS, StrategyParams
from chandlery.schema import KEY_COLUMNS, KEY_SCHEMA, OHLCV_COLUMNS, OHLCV_SCHEMA
from chandlery.sources.table import KeyedTable
from chandlery.streaming.periods import log_batch_and_read_affected_periods
from chandlery.streaming.replay import IncrementalReplay
from chandlery.streaming.runner import (
    StreamingJob,
    open_arrival_log,
    start_foreach_batch,
)

_SCREEN_COLUMNS = ("close", "rsi", "signal_bb", "vsa_momentum")
_SCREEN_SCHEMA = f"{KEY_SCHEMA}, close double, rsi double, signal_bb int, vsa_momentum double, bar_count bigint"
_DAILY_CANDLES_SCHEMA = (
    f"symbol string, bar_date date, {OHLCV_SCHEMA}, bar_count bigint"
)
_COVERAGE_SCHEMA = (
    "symbol string, last_row_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz,"
    " next_start_ms bigint"
)


def follow_crosses(
    candles: DataFrame,
    folder: str,
    every: str | None = None,
    params: StrategyParams = DEFAULT_PARAMS,
) -> StreamingJob:
    """Maintain the golden and death `crosses` table, deleting crosses invalidated by new data."""
    spark = candles.sparkSession
    medium_sma_column = f"sma{params.medium}"
    schema = f"{KEY_SCHEMA}, kind string, {medium_sma_column} double"
    table = KeyedTable(spark, f"{folder}/crosses", schema)

    def compute_indicators(bars: Series) -> DataFrame:
        columns = [medium_sma_column, "cross_medium_slow"]
        return with_indicators(
            bars, Crosses(params.sma_rolls), columns=columns, resumable=True
        )

    typed_df = coerce_numbers(candles).select("row_id", *KEY_COLUMNS, "close")
    replay = IncrementalReplay(typed_df, folder, compute_indicators, version="row_id")

    def write_batch(batch_df: DataFrame) -> None:
        changes = replay.apply(batch_df)
        stale_df = None
        if table.exists():
            existing_df = table.onwards(changes.changed, F.col("changed_from"))
            stale_df = lookup(existing_df, changes.changed).where(
                "timestamp >= changed_from"
            )
        table.merge(find_golden_death_crosses(changes.bars, params), stale_df)

    return StreamingJob(
        start_foreach_batch(typed_df, write_batch, folder, every), table
    )


def follow_screen(
    candles: DataFrame,
    folder: str,
    every: str | None = None,
    params: StrategyParams = DEFAULT_PARAMS,
) -> StreamingJob:
    """Maintain a `screen` of each symbol's latest RSI, Bollinger signal and volume momentum."""
    spark = candles.sparkSession
    families = build_indicator_families(params)
    table = KeyedTable(
        spark, f"{folder}/screen", _SCREEN_SCHEMA, time=None, key=["symbol"]
    )

    def compute_indicators(bars: Series) -> DataFrame:
        return with_indicators(
            filter_tradable(bars), *families, columns=_SCREEN_COLUMNS, resumable=True
        )

    typed_df = coerce_numbers(candles).select("row_id", *KEY_COLUMNS, *INPUT_COLUMNS)
    replay = IncrementalReplay(typed_df, folder, compute_indicators, version="row_id")

    def write_batch(batch_df: DataFrame) -> None:
        changes = replay.apply(batch_df)
        screen_df = changes.newest.select(*KEY_COLUMNS, *_SCREEN_COLUMNS, "bar_count")
        table.merge(screen_df, changes.changed)

    return StreamingJob(
        start_foreach_batch(typed_df, write_batch, folder, every), table
    )


def follow_daily_candles(
    candles: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain the `daily_candles` table, deduplicating bars to their latest version."""
    spark = candles.sparkSession
    timestamp = F.col("timestamp")
    merge_key = ["symbol", "bar_date"]
    table = KeyedTable(
        spark,
        f"{folder}/daily_candles",
        _DAILY_CANDLES_SCHEMA,
        "bar_date",
        key=merge_key,
    )
    typed_df = coerce_numbers(candles).withColumn(
        "day_start", bucket_start(timestamp, "1d")
    )
    arrival_log = open_arrival_log(spark, folder, typed_df.schema.toDDL(), "day_start")

    def write_batch(batch_df: DataFrame) -> None:
        affected_df = log_batch_and_read_affected_periods(
            arrival_log, batch_df, ["symbol"]
        )
        daily_df = resample(latest_rows(affected_df, KEY_COLUMNS, "row_id"), ["1d"])
        upserts_df = daily_df.select(
            "symbol", day_of(timestamp).alias("bar_date"), *OHLCV_COLUMNS, "bar_count"
        )
        table.merge(upserts_df)

    return StreamingJob(
        start_foreach_batch(typed_df, write_batch, folder, every), table
    )


def follow_coverage(
    candles: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain each symbol's latest row ID, time range and next load start in `coverage`.

    These aggregates tolerate late and duplicate rows, so one state row per symbol is enough.
    """
    last_ts = F.max("timestamp")
    coverage_df = candles.groupBy("symbol").agg(
        F.max("row_id").alias("last_row_id"),
        F.min("timestamp").alias("first_ts"),
        last_ts.alias("last_ts"),
        (epoch_millis(last_ts) + 1).alias("next_start_ms"),
    )
    spark = candles.sparkSession
    table = KeyedTable(
        spark, f"{folder}/coverage", _COVERAGE_SCHEMA, time=None, key=["symbol"]
    )
    return StreamingJob(
        start_foreach_batch(coverage_df, table.merge, folder, every, "update"), table
    )
