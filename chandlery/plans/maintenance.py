"""Jobs that turn the raw append-only store into typed, validated and resampled tables."""

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import any_of
from chandlery.functions.times import day_of
from chandlery.operators.candles import (
    to_candle_series,
    coerce_numbers,
    resample,
    with_rule_violations,
)
from chandlery.operators.joins import lookup, union_frames
from chandlery.operators.ordering import latest_rows
from chandlery.operators.series import Series
from chandlery.schema import KEY_COLUMNS, OHLCV_COLUMNS
from chandlery.scratch import materialize, staging_area
from chandlery.session import get_chunk_rows, cores
from chandlery.sources.snapshots import publish_snapshots
from chandlery.sources.store import CandleStore

# Target size, in chunks, of a task that groups rows by candle key.
_CHUNKS_PER_TASK = 4


def import_raw(store: CandleStore, raw: DataFrame) -> DataFrame:
    """Overwrite the store's candles with the raw store's bars, and return the written rows."""
    with staging_area(store.spark):
        return store.replace(to_candle_series(raw).bars())


def compact_raw(store: CandleStore, raw: DataFrame) -> DataFrame:
    """Import the raw store, verify key uniqueness, and report the duplicates removed.

    Returns per-symbol `raw_rows`, `bar_count`, `repeated_keys` and `conflicting_keys` (duplicate
    keys whose rows differ in an OHLCV value).
    """
    rows_per_key = F.count("*")
    has_conflict = any_of(
        (F.min(name) < F.max(name)) | F.count(name).between(1, rows_per_key - 1)
        for name in OHLCV_COLUMNS
    )
    row_count = raw.count()
    regular_rows, skewed_rows = _split_skewed_days(coerce_numbers(raw))
    deduplicate = partial(
        latest_rows,
        keys=KEY_COLUMNS,
        order="row_id",
        copies=rows_per_key,
        conflicts=has_conflict,
    )
    deduplicated = deduplicate(_repartition_by_key(regular_rows, row_count))
    bars = materialize(
        deduplicated
        if skewed_rows is None
        else deduplicated.unionByName(deduplicate(skewed_rows))
    )
    written = store.replace(bars)
    keys = _repartition_by_key(written.select(*KEY_COLUMNS), row_count)
    if not keys.groupBy(*KEY_COLUMNS).count().where("count > 1").isEmpty():
        raise RuntimeError(f"{store.path} holds a symbol and time more than once")

    return (
        bars.groupBy("symbol")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count_if(F.col("copies") > 1).alias("repeated_keys"),
            F.count_if("conflicts").alias("conflicting_keys"),
        )
        .join(written.groupBy("symbol").agg(F.count("*").alias("bar_count")), "symbol")
        .select("symbol", "raw_rows", "bar_count", "repeated_keys", "conflicting_keys")
    )


def validate_raw(raw: DataFrame, output_dir: str) -> DataFrame:
    """Validate raw bars and split them into the `sound` and `quarantine` tables under `output_dir`.

    Quarantined bars keep their raw text. Returns one row per bar and violated rule.
    """
    with staging_area(raw.sparkSession):
        bars = (
            Series.of(raw, version="row_id")
            .bars()
            .withColumn("raw", F.struct(*OHLCV_COLUMNS))
        )
        is_valid = F.size("broken_rules") == 0
        validated = with_rule_violations(coerce_numbers(bars))
        validated = materialize(
            validated.withColumn("raw", F.when(~is_valid, F.col("raw")))
        )
        written = publish_snapshots(
            output_dir,
            sound=validated.where(is_valid).select(*KEY_COLUMNS, *OHLCV_COLUMNS),
            quarantine=validated.where(~is_valid).select(
                *KEY_COLUMNS, "row_id", "raw.*", "broken_rules"
            ),
        )
    return written["quarantine"].select(
        *KEY_COLUMNS, F.explode("broken_rules").alias("rule"), "row_id"
    )


def derive_intervals(
    candles: DataFrame, output_dir: str, intervals: Sequence[str]
) -> DataFrame:
    """Resample to each coarser interval, write `candles_<interval>` tables and return their union."""
    with staging_area(candles.sparkSession):
        resampled = materialize(resample(to_candle_series(candles).bars(), intervals))
        tables = {
            f"candles_{interval}": resampled.where(F.col("bar_interval") == interval)
            for interval in intervals
        }
        return union_frames(*publish_snapshots(output_dir, **tables).values())


def _repartition_by_key(rows: DataFrame, max_total_rows: int) -> DataFrame:
    """Repartition by candle key into partitions of bounded size.

    Most candles have one row, so partial aggregation before the shuffle would save nothing. It
    would also keep an in-memory entry for every row of a file, however well the file is compressed.
    """
    spark = rows.sparkSession
    num_partitions = ceil(max_total_rows / (_CHUNKS_PER_TASK * get_chunk_rows(spark)))
    return rows.repartition(max(num_partitions, cores(spark)), *KEY_COLUMNS)


def _split_skewed_days(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows and rows of symbol-days above the target task size (or None).

    Only such a day can contain a key with enough duplicates to need aggregation before the shuffle.
    """
    dated_rows = rows.withColumn("bar_date", day_of(F.col("timestamp")))
    day_keys = ["symbol", "bar_date"]
    daily_counts = dated_rows.groupBy(*day_keys).agg(F.count("*").alias("day_rows"))
    skewed_days = materialize(
        daily_counts.where(
            F.col("day_rows") > _CHUNKS_PER_TASK * get_chunk_rows(rows.sparkSession)
        )
    )
    if skewed_days.isEmpty():
        return rows, None
    flagged = lookup(dated_rows, skewed_days, day_keys, "left")
    is_regular = F.isnull("day_rows")
    return tuple(
        flagged.where(condition).select(rows.columns)
        for condition in (is_regular, ~is_regular)
    )
