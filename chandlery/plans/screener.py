"""Jobs that write indicator tables: chart exports, per-family tables and incremental appends."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.times import day_of
from chandlery.functions.windows import preceding_window
from chandlery.indicators import Indicator
from chandlery.operators.candles import to_candle_series, filter_symbols
from chandlery.operators.chunking import (
    CHUNK,
    CHUNK_COLUMNS,
    union_short_and_long,
    filter_chunked_series,
    short_series,
)
from chandlery.operators.coverage import with_is_new
from chandlery.operators.indicators import combine_indicators, with_indicators
from chandlery.operators.joins import lookup, union_frames
from chandlery.operators.screens import find_golden_death_crosses
from chandlery.operators.series import Series
from chandlery.operators.strategy import (
    INPUT_COLUMNS,
    INDICATOR_COLUMNS,
    build_indicator_families,
    lookback,
)
from chandlery.operators.vsa_views import (
    AXIS_COLUMNS,
    filter_complete_points,
    compute_axis_ranges,
    recent_points,
)
from chandlery.parameters import DEFAULT_PARAMS, StrategyParams
from chandlery.plans.reports import count_where
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import materialize, materialize_with_cleanup, staging_area
from chandlery.sources.bookmark import ResumeCheckpoint
from chandlery.sources.bucketed import (
    PIECE_COLUMN,
    BucketedSnapshotStore,
    in_buckets,
    create_bucket_join_session,
    materialize_bucketed_by_symbol,
)
from chandlery.sources.snapshots import publish_snapshots
from chandlery.sources.table import AppendOnlyTable

FAMILY_TABLES = ("sma", "rsi", "bollinger", "vsa")


def export_charts(
    candles: DataFrame,
    output_dir: str,
    symbols: Sequence[str] | None = None,
    params: StrategyParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Write the screener's chart tables and return the point counts for each symbol.

    The tables are `moving_averages`, `crosses`, `bands`, `rsi`, `vsa_points`, `recent_vectors`
    and `recent_extent`.
    """
    families = build_indicator_families(params)
    sma_columns, rsi_columns, bollinger_columns, _ = map(_get_table_columns, families)
    with staging_area(candles.sparkSession):
        series = to_candle_series(filter_symbols(candles, symbols))
        columns = [*sma_columns, *rsi_columns, *bollinger_columns, *AXIS_COLUMNS]
        indicators_df = materialize(with_indicators(series, *families, columns=columns))
        points_df = filter_complete_points(indicators_df)
        tables = publish_snapshots(
            output_dir,
            moving_averages=indicators_df.select(sma_columns),
            crosses=find_golden_death_crosses(indicators_df, params),
            bands=indicators_df.select(bollinger_columns),
            rsi=indicators_df.select(rsi_columns),
            vsa_points=points_df,
            recent_vectors=recent_points(points_df),
        )
        publish_snapshots(
            output_dir, recent_extent=compute_axis_ranges(tables["recent_vectors"])
        )

    kind = F.col("kind")
    all_rows = F.lit(True)
    has_slow_sma = F.isnotnull(f"sma{params.slow}")
    return count_where(
        (
            tables["moving_averages"],
            {"bar_count": all_rows, "sma_points": has_slow_sma},
        ),
        (
            tables["crosses"],
            {"golden_crosses": kind == "golden", "death_crosses": kind == "death"},
        ),
        (tables["bands"], {"band_points": F.isnotnull("bb_mid")}),
        (tables["rsi"], {"rsi_points": F.isnotnull("rsi")}),
        (tables["vsa_points"], {"vsa_points": all_rows}),
        (tables["recent_vectors"], {"recent_points": all_rows}),
    )


def write_indicator_tables(
    candles: DataFrame,
    output_dir: str,
    params: StrategyParams = DEFAULT_PARAMS,
    buckets: int | None = None,
) -> DataFrame:
    """Write the `FAMILY_TABLES` and return them joined on the bar key.

    All tables use the same number of `buckets`, by default one per shuffle partition. Only the
    candles are shuffled for bucketing. The indicators, which are several times larger, are
    written from the partitions that compute them.
    """
    spark = candles.sparkSession
    families = build_indicator_families(params)
    with staging_area(spark):
        series = to_candle_series(candles).select(*INPUT_COLUMNS)
        staged_short = _stage_bucketed_short_series(series, buckets)
        long_df = _compute_long_series_indicators(series, families)
        tables = {}
        for name, family in zip(FAMILY_TABLES, families, strict=True):
            columns = _get_table_columns(family)
            short_df = with_indicators(
                staged_short, family, columns=columns
            ).withColumn(PIECE_COLUMN, F.col("symbol"))
            tables[name] = union_frames(short_df, long_df).select(
                *columns, PIECE_COLUMN
            )
        publish_snapshots(
            output_dir, partial(BucketedSnapshotStore, buckets=buckets), **tables
        )
    return read_indicator_tables(spark, output_dir)


def read_indicator_tables(
    spark: SparkSession, base_dir: str, names: Sequence[str] = FAMILY_TABLES
) -> DataFrame:
    """Read the named tables last written by `write_indicator_tables`, joined on the bar key.

    The join needs no shuffle. The result, and any temporary view created from it, belongs to a
    session from `create_bucket_join_session`.
    """
    session = create_bucket_join_session(spark)
    tables = [
        BucketedSnapshotStore(session, f"{base_dir}/{name}").read() for name in names
    ]
    join_keys = (
        [*KEY_COLUMNS, PIECE_COLUMN]
        if all(PIECE_COLUMN in table.columns for table in tables)
        else KEY_COLUMNS
    )
    return combine_indicators(*tables, key=join_keys).drop(PIECE_COLUMN)


def append_new_indicators(
    candles: DataFrame, output_dir: str, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute indicators for new bars, append them to the `indicators` table and return them.

    The values match a full recomputation without reprocessing the history: the checkpoint table
    `bookmark` stores the rows needed by the longest window, along with the state of the smoothed
    averages. Bars at or before a symbol's latest stored timestamp are ignored.
    """
    spark = candles.sparkSession
    checkpoint = ResumeCheckpoint(spark, f"{output_dir}/bookmark", lookback(params))
    families = build_indicator_families(params)
    columns = [*INPUT_COLUMNS, *_get_table_columns(families[0]), *INDICATOR_COLUMNS]
    if (watermarks := checkpoint.last_times()) is not None:
        candles = with_is_new(candles, watermarks).where("is_new")
    series = checkpoint.resume(to_candle_series(candles))

    def compute_new_rows() -> DataFrame:
        indicators_df = with_indicators(
            series, *families, columns=columns, resumable=True
        )
        return indicators_df.drop(*CHUNK_COLUMNS, "context_from")

    table = AppendOnlyTable(spark, f"{output_dir}/indicators")
    if table.exists():
        new_rows_df = materialize_with_cleanup(spark, compute_new_rows)
        table.append_missing(new_rows_df, KEY_COLUMNS)
    else:
        with staging_area(spark):
            new_rows_df = table.start_with(compute_new_rows(), KEY_COLUMNS)
    checkpoint.advance(_filter_lookback_days(new_rows_df, lookback(params)))
    return new_rows_df


def _filter_lookback_days(bars: DataFrame, lookback_bars: int) -> DataFrame:
    """Keep the days containing each symbol's last `lookback_bars` bars, found from keys alone."""
    day = day_of(F.col("timestamp"))
    later_days_window = preceding_window(
        Window.partitionBy("symbol").orderBy(F.desc("day"))
    )
    cutoffs_df = (
        bars.groupBy("symbol", day.alias("day"))
        .count()
        .withColumn("later_bars", F.sum("count").over(later_days_window))
        .where(F.col("later_bars") >= lookback_bars)
        .groupBy("symbol")
        .agg(F.max("day").alias("last_old_day"))
    )
    is_before_lookback = (day <= F.col("last_old_day")).eqNullSafe(True)
    return (
        lookup(bars, cutoffs_df, how="left")
        .where(~is_before_lookback)
        .select(bars.columns)
    )


def _stage_bucketed_short_series(series: Series, buckets: int | None) -> Series:
    """Cast and deduplicate the unchunked series, then stage them bucketed by symbol."""
    unchunked = series.transform(short_series) if series.is_split else series
    bars = unchunked.transform(partial(in_buckets, buckets=buckets, by="symbol")).bars()
    staged_df = materialize_bucketed_by_symbol(bars.drop(*CHUNK_COLUMNS), buckets)
    return Series(staged_df, series.keys, series.order, is_split=False)


def _compute_long_series_indicators(
    series: Series, families: Sequence[Indicator]
) -> DataFrame | None:
    """Compute all families for any chunked series. Each chunk's rows form one co-located piece."""
    if not series.is_split:
        return None
    columns = [name for family in families for name in _get_table_columns(family)]
    chunked_df = filter_chunked_series(
        with_indicators(series, *families, columns=columns)
    )
    return chunked_df.withColumn(PIECE_COLUMN, F.concat_ws("#", "symbol", CHUNK))


def _get_table_columns(family: Indicator) -> list[str]:
    return [*KEY_COLUMNS, "close", *family.columns(), *family.smoothed_columns()]
