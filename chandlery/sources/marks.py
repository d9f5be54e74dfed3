"""Per-series row counts and time ranges, so incremental loads can resume without a candle scan."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.joins import union_frames
from chandlery.session import create_small_df
from chandlery.sources.snapshots import SnapshotStore
from chandlery.sources.table import AppendOnlyTable

_SERIES_KEY = ("bar_interval", "symbol")
_SCHEMA = (
    "bar_interval string, symbol string, bar_count bigint, first_ts timestamp_ntz,"
    " last_ts timestamp_ntz, archived_until timestamp_ntz"
)


@dataclass(frozen=True)
class SeriesWatermarks:
    """Tracks `bar_count`, `first_ts` and `last_ts` for each interval and symbol in `candles`.

    `archived_until` is the latest timestamp of the series' externally archived candles.

    Each write starts a new snapshot before modifying the candles and commits it afterwards. An
    uncommitted snapshot therefore indicates an interrupted write. Watermarks are recomputed from
    the candles only in that case, or if no snapshot exists yet.
    """

    snapshots: SnapshotStore
    candles: AppendOnlyTable

    def read(self) -> DataFrame:
        """Return the watermarks for the currently stored candles."""
        spark = self.snapshots.spark
        path = self.snapshots.current_path()
        if path is None:
            watermarks = create_small_df(spark, [], _SCHEMA)
        else:
            watermarks = spark.read.schema(_SCHEMA).parquet(path)
        if self.snapshots.was_interrupted() or (path is None and self.candles.exists()):
            return _merge_watermarks(
                _select_archive_watermarks(watermarks),
                _to_watermark_rows(self.candles.read()),
            )
        return watermarks

    def keep_current(
        self, write: Callable[[], DataFrame], replaced: str | None = None
    ) -> DataFrame:
        """Call `write`, update the watermarks and return the new candles.

        `write` must store and return the new candles. `replaced` names an interval that it
        overwrites entirely.
        """
        watermarks = self.read()
        if replaced is not None:
            watermarks = union_frames(
                watermarks.where(F.col("bar_interval") != replaced),
                _select_archive_watermarks(watermarks),
            )
        with self.snapshots.next_path() as path:
            new_candles = write()
            _merge_watermarks(watermarks, _to_watermark_rows(new_candles)).write.mode(
                "append"
            ).parquet(path)
        return new_candles

    def note_archive(self, candles: DataFrame) -> None:
        """Advance `archived_until` to each series' latest timestamp in `candles`."""
        archived = candles.select(
            *_SERIES_KEY, F.col("timestamp").alias("archived_until")
        )
        self.snapshots.write(_merge_watermarks(self.read(), archived))


def _to_watermark_rows(candles: DataFrame) -> DataFrame:
    timestamp_exprs = "timestamp AS first_ts", "timestamp AS last_ts"
    return candles.selectExpr(*_SERIES_KEY, "1L AS bar_count", *timestamp_exprs)


def _select_archive_watermarks(watermarks: DataFrame) -> DataFrame:
    return watermarks.select(*_SERIES_KEY, "archived_until").dropna()


def _merge_watermarks(*watermark_dfs: DataFrame) -> DataFrame:
    return (
        union_frames(*watermark_dfs)
        .groupBy(*_SERIES_KEY)
        .agg(
            F.zeroifnull(F.sum("bar_count")).alias("bar_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("archived_until").alias("archived_until"),
        )
    )
