"""The candle store: one typed table per interval, with one row per symbol and timestamp.

    <root>/candles/bar_interval=1h/month=2026-01-01/revision=0/
    <root>/refetches/bar_interval=1h/month=2026-01-01/revision=0/
    <root>/marks/
    <root>/quarantine/

`refetches` logs fetches that returned unchanged OHLCV values. Only `upsert` and `compact` read it.
A root supports only one writer at a time, across all intervals.
"""

import re
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chandlery.schema import KEY_COLUMNS, KEY_SCHEMA, OHLCV_COLUMNS, OHLCV_SCHEMA
from chandlery.scratch import materialize
from chandlery.session import create_small_df
from chandlery.sources.folders import has_matching_path
from chandlery.sources.marks import SeriesWatermarks
from chandlery.sources.snapshots import SnapshotStore
from chandlery.sources.table import PERIODS, KeyedTable, AppendOnlyTable

# Identifies a candle's source page entry. Null for candles imported from other sources.
_FETCH_METADATA_TYPE = (
    "struct<fetched_at: timestamp_ntz, page_id: bigint, entry_index: int>"
)
_SCHEMA = f"{KEY_SCHEMA}, {OHLCV_SCHEMA}, fetched {_FETCH_METADATA_TYPE}"
_SAFE_NAME_PATTERN = "[A-Za-z0-9]{1,64}"


class StoreRoot:
    """The tables under `root`: `candles` for all intervals, their watermarks and page `quarantine`.

    `period` sets the partition granularity of a new store; an existing store keeps its own. A
    correction rewrites its whole partition, so use "day" for stores corrected many times a day.
    """

    def __init__(self, spark: SparkSession, root: str, period: str = "month") -> None:
        path = f"{root}/candles"
        existing_periods = (
            name for name in PERIODS if has_matching_path(spark, path, "*", f"{name}=*")
        )
        schema = f"{_SCHEMA}, bar_interval string"
        period = next(existing_periods, period)
        self.candles = KeyedTable(spark, path, schema, by="bar_interval", period=period)
        self.marks = SeriesWatermarks(
            SnapshotStore(spark, f"{root}/marks"), self.candles
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{root}/quarantine", time="fetched_at"
        )

    def append_missing(self, candles: DataFrame) -> None:
        """Append candles that are not yet stored, across all intervals, in a single write."""
        interval = encode_interval_name(F.col("bar_interval")).alias("bar_interval")
        incoming = materialize(_to_storage_schema(candles, interval))
        key_columns = ["bar_interval", *KEY_COLUMNS]
        self.marks.keep_current(
            lambda: self.candles.append_missing(incoming, key_columns)
        )


class CandleStore:
    """Candle storage for one interval. All methods expect typed candles with one row per key.

    A write lists and reads only the affected partitions, and updates the watermarks.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str = "1h",
        period: str = "month",
    ) -> None:
        if not re.fullmatch(_SAFE_NAME_PATTERN, interval):
            raise ValueError(f"{interval!r} is not an interval name such as '1h'")
        store_root = StoreRoot(spark, root, period)
        self.spark, self.interval = spark, interval
        self.path = f"{store_root.candles.path}/bar_interval={interval}"
        self.quarantine = store_root.quarantine
        self._marks = store_root.marks
        self._table = replace(
            store_root.candles, path=self.path, schema=_SCHEMA, by=None
        )
        refetches_path = f"{root}/refetches/bar_interval={interval}"
        self._refetches = replace(
            self._table, path=refetches_path, key=(*KEY_COLUMNS, "fetched")
        )

    def exists(self) -> bool:
        """Return whether any candle has been written."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read the stored candles as a plain scan. The result is empty for a new store."""
        return self._table.read().drop("fetched")

    def since(self, start: datetime) -> DataFrame:
        """Read the candles at or after `start`."""
        return self._table.since(start).drop("fetched")

    def around(self, candles: DataFrame) -> DataFrame:
        """Read the stored candles in the partitions and time range covered by `candles`."""
        return self._table.around(candles).drop("fetched")

    def coverage(self) -> DataFrame:
        """Return each symbol's `bar_count`, `first_ts` and `last_ts` without scanning candles."""
        watermarks = self._own_marks().where("bar_count > 0")
        return watermarks.select("symbol", "bar_count", "first_ts", "last_ts")

    def last_times(self) -> DataFrame:
        """Return each symbol's latest stored or archived time as `last_ts`. Scans no candles."""
        last_ts = F.greatest("last_ts", "archived_until").alias("last_ts")
        return self._own_marks().select("symbol", last_ts)

    def continue_after(self, archived_candles: DataFrame) -> None:
        """Advance the watermarks so future updates start after the externally archived candles."""
        self._marks.note_archive(self._labelled(archived_candles))

    def replace(self, candles: DataFrame) -> DataFrame:
        """Overwrite the store with `candles` and read them back."""

        def write() -> DataFrame:
            self._table.replace(_to_storage_schema(candles))
            self._forget_refetches()
            return self._labelled(self.read())

        return self._marks.keep_current(write, replaced=self.interval).drop(
            "bar_interval"
        )

    def append(self, candles: DataFrame) -> None:
        """Append candles known to be new. Materialize them first if they are costly to compute."""

        def write() -> DataFrame:
            self._table.append(_to_storage_schema(candles))
            return self._labelled(candles)

        self._marks.keep_current(write)

    def append_missing(self, candles: DataFrame) -> DataFrame:
        """Append and return the candles whose keys are not yet stored."""
        if not self.exists():
            return self.replace(candles)
        incoming = _to_storage_schema(materialize(candles))

        def write() -> DataFrame:
            return self._labelled(self._table.append_missing(incoming, KEY_COLUMNS))

        return self._marks.keep_current(write).select(*KEY_COLUMNS, *OHLCV_COLUMNS)

    def upsert(self, candles: DataFrame) -> DataFrame:
        """Upsert fetched candles, skipping any that are not newer than the stored fetch.

        Returns the keys written, each with its `outcome`: `inserted`, `updated`, or `kept` if
        the OHLCV values are unchanged. Unchanged fetches are still logged, so that an older,
        late-arriving page cannot overwrite them. Logging is an append, so only partitions with
        changed values are rewritten.
        """
        if not self.exists():
            return self.replace(candles).select(
                *KEY_COLUMNS, F.lit("inserted").alias("outcome")
            )

        candles = materialize(candles)
        observation = Observation()
        stored_ohlcv = F.col("numbers")
        incoming_ohlcv = F.struct(*OHLCV_COLUMNS)
        outcome = F.when(stored_ohlcv.isNull(), "inserted").when(
            stored_ohlcv == incoming_ohlcv, "kept"
        )
        changes = materialize(
            candles.join(self._last_fetches(candles), list(KEY_COLUMNS), "left")
            .where("last_fetch IS NULL OR last_fetch < fetched")
            .select(
                *KEY_COLUMNS,
                *OHLCV_COLUMNS,
                "fetched",
                outcome.otherwise("updated").alias("outcome"),
            )
            .observe(
                observation,
                F.concat_ws(" ", F.collect_set("outcome")).alias("outcomes"),
            )
        )
        writers = {
            "updated": self._table.merge,
            "kept": self._refetches.append,
            "inserted": self.append,
        }
        for outcome_name, write in writers.items():
            if outcome_name in observation.get["outcomes"].split():
                write(
                    _to_storage_schema(changes.where(F.col("outcome") == outcome_name))
                )
        return changes.select(*KEY_COLUMNS, "outcome")

    def compact(self) -> None:
        """Compact the store into large files, merging the refetch log into the candles."""
        candles = self._last_fetches().selectExpr(
            *KEY_COLUMNS, "numbers.*", "last_fetch AS fetched"
        )
        self._table.replace(candles)
        self._forget_refetches()

    def superseded_paths(self) -> list[str]:
        """List directories that the store no longer reads. Deleting them is left to the caller."""
        tables = self._table, self._refetches, self._marks.snapshots
        return [path for table in tables for path in table.superseded_paths()]

    def _last_fetches(self, incoming: DataFrame | None = None) -> DataFrame:
        """Return stored keys with their OHLCV values (`numbers`) and latest fetch (`last_fetch`).

        If `incoming` is given, read only the partitions and time range that it covers.
        """

        def read(table: KeyedTable) -> DataFrame:
            rows = table.read() if incoming is None else table.around(incoming)
            return rows.select(
                *KEY_COLUMNS, F.struct(*OHLCV_COLUMNS).alias("numbers"), "fetched"
            )

        join_keys = [*KEY_COLUMNS, "numbers"]
        stored = read(self._table)
        if not self._refetches.exists():
            return stored.withColumnRenamed("fetched", "last_fetch")
        latest_refetches = (
            read(self._refetches)
            .groupBy(join_keys)
            .agg(F.max("fetched").alias("refetched"))
        )
        last_fetch = F.greatest("fetched", "refetched").alias("last_fetch")
        return stored.join(latest_refetches, join_keys, "left").select(
            *join_keys, last_fetch
        )

    def _forget_refetches(self) -> None:
        if self._refetches.exists():
            self._refetches.replace(create_small_df(self.spark, [], _SCHEMA))

    def _own_marks(self) -> DataFrame:
        return self._marks.read().where(F.col("bar_interval") == self.interval)

    def _labelled(self, candles: DataFrame) -> DataFrame:
        return candles.withColumn("bar_interval", F.lit(self.interval))


def encode_interval_name(interval: Column) -> Column:
    """Return the `bar_interval` partition value: the name if path-safe, otherwise its hash."""
    digest = F.concat(F.lit("sha-"), F.sha2(interval, 256))
    return F.when(interval.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), interval).otherwise(
        digest
    )


def _to_storage_schema(candles: DataFrame, *extra_columns: Column) -> DataFrame:
    fetch_metadata = (
        F.col("fetched")
        if "fetched" in candles.columns
        else F.lit(None).cast(_FETCH_METADATA_TYPE)
    )
    return candles.select(
        *KEY_COLUMNS, *OHLCV_COLUMNS, fetch_metadata.alias("fetched"), *extra_columns
    )
