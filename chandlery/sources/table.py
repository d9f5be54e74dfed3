"""Partitioned Parquet tables that prune partitions when listing and reading files."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns
from chandlery.functions.times import day_of, month_of, in_time_range
from chandlery.operators.joins import union_frames
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import materialize
from chandlery.session import create_small_df
from chandlery.sources.folders import (
    PathSegments,
    has_matching_path,
    has_success_marker,
    mark_finished,
    list_matching_paths,
)

PERIODS = {"month": month_of, "day": day_of}

# Spark's partition directory name for null values.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_REVISION = "revision"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table stored as plain Parquet. Concurrent writers are not supported.

    The partition columns are, in order: `by`, whose values must be path-safe; a hash of the symbol,
    if `buckets` is greater than 1; and the `period` of the `time` column, if set.
    `schema` is required to read an empty table.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    time: str | None = "timestamp"
    buckets: int = 1
    by: str | None = None
    period: str = "month"

    def exists(self) -> bool:
        """Return whether any data file has been written."""
        return has_matching_path(self.spark, self.path, "[!_.]*")

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._scan([self._all_partitions()])

    def since(self, start: datetime) -> DataFrame:
        """Read the rows at or after `start`."""
        pruned_df = self._scan(self._partitions_from(start))
        return pruned_df.where(in_time_range(F.col(self.time), start, None))

    def around(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows in the partitions and time range covered by `rows`."""
        return self._spanned(self._touched(rows))

    def onwards(self, rows: DataFrame, start: Column | None) -> DataFrame:
        """Read each bucket of `rows` from its minimum `start`. Earlier rows may be included."""
        starts = dict(rows.groupBy(self._bucket()).agg(F.min(F.lit(start))).collect())
        partitions = [
            segments
            for bucket in starts
            for segments in self._partitions_from(starts[bucket], bucket)
        ]
        min_start = (
            None if None in starts.values() else min(starts.values(), default=None)
        )
        return self._scan(partitions).where(
            in_time_range(F.col(self.time), min_start, None)
        )

    def append(self, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Append rows as evenly sized files sorted by `order`."""
        self._write(rows, order)

    def start_with(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Write the initial load and return the rows read back from the table.

        The initial load is the largest, so it is computed once and not shuffled: each task writes
        one file, sorted by `order`, to each partition it has rows for.
        """
        if self.exists():
            raise FileExistsError(f"there is a table at {self.path}")
        partition_columns = self._columns() | self._open_folders(())
        self._write_in_place(
            rows.withColumns(partition_columns), order, partition_columns
        )
        return (
            replace(self, schema=rows.schema.toNullable().toDDL())
            .read()
            .select(rows.columns)
        )

    def append_missing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append and return only the rows with new keys, making the write idempotent.

        `rows` is evaluated more than once, so materialize it first if it is expensive to compute.
        """
        touched = self._touched(rows) if self.exists() else {}
        if touched:
            existing_df = replace(
                self, schema=rows.schema.toNullable().toDDL()
            )._spanned(touched)
            rows = rows.join(existing_df, list(key), "left_anti").select(rows.columns)
        self._write(rows, key, **self._open_folders(touched))
        return rows

    def _columns(self) -> Columns:
        columns = {} if self.by is None else {self.by: F.col(self.by)}
        if self.buckets > 1:
            columns["bucket"] = self._bucket()
        if self.time is not None:
            columns[self.period] = PERIODS[self.period](F.col(self.time))
        return columns

    def _bucket(self) -> Column:
        return F.pmod(F.hash("symbol"), F.lit(self.buckets))

    def _partition_of_row(self) -> Column:
        segments = [
            F.concat(
                F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(_NULL_FOLDER))
            )
            for name, value in self._columns().items()
        ]
        return F.concat_ws("/", *segments)

    def _all_partitions(self, bucket: int | str = "*") -> PathSegments:
        return tuple(
            f"{name}={bucket if name == 'bucket' else '*'}" for name in self._columns()
        )

    def _partitions_from(
        self, start: datetime | None, bucket: int | str = "*"
    ) -> list[PathSegments]:
        partitions = list_matching_paths(
            self.spark, self.path, *self._all_partitions(bucket)
        )
        if start is None:
            return partitions
        period_start = (
            start.date().replace(day=1) if self.period == "month" else start.date()
        )
        return [
            segments
            for segments in partitions
            if segments[-1] >= f"{self.period}={period_start}"
        ]

    def _touched(self, rows: DataFrame) -> dict[PathSegments, list[datetime]]:
        """Map each partition affected by `rows` to their min and max timestamps within it."""
        if not self._columns():
            return {(): []}
        timestamp = (F.lit(None) if self.time is None else F.col(self.time)).cast(
            "timestamp_ntz"
        )
        time_range = F.array_compact(F.array(F.min(timestamp), F.max(timestamp)))
        partition_ranges = (
            rows.groupBy(self._partition_of_row()).agg(time_range).collect()
        )
        return {
            tuple(partition.split("/")): bounds
            for partition, bounds in partition_ranges
        }

    def _spanned(self, touched: dict[PathSegments, list[datetime]]) -> DataFrame:
        existing_df = self._scan(touched)
        timestamps = [ts for bounds in touched.values() for ts in bounds]
        if not (timestamps and all(touched.values())):
            return existing_df
        return existing_df.where(
            in_time_range(F.col(self.time), min(timestamps), max(timestamps))
        )

    def _folders(self, partitions: Iterable[PathSegments]) -> list[PathSegments]:
        """List the data directories of the given partitions."""
        return [
            path
            for segments in partitions
            for path in list_matching_paths(self.spark, self.path, *segments)
        ]

    def _open_folders(self, partitions: Collection[PathSegments]) -> Columns:
        """Return the subpartition columns that route new rows to their target directory."""
        return {}

    def _scan(self, partitions: Iterable[PathSegments]) -> DataFrame:
        if self.schema is None and not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        paths = [self._path_of(segments) for segments in self._folders(partitions)]
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            rows = (
                reader.parquet(*paths) if paths else reader.parquet(self.path).limit(0)
            )
        elif paths:
            rows = reader.schema(self.schema).parquet(*paths)
        else:
            rows = create_small_df(self.spark, [], self.schema)
        return rows.drop(*self._columns().keys() - {self.by}, *self._open_folders(()))

    def _write(
        self, rows: DataFrame, order: Sequence[str], **subpartition_columns: Column
    ) -> None:
        partition_columns = self._columns() | subpartition_columns
        rebalanced_df = rows.withColumns(partition_columns).hint(
            "rebalance", *self._columns()
        )
        self._write_in_place(rebalanced_df, order, partition_columns)

    def _write_in_place(
        self, rows: DataFrame, order: Sequence[str], partition_columns: Columns
    ) -> None:
        if order:
            rows = rows.sortWithinPartitions(
                *dict.fromkeys([*partition_columns, *order])
            )
        rows.write.mode("append").partitionBy(*partition_columns).parquet(self.path)

    def _path_of(self, segments: PathSegments) -> str:
        return "/".join([self.path, *segments])


@dataclass(frozen=True)
class KeyedTable(AppendOnlyTable):
    """A copy-on-write table with one row per `key` that supports upserts and deletes.

    Each affected partition is rewritten to a new `revision=<number>` directory, so reads are plain
    scans. A revision becomes visible once committed and is never overwritten: an interrupted write
    loses no data, and readers keep their snapshot. The partition values must be derivable from
    the key.
    """

    key: Sequence[str] = KEY_COLUMNS

    def append(self, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Append rows, sorted by key by default. Keys must be new. `rows` is evaluated twice."""
        touched = self._touched(rows) if self.exists() else {}
        self._write(rows, order or self.key, **self._open_folders(touched))

    def merge(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Delete the keys in `withdrawn`, then upsert `rows`. The operation is idempotent."""
        if not self.exists():
            self.append(rows)
            return
        changes_df = materialize(
            union_frames(
                rows.withColumn("is_present", F.lit(True)),
                None if withdrawn is None else withdrawn.select(*self.key),
            )
        )
        if touched := self._touched(changes_df):
            unchanged_df = self._scan(touched).join(
                changes_df, list(self.key), "left_anti"
            )
            upserts_df = changes_df.where("is_present").drop("is_present")
            self._rewrite(upserts_df.unionByName(unchanged_df), touched)

    def replace(self, rows: DataFrame) -> None:
        """Replace the contents of the table with `rows`."""
        self._rewrite(rows, [self._all_partitions()])

    def superseded_paths(self) -> list[str]:
        """List the paths of superseded revisions. The caller is responsible for deleting them."""
        all_partitions = [self._all_partitions()]
        current_revisions = self._current(all_partitions)
        return [
            self._path_of(_revision_path(partition, revision))
            for partition, revisions in self._revisions(all_partitions).items()
            for revision in revisions
            if revision < current_revisions.get(partition, 0)
        ]

    def _rewrite(self, rows: DataFrame, partitions: Collection[PathSegments]) -> None:
        next_revision = 1 + max(
            map(max, self._revisions(partitions).values()), default=0
        )
        self._write(rows, self.key, revision=F.lit(next_revision))
        for partition in self._revisions(partitions):
            mark_finished(
                self.spark, self._path_of(_revision_path(partition, next_revision))
            )

    def _revisions(
        self, partitions: Iterable[PathSegments]
    ) -> dict[PathSegments, list[int]]:
        revision_paths = super()._folders(
            _revision_path(partition, "*") for partition in partitions
        )
        return {
            partition: sorted(int(segments[-1].partition("=")[2]) for segments in paths)
            for partition, paths in groupby(
                revision_paths, key=lambda segments: segments[:-1]
            )
        }

    def _current(self, partitions: Iterable[PathSegments]) -> dict[PathSegments, int]:
        """Return each partition's latest committed revision.

        Revision 0 is append-only and is always treated as committed.
        """
        current_revisions = {}
        for partition, revisions in self._revisions(partitions).items():
            for revision in reversed(revisions):
                path = self._path_of(_revision_path(partition, revision))
                if revision == 0 or has_success_marker(self.spark, path):
                    current_revisions[partition] = revision
                    break
        return current_revisions

    def _folders(self, partitions: Iterable[PathSegments]) -> list[PathSegments]:
        return [_revision_path(*entry) for entry in self._current(partitions).items()]

    def _open_folders(self, partitions: Collection[PathSegments]) -> Columns:
        current_revisions = self._current(partitions)
        paths = F.lit(["/".join(partition) for partition in current_revisions]).cast(
            "array<string>"
        )
        revision_map = F.map_from_arrays(
            paths, F.lit(list(current_revisions.values())).cast("array<int>")
        )
        return {
            _REVISION: F.zeroifnull(
                F.try_element_at(revision_map, self._partition_of_row())
            )
        }


def _revision_path(partition: PathSegments, revision: int | str) -> PathSegments:
    return *partition, f"{_REVISION}={revision}"
