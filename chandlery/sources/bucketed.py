"""Bucketed tables with one row per bar that can be joined to each other without a shuffle.

The bucket key is `piece`, which identifies a short series or one chunk of a long one. This spreads
a skewed symbol across all buckets and leaves window results already in the correct bucket. Spark
tracks bucketing only in its catalog, so each table is registered temporarily while it is written
or opened. The tables are external, so dropping them preserves their files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import resolve_hadoop_path, new_scratch_path
from chandlery.sources.folders import list_matching_paths
from chandlery.sources.snapshots import SnapshotStore

PIECE_COLUMN = "piece"

# Parquet v2 delta-encodes the timestamps of consecutive bars.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class BucketedSnapshotStore(SnapshotStore):
    """A `SnapshotStore` with bucketed files under `buckets_<number>`, sorted by symbol and time.

    `buckets` applies only to writes and defaults to the number of shuffle partitions.
    `by` is the bucket column. Tables without that column are bucketed by symbol and time.
    """

    buckets: int | None = None
    by: str = PIECE_COLUMN

    def write(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as a new snapshot. Apply `in_buckets` first to avoid many small files."""
        buckets = _resolve_bucket_count(self.spark, self.buckets)
        with self.next_path() as path, _temp_catalog_table(self.spark) as table_name:
            writer = rows.write.options(**_PARQUET_OPTIONS)
            writer = writer.bucketBy(buckets, *self._bucket_key(rows)).sortBy(
                *KEY_COLUMNS
            )
            writer.saveAsTable(
                table_name, "parquet", path=self._absolute(f"{path}/buckets_{buckets}")
            )
            return self.spark.table(table_name)

    def _open(self, path: str) -> DataFrame:
        ((bucket_dir,),) = list_matching_paths(self.spark, path, "buckets_*")
        data_path = f"{path}/{bucket_dir}"
        buckets = int(bucket_dir.removeprefix("buckets_"))
        rows = self.spark.read.parquet(data_path)
        schema_ddl = rows.schema.toDDL()
        bucket_key = ", ".join(self._bucket_key(rows))
        location = self._absolute(data_path).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_catalog_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({bucket_key})"
                f" SORTED BY ({', '.join(KEY_COLUMNS)}) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def _bucket_key(self, rows: DataFrame) -> Sequence[str]:
        return [self.by] if self.by in rows.columns else KEY_COLUMNS

    def _absolute(self, path: str) -> str:
        """Fully qualify `path`, since the catalog resolves relative paths against the warehouse."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        return str(file_system.makeQualified(hadoop_path))


def in_buckets(
    rows: DataFrame, buckets: int | None = None, by: str = PIECE_COLUMN
) -> DataFrame:
    """Repartition `rows` into one partition per bucket."""
    return rows.repartition(_resolve_bucket_count(rows.sparkSession, buckets), by)


def materialize_bucketed_by_symbol(
    bars: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Materialize bars partitioned by symbol with `in_buckets`, so windows need no shuffle."""
    spark = bars.sparkSession
    return BucketedSnapshotStore(
        spark, new_scratch_path(spark), buckets, by="symbol"
    ).write(bars)


def create_bucket_join_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings that allows per-bar bucketed joins on `piece`.

    To guard against skew, Spark by default shuffles tables bucketed on only a subset of the join
    key. Pieces are bounded in size, but the caller's other joins should keep that protection.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return session


def _resolve_bucket_count(spark: SparkSession, buckets: int | None) -> int:
    return buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"chandlery_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
