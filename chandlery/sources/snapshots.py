"""Versioned output snapshots, written in full to a new directory on every run.

Nothing is overwritten, so a failed run leaves the previous snapshot intact and active readers are
unaffected by new writes.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chandlery.scratch import resolve_hadoop_path
from chandlery.session import create_small_df
from chandlery.sources.folders import (
    has_success_marker,
    mark_finished,
    list_matching_paths,
)


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots stored at `<path>/v<number>`. The latest with a `_SUCCESS` marker is current."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether a committed snapshot exists."""
        return self.current_path() is not None

    def current_path(self) -> str | None:
        """Return the path of the latest committed snapshot, if any."""
        return next(
            (
                path
                for path in self._begun()[::-1]
                if has_success_marker(self.spark, path)
            ),
            None,
        )

    def was_interrupted(self) -> bool:
        """Return whether the latest snapshot was started but not committed."""
        return any(
            not has_success_marker(self.spark, path) for path in self._begun()[-1:]
        )

    def superseded_paths(self) -> list[str]:
        """List snapshot paths older than the current one. Deleting them is left to the caller."""
        current = self.current_path() or ""
        return [path for path in self._begun() if path < current]

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        if (path := self.current_path()) is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._open(path)

    def write(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as a new snapshot and read it back."""
        with self.next_path() as path:
            rows.write.mode("append").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_rows(self, rows: Sequence[tuple], schema: str) -> None:
        """Write a few local rows, such as model parameters, as a new snapshot."""
        self.write(create_small_df(self.spark, rows, schema))

    @contextmanager
    def next_path(self) -> Iterator[str]:
        """Yield a new snapshot directory and commit it if the block exits without an error."""
        latest_version = max(
            (int(path.rpartition("/v")[2]) for path in self._begun()), default=0
        )
        path = f"{self.path}/v{latest_version + 1:010d}"
        file_system, snapshot_dir = resolve_hadoop_path(self.spark, path)
        file_system.mkdirs(snapshot_dir)
        yield path
        mark_finished(self.spark, path)

    def _open(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def _begun(self) -> list[str]:
        return [
            f"{self.path}/{name}"
            for (name,) in list_matching_paths(self.spark, self.path, "v[0-9]*")
        ]


def publish_snapshots(
    output_dir: str,
    kind: Callable[[SparkSession, str], SnapshotStore] = SnapshotStore,
    /,
    **outputs: DataFrame,
) -> dict[str, DataFrame]:
    """Write the outputs concurrently as snapshots at `<output_dir>/<name>` and read them back."""
    spark = next(iter(outputs.values())).sparkSession
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(outputs)) as pool:
        futures = {}
        for name, rows in outputs.items():
            write = inherit_job_group(kind(spark, f"{output_dir}/{name}").write)
            futures[name] = pool.submit(write, rows)
    return {name: future.result() for name, future in futures.items()}
