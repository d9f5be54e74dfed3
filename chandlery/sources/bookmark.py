"""Per-symbol checkpoints that let a later run resume a computation over bars."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.operators.joins import union_frames
from chandlery.operators.ordering import top_n_per_key
from chandlery.operators.series import Series
from chandlery.scratch import materialize
from chandlery.sources.snapshots import SnapshotStore

# Maximum number of runs referenced by the index, regardless of how many have executed.
_MOST_RUNS = 64


class ResumeCheckpoint:
    """Checkpoint of each symbol's last `bars` output rows in `folder`. Use one instance per run.

    The rows must be resumable and include the computation's input columns. They provide the window
    lookback, and the latest row provides the state for averages and positions. A run reads and
    writes only the rows of the symbols it resumes. An index maps each symbol to the run that last
    wrote it. Once the index references too many runs, the next run compacts the smaller half of
    them into its own output, which bounds the number of directories read on resume.
    """

    def __init__(self, spark: SparkSession, folder: str, bars: int) -> None:
        self._spark = spark
        self._folder = folder
        self._bars = bars
        self._indexes = SnapshotStore(spark, f"{folder}/index")
        self._index = self._indexes.read() if self._indexes.exists() else None
        self._resumed: DataFrame | None = None

    def last_times(self) -> DataFrame | None:
        """Return each symbol's latest timestamp as `last_ts`, or None on the first run."""
        return None if self._index is None else self._index.select("symbol", "last_ts")

    def resume(self, new_bars: Series) -> Series:
        """Prepend the checkpointed history of each symbol in `new_bars`."""
        if self._index is None:
            return new_bars
        index_entries = materialize(
            self._index.join(new_bars.rows.select("symbol").distinct(), "symbol")
        )
        runs = [row.run for row in index_entries.select("run").distinct().collect()]
        if not runs:
            return new_bars
        self._resumed = rows = materialize(self._rows(runs, index_entries))
        history = rows.select(
            [name for name in new_bars.rows.columns if name in rows.columns]
        )
        return new_bars.resume(history, rows.where("recency = 1"))

    def advance(self, new_rows: DataFrame) -> None:
        """Checkpoint the resumed series' output, which must include each symbol's last bars."""
        run = uuid.uuid4().hex
        rows = union_frames(new_rows, self._resumed, self._taken_over()).withColumn(
            "run", F.lit(run)
        )
        latest_rows = top_n_per_key(
            rows, ["symbol"], [F.desc("timestamp")], self._bars, rank="recency"
        )
        latest_rows.write.parquet(self._path(run))

        saved_rows = self._spark.read.schema(latest_rows.schema).parquet(
            self._path(run)
        )
        updated_entries = saved_rows.where("recency = 1").selectExpr(
            "symbol", "timestamp AS last_ts", "run"
        )
        unchanged_entries = (
            None
            if self._index is None
            else self._index.join(updated_entries, "symbol", "left_anti")
        )
        self._indexes.write(union_frames(updated_entries, unchanged_entries))

    def _taken_over(self) -> DataFrame | None:
        """Return inactive symbols' rows to compact into this run, or None below the run limit."""
        if self._index is None:
            return None
        runs_by_size = (
            self._index.groupBy("run").count().orderBy("count", "run").take(_MOST_RUNS)
        )
        if len(runs_by_size) < _MOST_RUNS:
            return None
        rows = self._rows(
            [row.run for row in runs_by_size[: _MOST_RUNS // 2]], self._index
        )
        return (
            rows
            if self._resumed is None
            else rows.join(self._resumed, "symbol", "left_anti")
        )

    def _rows(self, runs: list[str], index_entries: DataFrame) -> DataFrame:
        saved_rows = self._spark.read.parquet(*map(self._path, runs))
        return saved_rows.join(index_entries, ["symbol", "run"], "left_semi")

    def _path(self, run: str) -> str:
        return f"{self._folder}/rows/{run}"
