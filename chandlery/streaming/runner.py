"""Helpers for running streaming queries that write micro-batches with `foreachBatch`."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chandlery.scratch import staging_area
from chandlery.session import get_log_buckets
from chandlery.sources.folders import mark_finished, list_matching_paths
from chandlery.sources.store import CandleStore
from chandlery.sources.table import AppendOnlyTable

# Used for existing arrival logs that have no recorded bucket count.
_FALLBACK_LOG_BUCKETS = 8


class StreamingJob(NamedTuple):
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: AppendOnlyTable | CandleStore

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.table.read()


def open_arrival_log(
    spark: SparkSession, folder: str, schema: str, time_column: str = "timestamp"
) -> AppendOnlyTable:
    """Open a job's arrival log, bucketed by symbol so a late row rescans only its own bucket.

    The bucket count is sized for the cluster on the first run and then persisted, because a
    different count would look up a symbol's existing rows in the wrong bucket.
    """
    log_path = f"{folder}/arrivals"
    metadata_path = f"{folder}/arrival_buckets"
    if markers := list_matching_paths(spark, metadata_path, "*", "_SUCCESS"):
        num_buckets = int(markers[0][0])
    else:
        num_buckets = (
            _FALLBACK_LOG_BUCKETS
            if AppendOnlyTable(spark, log_path).exists()
            else get_log_buckets(spark)
        )
        if num_buckets < 1:
            raise ValueError("an arrival log needs at least one bucket")
        mark_finished(spark, f"{metadata_path}/{num_buckets}")
    return AppendOnlyTable(spark, log_path, schema, time_column, num_buckets)


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    folder: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` per micro-batch, checkpointing to `<folder>/progress`.

    With a trigger interval `every`, such as `"1 minute"`, the query runs until stopped. With `None`,
    it processes all available input and terminates. After a failure, the last batch is replayed.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, _batch_id: int) -> None:
        with staging_area(stream_df.sparkSession):
            write_batch(batch_df)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.foreachBatch(write_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
