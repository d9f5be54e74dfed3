"""Incremental per-symbol recomputation for late or corrected rows.

Late rows cannot be dropped, so a per-symbol state store would have to retain full histories and
would process each symbol in a single task. Instead, incoming rows are appended to a log, and the
last output row per symbol and day is saved as a resume point. Each batch replays the affected
symbols from the last resume point before their earliest new row, using the same chunked operators
as the batch jobs. The cost scales with the replayed range rather than the full history.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.times import bucket_start
from chandlery.functions.windows import so_far
from chandlery.operators.candles import get_daily_last_rows
from chandlery.operators.chunking import CHUNK_COLUMNS
from chandlery.operators.joins import lookup, union_frames
from chandlery.operators.ordering import latest_rows
from chandlery.operators.series import Series
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import materialize
from chandlery.session import create_small_df
from chandlery.sources.table import KeyedTable
from chandlery.streaming.runner import open_arrival_log


class BatchChanges(NamedTuple):
    """The changes produced by one micro-batch.

    `changed` holds each affected symbol and its `changed_from` time. `bars` holds the recomputed
    rows. `newest` holds each affected symbol's latest row, if any, with its `bar_count`.
    """

    changed: DataFrame
    bars: DataFrame
    newest: DataFrame


class IncrementalReplay:
    """Manages the arrival log and resume points under `folder` for one computation on `stream_df`.

    `compute` maps a `Series` to one row per bar. Each row must include the state needed to resume
    and `context_from`, the timestamp of the earliest bar in the lookback of subsequent bars.
    Input rows are deduplicated per bar, keeping the highest `version`.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        compute: Callable[[Series], DataFrame],
        version: str,
    ) -> None:
        spark = stream_df.sparkSession
        schema = stream_df.schema.toNullable().toDDL()
        self._log = open_arrival_log(spark, folder, schema)
        empty_series = Series(
            create_small_df(spark, [], schema), ("symbol",), "timestamp", False, version
        )
        point_schema = f"{compute(empty_series).schema.toNullable().toDDL()}, bar_date date, bar_count bigint"
        merge_key = ["symbol", "bar_date"]
        self._points = KeyedTable(
            spark, f"{folder}/resume_points", point_schema, "bar_date", key=merge_key
        )
        self._compute = compute
        self._version = version

    def apply(self, batch_df: DataFrame) -> BatchChanges:
        """Process a micro-batch. A retry may replay more history but reaches the same result."""
        incoming_df = materialize(batch_df)
        is_first_batch = not self._log.exists()
        self._log.append(incoming_df, ["timestamp"])
        changed_df = incoming_df.groupBy("symbol").agg(
            F.min("timestamp").alias("changed_from")
        )
        if is_first_batch:
            series = Series.of(incoming_df, version=self._version)
            resume_points_df = None
            stale_df = None
        else:
            changed_df = materialize(changed_df)
            points_df = lookup(self._known_points(changed_df), changed_df)
            stale_df = points_df.where("timestamp >= changed_from")
            valid_df = points_df.where("timestamp < changed_from").drop("changed_from")
            resume_points_df = materialize(
                latest_rows(valid_df, ["symbol"], "timestamp")
            )
            series = self._rewind(changed_df, resume_points_df)

        bars_df = materialize(self._compute(series).drop(*CHUNK_COLUMNS))
        end_of_day_df = materialize(
            _add_running_bar_counts(
                get_daily_last_rows(bars_df, day_bars=F.count("*")), resume_points_df
            )
        )
        self._points.merge(
            end_of_day_df.where("day_bars IS NOT NULL").drop("day_bars"), stale_df
        )
        return BatchChanges(
            changed_df, bars_df, latest_rows(end_of_day_df, ["symbol"], "timestamp")
        )

    def _known_points(self, changed_df: DataFrame) -> DataFrame:
        """Read each changed symbol's resume points, starting at the last one before its change.

        That point is usually from the previous day, so older history is scanned only for symbols
        without a recent one. The result may also include earlier points.
        """
        previous_day = F.col("changed_from") - F.expr("INTERVAL 1 DAY")
        recent_df = materialize(
            self._points_of(changed_df, bucket_start(previous_day, "1d"))
        )
        matched_df = (
            recent_df.join(changed_df, "symbol")
            .where("timestamp < changed_from")
            .select("symbol")
        )
        unmatched_df = changed_df.join(matched_df, "symbol", "left_anti")
        return recent_df.unionByName(self._points_of(unmatched_df, start=None))

    def _points_of(self, symbols_df: DataFrame, start: Column | None) -> DataFrame:
        return self._points.onwards(symbols_df, start).join(
            symbols_df, "symbol", "left_semi"
        )

    def _rewind(self, changed_df: DataFrame, resume_points_df: DataFrame) -> Series:
        """Build a series of the logged rows after each resume point, seeded with its state.

        A symbol with no resume point has no bars before the day of its change, so reads start there.
        """
        read_from = F.coalesce(
            "context_from", bucket_start(F.col("changed_from"), "1d")
        )
        bounds_df = materialize(
            changed_df.join(resume_points_df, "symbol", "left").select(
                "symbol",
                F.col("timestamp").alias("settled_until"),
                read_from.alias("read_from"),
            )
        )
        recent_df = self._log.onwards(bounds_df, F.col("read_from"))
        in_range_df = lookup(recent_df, bounds_df).where("timestamp >= read_from")
        lookback_df = in_range_df.where("timestamp <= settled_until").select(
            recent_df.columns
        )
        replay_df = in_range_df.where(
            "settled_until IS NULL OR timestamp > settled_until"
        )
        series = Series.of(replay_df.select(recent_df.columns), version=self._version)
        return series.resume(
            latest_rows(lookback_df, KEY_COLUMNS, self._version), resume_points_df
        )


def _add_running_bar_counts(
    end_of_day_df: DataFrame, resume_points_df: DataFrame | None
) -> DataFrame:
    """Union new end-of-day rows with the resume points and add a running `bar_count` per symbol."""
    bar_count = (
        F.col("day_bars")
        if resume_points_df is None
        else F.coalesce("day_bars", "bar_count")
    )
    running_window = so_far(Window.partitionBy("symbol").orderBy("timestamp"))
    return union_frames(end_of_day_df, resume_points_df).withColumn(
        "bar_count", F.sum(bar_count).over(running_window)
    )
