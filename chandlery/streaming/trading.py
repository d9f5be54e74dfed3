"""Live strategy execution on candles in ingestion order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.operators.candles import coerce_numbers
from chandlery.operators.chunking import CHUNK_COLUMNS
from chandlery.operators.series import Series
from chandlery.operators.strategy import INPUT_COLUMNS, compute_sparse_signals, lookback
from chandlery.operators.trades import build_ledger, trade_log
from chandlery.parameters import DEFAULT_CAPITAL, DEFAULT_PARAMS, StrategyParams
from chandlery.schema import KEY_COLUMNS, KEY_SCHEMA
from chandlery.scratch import materialize, staging_area
from chandlery.sources.bookmark import ResumeCheckpoint
from chandlery.sources.landing import stream_candles
from chandlery.sources.snapshots import SnapshotStore
from chandlery.sources.table import AppendOnlyTable
from chandlery.streaming.runner import StreamingJob, start_foreach_batch

_TRADE_LOG_SCHEMA = f"{KEY_SCHEMA}, action string, price double, qty double, pnl double"


def trade_live(
    spark: SparkSession,
    landing_path: str,
    folder: str,
    every: str | None = None,
    params: StrategyParams = DEFAULT_PARAMS,
    capital: float = DEFAULT_CAPITAL,
    step_rows: int = 100_000_000,
    **source_options,
) -> StreamingJob:
    """Trade the raw candles in `landing_path`, appending each event to `trade_log` exactly once.

    Live decisions cannot be revised, so a row is accepted only if its close is positive and its
    timestamp is later than all previously accepted rows for its symbol.

    Spark orders files by modification time, not `row_id`, so rows are buffered in a log until all
    lower IDs in `landing_path` have been streamed. They are then processed in ranges of about
    `step_rows` rows. The events are independent of file order, batch size and step size. A row that
    lands after a higher ID was processed fails the job, since it would otherwise be silently lost.
    """
    row_id = F.col("row_id")
    stream_df = coerce_numbers(stream_candles(spark, landing_path, **source_options))
    stream_df = stream_df.select(row_id, *KEY_COLUMNS, *INPUT_COLUMNS)
    arrival_log = AppendOnlyTable(
        spark, f"{folder}/arrivals", stream_df.schema.toDDL(), time=None
    )
    events_table = AppendOnlyTable(spark, f"{folder}/trade_log", _TRADE_LOG_SCHEMA)
    offset_store = SnapshotStore(spark, f"{folder}/last_row_id")

    def process_step(rows: DataFrame, last_id: int) -> None:
        checkpoint = ResumeCheckpoint(spark, f"{folder}/bookmark", lookback(params))
        decisions_df = _compute_trade_decisions(rows, checkpoint, params, capital)
        # This order makes the step safe to retry after a failure between any two writes.
        events_table.append_missing(trade_log(decisions_df), KEY_COLUMNS)
        checkpoint.advance(decisions_df)
        offset_store.write_rows([(last_id,)], "row_id bigint")

    def write_batch(batch_df: DataFrame) -> None:
        is_pending = (
            row_id > offset_store.read().first().row_id
            if offset_store.exists()
            else F.lit(True)
        )
        new_df = _exclude_logged_rows(materialize(batch_df), arrival_log)
        if late_row := new_df.where(~is_pending).first():
            raise ValueError(
                f"row {late_row.row_id} landed after rows with higher ids were traded"
            )
        arrival_log.append(new_df, ["row_id"])

        landed_ids_df = (
            spark.read.schema("row_id bigint").parquet(landing_path).where(is_pending)
        )
        ready_df = _filter_before_backlog(
            arrival_log.read().where(is_pending), landed_ids_df
        )
        for last_id in _compute_step_boundaries(ready_df, step_rows):
            with staging_area(spark):
                process_step(ready_df.where(is_pending & (row_id <= last_id)), last_id)
            is_pending = row_id > last_id

    return StreamingJob(
        start_foreach_batch(stream_df, write_batch, folder, every), events_table
    )


def _exclude_logged_rows(
    batch_df: DataFrame, arrival_log: AppendOnlyTable
) -> DataFrame:
    if not arrival_log.exists():
        return batch_df
    min_id, max_id = batch_df.agg(F.min("row_id"), F.max("row_id")).first()
    logged_df = arrival_log.read().where(F.col("row_id").between(min_id, max_id))
    return batch_df.join(logged_df, "row_id", "left_anti")


def _filter_before_backlog(
    pending_df: DataFrame, landed_ids_df: DataFrame
) -> DataFrame:
    """Return the pending rows below the lowest ID that has landed but not yet been streamed."""
    (max_id,) = pending_df.agg(F.max("row_id")).first()
    backlog_df = landed_ids_df.where(F.col("row_id") < max_id).join(
        pending_df, "row_id", "left_anti"
    )
    (min_backlog_id,) = backlog_df.agg(F.min("row_id")).first()
    return (
        pending_df
        if min_backlog_id is None
        else pending_df.where(F.col("row_id") < min_backlog_id)
    )


def _compute_step_boundaries(rows: DataFrame, step_rows: int) -> list[int]:
    """Return the inclusive upper bounds of `row_id` ranges of about `step_rows` rows each."""
    row_count, max_id = rows.agg(F.count("*"), F.max("row_id")).first()
    num_steps = math.ceil(row_count / step_rows)
    if num_steps < 2:
        return [max_id] * num_steps
    quantiles = rows.approxQuantile(
        "row_id", [step / num_steps for step in range(1, num_steps)], 0.05 / num_steps
    )
    return sorted({max_id, *(min(int(quantile), max_id) for quantile in quantiles)})


def _compute_trade_decisions(
    rows: DataFrame,
    checkpoint: ResumeCheckpoint,
    params: StrategyParams,
    capital: float,
) -> DataFrame:
    accepted_df = materialize(
        _filter_in_order_rows(rows.where("close > 0"), checkpoint.last_times())
    )
    series = checkpoint.resume(Series.of(accepted_df))
    signals = compute_sparse_signals(
        series, params, INPUT_COLUMNS, last_bars=lookback(params), resumable=True
    )
    return materialize(
        build_ledger(series.derive(signals), capital).drop(*CHUNK_COLUMNS)
    )


def _filter_in_order_rows(
    rows: DataFrame, last_timestamps_df: DataFrame | None
) -> DataFrame:
    """Keep rows later than their symbol's checkpoint and all its rows with a lower `row_id`."""
    series = Series.of(rows, order="row_id")
    if last_timestamps_df is not None:
        series = series.resume(None, last_timestamps_df)
    return (
        series.running_maxima(series.bars(), exclusive=True, last_ts=F.col("timestamp"))
        .where("last_ts IS NULL OR timestamp > last_ts")
        .select(*KEY_COLUMNS, *INPUT_COLUMNS)
    )
