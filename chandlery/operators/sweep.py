"""Strategy parameter sweeps and walk-forward validation."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.numbers import rounded
from chandlery.functions.times import week_start
from chandlery.indicators.moving_averages import price_to_ticks
from chandlery.kernels.sweep import SweepWork, get_required_windows
from chandlery.operators.candles import filter_tradable
from chandlery.operators.long_windows import with_long_windows
from chandlery.operators.ordering import top_n_per_key
from chandlery.operators.series import IS_CONTEXT, Series
from chandlery.operators.smoothing import smooth_chunks
from chandlery.operators.statistics import summarize_by_group
from chandlery.operators.strategy import lookback
from chandlery.operators.trades import extract_closed_trades, build_ledger
from chandlery.parameters import DEFAULT_CAPITAL, StrategyParams
from chandlery.scratch import new_scratch_path, materialize, staging_area
from chandlery.session import get_chunk_rows, create_small_df

logger = logging.getLogger(__name__)

# Parameter sets that share one scan and shuffle of the candles. A task holds a few arrays per set.
_SETS_PER_PASS = 64
_TRADES = "param_id bigint, symbol string, entry_ts timestamp_ntz, exit_ts timestamp_ntz, pnl double"


def parse_valid_param_sets(parameter_sets: DataFrame) -> dict[int, StrategyParams]:
    """Parse a parameter table into a dict keyed by `param_id`. Log and skip invalid rows."""
    sets = {}
    for row in parameter_sets.toLocalIterator():
        try:
            sets[row.param_id] = StrategyParams.from_record(row.asDict())
        except ValueError as exc:
            logger.warning("parameter set %s skipped: %s", row.param_id, exc)
    return dict(sorted(sets.items()))


def compute_sweep_trades(
    candles: DataFrame | Series,
    sets: dict[int, StrategyParams],
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Compute closed trades per parameter set: `param_id`, `symbol`, `entry_ts`, `exit_ts`, `pnl`.

    Candles are not replicated per set: each chunk computes change points for many sets at once, and
    only those rows reach the ledger. Identical sets are deduplicated, and sets with similar
    lookbacks are batched into one pass. Each pass writes its trades and releases its intermediate
    data, so there is no limit on the number of sets.
    """
    series = filter_tradable(candles)
    ids_by_params: dict[StrategyParams, list[int]] = {}
    for param_id, params in sets.items():
        if params.can_trigger:
            ids_by_params.setdefault(params, []).append(param_id)

    spark = series.rows.sparkSession
    if not ids_by_params:
        return create_small_df(spark, [], _TRADES)
    path = new_scratch_path(spark)
    for batch in batched(sorted(ids_by_params, key=lookback), _SETS_PER_PASS):
        ids = F.array(
            *(F.lit(ids_by_params[params]).cast("array<bigint>") for params in batch)
        )
        param_id = F.explode(ids[F.col("variant")]).alias("param_id")
        with staging_area(spark):
            ledger = build_ledger(_compute_change_points(series, batch), capital)
            trades = extract_closed_trades(ledger, capital, keys=("variant", "symbol"))
            param_trades = trades.select(
                param_id, "symbol", "entry_ts", "exit_ts", "pnl"
            )
            param_trades.write.mode("append").parquet(path)
    return spark.read.schema(_TRADES).parquet(path)


def summarize_sweep(
    candles: DataFrame | Series,
    sets: dict[int, StrategyParams],
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Summarize each parameter set across all symbols, including sets without trades."""
    return summarize_by_group(
        compute_sweep_trades(candles, sets, capital), "param_id", list(sets), capital
    )


def select_walk_forward_params(
    trades: DataFrame, candles: DataFrame, train_weeks: int = 4
) -> DataFrame:
    """Select a parameter set for each week with candles, given `compute_sweep_trades` output.

    Each week uses the set with the highest PnL over the preceding `train_weeks`. Training trades
    are attributed by exit time to avoid look-ahead bias. The trades that the selected set enters
    during the week are its out-of-sample result.
    """
    weekly = materialize(
        trades.withColumn("entry_week", week_start(F.col("entry_ts")))
        .withColumn("exit_week", week_start(F.col("exit_ts")))
        .groupBy("param_id", "entry_week", "exit_week")
        .agg(F.count("*").alias("trades"), F.sum("pnl").alias("pnl"))
    )
    train_results = (
        weekly.withColumn(
            "days_later", F.explode(F.lit([7 * (n + 1) for n in range(train_weeks)]))
        )
        .groupBy("param_id", F.date_add("exit_week", "days_later").alias("week_start"))
        .agg(F.sum("pnl").alias("train_pnl"))
    )
    test_results = weekly.groupBy(
        "param_id", F.col("entry_week").alias("week_start")
    ).agg(F.sum("trades").alias("test_trades"), F.sum("pnl").alias("test_pnl"))
    weeks = candles.select(
        week_start(F.col("timestamp")).alias("week_start")
    ).distinct()
    rank_order = [rounded(F.col("train_pnl"), 2).desc(), "param_id"]
    return (
        top_n_per_key(train_results, ["week_start"], rank_order, 1)
        .join(weeks, "week_start", "left_semi")
        .join(test_results, ["week_start", "param_id"], "left")
        .fillna(0, ["test_trades", "test_pnl"])
    )


def _compute_change_points(series: Series, sets: Sequence[StrategyParams]) -> Series:
    """Compute regime changes and entry signals per symbol and `variant` (an index into `sets`).

    Each chunk is padded with at most one chunk of preceding bars. Longer windows are precomputed
    and passed in as columns.
    """
    series = series.select(*SweepWork.candle_inputs)
    lookback_bars = max(map(lookback, sets))
    if (
        series.is_split
        and lookback_bars > (chunk_rows := get_chunk_rows(series.rows.sparkSession)) + 1
    ):
        long_windows = {
            window
            for params in sets
            for window in get_required_windows(params)
            if window[1] > chunk_rows
        }
        series = _with_rolling_windows(series, long_windows, chunk_rows)
        lookback_bars = chunk_rows + 1
    bars = series.bars_in_context(lookback_bars)
    passthrough_schema = bars.select(
        *series.partition, series.order, "close"
    ).schema.toNullable()
    schema = f"{passthrough_schema.toDDL()}, variant int, regime int, entry_signal int"
    signals = smooth_chunks(
        series, bars, SweepWork(sets, passthrough_schema.names, bars.columns), schema
    )
    return series.derive(signals, extra_keys=["variant"])


def _with_rolling_windows(
    series: Series, windows: set[tuple[str, int]], block_bars: int
) -> Series:
    close, change = F.col("close"), F.col("change")
    values = {
        "ticks": price_to_ticks(close),
        "close": close,
        "spread": F.col("high") - F.col("low"),
        "volume": F.col("volume"),
        "gain": (F.abs(change) + change) / 2,
        "loss": (F.abs(change) - change) / 2,
    }
    bars = series.bars_in_context(1).withColumn(
        "change", close - F.lag(close).over(series.window)
    )
    bars = bars.where(~F.col(IS_CONTEXT)).drop(IS_CONTEXT)
    indexed_bars = series.running_sums(bars, exclusive=True, bar_index=F.lit(1))
    return series.derive(
        with_long_windows(indexed_bars, values, windows, block_bars).drop("change")
    )
