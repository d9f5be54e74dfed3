"""Derive positions, trades and equity from any strategy's regimes and entry signals.

A flat account enters on the regime's side when the entry signal equals the regime. It exits on
the first bar of the opposite regime and never re-enters on that bar. Fills are at the close,
and every position is sized by the starting capital.

The rules are sequential, but can be computed with window functions. Two kinds of bar determine the
position regardless of prior state: a signal without a regime change leaves it open, and a regime
change without a signal leaves it flat. Between such bars every regime change has a signal, and so
toggles between open and flat. The account is therefore open in one regime and flat in the other,
and the latest determining bar identifies which.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import alias_columns
from chandlery.functions.numbers import normalize_negative_zero
from chandlery.functions.windows import preceding_window, so_far
from chandlery.operators.candles import filter_tradable
from chandlery.operators.chunking import filter_chunked_series
from chandlery.operators.joins import union_frames
from chandlery.operators.series import Series
from chandlery.parameters import DEFAULT_CAPITAL
from chandlery.scratch import materialize

# Columns required for trade accounting, in addition to the key and timestamp.
SIGNAL_COLUMNS = ("close", "regime", "entry_signal")

_POSITION_STATE_COLUMNS = ("position", "entry_ts", "entry_price")
_RUNNING_TOTAL_COLUMNS = ("total_trades", "realised")
_POSITION_VALUES = (-1, 0, 1)


def get_latest_feed_signals(feed: DataFrame) -> Series:
    """Return the latest signal for each tradable bar in an external strategy's feed."""
    return filter_tradable(Series.of(feed, version="signal_id"))


def filter_change_points(signals: DataFrame | Series) -> Series:
    """Keep each series' first bar, regime changes and signals. The resulting trades are the same."""
    series = Series.of(signals)
    bars = _normalize_regime(series.bars()).select(
        *series.partition, series.order, *SIGNAL_COLUMNS
    )
    return series.derive(_filter_regime_changes_and_signals(bars, series.window))


def build_ledger(
    signals: DataFrame | Series, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Simulate trading on `signals`, tradable bars with `close`, `regime` and `entry_signal`.

    Any regime other than 1 is treated as -1. Keeps the input columns and adds:

    * `previous_position` and `position`: the side held before and after the bar (1, -1 or 0);
    * `is_entry` and `is_exit`;
    * `entry_ts`, `entry_price` and `qty` of the latest entry, if there was one;
    * `pnl`, on exit bars only, and `unrealised`, the open position's PnL at this close.
    """
    return _simulate_trades(Series.of(signals), capital, with_totals=False).drop(
        "opening", "is_carried"
    )


def accounts(
    signals: DataFrame | Series, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Build the ledger with running `total_trades`, `realised`, `cash` and `value` per series."""
    series = Series.of(signals)

    def chunk_running_sum(value: Column) -> Column:
        return F.zeroifnull(F.sum(value).over(so_far(series.window)))

    # Sum PnL in the same order as `_compute_chunk_initial_states`, so that cash does not drift at
    # chunk boundaries.
    carried_pnl = chunk_running_sum(F.when(F.col("is_carried"), F.col("pnl")))
    chunk_pnl = chunk_running_sum(F.when(~F.col("is_carried"), F.col("pnl")))
    deltas = {
        "total_trades": chunk_running_sum(F.col("is_exit").cast("int")),
        "realised": carried_pnl + chunk_pnl,
    }
    totals = {
        name: F.zeroifnull(f"opening.{name}") + delta for name, delta in deltas.items()
    }
    cash = F.col("realised") + capital
    return (
        _simulate_trades(series, capital, with_totals=True)
        .withColumns(totals)
        .drop("opening", "is_carried")
        .withColumns({"cash": cash, "value": cash + F.col("unrealised")})
    )


def to_holdings(ledger: DataFrame) -> DataFrame:
    """Set `entry_price` and `qty` to 0 when flat, so they describe only the open position."""
    is_flat = F.col("position") == 0
    return ledger.withColumns(
        {
            name: F.when(is_flat, 0.0).otherwise(F.col(name))
            for name in ("entry_price", "qty")
        }
    )


def extract_closed_trades(
    ledger: DataFrame,
    capital: float = DEFAULT_CAPITAL,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Return one row per round-trip trade, with its PnL and return on capital."""
    return ledger.where("is_exit").select(
        *keys,
        "entry_ts",
        F.col("previous_position").alias("side"),
        "entry_price",
        F.col("timestamp").alias("exit_ts"),
        F.col("close").alias("exit_price"),
        "qty",
        "pnl",
        (F.col("pnl") / capital).alias("trade_return"),
    )


def extract_all_trades(
    ledger: DataFrame, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Return one row per position opened. The exit columns are null while it is still open."""
    is_exit = F.col("is_exit")
    return (
        ledger.where("is_entry OR is_exit")
        .withColumn("side", F.col("position") + F.col("previous_position"))
        .groupBy("symbol", "entry_ts", "side", "entry_price", "qty")
        .agg(
            F.max(F.when(is_exit, F.col("timestamp"))).alias("exit_ts"),
            F.max(F.when(is_exit, F.col("close"))).alias("exit_price"),
            F.max("pnl").alias("pnl"),
            (F.max("pnl") / capital).alias("trade_return"),
        )
    )


def trade_log(ledger: DataFrame) -> DataFrame:
    """Return one row per `buy`, `short`, `sell` or `cover`, with `qty` on entry and `pnl` on exit."""
    action = (
        F.when(F.col("position") == 1, "buy")
        .when(F.col("position") == -1, "short")
        .when(F.col("previous_position") == 1, "sell")
        .otherwise("cover")
    )
    return ledger.where("is_entry OR is_exit").select(
        "symbol",
        "timestamp",
        action.alias("action"),
        F.col("close").alias("price"),
        F.when(F.col("is_entry"), F.col("qty")).alias("qty"),
        "pnl",
    )


def _simulate_trades(series: Series, capital: float, with_totals: bool) -> DataFrame:
    """Build the ledger, including the internal `opening` and `is_carried` columns.

    `opening` is the chunk's initial state, and `is_carried` flags bars whose entry comes from it.
    """
    bars = _normalize_regime(series.bars())
    total_columns = _RUNNING_TOTAL_COLUMNS if with_totals else ()
    initial_states = series.saved(
        F.struct(*_POSITION_STATE_COLUMNS, *total_columns).alias("opening")
    )
    if series.is_split:
        initial_states = union_frames(
            materialize(
                _compute_chunk_initial_states(series, bars, capital, with_totals)
            ),
            initial_states,
        )
    if initial_states is None:
        bars = bars.withColumn(
            "opening", _build_state_without_entry(F.lit(0), *total_columns)
        )
    else:
        bars = bars.join(initial_states, series.partition, "left")

    position = F.col("position")
    unrealised_pnl = _compute_pnl(
        position, F.col("entry_price"), F.col("close"), capital
    )
    accounting_columns = {
        "qty": float(capital) / F.col("entry_price"),
        "pnl": _compute_exit_pnl(capital),
        "unrealised": F.when(position == 0, 0.0).otherwise(unrealised_pnl),
    }
    return _track_positions(bars, series.window).withColumns(accounting_columns)


def _compute_pnl(
    side: Column, entry_price: Column, price: Column, capital: float
) -> Column:
    return normalize_negative_zero(
        (price - entry_price) * (float(capital) / entry_price) * side
    )


def _compute_exit_pnl(capital: float) -> Column:
    side, entry_price, close = map(F.col, ("previous_position", "entry_price", "close"))
    return F.when(F.col("is_exit"), _compute_pnl(side, entry_price, close, capital))


def _normalize_regime(signals: DataFrame) -> DataFrame:
    return signals.withColumn("regime", F.when(F.col("regime") == 1, 1).otherwise(-1))


def _filter_regime_changes_and_signals(bars: DataFrame, along: WindowSpec) -> DataFrame:
    is_same_regime = F.col("regime").eqNullSafe(F.lag("regime").over(along))
    flagged = bars.withColumn("continues", is_same_regime)
    return flagged.where("NOT continues OR entry_signal = regime").drop("continues")


def _build_state_without_entry(position: Column, *total_columns: str) -> Column:
    """Build a position state struct with null entry fields and `total_columns` set to 0."""
    return F.struct(
        position.alias("position"),
        F.lit(None).cast("timestamp_ntz").alias("entry_ts"),
        F.lit(None).cast("double").alias("entry_price"),
        *(F.lit(0).alias(name) for name in total_columns),
    )


def _with_positions(
    steps: DataFrame, along: WindowSpec, leaves_open: Column, held_at_first: Column
) -> DataFrame:
    """Add `position` and `previous_position`.

    `leaves_open` is null unless the row determines the position independently of earlier rows.
    """
    regime = F.col("regime")
    previous_regime = F.col("previous_regime")
    implied_open_regime = F.when(leaves_open, regime).when(~leaves_open, -regime)
    open_regime = F.last(implied_open_regime, ignorenulls=True)
    return steps.withColumns(
        {
            "position": F.when(
                open_regime.over(so_far(along)) == regime, regime
            ).otherwise(0),
            "previous_position": F.when(previous_regime.isNull(), held_at_first)
            .when(
                open_regime.over(preceding_window(along)) == previous_regime,
                previous_regime,
            )
            .otherwise(0),
        }
    )


def _track_positions(bars: DataFrame, along: WindowSpec) -> DataFrame:
    """Compute positions and entries within each chunk, starting from its `opening` state."""
    regime = F.col("regime")
    previous_regime = F.col("previous_regime")
    initial_position = F.zeroifnull("opening.position")
    has_signal = F.col("entry_signal").eqNullSafe(regime)
    is_open_after_first_bar = F.when(initial_position == 0, has_signal).otherwise(
        initial_position == regime
    )
    determines_position = has_signal == (regime == previous_regime)
    leaves_open = F.when(previous_regime.isNull(), is_open_after_first_bar).when(
        determines_position, has_signal
    )

    was_flat = F.col("previous_position") == 0
    is_flat = F.col("position") == 0
    latest_entry = {}
    for name, source in (("entry_ts", "timestamp"), ("entry_price", "close")):
        latest_in_chunk = F.last(
            F.when(F.col("is_entry"), F.col(source)), ignorenulls=True
        )
        latest_entry[name] = F.coalesce(
            latest_in_chunk.over(so_far(along)), f"opening.{name}"
        )
    latest_entry["is_carried"] = ~F.max("is_entry").over(so_far(along))
    return (
        bars.withColumn("previous_regime", F.lag("regime").over(along))
        .transform(_with_positions, along, leaves_open, initial_position)
        .drop("previous_regime")
        .withColumns({"is_entry": was_flat & ~is_flat, "is_exit": is_flat & ~was_flat})
        .withColumns(latest_entry)
    )


def _outcomes(
    series: Series, bars: DataFrame, capital: float, with_totals: bool
) -> DataFrame:
    """Compute the last `regime` and possible final states of each chunk in a chunked series.

    `closings` holds one final state for each of the three initial positions. With totals, a state
    also has the chunk's trade count and the PnL of trades opened within the chunk. If the chunk
    closes a carried-over position, `carried_exit` is the exit price.
    """
    timestamp = F.col(series.order)
    is_exit = F.col("is_exit")
    final_state = {name: F.max_by(name, timestamp) for name in _POSITION_STATE_COLUMNS}
    saved_state = {name: F.col(name) for name in _POSITION_STATE_COLUMNS}
    if with_totals:
        final_state |= {
            "total_trades": F.count_if(is_exit),
            "realised": F.zeroifnull(F.sum(_compute_exit_pnl(capital))),
            "carried_exit": F.max(
                F.when(is_exit & F.col("is_carried"), F.col("close"))
            ),
        }
        saved_state |= {name: F.col(name) for name in _RUNNING_TOTAL_COLUMNS}
        saved_state["carried_exit"] = F.lit(None).cast("double")

    states_by_trial = [
        F.first(F.expr(f"if(trial = {position}, closing, null)"), True)
        for position in _POSITION_VALUES
    ]
    chunks = (
        _filter_regime_changes_and_signals(filter_chunked_series(bars), series.window)
        .withColumn("trial", F.explode(F.lit(list(_POSITION_VALUES))))
        .withColumn("opening", _build_state_without_entry(F.col("trial")))
        .transform(
            _track_positions, series.window.partitionBy(*series.partition, "trial")
        )
        .groupBy(*series.partition, "trial")
        .agg(
            F.max_by("regime", timestamp).alias("regime"),
            F.struct(*alias_columns(final_state)).alias("closing"),
        )
        .groupBy(*series.partition)
        .agg(
            F.first("regime").alias("regime"),
            F.array(*states_by_trial).alias("closings"),
        )
    )
    saved_final_states = F.array_repeat(
        F.struct(*alias_columns(saved_state)), len(_POSITION_VALUES)
    ).alias("closings")
    return union_frames(
        chunks, series.saved(F.col("position").alias("regime"), saved_final_states)
    )


def _compute_chunk_initial_states(
    series: Series, bars: DataFrame, capital: float, with_totals: bool
) -> DataFrame:
    """Compute the initial position state and running totals of each chunk in a chunked series.

    A chunk that ends in the same position whether it starts flat or open determines the position,
    just as a single bar can. The initial position then selects the chunk's actual outcome, so the
    totals need no second pass over the bars.
    """

    def get_final_state(position: Column | int) -> Column:
        return F.col("closings")[position + 1]

    window = series.chunk_window
    preceding_chunks = preceding_window(window)
    initial_position = F.col("previous_position")
    state_from_flat = get_final_state(0)
    state_from_open = get_final_state(F.zeroifnull("previous_regime"))
    leaves_open = F.when(
        state_from_flat.position == state_from_open.position,
        state_from_flat.position != 0,
    )
    final_state = get_final_state(initial_position)
    entry_columns = {
        name: F.last(final_state[name], ignorenulls=True).over(preceding_chunks)
        for name in _POSITION_STATE_COLUMNS[1:]
    }

    totals = {}
    if with_totals:
        carried_pnl = F.zeroifnull(
            _compute_pnl(
                initial_position,
                F.col("entry_price"),
                final_state.carried_exit,
                capital,
            )
        )
        deltas = {
            "total_trades": final_state.total_trades,
            "realised": carried_pnl + final_state.realised,
        }
        totals = {
            name: F.sum(delta).over(preceding_chunks) for name, delta in deltas.items()
        }
    initial_state = F.struct(
        initial_position.alias("position"), *entry_columns, *alias_columns(totals)
    )
    return filter_chunked_series(
        _outcomes(series, bars, capital, with_totals)
        .withColumn("previous_regime", F.lag("regime").over(window))
        .transform(_with_positions, window, leaves_open, F.lit(0))
        .withColumns(entry_columns)
        .select(*series.partition, initial_state.alias("opening"))
    )
