"""Simulated fills and slippage for an external strategy's trades, using exchange prices."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.numbers import normalize_negative_zero
from chandlery.functions.times import timestamp_literal
from chandlery.operators.candles import coerce_numbers
from chandlery.operators.joins import union_frames
from chandlery.operators.series import Series
from chandlery.parameters import DEFAULT_CAPITAL
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import materialize

# Timestamps are reflected around this point to reverse their order. The value is arbitrary.
_TIME_REVERSAL_PIVOT = datetime(2020, 1, 1)


def find_next_open_fills(orders: DataFrame, candles: DataFrame) -> DataFrame:
    """Return `fill_ts` and `fill_price` for each distinct `symbol` and `timestamp` in `orders`.

    An order fills at the first strictly later bar with a positive open, with no time limit. Both
    columns are null if there is no such bar. `candles` is a typed table or the raw store.

    This forward as-of join is implemented as a union of orders and candles in reverse time order.
    Each order takes the nearest preceding bar in that order, including across chunk boundaries.
    """
    version = "row_id" if "row_id" in candles.columns else None
    bars = coerce_numbers(candles) if version else candles
    order_rows = (
        orders.select(*KEY_COLUMNS)
        .distinct()
        .selectExpr("*", "true AS is_order", "0L AS row_id")
    )
    events = union_frames(bars, order_rows)
    is_order = F.isnotnull("is_order")
    # Doubling the offsets leaves room to sort an order just before a bar with the same timestamp.
    reversed_ts = (
        timestamp_literal(_TIME_REVERSAL_PIVOT)
        - (F.col("timestamp") - timestamp_literal(_TIME_REVERSAL_PIVOT)) * 2
    )
    sort_key = F.when(
        is_order, reversed_ts - F.expr("INTERVAL 1 MICROSECOND")
    ).otherwise(reversed_ts)
    series = (
        Series.of(
            events.withColumn("rewound", sort_key), order="rewound", version=version
        )
        .select("timestamp", "open", "is_order")
        .where(is_order | (F.col("open") > 0))
    )
    bar = F.when(~is_order, F.struct("rewound", "timestamp", "open"))
    filled = series.running_maxima(series.bars(), fill=bar).where(is_order)
    return filled.selectExpr(
        *KEY_COLUMNS, "fill.timestamp AS fill_ts", "fill.open AS fill_price"
    )


def slippage(
    trades: DataFrame, candles: DataFrame, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Return closed trades with entry and exit fills, `filled_pnl` and `slippage` (the PnL lost).

    Fills do not affect trading decisions. Both metrics are null if either fill is missing.
    """
    trades = materialize(trades.select("symbol", "entry_ts", "exit_ts", "side", "pnl"))
    orders = trades.select(
        "symbol", F.explode(F.array("entry_ts", "exit_ts")).alias("timestamp")
    )
    fills = materialize(find_next_open_fills(orders, candles))
    filled = trades
    columns = list(trades.columns)
    for leg in ("entry", "exit"):
        join_keys = ["symbol", f"{leg}_ts"]
        fill_columns = [f"{leg}_fill_ts", f"{leg}_fill_price"]
        filled = filled.join(fills.toDF(*join_keys, *fill_columns), join_keys)
        columns += fill_columns

    entry_price = F.col("entry_fill_price")
    exit_price = F.col("exit_fill_price")
    filled_pnl = normalize_negative_zero(
        (exit_price - entry_price) * (float(capital) / entry_price) * F.col("side")
    )
    pnl_diff = F.col("pnl") - filled_pnl
    return filled.select(
        *columns, filled_pnl.alias("filled_pnl"), pnl_diff.alias("slippage")
    )
