"""Backtest runs, in which one account trades a list of symbols in sequence, one leg at a time.

Profit is proportional to capital and every leg starts with no open position, so each symbol is
backtested once, and a run only scales and offsets that symbol's equity curve.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.columns import alias_columns
from chandlery.functions.numbers import finite_or_null
from chandlery.functions.times import day_of
from chandlery.functions.windows import preceding_window
from chandlery.operators.joins import lookup
from chandlery.parameters import DEFAULT_CAPITAL
from chandlery.scratch import materialize

# Salting spreads each symbol's legs across up to this many tasks.
_NUM_SALTS = 64


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with finite, positive `capital`, after filling nulls with the default."""
    with_defaults = runs.withColumn(
        "capital", F.coalesce("capital", F.lit(DEFAULT_CAPITAL))
    )
    return with_defaults.where(finite_or_null(F.col("capital")) > 0)


def build_run_legs(
    runs: DataFrame, trades: DataFrame, traded_with: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Return `run_id`, 1-based `place`, `symbol`, `opening_cash` and `scale` per leg of valid runs.

    `trades` holds the `pnl` each symbol realised with `traded_with` as capital. Null and unknown
    symbols keep their list position but produce no leg. A repeated symbol produces another leg.
    """
    run_symbols = filter_valid_runs(runs).select(
        "*", F.posexplode("symbols").alias("index", "symbol")
    )
    symbol_pnl = trades.groupBy("symbol").agg(F.sum("pnl").alias("result"))
    scale = F.col("capital") / traded_with
    preceding_legs = preceding_window(Window.partitionBy("run_id").orderBy("index"))
    prior_pnl = F.zeroifnull(F.sum(F.col("result") * scale).over(preceding_legs))
    return lookup(run_symbols, symbol_pnl).select(
        "run_id",
        (F.col("index") + 1).alias("place"),
        "symbol",
        (F.col("capital") + prior_pnl).alias("opening_cash"),
        scale.alias("scale"),
    )


def compute_daily_curves(runs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each leg's daily bar count and minimum, maximum and closing value.

    `accounts` must have been backtested with the default capital. Bars are aggregated by day before
    the join with runs, so a symbol's bars are read once regardless of how many runs include it.
    """
    profit = F.col("realised") + F.col("unrealised")
    profit_aggs = {
        "low": F.min(profit),
        "high": F.max(profit),
        "last": F.max_by(profit, "timestamp"),
    }
    daily_stats = materialize(
        accounts.groupBy("symbol", day_of(F.col("timestamp")).alias("bar_date")).agg(
            F.count("*").alias("bar_count"),
            F.sum("pnl").alias("pnl"),
            *alias_columns(profit_aggs),
        )
    )
    salt = F.pmod(F.xxhash64("run_id", "place"), F.lit(_NUM_SALTS))
    salted_legs = materialize(
        build_run_legs(runs, daily_stats).withColumn("salt", salt)
    )
    value_cols = {
        f"{name}_value": F.expr(f"opening_cash + {name} * scale")
        for name in profit_aggs
    }
    return (
        daily_stats.join(salted_legs.select("symbol", "salt").distinct(), "symbol")
        .join(salted_legs, ["symbol", "salt"])
        .withColumns(value_cols)
        .select(
            "run_id",
            "place",
            "bar_date",
            "symbol",
            "opening_cash",
            "bar_count",
            *value_cols,
        )
    )
