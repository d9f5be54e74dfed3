"""Summary statistics for closed trades.

Inputs have a `pnl` column in which null means "no trade". Either a ledger or a list of trades is
therefore a valid input, and a group without trades still produces a row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns, alias_columns
from chandlery.functions.times import day_of
from chandlery.operators.joins import lookup
from chandlery.operators.runs import filter_valid_runs
from chandlery.parameters import DEFAULT_CAPITAL
from chandlery.session import create_small_df

_BPS_PER_UNIT = 10_000


def summary(
    trades: DataFrame, by: Sequence[str] = (), capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Compute final cash, trade count, win rate, average win and loss, risk-reward and expectancy.

    Break-even trades count as losses. With no trades, all metrics except cash and count are null.
    """
    return (
        trades.groupBy(*by)
        .agg(*alias_columns(_build_partial_aggregates()))
        .select(*by, *_build_summary_columns(F.lit(capital)))
    )


def summarize_by_group(
    trades: DataFrame, by: str, groups: Sequence, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Compute the `summary` per value of column `by`, including any `groups` without trades."""
    trades = trades.select(by, "pnl")
    schema = trades.schema.toNullable().toDDL()
    placeholders = create_small_df(
        trades.sparkSession, [(group, None) for group in groups], schema
    )
    return summary(trades.unionByName(placeholders), [by], capital)


def summarize_runs(runs: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute the `summary` of each run from trades simulated once with the default capital.

    A run aggregates over its symbols, counting duplicates each time. PnL is proportional to
    capital, so totals are scaled instead of recomputed. Runs with invalid capital are dropped.
    """
    capital = F.col("capital")
    agg_exprs = _build_partial_aggregates()
    run_symbols = filter_valid_runs(runs).select(
        "run_id", capital, F.explode_outer("symbols").alias("symbol")
    )
    return (
        lookup(
            run_symbols,
            trades.groupBy("symbol").agg(*alias_columns(agg_exprs)),
            how="left",
        )
        .groupBy("run_id", "capital")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in agg_exprs))
        .withColumns(
            {
                name: F.col(name) * (capital / DEFAULT_CAPITAL)
                for name in ("won", "lost")
            }
        )
        .select("run_id", "capital", *_build_summary_columns(capital))
    )


def compute_net_pnl(
    trades: DataFrame, levels_bps: Sequence[int] = (0, 5, 10, 25)
) -> DataFrame:
    """Compute net PnL per cost level, charged on each closed trade's entry and exit notional."""
    pnl = F.col("pnl")
    turnover = F.col("qty") * (F.col("entry_price") + F.col("exit_price"))
    per_level = []
    for cost_bps in levels_bps:
        cost = turnover * (cost_bps / _BPS_PER_UNIT)
        metrics = {
            "cost_bps": F.lit(cost_bps),
            "total_trades": F.count(pnl),
            "net_wins": F.count_if(pnl - cost > 0),
            "gross_pnl": _total(pnl),
            "total_cost": _total(cost),
            "net_pnl": _total(pnl - cost),
            "expectancy": F.avg(pnl - cost),
        }
        per_level.append(F.struct(*alias_columns(metrics)))
    return trades.agg(F.array(*per_level).alias("levels")).select(F.inline("levels"))


def compute_pnl_rollup(trades: DataFrame) -> DataFrame:
    """Aggregate realised PnL by symbol and month, by symbol, by month, by side and overall.

    Dimensions outside a row's grouping set are filled with `*`.
    """
    dimensions = ["symbol", "exit_month", "side"]
    by_symbol, by_month, by_side = (
        F.grouping(dimension) == 0 for dimension in dimensions
    )
    grain = (
        F.when(by_symbol & by_month, "symbol_month")
        .when(by_symbol, "symbol")
        .when(by_month, "month")
        .when(by_side, "side")
        .otherwise("total")
    )
    measures = {
        "total_trades": F.count("*"),
        "wins": F.count_if(F.col("pnl") > 0),
        "total_pnl": F.sum("pnl"),
    }
    return (
        trades.withColumn(
            "exit_month", F.date_format(day_of(F.col("exit_ts")), "yyyy-MM")
        )
        .withColumn("side", F.when(F.col("side") == 1, "long").otherwise("short"))
        .groupingSets(
            [["symbol", "exit_month"], ["symbol"], ["exit_month"], ["side"], []],
            *dimensions,
        )
        .agg(grain.alias("grain"), *alias_columns(measures))
        .where("total_trades > 0")
        .select("grain", *dimensions, *measures)
        .fillna("*", dimensions)
    )


def _total(value: Column) -> Column:
    return F.zeroifnull(F.sum(value))


def _build_partial_aggregates() -> Columns:
    """Build the aggregates that all summary metrics derive from. They can be summed over groups."""
    pnl = F.col("pnl")
    return {
        "total_trades": F.count(pnl),
        "wins": F.count_if(pnl > 0),
        "won": _total(F.when(pnl > 0, pnl)),
        "lost": _total(F.when(pnl < 0, -pnl)),
    }


def _build_summary_columns(capital: Column) -> list[Column]:
    """Build the summary columns from the output of `_build_partial_aggregates`."""
    count, wins, gross_profit, gross_loss = map(
        F.col, ("total_trades", "wins", "won", "lost")
    )
    avg_win = F.zeroifnull(F.try_divide(gross_profit, wins))
    avg_loss = F.zeroifnull(F.try_divide(gross_loss, count - wins))
    metrics = {
        "win_rate": wins / count,
        "avg_win": avg_win,
        "avg_loss": avg_loss,
        "risk_reward": F.coalesce(F.try_divide(avg_win, avg_loss), F.lit(math.inf)),
        "expectancy": (gross_profit - gross_loss) / count,
    }
    nullable_metrics = {
        name: F.when(count > 0, value) for name, value in metrics.items()
    }
    return alias_columns(
        {
            "final_cash": capital + (gross_profit - gross_loss),
            "total_trades": count,
            **nullable_metrics,
        }
    )
