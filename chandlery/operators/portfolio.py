"""Portfolio-level equity and exposure across all symbols' accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.windows import whole
from chandlery.operators.candles import get_daily_last_rows
from chandlery.operators.joins import lookup
from chandlery.operators.ordering import with_running_totals
from chandlery.parameters import DEFAULT_CAPITAL
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import materialize


def chained_equity(
    accounts: DataFrame, capital: float = DEFAULT_CAPITAL, first: Sequence[str] = ()
) -> DataFrame:
    """Compute the equity curve of one account trading the symbols in sequence, carrying cash over.

    Symbols in `first` are traded in that order, followed by the rest sorted by name. A symbol's
    `opening_cash` is the capital plus the realised PnL of all preceding symbols. Unrealised PnL
    from positions left open is not carried over.
    """
    priority = F.array_position(
        F.lit(list(first)).cast("array<string>"), F.col("symbol")
    )
    symbol_order = [F.nullifzero(priority).asc_nulls_last(), "symbol"]
    curves = materialize(
        accounts.selectExpr(*KEY_COLUMNS, "pnl", "realised + unrealised AS own_profit")
    )
    symbol_pnl = curves.groupBy("symbol").agg(
        F.zeroifnull(F.sum("pnl")).alias("result")
    )
    prior_pnl = with_running_totals(
        symbol_pnl, symbol_order, exclusive=True, carried=F.col("result")
    )
    opening_balances = prior_pnl.select(
        "symbol", (F.col("carried") + capital).alias("opening_cash")
    )
    return lookup(curves, opening_balances).selectExpr(
        *KEY_COLUMNS, "opening_cash", "opening_cash + own_profit AS value"
    )


def compute_daily_equity(
    accounts: DataFrame, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Compute total end-of-day equity for each day on which any symbol has a bar.

    An account is included from its first day, and its value is forward-filled on days without bars.
    Each day is summed independently, so an outlier cannot affect later totals. Window partitions
    hold at most one row per day.
    """
    daily_values = materialize(
        get_daily_last_rows(accounts.select(*KEY_COLUMNS, "value"))
    )
    date_window = Window.orderBy("bar_date")
    calendar_cols = {
        "day": F.row_number().over(date_window),
        "days": F.count("*").over(whole(date_window)),
    }
    calendar = daily_values.select("bar_date").distinct().withColumns(calendar_cols)
    next_active_day = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    totals = (
        lookup(daily_values, calendar, ["bar_date"])
        .withColumn("until", F.coalesce(next_active_day - 1, "days"))
        .select(
            "value", F.posexplode(F.sequence("day", "until")).alias("days_idle", "day")
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("symbol_count"),
            F.count_if(F.col("days_idle") == 0).alias("active_symbols"),
            F.sum("value").alias("total_value"),
            F.sum(F.col("value") - capital).alias("total_pnl"),
        )
    )
    return calendar.join(totals, "day").drop(*calendar_cols)


def exposure(ledger: DataFrame, capital: float = DEFAULT_CAPITAL) -> DataFrame:
    """Compute entries, exits, open positions and committed capital at each trade timestamp."""

    def count_net_opened(side: int) -> Column:
        is_open = F.col("position") == side
        was_open = F.col("previous_position") == side
        return F.count_if(is_open) - F.count_if(was_open)

    position_changes = (
        ledger.where("is_entry OR is_exit")
        .groupBy("timestamp")
        .agg(
            F.count_if("is_entry").alias("entries"),
            F.count_if("is_exit").alias("exits"),
            count_net_opened(1).alias("more_long"),
            count_net_opened(-1).alias("more_short"),
        )
    )
    totals = with_running_totals(
        position_changes,
        ["timestamp"],
        open_long=F.col("more_long"),
        open_short=F.col("more_short"),
    )
    committed = (F.col("open_long") + F.col("open_short")) * float(capital)
    return totals.drop("more_long", "more_short").withColumn("committed", committed)
