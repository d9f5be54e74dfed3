"""Value at risk by historical simulation: apply recent daily returns to current positions.

Positions are never joined to scenarios. A per-symbol window over days collects recent returns,
and losses are partially aggregated by day and scenario before the shuffle. Window and group sizes
are therefore bounded by the number of days, regardless of the number of symbols and bars.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.operators.candles import get_daily_last_rows
from chandlery.operators.joins import union_frames
from chandlery.schema import KEY_COLUMNS
from chandlery.scratch import materialize

_RETURN_SCHEMA = "struct<day: int, change: double>"


def value_at_risk(
    ledger: DataFrame, confidence: float = 0.95, window_days: int = 90
) -> DataFrame:
    """Compute the one-day risk of all positions open at the end of each day that has a bar.

    `ledger` must contain at least each symbol's last bar of each day. Returns are close-to-close
    between consecutive calendar days, and a scenario is a day with at least one return. A position
    is valued at its latest close, even after its symbol has stopped trading, and has zero loss in
    scenarios where its symbol has no return.

    The tail is the worst `1 - confidence` fraction of the `scenario_count` scenarios in the last
    `window_days`, rounded up. `value_at_risk` is its minimum loss and `expected_shortfall` its
    mean; both are null without scenarios. `next_loss` is the following day's actual loss, if that
    day is a scenario, and should exceed the value at risk at a rate close to the tail fraction.
    """
    if not (0 < confidence < 1 and window_days > 0):
        raise ValueError(
            "confidence must lie between 0 and 1, and window_days be positive"
        )
    daily_returns = _compute_daily_returns(ledger)
    day = F.col("day")
    scenario = F.col("scenario")
    valuation_day = F.explode(F.sequence(day - 1, day + (window_days - 1))).alias("day")
    scenario_days = daily_returns.where("change IS NOT NULL").select(day).distinct()
    scenario_losses = (
        union_frames(
            daily_returns.selectExpr("day", "true AS has_bar"),
            scenario_days.select(valuation_day, day.alias("scenario")),
            _compute_scenario_losses(daily_returns, window_days),
        )
        .groupBy(day, scenario)
        .agg(
            F.zeroifnull(F.sum("loss")).alias("loss"),
            F.count("exposure").alias("positions"),
            F.bool_or("has_bar").alias("has_bar"),
        )
    )

    tail_fraction = 1 - Fraction(confidence).limit_denominator(10**6)
    scenario_count = F.size("losses").cast("long")
    tail_size = F.nullifzero(
        F.ceil(
            scenario_count * tail_fraction.numerator / tail_fraction.denominator
        ).cast("int")
    )
    tail_total = F.aggregate(
        F.slice("losses", 1, tail_size), F.lit(0.0), lambda acc, x: acc + x
    )
    past_losses = F.collect_list(F.when(scenario <= day, F.col("loss")))
    return (
        scenario_losses.groupBy(day)
        .agg(
            F.bool_or("has_bar").alias("has_bar"),
            F.max(F.when(scenario.isNull(), F.col("positions"))).alias(
                "open_positions"
            ),
            F.sort_array(past_losses, asc=False).alias("losses"),
            F.max(F.when(scenario > day, F.col("loss"))).alias("next_loss"),
        )
        .where("has_bar")
        .select(
            F.date_from_unix_date(day).alias("bar_date"),
            "open_positions",
            scenario_count.alias("scenario_count"),
            F.get("losses", tail_size - 1).alias("value_at_risk"),
            (tail_total / tail_size).alias("expected_shortfall"),
            "next_loss",
        )
    )


def _compute_daily_returns(ledger: DataFrame) -> DataFrame:
    """Compute the return (`change`), any `exposure` and `next_day` per symbol and day with a bar."""
    window = Window.partitionBy("symbol").orderBy("day")
    day = F.col("day")
    daily_return = F.col("close") / F.lag("close").over(window) - 1
    return materialize(
        get_daily_last_rows(ledger.select(*KEY_COLUMNS, "close", "position", "qty"))
        .withColumn("day", F.unix_date("bar_date"))
        .select(
            "symbol",
            day,
            F.when(F.lag(day).over(window) == day - 1, daily_return).alias("change"),
            F.when(F.col("position") != 0, F.expr("position * qty * close")).alias(
                "exposure"
            ),
            F.lead(day).over(window).alias("next_day"),
        )
    )


def _compute_scenario_losses(daily_returns: DataFrame, window_days: int) -> DataFrame:
    """Return one loss per open position, day and return in the scenario window.

    Each position and day also gets one row with a null scenario.
    """
    (last_day,) = daily_returns.agg(F.max("day")).first()
    held_until = F.coalesce(F.col("next_day") - 1, F.lit(last_day))
    end_day = F.when(F.isnull("exposure"), F.col("day")).otherwise(held_until)
    scenario_window = (
        Window.partitionBy("symbol").orderBy("day").rangeBetween(1 - window_days, 1)
    )
    has_return = (F.col("days_idle") == 0) & F.isnotnull("change")
    returns = F.collect_list(F.when(has_return, F.struct("day", "change"))).over(
        scenario_window
    )
    exploded_days = F.posexplode(F.sequence("day", end_day)).alias("days_idle", "day")
    return (
        daily_returns.select("symbol", "change", "exposure", exploded_days)
        .withColumn("returns", returns)
        .where("exposure IS NOT NULL")
        .withColumn(
            "past",
            F.explode(F.array_append("returns", F.lit(None).cast(_RETURN_SCHEMA))),
        )
        .selectExpr(
            "day", "exposure", "past.day AS scenario", "-exposure * past.change AS loss"
        )
    )
