"""Allocate a limited number of position slots across all symbols, first come, first served.

The choice of free slot does not affect which trades are accepted, so each takes the first one.
The first slot is then independent of the others: it goes to the earliest candidate, then to the
earliest that enters once that one has exited, and so on, forming a successor chain. Each further
slot is filled the same way from the candidates that the previous slots rejected.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.chains import traverse_from_zero
from chandlery.operators.ordering import top_n_per_key, with_running_totals
from chandlery.scratch import materialize, materialize_with_cleanup

_TRADE_KEY = ["symbol", "entry_ts"]


def allocate_trades(trades: DataFrame, num_slots: int = 5) -> DataFrame:
    """Flag the trades from `extract_all_trades` that fit within `num_slots` concurrent positions.

    Candidates are ordered by entry time, then symbol. A rejected trade is skipped entirely and its
    `pnl` is set to null. Only the first `num_slots` trades per entry time can be accepted, so the
    rest are rejected up front.
    """
    trades = materialize(trades.select(*_TRADE_KEY, "exit_ts", "pnl"))
    unallocated = candidates = materialize(
        top_n_per_key(trades.drop("pnl"), ["entry_ts"], ["symbol"], num_slots)
    )
    for _ in range(num_slots):
        unallocated = materialize_with_cleanup(
            trades.sparkSession, partial(_find_single_slot_rejections, unallocated)
        )

    accepted = candidates.join(unallocated, _TRADE_KEY, "left_anti").selectExpr(
        *_TRADE_KEY, "true AS accepted"
    )
    return trades.join(accepted, _TRADE_KEY, "left").select(
        *_TRADE_KEY,
        "exit_ts",
        F.isnotnull("accepted").alias("accepted"),
        F.when(F.col("accepted"), F.col("pnl")).alias("pnl"),
    )


def _find_single_slot_rejections(candidates: DataFrame) -> DataFrame:
    """Return the candidates left unallocated after filling one slot.

    A candidate's node ID is the number of entries before its entry, and its successor is the number
    before its exit. An exit frees the slot for an entry at the same timestamp. A position with no
    exit never frees it.
    """
    is_entry = F.col("is_entry")
    entries_before = F.col("entries_before")
    events = candidates.withColumn("is_entry", F.explode(F.lit([True, False])))
    event_ts = F.when(is_entry, F.col("entry_ts")).otherwise(F.col("exit_ts"))
    sort_keys = [event_ts.asc_nulls_last(), "is_entry", *_TRADE_KEY]
    edges = materialize(
        with_running_totals(
            events, sort_keys, exclusive=True, entries_before=is_entry.cast("int")
        )
        .groupBy(*candidates.columns)
        .agg(
            F.min(entries_before).alias("node"),
            F.max(entries_before).alias("successor"),
        )
    )
    allocated = traverse_from_zero(edges, candidates.count())
    return edges.join(allocated, "node", "left_anti").select(candidates.columns)
