"""Rolling windows longer than a chunk, computed without replicating the bars they span.

Bars are split into fixed-size blocks. A long window then consists of a suffix of one block, some
full blocks and a prefix of the current bar's block. These three partial aggregates are merged
rather than subtracted from running totals, so an outlier affects only the windows that contain it.
"""

import math
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns, alias_columns
from chandlery.functions.windows import so_far
from chandlery.scratch import materialize

_BAR_KEY = ["symbol", "bar_index"]


def with_long_windows(
    bars: DataFrame,
    values: Columns,
    windows: Collection[tuple[str, int]],
    block_bars: int,
) -> DataFrame:
    """Add `<value>_<length>_total`, `_mean` and `_deviation` for each (value, length) in `windows`.

    `bars` must have a contiguous `bar_index` per symbol, and every length must exceed `block_bars`.
    Incomplete windows yield null, and windows with a missing value yield NaN. A constant window
    has a standard deviation of exactly 0.
    """
    values = {name: F.coalesce(values[name], F.lit(math.nan)) for name, _ in windows}
    block_window = Window.partitionBy("symbol", "block")
    partial_aggs = {
        f"{name}_{part}": _summarize_window(
            value, so_far(block_window.orderBy(direction("bar_index")))
        )
        for name, value in values.items()
        for part, direction in (("head", F.asc), ("tail", F.desc))
    }
    block_cols = {
        "block": F.expr(f"bar_index div {block_bars}"),
        "place": bars.bar_index % block_bars,
    }
    result = blocked_bars = materialize(
        bars.withColumns(block_cols).withColumns(partial_aggs)
    )

    for length in sorted({length for _, length in windows}):
        names = sorted(
            {name for name, window_length in windows if window_length == length}
        )
        result = result.join(
            _summarize_window_prefixes(blocked_bars, names, length, block_bars),
            _BAR_KEY,
            "left",
        )
        for name in names:
            summary = _merge_summaries(F.col(f"{name}_earlier"), F.col(f"{name}_head"))
            result = result.withColumn("whole", summary).withColumns(
                _build_statistic_columns(name, length)
            )
        result = result.drop("whole", *(f"{name}_earlier" for name in names))
    return result.drop(*block_cols, *partial_aggs)


def _summarize_window_prefixes(
    blocked_bars: DataFrame, names: list[str], length: int, block_bars: int
) -> DataFrame:
    """Summarize the window starting at each bar, excluding its final block, keyed by its last bar.

    Depending on its start offset within a block, a window may span one extra full block.
    """
    min_full_blocks = (length - 1) // block_bars - 1
    has_extra_block = F.col("place") + (length - 1) % block_bars >= block_bars
    window = Window.partitionBy("symbol").orderBy("block")
    block_aggs, prefix_aggs = {}, {}
    for name in names:
        tail = F.col(f"{name}_tail")
        block_aggs[f"{name}_more"] = _pool_block_summaries(
            tail, window.rowsBetween(1, min_full_blocks + 1)
        )
        base_summaries = []
        if min_full_blocks:
            block_aggs[f"{name}_fewer"] = _pool_block_summaries(
                tail, window.rowsBetween(1, min_full_blocks)
            )
            base_summaries = [F.col(f"{name}_fewer")]
        with_extra_block = F.when(
            has_extra_block, _merge_summaries(tail, F.col(f"{name}_more"))
        )
        prefix_aggs[f"{name}_earlier"] = with_extra_block.otherwise(
            reduce(_merge_summaries, base_summaries, tail)
        )
    blocks = blocked_bars.where("place = 0").select(
        "symbol", "block", *alias_columns(block_aggs)
    )
    last_bar = (F.col("bar_index") + (length - 1)).alias("bar_index")
    return blocked_bars.join(blocks, ["symbol", "block"]).select(
        "symbol", last_bar, *alias_columns(prefix_aggs)
    )


def _summarize_window(value: Column, frame: WindowSpec) -> Column:
    count = F.count("*").over(frame)
    return _to_struct(
        count=count,
        total=F.sum(value).over(frame),
        scatter=count * F.var_pop(value).over(frame),
        least=F.min(value).over(frame),
        greatest=F.max(value).over(frame),
    )


def _pool_block_summaries(block: Column, frame: WindowSpec) -> Column:
    """Combine the summaries of the equal-sized blocks in `frame`."""
    count = F.sum(block["count"]).over(frame)
    between_sum_squares = count * F.var_pop(_mean(block)).over(frame)
    return _to_struct(
        count=count,
        total=F.sum(block["total"]).over(frame),
        scatter=F.sum(block["scatter"]).over(frame) + between_sum_squares,
        least=F.min(block["least"]).over(frame),
        greatest=F.max(block["greatest"]).over(frame),
    )


def _merge_summaries(a: Column, b: Column) -> Column:
    count = a["count"] + b["count"]
    between_sum_squares = (_mean(a) - _mean(b)) ** 2 * a["count"] * b["count"] / count
    return _to_struct(
        count=count,
        total=a["total"] + b["total"],
        scatter=a["scatter"] + b["scatter"] + between_sum_squares,
        least=F.least(a["least"], b["least"]),
        greatest=F.greatest(a["greatest"], b["greatest"]),
    )


def _build_statistic_columns(name: str, length: int) -> Columns:
    summary = F.when(F.col("whole.count") == length, F.col("whole"))
    is_constant = summary["least"] == summary["greatest"]
    statistics = {
        "total": F.when(is_constant, summary["least"] * length).otherwise(
            summary["total"]
        ),
        "mean": F.when(is_constant, summary["least"]).otherwise(_mean(summary)),
        "deviation": F.when(is_constant, 0.0).otherwise(
            F.sqrt(summary["scatter"] / (length - 1))
        ),
    }
    return {
        f"{name}_{length}_{statistic}": value for statistic, value in statistics.items()
    }


def _mean(summary: Column) -> Column:
    return summary["total"] / summary["count"]


def _to_struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(fields))
