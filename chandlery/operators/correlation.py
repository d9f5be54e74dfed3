"""Pairwise correlation of the symbols' hourly returns.

An exact result must compare every pair of symbols, but the pairs need not be materialized as rows.
Symbols are partitioned into panels, and each task runs a tiled matrix multiplication of two panels,
emitting only each symbol's top peers or one edge per symbol. Bars of any interval are first
aggregated to one value per hour, so the date range bounds the length of a symbol's vector.

A vector is shuffled once for each panel it is paired with. There are just enough panels to give
every core a pair, so shuffle size grows linearly with the symbol count until a panel fills a task's
memory. A task keeps only the first panel of its pair in memory and streams the second tile by tile.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.numbers import finite_or_null, rounded
from chandlery.functions.times import epoch_hour
from chandlery.kernels.correlation import (
    Tile,
    select_top_peers,
    correlate,
    build_spanning_edges,
)
from chandlery.operators.candles import filter_tradable
from chandlery.operators.components import find_component_roots
from chandlery.operators.joins import lookup
from chandlery.operators.ordering import top_n_per_key, with_running_totals
from chandlery.operators.series import Series
from chandlery.scratch import materialize
from chandlery.session import arrow_batches_of, cores

# Maximum symbols per tile, which bounds the size of each matrix multiplication.
TILE_SYMBOLS = 512
# Approximate limits on the number of returns and tiles per panel.
_PANEL_RETURNS, _PANEL_TILES = 8_000_000, 16
# Returns per tile. Long histories reach this limit before the symbol limit.
_TILE_RETURNS = 1_000_000
# Each row is a symbol's full history, so a default-sized Arrow batch would hold much of a panel.
_BATCH_BYTES = 2 * 2**20
_PAIR = ("left_panel", "right_panel")


def compute_hourly_returns(candles: DataFrame | Series) -> DataFrame:
    """Return one row per tradable symbol, with the parallel arrays `hours` and `returns`.

    An hour has a return only if both it and the previous clock hour have a close.
    """
    hour, close = F.col("hour"), F.col("close")
    window = Window.partitionBy("symbol").orderBy(hour)
    change = F.when(
        F.lag(hour).over(window) == hour - 1, close / F.lag(close).over(window) - 1
    )
    point = F.when(
        finite_or_null(F.col("change")).isNotNull(), F.struct("hour", "change")
    )
    return (
        filter_tradable(candles)
        .bars()
        .groupBy("symbol", epoch_hour(F.col("timestamp")).alias("hour"))
        .agg(F.max_by(close, "timestamp").alias("close"))
        .withColumn("change", change)
        .groupBy("symbol")
        .agg(F.collect_list(point).alias("points"))
        .selectExpr("symbol", "points.hour AS hours", "points.change AS returns")
    )


def find_top_correlated_peers(
    returns: DataFrame,
    count: int = 5,
    min_hours: int = 100,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Return each symbol's `count` most correlated peers, with their rank in `place`.

    `returns` is the output of `compute_hourly_returns`. A pair needs at least `min_hours`
    overlapping hours, over which neither side is constant.
    """

    def find_tile_peers(left: Tile, right: Tile) -> pa.Table:
        correlations, hours = correlate(left, right, min_hours)
        tables = [select_top_peers(left.names, right.names, correlations, hours, count)]
        if left is not right:
            tables.append(
                select_top_peers(
                    right.names, left.names, correlations.T, hours.T, count
                )
            )
        return pa.concat_tables(tables)

    schema = "symbol string, peer string, common_hours bigint, correlation double"
    peers = _map_tile_pairs(
        materialize(returns), min_hours, tile_symbols, find_tile_peers, schema
    )
    sort_order = [rounded(F.col("correlation"), 9).desc(), "peer"]
    top_peers = top_n_per_key(peers, ["symbol"], sort_order, count, rank="place")
    return top_peers.select("symbol", "place", "peer", "common_hours", "correlation")


def cluster_by_correlation(
    returns: DataFrame,
    threshold: float = 0.6,
    min_hours: int = 100,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Group symbols into connected components, linking pairs with correlation >= `threshold`.

    `group_symbol` is the group's first symbol in sort order. An isolated symbol is its own group.
    """

    def find_tile_edges(left: Tile, right: Tile) -> pa.Table:
        correlations, _ = correlate(left, right, min_hours)
        return build_spanning_edges(left, right, np.round(correlations, 9) >= threshold)

    returns = materialize(returns)
    schema = "node string, other string"
    edges = _map_tile_pairs(returns, min_hours, tile_symbols, find_tile_edges, schema)
    roots = find_component_roots(edges).withColumnRenamed("node", "symbol")
    members = returns.join(roots, "symbol", "left").selectExpr(
        "symbol", "coalesce(root, symbol) AS group_symbol"
    )
    sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return lookup(members, sizes, ["group_symbol"]).select(
        "symbol", "group_symbol", "group_size"
    )


def _map_tile_pairs(
    returns: DataFrame,
    min_hours: int,
    tile_symbols: int,
    reduce_pair: Callable[[Tile, Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `reduce_pair` to every pair of tiles that overlap in time, including self-pairs.

    Symbols listed at about the same time share a tile, which keeps its time range small.
    """
    returns = returns.where(F.size("hours") >= max(min_hours, 1))
    panels, num_panels = _assign_panels(returns, _PANEL_TILES * tile_symbols)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_pair, left_tiles = None, []
        for (left_panel, right_panel, panel), rows in groupby(
            _iter_keyed_rows(batches), itemgetter(0)
        ):
            if (left_panel, right_panel) != current_pair:
                current_pair = (left_panel, right_panel)
                left_tiles = []
            for right in map(
                Tile, _batch_rows_into_tiles(map(itemgetter(1), rows), tile_symbols)
            ):
                if panel == left_panel:
                    left_tiles.append(right)
                for left in left_tiles if panel == right_panel else ():
                    if left.overlap(right) >= min_hours:
                        yield from reduce_pair(left, right).to_batches()

    panel_pairs = _find_overlapping_panels(panels, num_panels, min_hours).withColumn(
        "panel", F.explode(F.array_distinct(F.array(*_PAIR)))
    )
    partitioned = (
        returns.join(panels.select("symbol", "panel", "place"), "symbol")
        .join(panel_pairs, "panel")
        .repartition(*_PAIR)
        .sortWithinPartitions(*_PAIR, "place")
    )
    with arrow_batches_of(returns.sparkSession, _BATCH_BYTES):
        return materialize(partitioned.mapInArrow(process_partition, schema))


def _iter_keyed_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield each row's (`left_panel`, `right_panel`, `panel`) key and a zero-copy slice of it."""
    for batch in batches:
        keys = zip(
            *(batch[name].to_pylist() for name in (*_PAIR, "panel")), strict=True
        )
        for index, key in enumerate(keys):
            yield key, batch.slice(index, 1)


def _batch_rows_into_tiles(
    rows: Iterator[pa.RecordBatch], tile_symbols: int
) -> Iterator[pa.Table]:
    """Batch single rows into tiles, flushing at `tile_symbols` rows or `_TILE_RETURNS` returns."""
    buffer, num_returns = [], 0
    for row in rows:
        buffer.append(row)
        num_returns += len(row["hours"][0])
        if len(buffer) == tile_symbols or num_returns >= _TILE_RETURNS:
            yield pa.Table.from_batches(buffer)
            buffer, num_returns = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_panels(returns: DataFrame, max_symbols: int) -> tuple[DataFrame, int]:
    """Return each symbol's `first` and `last` hour, `place` and `panel`, and the panel count.

    Panels are sized by their number of returns, so one long history does not shrink them all.
    """
    weight = F.greatest(
        F.size("hours"), F.lit(ceil(_PANEL_RETURNS / max_symbols))
    ).alias("room")
    bounds = F.array_min("hours").alias("first"), F.array_max("hours").alias("last")
    spans = materialize(returns.select("symbol", *bounds, weight))
    total_weight = spans.agg(F.sum("room")).first()[0] or 1
    capacity = min(
        _PANEL_RETURNS, ceil(total_weight / sqrt(2 * cores(returns.sparkSession)))
    )
    offsets = with_running_totals(
        spans, ["first", "symbol"], exclusive=True, place=F.col("room")
    )
    panel = (F.col("place") / capacity).cast("int")
    return materialize(offsets.withColumn("panel", panel)), ceil(
        total_weight / capacity
    )


def _find_overlapping_panels(
    panels: DataFrame, count: int, min_hours: int
) -> DataFrame:
    """Return panel pairs where the right starts at least `min_hours` before the left ends."""
    spans = panels.groupBy("panel").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    right_panel = F.explode(F.sequence("panel", F.lit(count - 1))).alias("right_panel")
    return (
        spans.select(F.col("panel").alias("left_panel"), "last", right_panel)
        .join(spans.selectExpr("panel AS right_panel", "first"), "right_panel")
        .where(F.col("last") - F.col("first") + 1 >= min_hours)
        .select("left_panel", "right_panel")
    )
