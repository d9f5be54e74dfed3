"""Ordered series, split into chunks so that no single task holds an entire long series.

Partitioning a window by `symbol` alone would send the largest symbol's full history to one task.
To avoid this skew, `Series` first counts the rows per key. If no count exceeds
`spark.chandlery.chunkRows`, windows are partitioned by key. Otherwise long series are split into
consecutive chunks, windows are partitioned by key and chunk, and state is carried across chunk
boundaries exactly:

* fixed-size windows read copies of the neighbouring bars (`bars_in_context`);
* running sums and maxima start from the aggregates of the preceding chunks;
* smoothed averages and positions start from a one-row summary of each preceding chunk.

Only long series incur this overhead. Short series are never materialized and need the same single
shuffle as they would without chunking.

Chunks of a long series are numbered from 1. Chunk 0 holds an entire short series, and also the
state saved by a previous run, so resuming uses the same carry-over logic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns, alias_columns
from chandlery.functions.windows import preceding_window, so_far, whole
from chandlery.operators.chunking import (
    CHUNK,
    CHUNK_COLUMNS,
    as_chunk_zero,
    union_short_and_long,
    split_into_chunks,
    filter_chunked_series,
    short_series,
)
from chandlery.operators.joins import union_frames
from chandlery.scratch import is_materialized, materialize
from chandlery.session import get_chunk_rows

IS_CONTEXT = "is_context"
_IS_USABLE = "is_usable"


@dataclass(frozen=True)
class Series:
    """Rows that form one ordered series per key. Create instances with `Series.of`."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    is_split: bool
    version: str | None = None
    history: DataFrame | None = None
    state: DataFrame | None = None

    @staticmethod
    def of(
        rows: DataFrame | Series,
        keys: Sequence[str] = ("symbol",),
        order: str = "timestamp",
        version: str | None = None,
    ) -> Series:
        """Count rows per key and split long series into chunks. A `Series` is returned unchanged.

        `order` is a time or integer column. If `version` is set, rows with the same key and order
        are deduplicated by keeping the highest version. `rows` is read more than once, so
        materialize it first if it is expensive to compute.
        """
        if isinstance(rows, Series):
            return rows
        chunked = split_into_chunks(
            rows, keys, order, version, get_chunk_rows(rows.sparkSession)
        )
        return Series(
            rows if chunked is None else chunked,
            tuple(keys),
            order,
            chunked is not None,
            version,
        )

    @property
    def partition(self) -> list[str]:
        """The partition columns that identify a chunk."""
        return [*self.keys, *CHUNK_COLUMNS] if self.is_split else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The window over the bars of one chunk."""
        return Window.partitionBy(*self.partition).orderBy(self.order)

    @property
    def chunk_window(self) -> WindowSpec:
        """The window over a series' chunks, for DataFrames with one row per chunk."""
        return Window.partitionBy(*self.keys).orderBy(CHUNK)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a row-wise transformation, which must preserve keys, order and version."""
        history = None if self.history is None else func(self.history)
        return replace(self, rows=func(self.rows), history=history)

    def where(self, condition: Column) -> Series:
        """Filter bars by `condition` after deduplication, so older versions never reappear."""
        if _IS_USABLE in self.rows.columns:
            condition &= F.col(_IS_USABLE)
        return self.transform(lambda rows: rows.withColumn(_IS_USABLE, condition))

    def select(self, *columns: str) -> Series:
        """Select `columns`, retaining the key, order and internal columns."""
        retained = {*self.partition, self.order, self.version, _IS_USABLE, *columns}
        return self.transform(lambda rows: rows.drop(*set(rows.columns) - retained))

    def resume(self, history: DataFrame | None, state: DataFrame) -> Series:
        """Resume a previous run from its last bars and its final row for each key."""
        return replace(self, history=history, state=state)

    def derive(self, bars: DataFrame, extra_keys: Sequence[str] = ()) -> Series:
        """Wrap `bars` computed from this series in a new series with the same chunk boundaries.

        Long series are materialized because carrying state across chunks reads them repeatedly.
        """
        if self.is_split and not is_materialized(bars):
            bars = union_short_and_long(
                short_series(bars), materialize(filter_chunked_series(bars))
            )
        return Series(
            bars, (*extra_keys, *self.keys), self.order, self.is_split, state=self.state
        )

    def bars(self) -> DataFrame:
        """Return one row per bar. Windows over `self.window` add no further shuffle or sort."""
        return self._settle(self.rows)

    def bars_in_context(self, before: int, after: int = 0) -> DataFrame:
        """Return the bars, padding each chunk with neighbouring bars flagged as `is_context`.

        A chunked series is cast, deduplicated and materialized once. The padding and all later
        passes read that copy instead of the input.
        """
        rows = self.rows.withColumn(IS_CONTEXT, F.lit(False))
        history = (
            None
            if self.history is None
            else self.history.withColumn(IS_CONTEXT, F.lit(True))
        )
        if not self.is_split:
            return self._settle(union_frames(rows, history))
        chunked = filter_chunked_series(rows)
        if before or after:
            history_chunk = (
                None if history is None else as_chunk_zero(history, is_cut=True)
            )
            chunked = self._padded(union_frames(chunked, history_chunk), before, after)
        return self._settle(
            union_short_and_long(union_frames(short_series(rows), history), chunked)
        )

    def saved(self, *columns: Column | str) -> DataFrame | None:
        """Return the given columns of the saved state as chunk 0, or None if there is no state."""
        if self.state is None:
            return None
        state = self.state.select(*self.keys, *columns)
        return as_chunk_zero(state) if self.is_split else state

    def running_sums(
        self, bars: DataFrame, exclusive: bool = False, **values: Column
    ) -> DataFrame:
        """Add the running sum of each value over its entire series, treating nulls as zero.

        `bars` must be derived from this series. If `exclusive` is set, the current bar is excluded.
        A resumed series starts from the saved column of the same name.
        """
        return self._running(bars, values, exclusive, F.sum, _null_safe_sum)

    def running_maxima(
        self, bars: DataFrame, exclusive: bool = False, **values: Column
    ) -> DataFrame:
        """Add running maxima, which are null until the first non-null value. See `running_sums`."""
        return self._running(bars, values, exclusive, F.max, F.greatest)

    def _running(
        self,
        bars: DataFrame,
        values: Columns,
        exclusive: bool,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        agg_exprs = {name: aggregate(value) for name, value in values.items()}
        initial_values = saved_state = self.saved(*values)
        if self.is_split:
            per_chunk = (
                filter_chunked_series(bars)
                .groupBy(*self.partition)
                .agg(*alias_columns(agg_exprs))
            )
            prefix_exprs = {
                name: aggregate(name).over(preceding_window(self.chunk_window))
                for name in values
            }
            prefixes = union_frames(per_chunk, saved_state).withColumns(prefix_exprs)
            initial_values = union_frames(
                materialize(filter_chunked_series(prefixes)), saved_state
            )
        if initial_values is not None:
            initial_structs = initial_values.select(
                *self.partition, F.struct(*values).alias("opening")
            )
            bars = bars.join(initial_structs, self.partition, "left")

        frame = preceding_window(self.window) if exclusive else so_far(self.window)
        running = {}
        for name, agg_expr in agg_exprs.items():
            initial_value = (
                F.lit(None) if initial_values is None else F.col("opening")[name]
            )
            running[name] = combine(initial_value, agg_expr.over(frame))
        return bars.withColumns(running).drop("opening")

    def _settle(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by version and drop unusable bars. Later windows reuse the same shuffle."""
        if self.version is not None:
            next_order = F.lead(self.order).over(
                self.window.orderBy(self.order, self.version)
            )
            rows = rows.withColumn(
                "is_superseded", next_order.eqNullSafe(F.col(self.order))
            )
            rows = rows.where("NOT is_superseded").drop("is_superseded")
        if _IS_USABLE in rows.columns:
            rows = rows.where(_IS_USABLE).drop(_IS_USABLE)
        return rows

    def _padded(self, chunked: DataFrame, before: int, after: int) -> DataFrame:
        """Pad each chunk of the long series with copies of bars from neighbouring chunks."""
        row_number = F.row_number().over(self.window)
        size = F.count("*").over(whole(self.window))
        positions = {"from_start": row_number, "from_end": size - row_number + 1}
        bars = materialize(self._settle(chunked).withColumns(positions))
        preceding = (
            self._hand_on(bars, "from_end", before, F.asc(CHUNK)) if before else None
        )
        following = (
            self._hand_on(bars, "from_start", after, F.desc(CHUNK)) if after else None
        )
        context_bars = union_frames(preceding, following).withColumn(
            IS_CONTEXT, F.lit(True)
        )
        padded = bars.where(~F.col(IS_CONTEXT)).unionByName(context_bars)
        return padded.withColumn(_IS_USABLE, F.lit(True)).select(chunked.columns)

    def _hand_on(
        self, bars: DataFrame, position_col: str, count: int, sort_order: Column
    ) -> DataFrame:
        """Replicate boundary bars to every chunk within `count` bars, spanning shorter chunks.

        Only chunk sizes pass through the per-series window; the bars are routed by a join.
        """
        boundary_bars = bars.where(F.col(position_col) <= count)
        chunk_window = Window.partitionBy(*self.keys).orderBy(sort_order)
        range_window = chunk_window.orderBy("reach").rangeBetween(
            Window.currentRow, count - 1
        )
        cumulative_rows = F.sum(F.col("from_start") + F.col("from_end") - 1).over(
            so_far(chunk_window)
        )
        routes = (
            bars.where(F.col(position_col) == 1)
            .withColumns(
                {"reach": cumulative_rows, "reader": F.lead(CHUNK).over(chunk_window)}
            )
            .withColumn(
                "routes", F.collect_list(F.struct("reader", "reach")).over(range_window)
            )
            .withColumn("route", F.explode("routes"))
            .selectExpr(
                *self.partition, "route.reader", "route.reach - reach AS bars_between"
            )
            .where("reader IS NOT NULL")
        )
        return (
            boundary_bars.join(routes, self.partition)
            .where(F.col(position_col) + F.col("bars_between") <= count)
            .withColumn(CHUNK, F.col("reader"))
            .drop("reader", "bars_between")
        )


def _null_safe_sum(first: Column, second: Column) -> Column:
    return F.zeroifnull(first) + F.zeroifnull(second)
