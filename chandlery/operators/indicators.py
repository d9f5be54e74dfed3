"""Computing any set of indicators with one shuffle, one sort and at most one Python pass."""

from collections.abc import Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns, alias_columns
from chandlery.indicators import Average, ContextStart, Indicator
from chandlery.indicators.base import merge_parallel_steps
from chandlery.operators.chunking import CHUNK_COLUMNS
from chandlery.operators.series import IS_CONTEXT, Series
from chandlery.operators.smoothing import get_state_columns, with_averages
from chandlery.schema import KEY_COLUMNS


class _IndicatorExpressions(NamedTuple):
    """Column expressions for one or more `Indicator`s, built for a series' window spec."""

    inputs: Sequence[str]
    lookback: int
    lookahead: int
    steps: list[Columns]
    columns: Columns
    averages: list[Average]
    smoothed_columns: Columns

    @property
    def outputs(self) -> list[str]:
        return [*self.columns, *self.smoothed_columns]


def with_indicators(
    bars: DataFrame | Series,
    *indicators: Indicator,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
    resumable: bool = False,
) -> DataFrame:
    """Return one row per bar with its key, timestamp, other input columns and indicator columns.

    Args:
        bars: A DataFrame with one row per `symbol` and `timestamp`, or a `Series`. A chunked
            `Series` keeps its `chunk` column for downstream operations.
        indicators: The indicators to compute. Their output names must be unique.
        columns: The input and indicator columns to return, by default all. Computation they do
            not depend on is skipped, including the Python pass.
        where: An output filter, which may only reference returned columns that are not smoothed.
            Filtered-out bars still contribute to all windows and averages.
        resumable: Whether each row includes the state `Series.resume` needs to continue from it.
    """
    series = Series.of(bars)
    identity = (*series.partition, series.order)
    exprs = _merge_expressions(
        [
            _prune_expressions(columns, _build_cached_expressions(indicator, identity))
            for indicator in indicators
        ]
    )
    if columns is None:
        columns = [*series.bars().columns, *exprs.outputs]
    output_columns = list(dict.fromkeys([*identity, *columns]))
    passthrough = [name for name in output_columns if name not in exprs.outputs]
    if resumable:
        context = _build_cached_expressions(ContextStart(exprs.lookback), identity)
        exprs = _merge_expressions([exprs, context])
        output_columns += [*context.outputs, *get_state_columns(exprs.averages)]

    projected = series.select(*exprs.inputs, *passthrough)
    df = projected.bars_in_context(exprs.lookback, exprs.lookahead)
    for step in exprs.steps:
        df = df.withColumns(step)
    to_smooth = {average.name: average.value for average in exprs.averages}
    df = df.where(~F.col(IS_CONTEXT)).select(
        *passthrough, *alias_columns(exprs.columns | to_smooth)
    )

    if exprs.averages:
        df = with_averages(series, df, exprs.averages, where, resumable)
    elif where is not None:
        df = df.where(where)
    df = df.withColumns(exprs.smoothed_columns).select(*output_columns)
    return df.drop(*CHUNK_COLUMNS) if series.is_split and bars is not series else df


def combine_indicators(
    *tables: DataFrame, key: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Inner join separately stored indicator tables on `key`, giving one row per bar.

    A column present in several tables is taken from the first.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.drop(*set(left.columns) - set(key)), list(key))

    return reduce(join, tables)


@lru_cache(maxsize=128)
def _build_cached_expressions(
    indicator: Indicator, identity: tuple[str, ...]
) -> _IndicatorExpressions:
    """Build an indicator's expressions. Cached to avoid many JVM calls in every micro-batch."""
    *partition, order = identity
    return _IndicatorExpressions(
        indicator.inputs,
        indicator.lookback,
        indicator.lookahead,
        indicator.steps(Window.partitionBy(*partition).orderBy(order)),
        indicator.columns(),
        indicator.averages(),
        indicator.smoothed_columns(),
    )


def _prune_expressions(
    names: Sequence[str] | None, exprs: _IndicatorExpressions
) -> _IndicatorExpressions:
    """Keep only the named outputs, and drop the averages if none of those outputs is smoothed."""
    columns, smoothed = (
        {
            name: column
            for name, column in outputs.items()
            if names is None or name in names
        }
        for outputs in (exprs.columns, exprs.smoothed_columns)
    )
    averages = exprs.averages if smoothed else []
    return exprs._replace(columns=columns, averages=averages, smoothed_columns=smoothed)


def _merge_expressions(parts: Sequence[_IndicatorExpressions]) -> _IndicatorExpressions:
    """Merge the expressions of all parts that have at least one output."""
    parts = [part for part in parts if part.outputs]
    names = [name for part in parts for name in part.outputs]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"several indicators give {duplicates}; leave them out of `columns`"
        )
    return _IndicatorExpressions(
        inputs=[name for part in parts for name in part.inputs],
        lookback=max((part.lookback for part in parts), default=0),
        lookahead=max((part.lookahead for part in parts), default=0),
        steps=merge_parallel_steps(part.steps for part in parts),
        columns=dict(pair for part in parts for pair in part.columns.items()),
        averages=[average for part in parts for average in part.averages],
        smoothed_columns=dict(
            pair for part in parts for pair in part.smoothed_columns.items()
        ),
    )
