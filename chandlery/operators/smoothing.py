"""Exponential and Wilder moving averages over full series histories.

Spark has no window function for a recurrence, so this is the only indicator step that runs in
Python: a single Arrow pass for all averages. Short series are smoothed directly. Each chunk of a
long series is smoothed independently and then corrected in closed form (`carried_averages.py`),
so its windows and its Python pass also run only once.
"""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chandlery.functions.columns import Columns, alias_columns
from chandlery.indicators import Average
from chandlery.kernels.smoothing import (
    PartialEwma,
    EwmaResult,
    EwmaState,
    compute_partial_ewma,
    compute_ewma,
)
from chandlery.operators.carried_averages import (
    EARLIER,
    OWN,
    SUMMARIES_SCHEMA,
    apply_carry_correction,
    opening,
    get_saved_summaries,
    with_prefix_summaries,
)
from chandlery.operators.chunking import (
    union_short_and_long,
    filter_chunked_series,
    short_series,
)
from chandlery.operators.groups import map_groups
from chandlery.operators.series import Series
from chandlery.scratch import materialize

_IS_SELECTED = "is_wanted"


class ChunkTask(Protocol):
    """Defines the smoothing inputs and the output rows for a chunk sorted by time."""

    alphas: dict[str, float]
    inputs: Sequence[str]

    def values(self, chunk: pa.Table) -> dict[str, np.ndarray]:
        """Compute the input values for each average in `alphas` from the `inputs` columns."""

    def result(self, chunk: pa.Table, averages: dict[str, EwmaResult]) -> pa.Table:
        """Build the chunk's output rows."""


def with_averages(
    series: Series,
    bars: DataFrame,
    averages: Sequence[Average],
    where: Column | None = None,
    resumable: bool = False,
) -> DataFrame:
    """Replace each average's input column, which shares its name, with the smoothed values.

    All bars contribute, but only those matching `where` are returned from Python. If `resumable` is
    set, each average also gets a `<name>_gap` column, so a run can resume from any output row.
    """
    work = _SmoothColumnsTask(averages, resumable)
    extra_fields = [f"{name}_previous double" for name in work.with_previous]
    extra_fields += [f"{name}_gap bigint" for name in work.with_gap]
    schema = ", ".join([bars.schema.toNullable().toDDL(), *extra_fields])
    bars = bars.withColumn(
        _IS_SELECTED, F.lit(True) if where is None else where.eqNullSafe(True)
    )
    saved_state = get_saved_summaries(series, work.alphas)
    if not series.is_split:
        return _smooth_from_initial_states(series, bars, work, schema, saved_state)
    unchunked = _smooth_from_initial_states(
        series, short_series(bars), work, schema, saved_state
    )
    chunked = _smooth_with_carry_correction(
        series, filter_chunked_series(bars), work, schema, saved_state
    )
    return union_short_and_long(unchunked, chunked.select(unchunked.columns))


def get_state_columns(averages: Sequence[Average]) -> list[str]:
    """Return the names of the columns that hold the state of `averages` in a resumable row."""
    return [
        name for average in averages for name in (average.name, f"{average.name}_gap")
    ]


def smooth_chunks(
    series: Series, bars: DataFrame, work: ChunkTask, schema: str
) -> DataFrame:
    """Run `work` on each chunk of `bars`, continuing the averages from the preceding chunk.

    The output is opaque and cannot be corrected afterwards, so long series need an initial pass to
    compute chunk summaries.
    """
    saved_state = get_saved_summaries(series, work.alphas)
    if not series.is_split:
        return _smooth_from_initial_states(series, bars, work, schema, saved_state)

    partition = series.partition
    order = series.order
    summaries_type = _get_summaries_arrow_type()

    def summarize_chunk(chunk: pa.Table) -> pa.Table:
        summaries = [
            partial.summary for partial in _compute_local_averages(chunk, work).values()
        ]
        return (
            chunk.select(partition)
            .take([0])
            .append_column(OWN, pa.array([summaries], summaries_type))
        )

    chunked = filter_chunked_series(bars)
    summary_schema = f"{chunked.select(*partition).schema.toNullable().toDDL()}, {OWN} {SUMMARIES_SCHEMA}"
    inputs = chunked.select(*partition, order, *work.inputs)
    chunks = with_prefix_summaries(
        series,
        map_groups(inputs, partition, order, summarize_chunk, summary_schema),
        saved_state,
    )
    return union_short_and_long(
        _smooth_from_initial_states(
            series, short_series(bars), work, schema, saved_state
        ),
        _smooth_from_initial_states(
            series, chunked, work, schema, materialize(chunks.drop(OWN))
        ),
    )


class _SmoothColumnsTask:
    """The `ChunkTask` implementation used by `with_averages`."""

    def __init__(self, averages: Sequence[Average], resumable: bool) -> None:
        self.alphas = {average.name: average.alpha for average in averages}
        self.inputs = list(self.alphas)
        self.with_previous = sorted(
            {average.name for average in averages if average.keeps_previous}
        )
        self.with_gap = list(self.alphas) if resumable else []

    @property
    def levels(self) -> dict[str, str]:
        """A mapping from each smoothed output column to the name of its average."""
        previous = {f"{name}_previous": name for name in self.with_previous}
        return {name: name for name in self.alphas} | previous

    def values(self, chunk: pa.Table) -> dict[str, np.ndarray]:
        return {name: chunk[name].to_numpy() for name in self.alphas}

    def result(self, chunk: pa.Table, averages: dict[str, EwmaResult]) -> pa.Table:
        columns = self._columns(chunk, averages)
        is_selected = columns.pop(_IS_SELECTED)
        return pa.table(columns).filter(is_selected)

    def drafted(self, chunk: pa.Table, summaries_type: pa.ListType) -> pa.Table:
        """Return the selected bars with their uncorrected averages and correction weights.

        The last bar is always included because it holds the chunk summaries.
        """
        partials = _compute_local_averages(chunk, self)
        columns = self._columns(
            chunk, {name: partial.alone for name, partial in partials.items()}
        )
        for column, name in self.levels.items():
            weights = partials[name].weights
            columns[f"{column}_weight"] = (
                weights[1:] if column == name else weights[:-1]
            )
        is_last = np.arange(len(chunk)) == len(chunk) - 1
        summaries = pa.array(
            [[], [partial.summary for partial in partials.values()]], summaries_type
        )
        columns[OWN] = summaries.take(is_last.astype(np.int8))
        return pa.table(columns).filter(chunk[_IS_SELECTED].to_numpy() | is_last)

    def _columns(
        self, chunk: pa.Table, averages: dict[str, EwmaResult]
    ) -> dict[str, pa.Array]:
        outputs = {name: average.levels for name, average in averages.items()}
        outputs |= {
            f"{name}_previous": averages[name].previous for name in self.with_previous
        }
        outputs |= {f"{name}_gap": averages[name].gaps for name in self.with_gap}
        columns = {name: chunk[name] for name in chunk.column_names if name != EARLIER}
        return columns | {
            name: pa.array(values, from_pandas=True) for name, values in outputs.items()
        }


def _smooth_from_initial_states(
    series: Series,
    bars: DataFrame,
    work: ChunkTask,
    schema: str,
    prefix_summaries: DataFrame | None,
) -> DataFrame:
    """Run `work` on each chunk, starting from its `EARLIER` summaries or from an empty state."""

    def smooth_chunk(chunk: pa.Table) -> pa.Table:
        values = work.values(chunk)
        states = _get_initial_states(chunk, work)
        averages = {
            name: compute_ewma(values[name], alpha, state)
            for (name, alpha), state in zip(work.alphas.items(), states, strict=True)
        }
        return work.result(chunk, averages)

    return map_groups(
        bars, series.partition, series.order, smooth_chunk, schema, prefix_summaries
    )


def _smooth_with_carry_correction(
    series: Series,
    bars: DataFrame,
    work: _SmoothColumnsTask,
    schema: str,
    saved_state: DataFrame | None,
) -> DataFrame:
    partition = series.partition
    summaries_type = _get_summaries_arrow_type()
    weight_fields = [f"{column}_weight double" for column in work.levels]
    schema = ", ".join(
        [schema, f"{_IS_SELECTED} boolean", *weight_fields, f"{OWN} {SUMMARIES_SCHEMA}"]
    )
    column_names = DataType.fromDDL(schema).names

    def smooth_chunk_locally(chunk: pa.Table) -> pa.Table:
        return work.drafted(chunk, summaries_type).select(column_names)

    partials = materialize(
        map_groups(bars, partition, series.order, smooth_chunk_locally, schema)
    )
    chunks = with_prefix_summaries(
        series, partials.where(F.size(OWN) > 0).select(*partition, OWN), saved_state
    )
    initial_state_exprs = {
        f"{name}_opening": opening(F.get(EARLIER, index), F.get(OWN, index))
        for index, name in enumerate(work.alphas)
    }
    initial_states = chunks.select(*partition, *alias_columns(initial_state_exprs))
    return (
        partials.where(_IS_SELECTED)
        .join(initial_states, partition)
        .withColumns(_build_correction_columns(work))
    )


def _build_correction_columns(work: _SmoothColumnsTask) -> Columns:
    columns = {}
    for column, name in work.levels.items():
        inputs = (
            column,
            f"{column}_weight",
            f"{name}_opening.level",
            f"{name}_opening.shift",
        )
        columns[column] = apply_carry_correction(*map(F.col, inputs))
    for name in work.with_gap:
        carried_gap = F.when(F.isnull(name), F.col(f"{name}_opening.gap"))
        columns[f"{name}_gap"] = F.col(f"{name}_gap") + F.zeroifnull(carried_gap)
    return columns


def _get_summaries_arrow_type() -> pa.ListType:
    return to_arrow_type(DataType.fromDDL(SUMMARIES_SCHEMA))


def _compute_local_averages(chunk: pa.Table, work: ChunkTask) -> dict[str, PartialEwma]:
    values = work.values(chunk)
    return {
        name: compute_partial_ewma(values[name], alpha)
        for name, alpha in work.alphas.items()
    }


def _get_initial_states(chunk: pa.Table, work: ChunkTask) -> list[EwmaState]:
    """Return states from the prefix summaries on the chunk's first row, or empty ones if absent."""
    summaries = chunk[EARLIER][0].as_py() if EARLIER in chunk.column_names else None
    if not summaries:
        return [EwmaState()] * len(work.alphas)
    return [
        EwmaState() if s["last"] is None else EwmaState(s["last"], s["gap"])
        for s in summaries
    ]
