"""Hidden market states learned from returns, spread and volume, shared by all symbols.

A hidden Markov model (HMM) is trained by expectation-maximization (EM). In each iteration, tasks
sum expected counts over chunks of the series, and only the sums are collected to the driver. State
probabilities are propagated exactly across chunk boundaries, so chunking affects neither the model
nor the labels. Chunks are packed once and only scanned in each iteration, and only chunked series
need boundary propagation.

Features and labels have no look-ahead, so with a saved model the resulting `regime` can replace
the moving-average regime in `operators.trades`.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import alias_columns
from chandlery.functions.numbers import clamp, finite_or_null
from chandlery.indicators import Rsi
from chandlery.kernels.markov import (
    SEGMENT_BARS,
    GaussianHmm,
    SequenceBatch,
    propagate_boundaries,
)
from chandlery.operators.candles import filter_tradable
from chandlery.operators.chunking import filter_chunked_series, short_series
from chandlery.operators.groups import map_groups
from chandlery.operators.indicators import with_indicators
from chandlery.operators.joins import union_frames
from chandlery.operators.series import Series
from chandlery.schema import KEY_SCHEMA
from chandlery.scratch import materialize, staging_area
from chandlery.session import get_chunk_rows, can_broadcast
from chandlery.sources.snapshots import SnapshotStore

FEATURES = ("move", "spread", "volume")

# Clip each measure to this multiple of the symbol's running mean magnitude to limit outliers.
_LARGEST_MULTIPLE = 8
_BARS_AT_ONCE = 100_000
# Initial probability that a state persists for another bar.
_FIRST_PERSISTENCE = 0.98
# Added to every variance so that identical bars during a trading halt cannot collapse a state.
_VARIANCE_FLOOR = 0.01
_STRETCH_KEY = "symbol string, stretch bigint"
_LABELS = f"{KEY_SCHEMA}, state int, probability double, expected_move double"
_STATES = (
    "state int, share double, transitions array<double>, mean array<double>,"
    " covariance array<array<double>>"
)


def build_state_features(candles: DataFrame | Series) -> Series:
    """Compute `FEATURES` for each tradable bar, normalized by the symbol's running average.

    This makes symbols comparable across prices, liquidity and intervals. Spread and volume are
    skewed, so they get a square-root transform. Features that cannot be computed are null.
    """
    series = filter_tradable(candles)
    input_cols = ("high", "low", "close", "volume", "change")
    high, low, close, volume, change = map(F.col, input_cols)
    measures = {
        "move": finite_or_null(F.ln(F.try_divide(close, close - change))),
        "spread": finite_or_null(F.when(high >= low, (high - low) / close)),
        "volume": F.when(volume >= 0, volume),
    }
    bars = with_indicators(series, Rsi(), columns=input_cols).withColumns(measures)

    totals, features = {"bars_so_far": F.lit(1)}, {}
    for name in FEATURES:
        measure = F.col(name)
        totals |= {
            f"{name}_total": F.abs(measure),
            f"{name}_count": F.isnotnull(name).cast("int"),
        }
        running_mean = F.col(f"{name}_total") / F.col(f"{name}_count")
        ratio = F.when(measure == 0, 0.0).when(measure != 0, measure / running_mean)
        ratio = clamp(ratio, -_LARGEST_MULTIPLE, _LARGEST_MULTIPLE)
        features[name] = ratio if name == "move" else F.sqrt(ratio)
    scaled = series.running_sums(bars, **totals).select(
        *series.partition, "timestamp", "bars_so_far", *alias_columns(features)
    )
    return series.derive(materialize(scaled))


def fit_hmm(
    features: Series, states: int = 4, tolerance: float = 1e-4, most_passes: int = 1_000
) -> GaussianHmm:
    """Fit an HMM until an iteration changes the log-likelihood per bar by at most `tolerance`.

    States are ordered by mean move. Raises `RuntimeError` if EM does not converge within
    `most_passes` iterations.
    """
    prior = chain = _init_hmm(states)
    with staging_area(features.rows.sparkSession):
        unsplit, chunks = _split_into_chunks(features, with_times=False)
        num_chunks = 0 if chunks is None else chunks.count()
        num_bars, prev_log_likelihood = features.rows.count(), -math.inf
        for _ in range(most_passes):
            dfs = (
                [unsplit, _with_boundaries(chunks, num_chunks, chain)]
                if num_chunks
                else [unsplit]
            )
            counts, log_likelihood = _sum_expected_counts(dfs, chain)
            chain = _m_step(counts, prior)
            if abs(log_likelihood - prev_log_likelihood) <= tolerance * num_bars:
                break
            prev_log_likelihood = log_likelihood
        else:
            raise RuntimeError(f"the states have not settled in {most_passes} passes")
    order = np.argsort(chain.means[:, 0], kind="stable")
    chain = GaussianHmm(*(param[order] for param in chain))
    return chain._replace(transitions=chain.transitions[:, order])


def label_states(features: Series, chain: GaussianHmm) -> DataFrame:
    """Return each bar's most likely `state`, its `probability`, `expected_move` and `regime`.

    The expected move is for the next bar, in units of the symbol's running average move. The
    regime is 1 if the expected move is positive, otherwise -1.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sequences in _unpacked(batches, chain):
            state_probs = sequences.filtered(_get_boundaries(rows, chain)[0])
            yield pa.record_batch(
                {
                    "symbol": rows["symbol"].take(
                        rows["timestamp"].value_parent_indices()
                    ),
                    "timestamp": rows["timestamp"].flatten(),
                    "state": state_probs.argmax(axis=1).astype(np.int32),
                    "probability": state_probs.max(axis=1),
                    "expected_move": state_probs
                    @ chain.transitions
                    @ chain.means[:, 0],
                }
            )

    unsplit, chunks = _split_into_chunks(features, with_times=True)
    dfs = (
        [unsplit]
        if chunks is None
        else [unsplit, _with_boundaries(chunks, chunks.count(), chain)]
    )
    labelled = union_frames(*(df.mapInArrow(label_batches, _LABELS) for df in dfs))
    return labelled.withColumn(
        "regime", F.when(F.col("expected_move") > 0, 1).otherwise(-1)
    )


def save_hmm(chain: GaussianHmm, table: SnapshotStore) -> None:
    """Save an HMM as one row per state."""
    rows = zip(
        range(len(chain.shares)), *(param.tolist() for param in chain), strict=True
    )
    table.write_rows(list(rows), _STATES)


def load_hmm(table: SnapshotStore) -> GaussianHmm:
    """Load an HMM written by `save_hmm`."""
    _, *params = zip(*sorted(table.read().collect()), strict=True)
    return GaussianHmm(*map(np.array, params))


def _split_into_chunks(
    features: Series, with_times: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the packed unsplit series and the packed chunks of split series, if there are any."""
    rows = features.rows
    first_chunk_id = F.lit(0).cast("long")
    if not features.is_split:
        return (
            _pack_chunks(rows.withColumn("stretch", first_chunk_id), with_times),
            None,
        )
    max_length = filter_chunked_series(rows).agg(F.max("bars_so_far")).first()[0]
    chunk_size = max(get_chunk_rows(rows.sparkSession), math.isqrt(max_length or 0))
    chunk_id = F.expr(
        f"(bars_so_far - 1) div {chunk_size + -chunk_size % SEGMENT_BARS}"
    )
    return (
        _pack_chunks(
            short_series(rows).withColumn("stretch", first_chunk_id), with_times
        ),
        _pack_chunks(
            filter_chunked_series(rows).withColumn("stretch", chunk_id), with_times
        ),
    )


def _pack_chunks(bars: DataFrame, with_times: bool) -> DataFrame:
    """Materialize one row per chunk, with each feature's doubles packed as binary in time order.

    Spark copies binary values in bulk, but would convert arrays element by element on every scan.
    """
    key_cols = ["symbol", "stretch"]

    def pack(chunk: pa.Table) -> pa.Table:
        row = {name: chunk[name].take([0]) for name in key_cols}
        for name in FEATURES:
            row[name] = pa.array([chunk[name].to_numpy().tobytes()], pa.binary())
        if with_times:
            timestamps = chunk["timestamp"].take(np.arange(len(chunk))).combine_chunks()
            row["timestamp"] = pa.ListArray.from_arrays(
                [0, len(timestamps)], timestamps
            )
        return pa.table(row)

    fields = [_STRETCH_KEY, *(f"{name} binary" for name in FEATURES)]
    if with_times:
        fields.append(f"timestamp array<{dict(bars.dtypes)['timestamp']}>")
    projected = bars.select(*key_cols, "timestamp", *FEATURES)
    return materialize(
        map_groups(projected, key_cols, "timestamp", pack, ", ".join(fields))
    )


def _with_boundaries(chunks: DataFrame, count: int, chain: GaussianHmm) -> DataFrame:
    """Add `opening` and `closing` vectors to `count` chunks, using per-chunk transfer matrices."""
    states = len(chain.shares)

    def compute_transfers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, sequences in _unpacked(batches, chain):
            transfers = pa.array(sequences.transfers().reshape(len(rows), -1).tolist())
            yield rows.select(["symbol", "stretch"]).append_column(
                "transfer", transfers
            )

    def propagate(series: pa.Table) -> pa.Table:
        series = series.sort_by("stretch")
        transfers = np.reshape(series["transfer"].to_pylist(), (-1, states, states))
        vectors = [
            side.tolist()
            for side in propagate_boundaries(transfers, chain.shares, np.ones(states))
        ]
        names = ["symbol", "stretch", "opening", "closing"]
        return pa.table([series["symbol"], series["stretch"], *vectors], names)

    boundaries = (
        chunks.drop("timestamp")
        .mapInArrow(compute_transfers, f"{_STRETCH_KEY}, transfer array<double>")
        .groupBy("symbol")
        .applyInArrow(
            propagate, f"{_STRETCH_KEY}, opening array<double>, closing array<double>"
        )
    )
    if can_broadcast(chunks.sparkSession, count, 2 * count * chain.shares.nbytes):
        boundaries = F.broadcast(boundaries)
    return chunks.join(boundaries, ["symbol", "stretch"])


def _unpacked(
    batches: Iterator[pa.RecordBatch], chain: GaussianHmm
) -> Iterator[tuple[pa.RecordBatch, SequenceBatch]]:
    """Deserialize the rows from `_pack_chunks` in slices with a bounded number of bars."""
    for batch in batches:
        columns = [
            [np.frombuffer(blob.as_buffer()) for blob in batch[name]]
            for name in FEATURES
        ]
        slice_ids = (
            np.cumsum([len(values) + SEGMENT_BARS for values in columns[0]])
            // _BARS_AT_ONCE
        )
        starts = np.unique(slice_ids, return_index=True)[1]
        for start, stop in pairwise([*starts, len(batch)]):
            chunks = zip(*(column[start:stop] for column in columns), strict=True)
            yield batch[start:stop], SequenceBatch(
                chain, [np.array(values).T for values in chunks]
            )


def _get_boundaries(
    rows: pa.RecordBatch, chain: GaussianHmm
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `opening` and `closing` vectors. If absent, treat each row as a whole series."""
    if "opening" in rows.column_names:
        return np.array(rows["opening"].to_pylist()), np.array(
            rows["closing"].to_pylist()
        )
    openings = np.tile(chain.shares, (len(rows), 1))
    return openings, np.ones_like(openings)


def _sum_expected_counts(
    dfs: list[DataFrame], chain: GaussianHmm
) -> tuple[np.ndarray, float]:
    """Run the E-step, summing `SequenceBatch.expected_counts` over all chunks in `dfs`."""
    states = len(chain.shares)
    num_cells = states * (states + (len(FEATURES) + 1) ** 2) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_cells)
        for rows, sequences in _unpacked(batches, chain):
            total += np.append(
                *sequences.expected_counts(*_get_boundaries(rows, chain))
            )
        yield pa.record_batch({"cell": np.arange(num_cells), "total": total})

    # Aggregate each DataFrame separately so unsplit series do not wait for boundary propagation.
    partial_sums = (
        df.mapInArrow(sum_partition, "cell bigint, total double") for df in dfs
    )
    sums = np.zeros(num_cells)
    for cell, total in union_frames(
        *(df.groupBy("cell").sum("total") for df in partial_sums)
    ).collect():
        sums[cell] += total
    return sums[:-1].reshape(states, -1), sums[-1]


def _init_hmm(states: int) -> GaussianHmm:
    """Initialize persistent states that differ only in mean move, from negative to positive."""
    means = np.ones((states, len(FEATURES)))
    means[:, 0] = np.linspace(-0.5, 0.5, states)
    return GaussianHmm(
        shares=np.full(states, 1 / states),
        transitions=_FIRST_PERSISTENCE * np.eye(states)
        + (1 - _FIRST_PERSISTENCE) / states,
        means=means,
        covariances=np.tile(np.diag([1.0, 0.1, 0.1]), (states, 1, 1)),
    )


def _m_step(counts: np.ndarray, prior: GaussianHmm) -> GaussianHmm:
    """Re-estimate the HMM from the expected counts.

    `prior` adds one pseudo-observation to each state so that none becomes empty.
    """
    states, dim = prior.means.shape
    transitions = counts[:, :states] + prior.transitions
    moments = counts[:, states:].reshape(states, dim + 1, dim + 1)
    occupancy = moments[:, 0, 0] + 1
    means = (moments[:, 0, 1:] + prior.means) / occupancy[:, None]
    sum_squares = (
        moments[:, 1:, 1:] + prior.covariances + _batch_outer_product(prior.means)
    )
    covariances = (
        sum_squares / occupancy[:, None, None]
        - _batch_outer_product(means)
        + _VARIANCE_FLOOR * np.eye(dim)
    )
    return GaussianHmm(
        occupancy / occupancy.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        means,
        covariances,
    )


def _batch_outer_product(vectors: np.ndarray) -> np.ndarray:
    return vectors[:, :, None] * vectors[:, None, :]
