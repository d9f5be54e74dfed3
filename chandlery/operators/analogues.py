"""Search a symbol's history for the windows most similar to its latest volume spread vectors.

Selecting non-overlapping windows looks sequential, but each match excludes only nearby windows, so
all matches lie within a fixed number of nearest candidates. Each chunk of a series computes its
local top candidates, and only those are merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.numbers import clamp
from chandlery.indicators import VolumeSpread
from chandlery.indicators.base import validate_min_lengths
from chandlery.kernels.analogues import distance_profile
from chandlery.operators.groups import map_groups
from chandlery.operators.indicators import with_indicators
from chandlery.operators.ordering import top_n_per_key
from chandlery.operators.series import IS_CONTEXT, Series
from chandlery.operators.vsa_views import AXIS_COLUMNS, recent_points
from chandlery.scratch import materialize

# Rank distances at this precision so that floating-point noise cannot break a tie.
_DECIMALS = 6
_MATCH_SCHEMA = (
    "symbol string, rounded double, start_ts timestamp_ntz, end_ts timestamp_ntz, distance double,"
    " close double, later_close double"
)


def find_nearest_windows(
    bars: DataFrame | Series,
    window_size: int = 60,
    k: int = 5,
    horizon: int = 24,
    length: int = 20,
) -> DataFrame:
    """Find each symbol's `k` windows nearest to its last `window_size` points, ranked by `place`.

    Points are as in `vsa_points`, with z-scores over `length` bars and the close clamped to its
    bar's range. Windows are selected by `distance`, earliest first on ties, and overlap neither the
    query window nor each other. `forward_return` is the close-to-close return over the `horizon`
    points after a window, and is null unless both closes are present and positive.
    """
    validate_min_lengths(1, window_size, k, horizon)
    series = Series.of(bars)
    vectors = materialize(
        with_indicators(series, VolumeSpread(length), columns=["close", *AXIS_COLUMNS])
        .dropna(subset=AXIS_COLUMNS)
        .withColumn("close_loc", clamp(F.col("close_loc"), 0.0, 1.0))
    )
    patterns = _build_query_patterns(vectors, window_size)
    if series.is_split:
        patterns = patterns.join(vectors.select(*series.partition).distinct(), "symbol")

    max_candidates = (k - 1) * (2 * window_size - 1) + 1
    search = partial(_find_nearest_in_chunk, contenders=max_candidates, horizon=horizon)
    padded = series.derive(vectors).bars_in_context(window_size - 1, horizon)
    candidates = map_groups(
        padded,
        series.partition,
        series.order,
        search,
        _MATCH_SCHEMA,
        materialize(patterns),
    )

    def append_if_disjoint(acc: Column, window: Column) -> Column:
        can_append = (F.size(acc) < k) & ~F.exists(
            acc, lambda other: _windows_overlap(window, other)
        )
        return F.when(can_append, F.array_append(acc, window)).otherwise(acc)

    matches = F.aggregate("ranked", F.slice("ranked", 1, 1), append_if_disjoint)
    forward_return = F.when(
        F.expr("close > 0 AND later_close > 0"), F.expr("later_close / close - 1")
    )
    return (
        top_n_per_key(candidates, ["symbol"], ["rounded", "start_ts"], max_candidates)
        .groupBy("symbol")
        .agg(
            F.array_sort(F.collect_list(F.struct(*candidates.columns[1:]))).alias(
                "ranked"
            )
        )
        .withColumn(
            "ranked",
            F.col("ranked").cast(f"array<{candidates.schema[1:].simpleString()}>"),
        )
        .select("symbol", F.posexplode(matches))
        .selectExpr("symbol", "pos + 1 AS place", "col.*")
        .select(
            "symbol",
            "place",
            "start_ts",
            "end_ts",
            "distance",
            forward_return.alias("forward_return"),
        )
    )


def _build_query_patterns(vectors: DataFrame, window_size: int) -> DataFrame:
    """Return each symbol's last `window_size` points as a flat array, with its start timestamp."""
    ordered = F.sort_array(
        F.collect_list(F.struct("timestamp", F.array(*AXIS_COLUMNS).alias("point")))
    )
    return (
        recent_points(vectors, window_size)
        .groupBy("symbol")
        .agg(
            F.flatten(ordered["point"]).alias("pattern"),
            F.min("timestamp").alias("pattern_ts"),
        )
    )


def _windows_overlap(left: Column, right: Column) -> Column:
    return (left["start_ts"] <= right["end_ts"]) & (right["start_ts"] <= left["end_ts"])


def _find_nearest_in_chunk(chunk: pa.Table, contenders: int, horizon: int) -> pa.Table:
    """Return the nearest windows that end on a non-context row before the query pattern starts."""
    pattern = chunk["pattern"][0].values.to_numpy().reshape(-1, len(AXIS_COLUMNS))
    distances = distance_profile(
        np.column_stack([chunk[axis] for axis in AXIS_COLUMNS]), pattern
    )
    rounded = distances.round(_DECIMALS)
    timestamps = chunk["timestamp"]
    is_before_query = timestamps.to_numpy() < chunk["pattern_ts"][:1].to_numpy()
    starts = np.flatnonzero(
        (is_before_query & ~chunk[IS_CONTEXT].to_numpy())[len(pattern) - 1 :]
    )
    starts = starts[np.argsort(rounded[starts], kind="stable")[:contenders]]
    ends = starts + len(pattern) - 1
    horizon_indices = pa.array(ends + horizon, mask=ends + horizon >= len(chunk))
    return pa.table(
        {
            "symbol": chunk["symbol"].take(starts),
            "rounded": rounded[starts],
            "start_ts": timestamps.take(starts),
            "end_ts": timestamps.take(ends),
            "distance": distances[starts],
            "close": chunk["close"].take(ends),
            "later_close": chunk["close"].take(horizon_indices),
        }
    )
