"""Propagation of recursive averages across chunk boundaries, using native Spark functions.

Each step of an average is linear in the previous value, so a chunk reduces to a `ChunkSummary` and
adjacent summaries can be merged. A prefix scan over a series' chunks then gives each chunk the
summary of all preceding bars (Blelloch, "Prefix Sums and Their Applications", 1990).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.arrays import let, prefix_scan
from chandlery.functions.columns import alias_columns
from chandlery.operators.chunking import CHUNK_COLUMNS, filter_chunked_series
from chandlery.operators.joins import union_frames
from chandlery.operators.series import Series

# Columns with one `ChunkSummary` per average, for the current chunk and for all preceding bars.
OWN = "own_summaries"
EARLIER = "earlier_summaries"
SUMMARIES_SCHEMA = (
    "array<struct<alpha: double, lead: bigint, first: double, last: double, weight: double,"
    " gap: bigint>>"
)


def get_saved_summaries(series: Series, alphas: dict[str, float]) -> DataFrame | None:
    """Return a previous run's averages and gaps as `EARLIER` for chunk 0, or None without state."""
    if series.state is None:
        return None
    summaries = [
        F.struct(
            F.lit(alpha), F.lit(0), name, name, F.lit(1), F.zeroifnull(f"{name}_gap")
        )
        for name, alpha in alphas.items()
    ]
    typed_summaries = [F.array(summary).cast(SUMMARIES_SCHEMA) for summary in summaries]
    return series.saved(F.concat(*typed_summaries).alias(EARLIER))


def with_prefix_summaries(
    series: Series, chunks: DataFrame, saved: DataFrame | None
) -> DataFrame:
    """Add `EARLIER`, given one row per chunk with `OWN`. It is null if nothing precedes a chunk."""
    initial = None if saved is None else saved.withColumnRenamed(EARLIER, OWN)
    sorted_chunks = F.sort_array(F.collect_list(F.struct(*CHUNK_COLUMNS, OWN))).alias(
        "chunks"
    )
    scan = prefix_scan(
        F.col(f"chunks.{OWN}"), lambda a, b: F.zip_with(a, b, _merge_summaries)
    )

    def add_prefixes(prefixes: Column) -> Column:
        return F.transform(
            "chunks", lambda own, i: own.withField(EARLIER, F.get(prefixes, i - 1))
        )

    per_series = union_frames(chunks, initial).groupBy(*series.keys).agg(sorted_chunks)
    return filter_chunked_series(
        per_series.select(*series.keys, F.inline(let(scan, add_prefixes)))
    )


def opening(earlier: Column, own: Column) -> Column:
    """Return the `level` and `gap` carried into a chunk, and the `shift` to its first average."""
    fields = {
        "level": earlier["last"],
        "gap": earlier["gap"],
        "shift": _decay_factor(earlier, own) * (earlier["last"] - own["first"]),
    }
    return F.struct(*alias_columns(fields))


def apply_carry_correction(
    local_avg: Column, weight: Column, level: Column, shift: Column
) -> Column:
    """Convert a bar's chunk-local average to the full-series one, using the `opening` state.

    The shift is exactly 0 for a constant series, so its average stays exactly constant.
    """
    return (
        F.when(F.isnull(local_avg) | F.isnull(level), F.coalesce(local_avg, level))
        .when(F.greatest(local_avg, level) == math.inf, math.inf)
        .otherwise(local_avg + weight * shift)
    )


def _decay_factor(earlier: Column, own: Column) -> Column:
    """Return the weight the earlier average retains after the current chunk's first value."""
    decayed_weight = (1 - own["alpha"]) ** (earlier["gap"] + own["lead"] + 1)
    return decayed_weight / (decayed_weight + own["alpha"])


def _merge_summaries(earlier: Column, own: Column) -> Column:
    carry = opening(earlier, own)
    fields = {
        "alpha": own["alpha"],
        "lead": earlier["lead"]
        + F.when(F.isnull(earlier["first"]), own["lead"]).otherwise(0),
        "first": F.coalesce(earlier["first"], own["first"]),
        "last": apply_carry_correction(
            own["last"], own["weight"], carry["level"], carry["shift"]
        ),
        "weight": earlier["weight"]
        * own["weight"]
        * F.when(F.isnull(carry["shift"]), 1.0).otherwise(_decay_factor(earlier, own)),
        "gap": own["gap"] + F.when(F.isnull(own["first"]), earlier["gap"]).otherwise(0),
    }
    return F.struct(*alias_columns(fields))
