"""Low-discrepancy schedule for interleaving sources.

Slot i of N maps to the point (i * g) mod N, where g/N approximates the fractional part of the golden
ratio, and is assigned to the source whose cumulative weight range contains that point. Any run of
consecutive slots therefore contains each source in roughly its target proportion. Since g and N are
coprime, the points form a permutation, so the proportions are exact over the full schedule.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm.columns import integer_divide
from chandlery.llm.offsets import with_offsets

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_STRIDE_SEARCH_RANGE = 200
_POINTS_PER_CELL = 64


def find_golden_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride that is coprime with `num_slots` and near its golden section.

    The discrepancy is bounded by the sum of the continued fraction terms of stride / num_slots.
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend, divisor = 0, num_slots, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    ideal = round(num_slots * _GOLDEN_FRACTION)
    candidates = range(
        max(1, ideal - _STRIDE_SEARCH_RANGE), ideal + _STRIDE_SEARCH_RANGE
    )
    coprime = (stride for stride in candidates if math.gcd(stride, num_slots) == 1)
    return min(
        coprime, key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal))
    )


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a `slot` to every `block`. Both are numbered consecutively from 0.

    Each source owns `blocks` consecutive block numbers starting at `first_block`, and its k-th slot
    is assigned its k-th block.
    """
    count = sources.agg(F.sum("blocks")).first()[0] or 0
    point = (
        F.col("slot").cast("decimal(19)") * find_golden_stride(max(count, 1))
    ) % max(count, 1)
    slots = (
        sources.sparkSession.range(count)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
    )

    # Range join, implemented by binning points into cells. Ranges are exploded in two steps
    # (strips, then cells) so that no single task has to generate all the cells of a large source.
    step = math.isqrt(count) + 1
    first = F.col("first_block")
    last = F.col("first_block") + F.col("blocks") - 1
    first_cell = integer_divide(first, _POINTS_PER_CELL)
    last_cell = integer_divide(last, _POINTS_PER_CELL)
    strip_start = F.explode(F.sequence(first_cell, last_cell, F.lit(step))).alias(
        "strip"
    )
    strips = sources.where("blocks > 0").select("first_block", "blocks", strip_start)
    strip_cells = F.sequence("strip", F.least(F.col("strip") + step - 1, last_cell))
    cells = strips.repartition("strip").withColumn("cell", F.explode(strip_cells))
    assigned = (
        slots.withColumn("cell", integer_divide(F.col("point"), _POINTS_PER_CELL))
        .join(cells, "cell")
        .where(F.col("point").between(first, last))
        .select("slot", "first_block")
    )
    ranked = with_offsets(
        assigned,
        ["first_block"],
        integer_divide(F.col("slot"), step),
        ["slot"],
        F.lit(1),
    )
    return ranked.select("slot", (first + F.col("offset")).alias("block"))
