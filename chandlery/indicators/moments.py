"""Rolling mean and sample standard deviation, used by Bollinger Bands and z-scores."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns, sum_of
from chandlery.functions.windows import trailing_window

_MAX_SUBWINDOWS = 8


def build_moment_steps(
    name: str, value: Column, length: int, window: WindowSpec
) -> list[Columns]:
    """Build the steps that compute `<name>_mean` and `<name>_std` over the last `length` values.

    Spark re-aggregates a sliding frame for every row, so the moments are pooled from a few short,
    equal-sized subwindows (Chan, Golub and LeVeque, 1979). This avoids catastrophic cancellation,
    and identical values give a standard deviation of exactly 0. The mean is only valid where the
    standard deviation is not null.
    """
    num_subwindows = max(
        n
        for n in range(1, min(math.isqrt(length), _MAX_SUBWINDOWS) + 1)
        if length % n == 0
    )
    subwindow_size = length // num_subwindows
    mean_col = f"{name}_piece_mean"
    variance_col = f"{name}_piece_variance"

    subwindow = trailing_window(window, subwindow_size)
    # Check completeness per subwindow to keep the pooled expression small. A filter on the result
    # inlines the whole expression, and a large one would push the generated method past the JVM's
    # compilation size limit.
    is_complete = F.count(value).over(subwindow) == subwindow_size
    current_stats = {
        mean_col: F.sum(value).over(subwindow) / subwindow_size,
        variance_col: F.when(is_complete, F.var_pop(value).over(subwindow)),
    }

    lagged_stats = {}
    mean_deltas = [F.lit(0.0)]
    second_moments = [F.col(variance_col)]
    for offset in range(subwindow_size, length, subwindow_size):
        lagged_stats[f"{name}_shift{offset}"] = F.lag(mean_col, offset).over(
            window
        ) - F.col(mean_col)
        lagged_stats[f"{variance_col}{offset}"] = F.lag(variance_col, offset).over(
            window
        )
        mean_deltas.append(F.col(f"{name}_shift{offset}"))
        second_moments.append(F.col(f"{variance_col}{offset}") + mean_deltas[-1] ** 2)

    avg_delta = sum_of(mean_deltas) / num_subwindows
    population_variance = sum_of(second_moments) / num_subwindows - avg_delta**2
    moments = {
        f"{name}_mean": F.col(mean_col) + avg_delta,
        f"{name}_std": F.nanvl(
            F.sqrt(population_variance * (length / (length - 1))), F.lit(None)
        ),
    }
    return [current_stats, lagged_stats, moments]
