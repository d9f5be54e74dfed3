"""Distance profile of a query pattern against every subsequence in a chunk."""

import numpy as np


def distance_profile(points: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from `pattern` to each equal-length subsequence of `points`.

    Differences are squared directly because a convolution would lose precision on near matches.
    """
    num_windows = max(len(points) - len(pattern) + 1, 0)
    squared_diffs = np.zeros((num_windows, points.shape[1]))
    for offset, point in enumerate(pattern):
        squared_diffs += (points[offset : offset + num_windows] - point) ** 2
    return np.sqrt(squared_diffs.sum(axis=1))
