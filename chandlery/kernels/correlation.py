"""Pairwise Pearson correlations between two tiles of symbols, over each pair's common hours."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of hours converted to dense matrices at a time.
_BLOCK_HOURS = 4_096
# Below this ratio of variance to mean square, the sum-based formula loses too much precision.
_ILL_CONDITIONED_THRESHOLD = 1e-4


class Tile:
    """A block of symbols sorted by name, each with its hourly returns sorted by time.

    `hours` holds the distinct hours of all symbols, and each return stores only an index into it.
    A tile therefore uses about ten bytes per return, and is built without copying the whole table.
    """

    def __init__(self, symbols: pa.Table) -> None:
        order = pc.sort_indices(symbols["symbol"]).to_pylist()
        hours, returns = (
            [symbols[name][row].values.to_numpy() for row in order]
            for name in ("hours", "returns")
        )
        self.names = symbols["symbol"].take(order).combine_chunks()
        self.hours = np.sort(pc.unique(pa.chunked_array(hours)).to_numpy())
        self.first, self.last = self.hours[0], self.hours[-1]
        self._places, self._returns, index_dtype = (
            [],
            [],
            np.min_scalar_type(len(self.hours)),
        )
        for symbol_hours, symbol_returns in zip(hours, returns, strict=True):
            time_order = symbol_hours.argsort(kind="stable")
            self._places.append(
                self.hours.searchsorted(symbol_hours[time_order]).astype(index_dtype)
            )
            self._returns.append(symbol_returns[time_order])

    def overlap(self, other: "Tile") -> int:
        """Return the overlap of both time ranges, an upper bound on any pair's common hours."""
        return max(0, min(self.last, other.last) - max(self.first, other.first) + 1)

    def dense(self, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a presence mask and a zero-filled returns matrix for a subset of the hours."""
        hour_indices = self.hours.searchsorted(hours)
        bounds = np.array(
            [hour_indices[0], hour_indices[-1] + 1], self._places[0].dtype
        )
        # Returns for all other hours go to an extra last column, which is dropped.
        hour_to_column = np.full(len(self.hours), len(hours))
        hour_to_column[hour_indices] = np.arange(len(hours))
        present, values = np.zeros((2, len(self.names), len(hours) + 1))
        for row, (indices, returns) in enumerate(
            zip(self._places, self._returns, strict=True)
        ):
            start, stop = indices.searchsorted(bounds)
            columns = hour_to_column.take(indices[start:stop])
            present[row][columns], values[row][columns] = 1.0, returns[start:stop]
        return present[:, :-1], values[:, :-1]

    def series(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hours and returns of the symbol at `index`."""
        return self.hours[self._places[index]], self._returns[index]


def correlate(
    left: Tile, right: Tile, least_hours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's correlation (NaN if unavailable) and number of common hours."""
    count, x, y, xx, yy, xy = sums = np.zeros((6, len(left.names), len(right.names)))
    common_hours = np.intersect1d(left.hours, right.hours, assume_unique=True)
    with np.errstate(all="ignore"):
        for start in range(0, len(common_hours), _BLOCK_HOURS):
            sums += _compute_pairwise_sums(
                left, right, common_hours[start:][:_BLOCK_HOURS]
            )
        x_scatter = xx - x * x / count
        y_scatter = yy - y * y / count
        result = (xy - x * y / count) / (np.sqrt(x_scatter) * np.sqrt(y_scatter))

    is_valid = (count >= least_hours) & (xx > 0) & (yy > 0)
    if left is right:
        np.fill_diagonal(is_valid, False)
    is_stable = (x_scatter > _ILL_CONDITIONED_THRESHOLD * xx) & (
        y_scatter > _ILL_CONDITIONED_THRESHOLD * yy
    )
    for i, j in np.argwhere(is_valid & ~is_stable):
        result[i, j] = _pearson(left.series(i), right.series(j))
    return np.where(is_valid, result.clip(-1, 1), np.nan), count.astype(np.int64)


def select_top_peers(
    names: pa.Array,
    peers: pa.Array,
    correlations: np.ndarray,
    hours: np.ndarray,
    top_k: int,
) -> pa.Table:
    """Select each row's `top_k` correlations, ranked at nine decimals with ties broken by name."""
    order = np.argsort(-correlations.round(9), axis=1, kind="stable")[:, :top_k]
    rows, ranks = np.nonzero(~np.isnan(np.take_along_axis(correlations, order, axis=1)))
    columns = order[rows, ranks]
    return pa.table(
        {
            "symbol": names.take(rows),
            "peer": peers.take(columns),
            "common_hours": hours[rows, columns],
            "correlation": correlations[rows, columns],
        }
    )


def build_spanning_edges(left: Tile, right: Tile, adjacency: np.ndarray) -> pa.Table:
    """Reduce each connected component to edges from its other members to its smallest name."""
    members, roots = [], []
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        rows = np.arange(len(unvisited)) == unvisited.argmax()
        while True:
            columns = adjacency[rows].any(axis=0)
            reachable = adjacency[:, columns].any(axis=1) | (
                columns if left is right else False
            )
            if (reachable == rows).all():
                break
            rows = reachable
        unvisited &= ~rows
        component = {
            *left.names.filter(rows).to_pylist(),
            *right.names.filter(columns).to_pylist(),
        }
        root, *others = sorted(component)
        members += others
        roots += [root] * len(others)
    return pa.table(
        [members, roots], schema=pa.schema({"node": "string", "other": "string"})
    )


def _compute_pairwise_sums(
    left: Tile, right: Tile, hours: np.ndarray
) -> list[np.ndarray]:
    """Compute each pair's count, sums, sums of squares and sum of products over `hours`."""
    (p, a), (q, b) = left.dense(hours), right.dense(hours)
    count = p @ q.T
    x = a @ q.T
    y = p @ b.T
    xy = a @ b.T
    return [count, x, y, np.square(a, out=a) @ q.T, p @ np.square(b, out=b).T, xy]


def _pearson(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Correlate one pair's centred returns. Return NaN if either is constant over common hours."""
    _, *common = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    aligned = [
        returns[indices]
        for (_, returns), indices in zip((left, right), common, strict=True)
    ]
    if any(np.ptp(series) == 0 for series in aligned):
        return np.nan
    return np.corrcoef([(series - series[0]) / np.ptp(series) for series in aligned])[
        0, 1
    ]
