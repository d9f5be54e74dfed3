"""Find similarity edges within a tile, a table of texts small enough for a single task."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Protocol

import numpy as np
import pyarrow as pa

# Elements that occur in more sets than this are counted by matrix multiplication, not pairwise.
_MOST_LISTED = 8
_MATMUL_BLOCK_COLUMNS = 2_048


class TextMatcher(Protocol):
    """Interface for comparing a tile's texts by row index.

    The `sets` of matching texts have a Jaccard similarity of at least `threshold`. If `sets_decide`
    is true, reaching the threshold is also sufficient for a match.
    """

    sets: Sequence[np.ndarray]
    threshold: Fraction
    sets_decide: bool

    def are_linked(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of texts matches, without approximation."""


MatcherFactory = Callable[[pa.Array], TextMatcher]


def confirmed_links(tile: pa.Table, pool_of: MatcherFactory) -> pa.Table:
    """Return the candidate edges from each `node` to its `hubs` that pass verification."""
    rows_by_node = defaultdict(list)
    for row, node in enumerate(tile["node"].to_pylist()):
        rows_by_node[node].append(row)
    row_hubs = enumerate(tile["hubs"].to_pylist())
    pairs = [
        (row, hub_row)
        for row, hubs in row_hubs
        for hub in hubs
        for hub_row in rows_by_node[hub]
    ]
    pairs = np.array(pairs, np.int64).reshape(-1, 2)
    return _build_edge_table(
        tile, pairs[pool_of(tile["text"].combine_chunks()).are_linked(*pairs.T)]
    )


def spanning_links(tile: pa.Table, pool_of: MatcherFactory) -> pa.Table:
    """Return a spanning forest connecting each `group` to its matches on the tile's other side.

    The `in_first` and `in_second` columns define the sides. There are fewer edges than input rows.
    """
    matcher = pool_of(tile["text"].combine_chunks())
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_first", "in_second")
    )
    groups = (
        tile["group"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    sizes = np.array([len(elements) for elements in matcher.sets])
    numer, denom = matcher.threshold.as_integer_ratio()

    edges = []
    overlaps = overlap_matrix(
        [matcher.sets[row] for row in left], [matcher.sets[row] for row in right]
    )
    for row, overlap in zip(left, overlaps, strict=True):
        is_similar = (
            overlap.astype(np.int64) * (numer + denom)
            >= (sizes[row] + sizes[right]) * numer
        )
        matches = right[is_similar & (groups[right] != groups[row])]
        if matches.size and not matcher.sets_decide:
            matches = matches[matcher.are_linked(np.full(matches.size, row), matches)]
        if matches.size:
            matched_groups, first_indices = np.unique(
                groups[matches], return_index=True
            )
            edges += [(row, neighbour) for neighbour in matches[first_indices]]
            groups[np.isin(groups, matched_groups)] = groups[row]
    return _build_edge_table(tile, np.array(edges, np.int64).reshape(-1, 2))


def overlap_matrix(
    left_sets: Sequence[np.ndarray], right_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes between `left_sets` and `right_sets`."""
    (left_elements, rows), (right_elements, columns) = _build_inverted_index(
        left_sets
    ), _build_inverted_index(right_sets)
    starts = right_elements.searchsorted(left_elements)
    frequencies = right_elements.searchsorted(left_elements, "right") - starts
    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int32)
    for offset in range(min(frequencies.max(initial=0), _MOST_LISTED)):
        mask = (offset < frequencies) & (frequencies <= _MOST_LISTED)
        flat_indices = rows[mask] * len(right_sets) + columns[starts[mask] + offset]
        np.add.at(overlaps.ravel(), flat_indices, np.int32(1))

    frequent_elements = np.unique(left_elements[frequencies > _MOST_LISTED])
    for block_start in range(0, len(frequent_elements), _MATMUL_BLOCK_COLUMNS):
        block = frequent_elements[block_start : block_start + _MATMUL_BLOCK_COLUMNS]
        left_matrix = _incidence_matrix(left_elements, rows, len(left_sets), block)
        overlaps += (
            left_matrix
            @ _incidence_matrix(right_elements, columns, len(right_sets), block).T
        ).astype(np.int32)
    return overlaps


def _build_inverted_index(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    order = elements.argsort()
    return elements[order], set_indices[order]


def _incidence_matrix(
    elements: np.ndarray, set_indices: np.ndarray, n_sets: int, block: np.ndarray
) -> np.ndarray:
    """Build a binary membership matrix with a row per set and a column per element of `block`."""
    span = slice(
        elements.searchsorted(block[0]), elements.searchsorted(block[-1], "right")
    )
    columns = block.searchsorted(elements[span])
    in_block = block[columns] == elements[span]
    matrix = np.zeros((n_sets, len(block)), np.float32)
    matrix[set_indices[span][in_block], columns[in_block]] = 1
    return matrix


def _build_edge_table(tile: pa.Table, pairs: np.ndarray) -> pa.Table:
    return pa.table([tile["node"].take(rows) for rows in pairs.T], ["node", "other"])
