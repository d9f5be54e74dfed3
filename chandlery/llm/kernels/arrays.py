"""Helpers for converting between Arrow arrays and flat NumPy arrays in bounded-size chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrayFunction = Callable[[pa.Array], pa.Array]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_bounds(
    sizes: np.ndarray | list[int], budget: int
) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges that each fit in `budget`, excluding their last item."""
    group_ids = lengths_to_offsets(sizes)[:-1] // budget
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges of about `max_bytes` each, without splitting any text."""
    return group_bounds(pc.binary_length(texts).to_numpy(), max_bytes)


def apply_in_slices(
    function: ArrayFunction, max_bytes: int = 4 * 2**20
) -> ArrayFunction:
    """Wrap `function` to process non-null texts one slice at a time, bounding its memory use."""

    def sliced(texts: pa.Array) -> pa.Array:
        bounds = slice_bounds(texts, max_bytes)
        return pa.concat_arrays([function(texts[start:stop]) for start, stop in bounds])

    return sliced


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split flat `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return build_list_array(matrix.ravel(), np.full(*matrix.shape))


def to_code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
