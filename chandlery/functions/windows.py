"""Frames for ordered windows. They are row-based, so they ignore gaps in time."""

from pyspark.sql import Window, WindowSpec


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative frame over all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame over all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def trailing_window(window: WindowSpec, length: int) -> WindowSpec:
    """Return a sliding frame over the last `length` rows, including the current row."""
    return window.rowsBetween(1 - length, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Return an unbounded frame, kept ordered so it can share a window operator with the others."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
