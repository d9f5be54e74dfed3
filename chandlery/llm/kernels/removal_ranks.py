"""Compute removal statistics for each filter ordering from a histogram of failure bitmasks.

A mask has a bit set for each filter that a document fails. Assign cost 0 to those filters and
infinite cost to the rest. The min-plus product of these costs with the filters' positions in an
ordering is then the step at which that ordering removes the document.
"""

from typing import NamedTuple

import numpy as np

# Maximum number of (mask, ordering) pairs processed per block.
_BLOCK_CELLS = 2**21


class AuditCounts(NamedTuple):
    """Counts by ordering and step. `lost` has an extra leading axis for the weight type."""

    kept: np.ndarray
    removed: np.ndarray
    redundant: np.ndarray
    unique_fails: np.ndarray
    shapley: np.ndarray
    lost: np.ndarray


def find_removal_steps(failures: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the first failing step per ordering and mask, or the number of steps if none fails."""
    n_steps = positions.shape[1]
    costs = np.where(failures, 0, n_steps).astype(np.uint8)
    removal_steps = np.full((len(positions), len(failures)), n_steps, np.uint8)
    for position, cost in zip(positions.astype(np.uint8).T, costs.T, strict=True):
        np.minimum(removal_steps, position[:, None] + cost, out=removal_steps)
    return removal_steps


def audit_filter_orders(
    masks: np.ndarray, weights: np.ndarray, orders: np.ndarray
) -> AuditCounts:
    """Audit each row of filter indices in `orders`. `weights[0]` holds the document counts."""
    n_steps = orders.shape[1]
    failures = (masks[:, None] >> np.arange(n_steps)) & 1 == 1
    positions = orders.argsort(axis=1)
    step_totals = np.zeros((len(weights), len(orders), n_steps + 1), np.int64)
    block_size = max(1, _BLOCK_CELLS // len(masks))
    for start in range(0, len(orders), block_size):
        removal_steps = find_removal_steps(
            failures, positions[start : start + block_size]
        )
        indices = np.arange(start, start + len(removal_steps))[:, None], removal_steps
        for totals, weight in zip(step_totals, weights, strict=True):
            np.add.at(totals, indices, np.broadcast_to(weight, removal_steps.shape))

    doc_counts = weights[0]
    removed = step_totals[0, :, :n_steps]
    fail_counts = doc_counts @ failures
    unique_fail_counts = (doc_counts * (failures.sum(axis=1) == 1)) @ failures
    removed_by_filter = np.take_along_axis(removed, positions, axis=1).sum(axis=0)
    return AuditCounts(
        kept=doc_counts.sum() - removed.cumsum(axis=1),
        removed=removed,
        redundant=fail_counts[orders] - removed,
        unique_fails=unique_fail_counts[orders],
        shapley=removed_by_filter[orders],
        lost=step_totals[1:, :, :n_steps],
    )
