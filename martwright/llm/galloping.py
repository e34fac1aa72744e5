"""Sorted array intersection by galloping search (Bentley and Yao 1976), whose cost scales with the shorter array."""

import math

import numpy as np


def intersect_sorted(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two strictly ascending arrays.

    The shorter array is split into chunks, each with a forward-only cursor into the longer one. All cursors search
    for their next value in one vectorized step.
    """
    if len(left) > len(right):
        return intersect_sorted(right, left)[::-1]
    chunk_size = math.ceil(len(left) ** 0.25)
    positions = np.empty(len(left), np.intp)
    cursors = np.zeros(len(left), np.intp)
    for offset in range(chunk_size):
        targets = left[offset::chunk_size]
        cursors = positions[offset::chunk_size] = _galloping_search(
            right, cursors[: len(targets)], targets
        )
    match_idx = np.flatnonzero(right.take(positions, mode="clip") == left)
    return match_idx, positions[match_idx]


def _galloping_search(
    values: np.ndarray, cursors: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Advance each cursor to the first value >= its target, by exponential search followed by binary search."""
    cursors = cursors.copy()

    def try_advance(active: np.ndarray, step: int) -> np.ndarray:
        next_pos = cursors[active] + step
        active = active[
            (next_pos <= len(values))
            & (values.take(next_pos - 1, mode="clip") < targets[active])
        ]
        cursors[active] += step
        return active

    active_by_level = [try_advance(np.arange(len(cursors)), 1)]
    while len(active_by_level[-1]):
        active_by_level.append(
            try_advance(active_by_level[-1], 1 << len(active_by_level))
        )
    for level in reversed(range(len(active_by_level) - 1)):
        try_advance(active_by_level[level], 1 << level)
    return cursors
