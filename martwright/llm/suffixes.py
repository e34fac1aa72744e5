"""Suffix, longest-common-prefix (LCP) and longest-previous-factor (LPF) arrays for the text within one task."""

import numpy as np

from martwright.llm.ragged import run_start_mask

# Number of symbols compared in one vectorised step.
_COMPARE_BATCH_SIZE = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in sorted order, using prefix doubling. The last symbol must be a unique sentinel."""
    order = np.argsort(symbols)
    keys = symbols[order]
    unsorted = np.arange(len(order))
    rank = np.empty_like(order)
    depth = 1
    while len(unsorted):
        is_run_start = run_start_mask(keys)
        rank[order[unsorted]] = np.maximum.accumulate(
            np.where(is_run_start, unsorted, 0)
        )
        unsorted = unsorted[~(is_run_start & np.roll(is_run_start, -1))]
        tied = order[unsorted]
        keys = rank[tied] * len(order) + rank[tied + depth]
        key_order = np.argsort(keys)
        order[unsorted], keys, depth = tied[key_order], keys[key_order], 2 * depth
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix in ``order`` and its predecessor.

    Only adjacent suffixes preceded by different symbols (irreducible LCP values) are compared, which takes O(n log n)
    work even for periodic text. Every other value follows from the match one text position earlier (Kärkkäinen,
    Manzini and Puglisi 2009).
    """
    irreducible = np.flatnonzero(run_start_mask(symbols[order - 1]))[1:]
    match_ends = np.arange(len(order))
    match_ends[order[irreducible]] += _match_lengths(
        symbols, order[irreducible], order[irreducible - 1]
    )
    return np.maximum.accumulate(match_ends)[order] - order


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active, width = np.zeros_like(left), np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        left_symbols, right_symbols = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        mismatches = left_symbols != right_symbols
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
        width = min(2 * width, 1 + _COMPARE_BATCH_SIZE // (1 + len(active)))
    return lengths


def nearest_smaller_indices(
    values: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next index with a smaller value for each index, or -1 and ``len(values)`` if none."""
    last = len(values) - 1
    return _last_index_below(
        values, indices, values[indices]
    ), last - _last_index_below(values[::-1].copy(), last - indices, values[indices])


def _last_index_below(
    values: np.ndarray, stop: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Return the last index before ``stop`` with a value below ``threshold``. Misses recurse on pairwise minima."""
    result = stop - 1
    if not len(values):
        return result
    misses = np.flatnonzero((result >= 0) & (values[result] >= threshold))
    if len(misses):
        threshold = threshold[misses]
        pair_index = _last_index_below(
            np.minimum(values[:-1:2], values[1::2]), stop[misses] >> 1, threshold
        )
        result[misses] = np.maximum(
            2 * pair_index + (values[2 * pair_index + 1] < threshold), -1
        )
    return result


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest match with any suffix at a smaller position.

    ``suffixes`` has one row of bytes per suffix, truncated to the maximum match length of interest. Match length never
    increases with distance in suffix order, so the best earlier match is the nearest preceding or following suffix
    with a smaller position (Crochemore and Ilie 2008).
    """
    count, depth = suffixes.shape
    order = np.argsort(suffixes.view(f"S{depth}").ravel())
    neighbours = nearest_smaller_indices(positions[order], np.arange(count))
    factors = np.zeros(count, np.int64)
    batch_size = 1 + _COMPARE_BATCH_SIZE // (4 * depth)
    for start in range(0, count, batch_size):
        indices = order[start : start + batch_size]
        batch = suffixes.take(indices, axis=0)
        mismatches = np.ones((2, len(indices), depth + 1), bool)
        ranks = np.array([side[start : start + batch_size] for side in neighbours])
        np.not_equal(
            batch,
            suffixes.take(order.take(ranks, mode="clip"), axis=0),
            out=mismatches[:, :, :depth],
        )
        factors[indices] = (
            mismatches.argmax(axis=2) * ((ranks >= 0) & (ranks < count))
        ).max(axis=0)
    return factors
