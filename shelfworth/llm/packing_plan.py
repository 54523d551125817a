"""Compute a sequence packing plan from a histogram of chunk sizes.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Sizes are quantized, so the cost depends on the context window, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

# A pattern lists the sizes of the chunks in one sequence, in descending order.
Pattern = tuple[int, ...]

_TOLERANCE = 1e-9


def plan_packing(histogram: np.ndarray, depth: int) -> Counter[Pattern]:
    """Return the pattern repeat counts that pack exactly ``histogram[size]`` chunks of each size >= 1.

    The last histogram index is the sequence capacity. Repeat counts are fitted by least squares over the patterns of
    up to ``depth`` chunks that fill a sequence exactly, then rounded and capped by the available chunks. The
    remaining chunks are packed greedily.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = Counter({(capacity,): int(remaining[capacity])})
    remaining[capacity] = 0
    patterns = list(enumerate_full_patterns(capacity, depth, capacity - 1))
    pattern_table = np.array(
        [pattern + (0,) * (depth - len(pattern)) for pattern in patterns], int
    ).reshape(-1, depth)
    repeats = solve_pattern_counts(pattern_table, remaining)
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        size_counts = Counter(patterns[idx])
        count = int(
            min(
                round(repeats[idx]),
                *(
                    remaining[size] // required
                    for size, required in size_counts.items()
                ),
            )
        )
        plan[patterns[idx]] += count
        np.subtract.at(remaining, list(patterns[idx]), count)
    return plan + pack_best_fit(remaining)


def enumerate_full_patterns(
    capacity: int, depth: int, max_size: int
) -> Iterator[Pattern]:
    """Yield every pattern of at most ``depth`` sizes, each at most ``max_size``, that sums to ``capacity``."""
    if capacity == 0:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
            yield from (
                (size, *rest)
                for rest in enumerate_full_patterns(capacity - size, depth - 1, size)
            )


def solve_pattern_counts(
    pattern_table: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Fit repeat counts for the zero-padded rows of ``pattern_table`` to ``histogram`` by non-negative least squares.

    The Lawson-Hanson active-set method selects no more patterns than there are sizes, so the rounding error is small.
    """
    scale = max(int(histogram.max()), 1)
    target = histogram[1:] / scale
    active = np.empty(0, int)
    columns = np.empty((len(target), 0))
    weights = np.empty(0)
    for _ in range(10 * len(target) if len(pattern_table) else 0):
        gains = np.append(0, target - columns @ weights)[pattern_table].sum(axis=1)
        gains[active] = 0
        if gains[best := gains.argmax()] <= _TOLERANCE:
            break
        active = np.append(active, best)
        weights = np.append(weights, 0)
        columns = np.column_stack(
            [columns, np.bincount(pattern_table[best], minlength=len(histogram))[1:]]
        )
        while (
            solution := np.linalg.solve(columns.T @ columns, columns.T @ target)
        ).min(initial=0) < 0:
            negative = solution < 0
            weights += (
                weights[negative] / (weights[negative] - solution[negative])
            ).min() * (solution - weights)
            keep_mask = ~negative | (weights > _TOLERANCE)
            active = active[keep_mask]
            columns = columns[:, keep_mask]
            weights = weights[keep_mask]
        weights = solution
    repeats = np.zeros(len(pattern_table))
    repeats[active] = weights * scale
    return repeats


def pack_best_fit(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack chunks using best-fit decreasing bin packing. Bins with the same pattern are filled in bulk."""
    capacity = len(histogram) - 1
    bins_by_space: list[list[tuple[Pattern, int]]] = [[] for _ in histogram]
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            free_space = next(
                (space for space in range(size, capacity) if bins_by_space[space]),
                capacity,
            )
            pattern, n_bins = (
                bins_by_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            chunks_per_bin = min(free_space // size, remaining)
            n_filled = min(n_bins, remaining // chunks_per_bin)
            bins_by_space[free_space - chunks_per_bin * size].append(
                (pattern + (size,) * chunks_per_bin, n_filled)
            )
            if pattern and n_filled < n_bins:
                bins_by_space[free_space].append((pattern, n_bins - n_filled))
            remaining -= n_filled * chunks_per_bin
    plan: Counter[Pattern] = Counter()
    for pattern, n_bins in (entry for entries in bins_by_space for entry in entries):
        plan[pattern] += n_bins
    return plan
