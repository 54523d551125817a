"""Voronoi partitioning for the Jaccard similarity join, on sets that fit in a single task's memory.

Jaccard distance is a metric. Pivots partition a region into Voronoi cells, and by the triangle inequality a set can be
within distance r of a cell's member only if it is at most 2r farther from that cell's pivot than from its own.
Those sets form the cell's window. See Jacox and Samet, "Metric Space Similarity Joins" (2008).

A region contains home members and replicas. Only pairs with at least one home member are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from shelfworth.llm.texts import mix64, ragged_indices

Pairs = tuple[np.ndarray, np.ndarray]

# Split a region only if that reduces its comparisons to at most this fraction.
MAX_SPLIT_COST_RATIO = 0.75
_LEAF_PAIRS = 1024
_PASSAGES_PER_BATCH = 1024
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class WeightedSets:
    """Sets of weighted passages in CSR layout: set ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    passages: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> WeightedSets:
        passages = batch["passages"]
        bounds = passages.offsets.to_numpy()
        flat_arrays = (
            passages.flatten().to_numpy(),
            batch["weights"].flatten().to_numpy(),
        )
        return cls(
            batch["doc_id"].to_numpy(),
            batch["size"].to_numpy(),
            bounds - bounds[0],
            *flat_arrays,
        )

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes of the sets indexed by ``left`` and ``right``."""
        (left_rows, left_entries), (right_rows, right_entries) = self._entries(
            left
        ), self._entries(right)
        common_passages = np.intersect1d(
            self.passages[left_entries], self.passages[right_entries]
        )
        intersection = np.zeros((len(left), len(right)))
        for start in range(0, len(common_passages), _PASSAGES_PER_BATCH):
            columns = common_passages[start : start + _PASSAGES_PER_BATCH]
            right_indicator = np.sign(
                self._table(len(right), right_rows, right_entries, columns)
            )
            intersection += (
                self._table(len(left), left_rows, left_entries, columns)
                @ right_indicator.T
            )
        return intersection, self.sizes[left, None] - intersection + self.sizes[right]

    def _entries(self, set_idx: np.ndarray) -> Pairs:
        row_idx, positions = ragged_indices(
            self.bounds[set_idx + 1] - self.bounds[set_idx]
        )
        return row_idx, self.bounds[set_idx][row_idx] + positions

    def _table(
        self,
        n_rows: int,
        row_idx: np.ndarray,
        entry_idx: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        col_idx = np.minimum(
            np.searchsorted(columns, self.passages[entry_idx]), len(columns) - 1
        )
        is_match = columns[col_idx] == self.passages[entry_idx]
        matrix = np.zeros((n_rows, len(columns)))
        matrix[row_idx[is_match], col_idx[is_match]] = self.weights[entry_idx[is_match]]
        return matrix


def are_similar(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``threshold``, cross-multiplying to avoid rounding errors."""
    return intersection * threshold.denominator >= union * threshold.numerator


def assign_cells_and_windows(
    distances: np.ndarray, home: np.ndarray, threshold: Fraction
) -> Pairs:
    """Given member-to-pivot distances, return masks of each member's home cell and of all cells it belongs to.

    A pair with different home cells is handled by the higher-indexed cell, so it is still compared only once.
    Ties go to the last cell, so a set that is far from every pivot is not replicated.
    """
    cells = np.arange(distances.shape[1])
    nearest = cells[-1] - distances[:, ::-1].argmin(axis=1)[:, None]
    in_window = (
        distances
        <= distances.min(axis=1, keepdims=True) + 2 * float(1 - threshold) + _TOLERANCE
    )
    return home[:, None] & (cells == nearest), in_window & (
        ~home[:, None] | (cells >= nearest)
    )


def join_region(
    sets: WeightedSets,
    members: np.ndarray,
    home: np.ndarray,
    threshold: Fraction,
    pivots: int,
) -> Iterator[Pairs]:
    """Yield the indices of a region's similar pairs, recursively partitioning it while that reduces comparisons."""
    home_members = members[home]
    if len(home_members) * len(members) > _LEAF_PAIRS and len(home_members) > 2:
        pivot_idx = np.argsort(
            mix64(mix64(sets.ids[home_members]) + np.uint64(len(members)))
        )[: min(pivots, len(home_members) // 2 + 1)]
        intersection, union = sets.compare(members, home_members[pivot_idx])
        home_mask, member_mask = assign_cells_and_windows(
            1 - intersection / union, home, threshold
        )
        if home_mask.sum(axis=0) @ member_mask.sum(
            axis=0
        ) <= MAX_SPLIT_COST_RATIO * len(home_members) * len(members):
            for in_cell, is_home in zip(member_mask.T, home_mask.T):
                yield from join_region(
                    sets, members[in_cell], is_home[in_cell], threshold, pivots
                )
            return
    first, second = similar_between(sets, home_members, members, threshold)
    dedup_mask = (first < second) | ~np.isin(second, home_members)
    yield first[dedup_mask], second[dedup_mask]


def similar_between(
    sets: WeightedSets, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> Pairs:
    """Return the indices of the similar pairs with one set in ``left`` and one in ``right``."""
    rows, columns = np.nonzero(are_similar(*sets.compare(left, right), threshold))
    return left[rows], right[columns]


def get_spanning_edges(first: np.ndarray, second: np.ndarray) -> Pairs:
    """Return edges with the same connectivity as the input, linking each node to its component's minimum node."""
    nodes, node_idx = np.unique(np.concatenate([first, second]), return_inverse=True)
    roots = label_components(len(nodes), node_idx[: len(first)], node_idx[len(first) :])
    is_non_root = roots != np.arange(len(nodes))
    return nodes[roots[is_non_root]], nodes[is_non_root]


def label_components(n_nodes: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Given edges between nodes 0 to ``n_nodes`` - 1, label each node with its connected component's minimum node."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[first] != roots[second]).any():
        first = roots[first[roots_differ]]
        second = roots[second[roots_differ]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
