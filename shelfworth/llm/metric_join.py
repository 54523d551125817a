"""Distributed metric-space similarity join using recursive partitioning.

A region that fits in one task is joined locally. A larger one is hash-partitioned into chunks, with its pivots
replicated to each chunk, and its Voronoi cells and their windows become the next iteration's regions (Silva and
Reed, "Exploiting MapReduce-based Similarity Joins", 2012). A dense cluster of sets that all lie in each other's
windows can't be split, so it falls back to a block nested-loop join with one task per pair of blocks. No task holds
more than about two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shelfworth.llm.frames import broadcast_if_small
from shelfworth.llm.texts import to_list_array, run_starts
from shelfworth.llm.voronoi import (
    MAX_SPLIT_COST_RATIO,
    Pairs,
    WeightedSets,
    are_similar,
    assign_cells_and_windows,
    join_region,
    label_components,
    similar_between,
    get_spanning_edges,
)
from shelfworth.sources.scratch import materialize

_SET_COLUMNS = ("doc_id", "size", "passages", "weights")
_CELL_ASSIGNMENT_SCHEMA = (
    "region long, home boolean, doc_id long, size long, passages array<long>, weights array<long>,"
    " home_cell int, cells array<int>, hub long"
)
# When sizing tasks, this many passages in a set count as one additional set.
_PASSAGES_PER_SET = 256
_EDGES_PER_BATCH = 200_000


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings.

    ``block_sets`` is the number of sets that fit in a task. If ``spanning`` is set, the join only looks for enough
    edges to preserve the connected components.
    """

    threshold: Fraction
    spanning: bool
    pivots: int
    block_sets: int


def join_regions(members: DataFrame, settings: JoinSettings, folder: str) -> DataFrame:
    """Return the edges ``(a, b)`` between similar sets in ``members``. The result may contain duplicate edges.

    Each row of ``members`` assigns a set to a region, with ``home`` indicating whether it is a home member.
    Every split reduces a region's comparisons by a fixed fraction, which bounds the number of iterations.
    Each iteration is materialized in ``folder``.
    """
    task_dfs, edge_dfs = [], []
    while True:
        members = materialize(members, folder)
        region_sizes = members.groupBy("region").agg(
            _count_blocks(settings).alias("blocks"), F.max("home").alias("open")
        )
        large_regions = broadcast_if_small(
            materialize(region_sizes.filter("blocks > 1"), folder)
        )
        small_region_members = members.join(large_regions, "region", "left_anti")
        task_dfs.append(
            small_region_members.select(
                col("region").alias("task"),
                lit(False).alias("across"),
                "home",
                *_SET_COLUMNS,
            )
        )
        if large_regions.filter("open").isEmpty():
            break
        located = materialize(
            _assign_cells(
                members.join(large_regions.filter("open"), "region"), settings
            ),
            folder,
        )
        plans = broadcast_if_small(
            materialize(_plan_regions(located, settings), folder)
        )
        edge_dfs.append(located.filter("hub != doc_id").select("hub", "doc_id"))
        task_dfs.append(_block_pairs(located.join(plans.filter("NOT split"), "region")))
        if plans.filter("split").isEmpty():
            break
        members = _cells(located.join(plans.filter("split"), "region"))
    return reduce(
        DataFrame.union,
        edge_dfs,
        _compare_sets(reduce(DataFrame.unionByName, task_dfs), settings),
    )


def _count_blocks(settings: JoinSettings, condition: Column | None = None) -> Column:
    """Count the blocks needed to hold a region's members, optionally only those matching ``condition``."""
    weight = 1 + floor(size("passages") / _PASSAGES_PER_SET)
    return ceil(
        F.sum(weight if condition is None else weight * condition.cast("int"))
        / settings.block_sets
    )


def _assign_cells(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Sample each region's pivots by hash and assign its members to Voronoi cells and windows.

    In spanning mode, the largest connected component of pivots is the region's ``hub``, and members similar
    to any of those pivots are linked directly to it.
    """
    row_hash = xxhash64("region", "doc_id")
    pivots = (
        members.filter("home")
        .groupBy("region", "blocks", pmod(row_hash, lit(settings.pivots)))
        .agg(min_by(struct("home", *_SET_COLUMNS), row_hash).alias("pivot"))
        .select(
            "region",
            "pivot.*",
            explode(sequence(lit(0), col("blocks") - 1)).alias("chunk"),
        )
    )
    chunks = members.select(
        "region", "home", *_SET_COLUMNS, pmod(row_hash, "blocks").alias("chunk")
    )
    combined = chunks.withColumn("is_pivot", lit(False)).unionByName(
        pivots.withColumn("is_pivot", lit(True))
    )

    def assign_partition_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_task_batches(batches):
            sets = WeightedSets.of(batch)
            is_pivot = _get_boolean_mask(batch, "is_pivot")
            member_idx = np.flatnonzero(~is_pivot)
            pivot_idx = np.flatnonzero(is_pivot)
            intersection, union = sets.compare(member_idx, pivot_idx)
            home_mask, cell_mask = assign_cells_and_windows(
                1 - intersection / union,
                _get_boolean_mask(batch, "home")[member_idx],
                settings.threshold,
            )
            components = label_components(
                len(batch),
                *similar_between(sets, pivot_idx, pivot_idx, settings.threshold),
            )[pivot_idx]
            hub = np.bincount(components).argmax()
            in_hub = (
                are_similar(intersection, union, settings.threshold)[
                    :, components == hub
                ].any(axis=1)
                & settings.spanning
            )
            yield (
                batch.take(member_idx)
                .select(["region", "home", *_SET_COLUMNS])
                .append_column(
                    "home_cell",
                    pa.array(
                        home_mask.argmax(axis=1),
                        pa.int32(),
                        mask=~home_mask.any(axis=1),
                    ),
                )
                .append_column(
                    "cells",
                    to_list_array(
                        np.nonzero(cell_mask)[1].astype(np.int32), cell_mask.sum(axis=1)
                    ),
                )
                .append_column(
                    "hub",
                    pa.array(np.full(len(member_idx), sets.ids[hub]), mask=~in_hub),
                )
            )

    return _partition_by_task(
        combined.withColumn("task", xxhash64("region", "chunk"))
    ).mapInArrow(assign_partition_cells, _CELL_ASSIGNMENT_SCHEMA)


def _plan_regions(located: DataFrame, settings: JoinSettings) -> DataFrame:
    """Decide whether to ``split`` each region, and choose the probe side and block counts to use otherwise.

    Every remaining candidate pair includes a home member and a non-hub member, so the smaller of those two groups
    is used as the probe side and compared against all members.
    """
    is_non_hub = col("hub").isNull()
    split_cost = sum(
        count_if(col("home_cell") == cell).cast("double")
        * count_if(array_contains("cells", cell))
        for cell in range(settings.pivots)
    )
    n_home = count_if("home")
    n_non_hub = count_if(is_non_hub)

    def count_side_blocks(if_non_hub_probes: Column, if_home_probes: Column) -> Column:
        return when(
            n_non_hub < n_home, _count_blocks(settings, if_non_hub_probes)
        ).otherwise(_count_blocks(settings, if_home_probes))

    return located.groupBy("region").agg(
        (
            split_cost <= MAX_SPLIT_COST_RATIO * least(n_home, n_non_hub) * F.count("*")
        ).alias("split"),
        (n_non_hub < n_home).alias("strays_probe"),
        count_side_blocks(is_non_hub, col("home")).alias("probe_blocks"),
        count_side_blocks(~is_non_hub, ~col("home")).alias("other_blocks"),
    )


def _cells(located: DataFrame) -> DataFrame:
    """Create a new region from each Voronoi cell and its window."""
    return located.withColumn("cell", explode("cells")).select(
        xxhash64("region", "cell").alias("region"),
        col("cell").eqNullSafe(col("home_cell")).alias("home"),
        *_SET_COLUMNS,
    )


def _block_pairs(located: DataFrame) -> DataFrame:
    """For each probe block, create a self-join task and one cross-block (``across``) task per later block."""
    is_probe = when(col("strays_probe"), col("hub").isNull()).otherwise(col("home"))
    row_hash = xxhash64("doc_id", "region")
    probe_blocks = col("probe_blocks")
    block = when(is_probe, pmod(row_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(row_hash, "other_blocks")
    )
    target_blocks = sequence(
        lit(0), probe_blocks + when(is_probe, col("other_blocks")).otherwise(0) - 1
    )
    paired = located.filter(probe_blocks > 0).withColumns(
        {"own": block, "other": explode(target_blocks)}
    )
    return paired.select(
        xxhash64("region", least("own", "other"), greatest("own", "other")).alias(
            "task"
        ),
        (col("own") != col("other")).alias("across"),
        (col("own") <= col("other")).alias("home"),
        *_SET_COLUMNS,
    )


def _compare_sets(tasks: DataFrame, settings: JoinSettings) -> DataFrame:
    def find_task_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
        sets = WeightedSets.of(batch)
        is_home = _get_boolean_mask(batch, "home")
        member_idx = np.arange(len(batch))
        if batch["across"][0].as_py():
            pair_batches = [
                similar_between(
                    sets, member_idx[is_home], member_idx[~is_home], settings.threshold
                )
            ]
        else:
            pair_batches = join_region(
                sets, member_idx, is_home, settings.threshold, settings.pivots
            )
        return ((sets.ids[left], sets.ids[right]) for left, right in pair_batches)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joinable_batches = (
            batch
            for batch in _iter_task_batches(batches)
            if len(batch) > 1 and batch["home"].true_count
        )
        for edges in _batch_edges(
            pairs for batch in joinable_batches for pairs in find_task_pairs(batch)
        ):
            yield pa.record_batch(
                [*(get_spanning_edges(*edges) if settings.spanning else edges)],
                ["a", "b"],
            )

    return _partition_by_task(tasks).mapInArrow(join_partition, "a long, b long")


def _batch_edges(pair_batches: Iterator[Pairs]) -> Iterator[np.ndarray]:
    """Buffer edges from multiple regions and yield them in batches of bounded size."""
    buffer, count = [], 0
    for pairs in pair_batches:
        buffer.append(np.stack(pairs))
        count += len(pairs[0]) + 1
        if count >= _EDGES_PER_BATCH:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.hstack(buffer)


def _partition_by_task(df: DataFrame) -> DataFrame:
    return df.repartition("task").sortWithinPartitions("task", "doc_id")


def _iter_task_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per ``task``. The input must be sorted by ``task``."""

    def iter_task_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            task_ids = batch["task"].to_numpy()
            boundaries = [*run_starts(task_ids), len(task_ids)]
            yield from (
                (task_ids[start], batch[start:end])
                for start, end in pairwise(boundaries)
            )

    for _, task_slices in groupby(iter_task_slices(), itemgetter(0)):
        yield pa.concat_batches([task_slice for _, task_slice in task_slices])


def _get_boolean_mask(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)
