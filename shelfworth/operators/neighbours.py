"""Skew-resistant ``lag`` and ``lead`` for keys with too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lead, lit, struct, when


def with_neighbour(
    df: DataFrame,
    output_col: str,
    value: Column,
    side: Literal["previous", "next"],
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``output_col`` with the ``value`` of the previous or next row per key, or null if there is none.

    Rows within a key are ordered by ``blocks`` and then ``order``, nulls first. The ordering must be unique.

    The first window finds neighbours within each block. The second collects only the first and last row
    of each block, per key, to resolve block boundaries; all other rows stay partitioned by block. For a
    given key, no task therefore sorts more than one block, or two rows per block.
    """
    offset_fn, opposite_fn = (lag, lead) if side == "previous" else (lead, lag)
    value_struct = struct(value.alias("value"))
    block_window = Window.partitionBy(*keys, *blocks).orderBy(*order)
    is_interior = offset_fn(value_struct).over(block_window).isNotNull() & opposite_fn(
        lit(True)
    ).over(block_window)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*blocks, *order)
    return (
        df.withColumns(
            {
                "_near": offset_fn(value_struct).over(block_window),
                "_lane": when(is_interior, F.hash(*blocks)),
            }
        )
        .withColumn(
            output_col,
            coalesce("_near", offset_fn(value_struct).over(boundary_window))["value"],
        )
        .drop("_near", "_lane")
    )
