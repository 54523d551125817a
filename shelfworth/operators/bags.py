"""Multiset operators that represent duplicate rows as distinct rows with a ``copies`` count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

COPIES_PER_CHUNK = 2_000


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Count the occurrences of each distinct row. Duplicates are combined map-side, before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def split_copies_into_chunks(
    counts_df: DataFrame, lot_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Split each row's ``copies`` into chunks of at most ``lot_size``, numbered from 0 in ``lot``.

    Repartitioning on ``lot`` then avoids skew when exploding a heavily duplicated row.
    """
    last_chunk_idx = floor((col("copies") - 1) / lot_size)
    return counts_df.withColumn(
        "lot", explode(sequence(lit(0), last_chunk_idx))
    ).withColumn("copies", least(col("copies") - col("lot") * lot_size, lit(lot_size)))


def explode_copies(chunks_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the repeats from 1 in ``copy``."""
    return chunks_df.withColumn("copy", explode(sequence(lit(1), "copies")))


def compare_multisets(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row of either side with its ``old_copies`` and ``new_copies``, using null-safe equality."""
    grouped = _union_old_and_new(old_df, new_df).groupBy(*old_df.columns)
    return grouped.agg(
        count_if(~col("_is_new")).alias("old_copies"),
        count_if("_is_new").alias("new_copies"),
    )


def find_differing_groups(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` groups whose rows differ between the sides, with ``old_rows`` and ``new_rows`` counts.

    Each side's 64-bit row hashes are summed map-side, so unlike ``compare_multisets`` this shuffles
    only one checksum per group and task. The probability of missing a difference is about 1 in 2**64.
    """
    # xxhash64 skips nulls, so include null flags to detect a value that moved to an adjacent column.
    row_hash = xxhash64(
        *[expr for name in old_df.columns for expr in (isnull(name), name)]
    ).cast("decimal(20,0)")
    is_new = col("_is_new")
    return (
        _union_old_and_new(old_df, new_df)
        .groupBy(*keys)
        .agg(
            count_if(~is_new).alias("old_rows"),
            count_if(is_new).alias("new_rows"),
            F.sum(when(is_new, row_hash).otherwise(-row_hash)).alias("_balance"),
        )
        .filter("_balance != 0 OR old_rows != new_rows")
        .drop("_balance")
    )


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
