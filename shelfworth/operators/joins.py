"""Join helpers for tables with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

MAX_BROADCAST_ROWS = 500_000


def broadcast_within_limit(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized table and broadcast it if within ``max_rows``; otherwise Spark picks the join."""
    return broadcast(lookup) if lookup.count() <= max_rows else lookup


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` that was aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A plain join would reuse the lookup's
    partitioning and process a hot key in one task. Also joining on a hash of the keys meets both conditions.
    """
    key_hash = xxhash64(*keys)
    hashed_rows, hashed_lookup = (
        df.withColumn("_key_hash", key_hash) for df in (rows, lookup)
    )
    return hashed_rows.join(hashed_lookup, [*keys, "_key_hash"], how).drop("_key_hash")
