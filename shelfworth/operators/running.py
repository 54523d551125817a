"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
)

from shelfworth.sources.scratch import materialize


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a 1-based row number (``place``) and the ``running_total`` and ``group_total`` of ``amount_col``.

    Rows are grouped by zero or more non-null ``keys``, and ``order`` must break all ties.

    Rows are range-partitioned into partitions of roughly equal size. Each partition is numbered and summed
    independently, then offset using one summary row from each preceding partition.
    Range boundaries are sampled, so the rows are materialized to keep partitions stable across task retries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.sum(amount_col).alias("_amount"))
        .select(
            *keys,
            "_slice",
            coalesce(F.sum("_rows").over(preceding_window), lit(0)).alias(
                "_rows_before"
            ),
            coalesce(F.sum("_amount").over(preceding_window), lit(0)).alias(
                "_amount_before"
            ),
            F.sum("_amount").over(key_window).alias("group_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(offsets, [*keys, "_slice"]).select(
        *df.columns,
        (col("_rows_before") + row_number().over(cumulative_window)).alias("place"),
        (col("_amount_before") + F.sum(amount_col).over(cumulative_window)).alias(
            "running_total"
        ),
        "group_total",
    )
