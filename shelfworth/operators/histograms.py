"""Exact order statistics computed from value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_median(
    histogram: DataFrame,
    output_col: str,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
) -> DataFrame:
    """Add ``output_col`` with the lower median of ``value_col`` per key, weighted by ``count_col``.

    Each key has one row per distinct value, regardless of the number of underlying observations.
    """
    key_window = Window.partitionBy(*keys)
    reaches_midpoint = F.sum(count_col).over(
        key_window.orderBy(value_col)
    ) * 2 >= F.sum(count_col).over(key_window)
    median_candidates = histogram.withColumn(
        output_col, when(reaches_midpoint, col(value_col))
    )
    return median_candidates.withColumn(output_col, F.min(output_col).over(key_window))
