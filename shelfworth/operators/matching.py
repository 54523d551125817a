"""FIFO matching of supply to demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead, struct, when

from shelfworth.operators.sizing import spread


def match_in_order(
    flows: DataFrame, keys: Sequence[str], order_col: str, units_col: str
) -> DataFrame:
    """Match the nth unit supplied to the nth unit demanded, per key.

    A row of ``flows`` is supply if ``units_col`` is positive and demand if it is negative. There must be
    at most one row per key and ``order_col`` value. The result contains the keys, the remaining columns
    of the matched rows in the ``supply`` and ``demand`` structs, and the matched quantity in ``units_col``.
    Unmatched units have a null struct for the opposite side.

    The cumulative totals of both sides define a shared set of intervals. Each row's total ends one interval
    that falls within a single row of each side, so the result never has more rows than the input.
    """
    payload = struct(
        *[name for name in flows.columns if name not in (*keys, units_col)]
    )
    is_supply = col(units_col) > 0
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_supply = F.sum(when(is_supply, col(units_col))).over(cumulative_window)
    cumulative_demand = F.sum(when(~is_supply, -col(units_col))).over(cumulative_window)
    descending_window = Window.partitionBy(*keys).orderBy(col("_end").desc(), order_col)
    fill_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spread(flows.filter(col(units_col) != 0), *keys)
        .withColumn(
            "_end", when(is_supply, cumulative_supply).otherwise(cumulative_demand)
        )
        .select(
            *keys,
            last(when(is_supply, payload), ignorenulls=True)
            .over(fill_window)
            .alias("supply"),
            last(when(~is_supply, payload), ignorenulls=True)
            .over(fill_window)
            .alias("demand"),
            (col("_end") - lead("_end", default=0).over(descending_window)).alias(
                units_col
            ),
        )
        .filter(col(units_col) > 0)
    )
