"""Reconciliation of the holding table's booked results with actual holding gains.

The holding job compares each row with the item's next row. If a day has multiple rows, a cost
change is booked again on every day they are carried forward. If a day has no rows, or is the last
day of the period, the change is not booked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from shelfworth.functions.amounts import sum_money
from shelfworth.functions.days import month_start
from shelfworth.period import Period
from shelfworth.plans.core.keys import BRANCH_ITEM_DAY_KEYS
from shelfworth.plans.holding.reports import (
    build_chain_spans,
    aggregate_item_day_results,
)
from shelfworth.plans.holding.scope import filter_to_listed_branches
from shelfworth.plans.valuation.replacement import compute_overnight_results
from shelfworth.sources.dataset import RetailData


def audit_holding_results(data: RetailData, period: Period) -> DataFrame:
    """Classify each item-day as 'agrees', 'phantom', 'missed' or 'misstated' and aggregate per branch and month.

    The booked result is compared with the actual result: the day's closing stock times its overnight cost change.
    """
    booked = aggregate_item_day_results(
        build_chain_spans(data, period)
    ).withColumnRenamed("fecha_stock", "fecha")
    actual = compute_overnight_results(filter_to_listed_branches(data), period).filter(
        "holding_result != 0"
    )
    finding = (
        when(col("holding_result").isNull(), "phantom")
        .when(col("amount").isNull(), "missed")
        .when(col("amount") == col("holding_result"), "agrees")
        .otherwise("misstated")
    )
    return (
        booked.join(actual, BRANCH_ITEM_DAY_KEYS, "full")
        .groupBy(
            "sucursal",
            month_start("fecha").alias("month_start"),
            finding.alias("finding"),
        )
        .agg(
            count("*").alias("item_days"),
            sum_money("amount").alias("booked_result"),
            sum_money("holding_result").alias("actual_result"),
        )
        .withColumn("overstated_by", col("booked_result") - col("actual_result"))
    )
