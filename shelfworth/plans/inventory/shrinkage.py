"""Inventory shrinkage: stock lost to waste, adjustments and unrecorded causes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfworth.functions.amounts import sum_money, safe_divide
from shelfworth.functions.days import month_start
from shelfworth.period import Period
from shelfworth.plans.core.items import with_section
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS, BRANCH_ITEM_DAY_KEYS
from shelfworth.plans.core.movements import (
    ADJUSTMENT,
    SALE,
    WASTE,
    filter_complete_keys,
    deduplicate_lines,
    is_movement_type,
    item_code,
    signed_units,
)
from shelfworth.plans.core.prices import item_costs_during, with_unit_cost
from shelfworth.plans.inventory.ledger import find_stock_discrepancies
from shelfworth.sources.dataset import RetailData

_MOVEMENT_TYPE_BY_METRIC = {
    "cost_of_sales": SALE,
    "waste": WASTE,
    "adjustments": ADJUSTMENT,
}


def compute_section_shrinkage(data: RetailData, period: Period) -> DataFrame:
    """Compute waste, adjustments and unrecorded losses per branch, section and month, valued at each day's cost.

    Losses are positive. ``shrink_rate`` is their sum divided by the cost of sales, or null if there are no sales.
    """
    is_reported_type = col("tipo_movimiento").isin(*_MOVEMENT_TYPE_BY_METRIC.values())
    lines = filter_complete_keys(data.movements).filter(
        period.covers("fecha") & is_reported_type
    )
    recorded_changes = (
        deduplicate_lines(
            lines,
            "sucursal",
            item_code(),
            "fecha",
            "tipo_movimiento",
            signed_units().alias("units"),
        )
        .groupBy(*BRANCH_ITEM_DAY_KEYS)
        .agg(
            *[
                F.sum(when(is_movement_type(movement_type), col("units"))).alias(metric)
                for metric, movement_type in _MOVEMENT_TYPE_BY_METRIC.items()
            ]
        )
    )
    last_day = lit(period.last)
    data_to_date = data.replace(
        movements=data.movements.filter(col("fecha") <= last_day),
        stock=data.stock.filter(col("fecha_stock") <= last_day),
    )
    unrecorded_changes = (
        find_stock_discrepancies(data_to_date)
        .select(
            *BRANCH_ITEM_KEYS,
            col("fecha_stock").alias("fecha"),
            col("difference").alias("unexplained"),
        )
        .filter(period.covers("fecha"))
    )
    changes = with_unit_cost(
        recorded_changes.unionByName(unrecorded_changes, allowMissingColumns=True),
        item_costs_during(data, period),
    )
    total_loss = col("waste") + col("adjustments") + col("unexplained")
    cost_of_sales = col("cost_of_sales")
    return (
        with_section(changes.filter("unit_cost IS NOT NULL"), data.items)
        .groupBy("sucursal", "id_seccion", month_start("fecha").alias("month_start"))
        .agg(
            *[
                sum_money(-col(metric) * col("unit_cost")).alias(metric)
                for metric in (*_MOVEMENT_TYPE_BY_METRIC, "unexplained")
            ]
        )
        .withColumn(
            "shrink_rate",
            when(cost_of_sales > 0, safe_divide(total_loss, cost_of_sales)),
        )
    )
