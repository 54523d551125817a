"""Inventory turnover and ABC classification, based on cost of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfworth.functions.amounts import sum_money, clamp_non_negative, safe_divide
from shelfworth.operators.running import with_running_total
from shelfworth.operators.spans import intersect_spans, span_days
from shelfworth.period import Period
from shelfworth.plans.core.items import with_section
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.plans.core.movements import daily_sales
from shelfworth.plans.core.prices import (
    item_cost_spans,
    item_costs,
    item_costs_during,
    with_unit_cost,
)
from shelfworth.plans.core.stock import stock_spans
from shelfworth.sources.dataset import RetailData


def compute_turnover(data: RetailData, period: Period) -> DataFrame:
    """Divide cost of sales by average stock value per branch and section, using days with known stock and cost."""
    # Stock and cost are forward-filled, so a branch-item is valued from the first day it has both to the period's end.
    stock_values = (
        intersect_spans(
            stock_spans(data.stock, period), item_cost_spans(data, period), ["codigo"]
        )
        .groupBy(*BRANCH_ITEM_KEYS)
        .agg(
            F.min("first_day").alias("valued_from"),
            F.sum(
                clamp_non_negative("stock_units") * span_days() * col("unit_cost")
            ).alias("value_days"),
        )
    )
    sales = with_unit_cost(
        daily_sales(data.movements.filter(period.covers("fecha"))),
        item_costs_during(data, period),
    )
    cost_of_sales = when(
        col("fecha") >= col("valued_from"), col("units_sold") * col("unit_cost")
    )
    item_totals = (
        stock_values.join(sales, BRANCH_ITEM_KEYS, "left")
        .groupBy(*BRANCH_ITEM_KEYS, "value_days")
        .agg(F.sum(cost_of_sales).alias("cost_of_sales"))
    )
    return (
        with_section(item_totals, data.items)
        .groupBy("sucursal", "id_seccion")
        .agg(
            sum_money("cost_of_sales").alias("cost_of_sales"),
            safe_divide(F.sum("value_days"), lit(period.days)).alias("average_value"),
        )
        .withColumn("turns", safe_divide(col("cost_of_sales"), col("average_value")))
    )


def compute_abc_ranking(
    data: RetailData, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each branch's items by descending cost of sales and classify them by the cumulative share ranked above."""
    item_totals = (
        with_unit_cost(daily_sales(data.movements), item_costs(data))
        .groupBy(*BRANCH_ITEM_KEYS)
        .agg(sum_money(col("units_sold") * col("unit_cost")).alias("cost_of_sales"))
        .filter("cost_of_sales > 0")
    )
    ranked = with_running_total(
        item_totals,
        ["sucursal"],
        [col("cost_of_sales").desc(), "codigo"],
        "cost_of_sales",
    )
    running_total = col("running_total")
    branch_total = col("group_total")
    scaled_prior_total = (running_total - col("cost_of_sales")) * 100
    abc_class = (
        when(scaled_prior_total < branch_total * a_percent, "A")
        .when(scaled_prior_total < branch_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        *BRANCH_ITEM_KEYS,
        "cost_of_sales",
        "place",
        abc_class.alias("abc_class"),
        safe_divide(running_total, branch_total).alias("running_share"),
    )
