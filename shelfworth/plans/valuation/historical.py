"""Inventory valuation at historical cost: FIFO, LIFO and moving average."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_sub,
    datediff,
    desc,
    inline,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelfworth.functions.amounts import MONEY, sum_money, clamp_non_negative, total
from shelfworth.functions.days import month_start
from shelfworth.operators.asof import asof_join
from shelfworth.operators.matching import match_in_order
from shelfworth.period import Period
from shelfworth.plans.core.items import with_section
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS, BRANCH_ITEM_DAY_KEYS
from shelfworth.plans.core.movements import daily_net_units, daily_purchases
from shelfworth.plans.core.prices import item_costs, item_costs_during, with_unit_cost
from shelfworth.plans.core.stock import stock_levels, stock_as_of
from shelfworth.plans.inventory.ledger import compute_book_balances
from shelfworth.sources.dataset import RetailData


def compute_fifo_layers(data: RetailData, day: date) -> DataFrame:
    """Return the FIFO purchase layers of the stock on ``day``, with their unrealized gain.

    Stock in excess of all known purchases forms a layer with a null ``purchase_day``.
    """
    purchases = daily_purchases(data.movements.filter(col("fecha") <= lit(day))).select(
        *BRANCH_ITEM_KEYS,
        datediff(lit(day), "fecha").alias("age"),
        col("units_bought").alias("layer_units"),
    )
    stock_to_allocate = (
        stock_as_of(data.stock, day)
        .filter("stock_units > 0")
        .select(
            *BRANCH_ITEM_KEYS,
            lit(-1).alias("age"),
            (-col("stock_units")).alias("layer_units"),
        )
    )
    layers = (
        match_in_order(
            purchases.union(stock_to_allocate), BRANCH_ITEM_KEYS, "age", "layer_units"
        )
        .filter(col("demand").isNotNull())
        .select(
            *BRANCH_ITEM_KEYS,
            date_sub(lit(day), col("supply.age")).alias("fecha"),
            "layer_units",
        )
    )
    return _with_unrealized_gain(layers, data, day).withColumnsRenamed(
        {"fecha": "purchase_day", "unit_cost": "purchase_cost"}
    )


def aggregate_by_age_band(
    data: RetailData, day: date, band_starts: Sequence[int] = (0, 30, 60, 90, 180)
) -> DataFrame:
    """Aggregate the result of ``compute_fifo_layers`` per branch, section and age band, valued at purchase cost.

    Each band is identified by ``min_age_days``, which is null for stock older than all known purchases.
    """
    age = datediff(lit(day), "purchase_day")
    band = array_max(array(*[when(age >= start, start) for start in band_starts]))
    return (
        with_section(compute_fifo_layers(data, day), data.items)
        .groupBy("sucursal", "id_seccion", band.alias("min_age_days"))
        .agg(
            count_distinct("codigo").alias("item_count"),
            F.sum("layer_units").alias("stock_units"),
            sum_money(col("layer_units") * col("purchase_cost")).alias(
                "purchase_value"
            ),
            sum_money("unrealized_gain").alias("unrealized_gain"),
        )
    )


def compute_lifo_layers(data: RetailData, period: Period) -> DataFrame:
    """Return the LIFO inflow layers of the period's closing book stock, with their unrealized gain.

    The units remaining from all inflows up to a day equal the minimum balance from that day onward, so
    each day's layer is the increase in that minimum. The opening stock is the oldest layer.
    """
    descending_window = Window.partitionBy(*BRANCH_ITEM_KEYS).orderBy(desc("fecha"))
    layers = (
        compute_book_balances(data, period)
        .withColumn(
            "floor", clamp_non_negative(F.min("existencia").over(descending_window))
        )
        .select(
            *BRANCH_ITEM_DAY_KEYS,
            (col("floor") - lead("floor", default=0).over(descending_window)).alias(
                "layer_units"
            ),
        )
        .filter("layer_units > 0")
    )
    return _with_unrealized_gain(layers, data, period.last).withColumnsRenamed(
        {"fecha": "inflow_day", "unit_cost": "inflow_cost"}
    )


def compute_fifo_outflows(data: RetailData, period: Period) -> DataFrame:
    """Return monthly outflows per branch and item, with their FIFO cost and realized holding gain.

    Movements are netted per day, and the opening stock is the first inflow. Outflows that exceed
    the available stock are matched with the next inflow.
    """
    opening_stock = (
        stock_as_of(data.stock, period.eve)
        .filter("stock_units > 0")
        .select(
            *BRANCH_ITEM_KEYS,
            lit(period.eve).alias("fecha"),
            col("stock_units").alias("net_units"),
        )
    )
    flows = daily_net_units(data.movements.filter(period.covers("fecha"))).unionByName(
        opening_stock
    )
    costed_flows = with_unit_cost(
        flows, item_costs_during(data, Period(period.eve, period.last))
    )

    cost_in = col("supply.unit_cost")
    cost_out = col("demand.unit_cost")
    costed_units = when(cost_in.isNotNull() & cost_out.isNotNull(), col("net_units"))
    return (
        match_in_order(costed_flows, BRANCH_ITEM_KEYS, "fecha", "net_units")
        .filter(col("demand").isNotNull())
        .groupBy(*BRANCH_ITEM_KEYS, month_start("demand.fecha").alias("month_start"))
        .agg(
            F.sum("net_units").alias("units_out"),
            total(costed_units).alias("costed_units"),
            sum_money(costed_units * cost_in).alias("fifo_cost"),
            sum_money(costed_units * (cost_out - cost_in)).alias("realized_gain"),
        )
    )


def compute_moving_average_costs(data: RetailData) -> DataFrame:
    """Compute each branch-item's perpetual weighted ``average_cost`` after every purchase day with a known cost.

    Each average depends on the previous one, so a branch-item's purchases are collected and reduced in date order.
    The array has at most one element per calendar day, regardless of the number of movement lines.
    """
    purchases = with_unit_cost(
        daily_purchases(data.movements), item_costs(data)
    ).filter("unit_cost IS NOT NULL")
    purchase_struct = struct(
        "fecha",
        clamp_non_negative("stock_units").alias("units_before"),
        "units_bought",
        "unit_cost",
    )

    def append_average(averages: Column, purchase: Column) -> Column:
        cost = purchase["unit_cost"].cast("double")
        prev_average = coalesce(try_element_at(averages, lit(-1)), cost)
        prev_weight = purchase["units_before"] / (
            purchase["units_before"] + purchase["units_bought"]
        )
        return array_append(averages, cost + (prev_average - cost) * prev_weight)

    return (
        asof_join(
            purchases, stock_levels(data.stock), BRANCH_ITEM_KEYS, "fecha", strict=True
        )
        .groupBy(*BRANCH_ITEM_KEYS)
        .agg(sort_array(collect_list(purchase_struct)).alias("purchase"))
        .withColumn(
            "average_cost",
            aggregate("purchase", array().cast("array<double>"), append_average),
        )
        .select(*BRANCH_ITEM_KEYS, inline(arrays_zip("purchase", "average_cost")))
        .select(*BRANCH_ITEM_KEYS, "purchase.*", "average_cost")
    )


def _with_unrealized_gain(layers: DataFrame, data: RetailData, day: date) -> DataFrame:
    """Add each layer's ``unit_cost`` as of its ``fecha`` and its ``unrealized_gain`` from that date to ``day``."""
    closing_cost = max_by("unit_cost", "fecha").over(Window.partitionBy("codigo"))
    costs = item_costs(data, day).withColumn(
        "rise_since", closing_cost - col("unit_cost")
    )
    gain = (col("layer_units") * col("rise_since")).cast(MONEY)
    return (
        with_unit_cost(layers, costs)
        .withColumn("unrealized_gain", gain)
        .drop("rise_since")
    )
