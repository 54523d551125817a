"""Forecast branch demand and estimate sales lost to stockouts.

Both models treat an item's demand as a share of its branch's total sales. Branch volume captures
weekday effects, seasonality and closures, which item-level sales are too sparse to reveal.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    lit,
    pmod,
    when,
)

from shelfworth.functions.amounts import safe_divide, total
from shelfworth.functions.days import month_start
from shelfworth.operators.asof import asof_join
from shelfworth.operators.joins import broadcast_within_limit
from shelfworth.operators.spans import explode_spans_to_days
from shelfworth.period import Period
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS, BRANCH_ITEM_DAY_KEYS
from shelfworth.plans.core.movements import (
    daily_sales,
    sales_with_bulk_units,
    item_code,
    filter_positive_lines,
    filter_regular_lines,
)
from shelfworth.plans.core.prices import (
    has_plausible_markup,
    forward_fill_item_prices,
    list_price,
)
from shelfworth.plans.core.stock import stock_spans
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import materialize


def forecast_demand(
    movements: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    history_days: int = 84,
    half_life_days: float = 28,
) -> DataFrame:
    """Return daily ``forecast_units`` and ``actual_units`` after ``cutoff`` for each branch-item sold in the history.

    The forecast is the item's exponentially weighted share of branch sales times the branch's mean
    sales on that weekday. It models shelf demand, using sale lines of 1 to 100 units from the last
    ``history_days`` days. No data after the cutoff leaks into the forecast.
    """
    history = Period.ending(cutoff, history_days)
    horizon = Period.ending(cutoff, horizon_days).shifted(horizon_days)
    full_period = Period(history.first, horizon.last)
    sales = materialize(
        daily_sales(filter_regular_lines(movements).filter(full_period.covers("fecha")))
    )
    past_sales = sales.filter(history.covers("fecha")).withColumn(
        "age", datediff(lit(cutoff), "fecha")
    )
    weighted_units = F.sum(
        col("units_sold") * F.pow(lit(0.5), col("age") / half_life_days)
    )

    branch_window = Window.partitionBy("sucursal")
    weeks_open = floor((F.max("oldest").over(branch_window) - col("weekday")) / 7) + 1
    weekday_factors = (
        past_sales.groupBy("sucursal", (col("age") % 7).alias("weekday"))
        .agg(
            F.sum("units_sold").alias("units"),
            weighted_units.alias("recent"),
            F.max("age").alias("oldest"),
        )
        .select(
            "sucursal",
            "weekday",
            (col("units") / weeks_open / F.sum("recent").over(branch_window)).alias(
                "scale"
            ),
        )
    )
    return (
        past_sales.groupBy(*BRANCH_ITEM_KEYS)
        .agg(weighted_units.alias("recent"))
        .withColumn("fecha", horizon.each_day())
        .join(sales.filter(horizon.covers("fecha")), BRANCH_ITEM_DAY_KEYS, "left")
        .withColumn("weekday", pmod(datediff(lit(cutoff), "fecha"), lit(7)))
        .join(
            broadcast_within_limit(materialize(weekday_factors)),
            ["sucursal", "weekday"],
            "left",
        )
        .select(
            *BRANCH_ITEM_DAY_KEYS,
            coalesce(col("recent") * col("scale"), lit(0.0)).alias("forecast_units"),
            coalesce("units_sold", lit(0)).alias("actual_units"),
        )
    )


def estimate_lost_sales(data: RetailData, period: Period) -> DataFrame:
    """Count stockout days (``days_out``) and estimate lost units, revenue and margin per branch, item and month.

    A stockout day is a trading day with no closing stock and no sales. The item is assumed to keep the
    share of branch sales it had on its other days since it was first stocked.
    Units are valued at the latest known price and cost, or left unvalued if there is none. ``is_doubtful`` flags
    rows based on a bulk sale line of the item or on an implausible markup, either of which may be a data entry error.
    """
    lines = filter_positive_lines(data.movements).filter(period.covers("fecha"))
    sales = materialize(sales_with_bulk_units(lines, "sucursal", item_code(), "fecha"))
    spans = materialize(stock_spans(data.stock, period))
    branch_volume = materialize(
        sales.groupBy("sucursal", "fecha").agg(
            F.sum("units_sold").alias("branch_units")
        )
    )
    trading_days = broadcast_within_limit(
        branch_volume.join(
            data.branches.select("sucursal", "canal"), "sucursal", "left"
        )
    )
    prices = forward_fill_item_prices(data, period.last)

    stockout_days = (
        explode_spans_to_days(spans.filter("stock_units <= 0"), "fecha")
        .select(*BRANCH_ITEM_DAY_KEYS)
        .join(sales, BRANCH_ITEM_DAY_KEYS, "left_anti")
        .join(trading_days, ["sucursal", "fecha"])
    )
    branch_units = col("branch_units")
    per_month = (
        asof_join(stockout_days, prices, ["codigo"], "fecha")
        .groupBy(*BRANCH_ITEM_KEYS, month_start("fecha").alias("month_start"))
        .agg(
            count("*").alias("days_out"),
            F.sum(branch_units).alias("lost_units"),
            F.sum(branch_units * list_price()).alias("lost_revenue"),
            F.sum(branch_units * (list_price() - col("costo"))).alias("lost_margin"),
            bool_or(has_plausible_markup(list_price()).eqNullSafe(False)).alias(
                "odd_markup"
            ),
        )
        .withColumn(
            "missed", F.sum("lost_units").over(Window.partitionBy(*BRANCH_ITEM_KEYS))
        )
    )
    share = coalesce(
        safe_divide(col("item_units"), col("branch_units") - col("missed")), lit(0.0)
    )
    return per_month.join(
        _sum_sales_since_first_stock(sales, spans, branch_volume, period),
        BRANCH_ITEM_KEYS,
    ).select(
        *BRANCH_ITEM_KEYS,
        "month_start",
        "days_out",
        *[
            (col(name) * share).alias(name)
            for name in ("lost_units", "lost_revenue", "lost_margin")
        ],
        (col("odd_markup") | (col("bulk_units") > 0)).alias("is_doubtful"),
    )


def _sum_sales_since_first_stock(
    sales: DataFrame, spans: DataFrame, branch_volume: DataFrame, period: Period
) -> DataFrame:
    """Sum ``item_units`` and total ``branch_units`` for each branch-item from the start of its first stock span."""
    remaining_volume = (
        branch_volume.select("sucursal")
        .distinct()
        .withColumn("fecha", period.each_day())
        .join(branch_volume, ["sucursal", "fecha"], "left")
        .withColumn(
            "branch_units",
            F.sum("branch_units").over(
                Window.partitionBy("sucursal").orderBy(desc("fecha"))
            ),
        )
        .withColumnRenamed("fecha", "stocked_from")
    )
    return (
        spans.groupBy(*BRANCH_ITEM_KEYS)
        .agg(F.min("first_day").alias("stocked_from"))
        .join(sales, BRANCH_ITEM_KEYS, "left")
        .groupBy(*BRANCH_ITEM_KEYS, "stocked_from")
        .agg(
            total(when(col("fecha") >= col("stocked_from"), col("units_sold"))).alias(
                "item_units"
            ),
            total("bulk_units").alias("bulk_units"),
        )
        .join(broadcast_within_limit(remaining_volume), ["sucursal", "stocked_from"])
    )
