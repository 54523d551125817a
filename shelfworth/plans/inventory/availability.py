"""Stock availability: stockouts, dead stock, days of cover and reorder points."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sqrt,
    unix_date,
    when,
)

from shelfworth.functions.amounts import MONEY, clamp_non_negative
from shelfworth.functions.days import week_end
from shelfworth.operators.joins import broadcast_within_limit
from shelfworth.operators.spans import span_days, changes_to_spans
from shelfworth.period import Period
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.plans.core.movements import (
    SALE,
    filter_complete_keys,
    sales_with_bulk_units,
    is_movement_type,
    item_code,
    units_sold_by,
)
from shelfworth.plans.core.prices import item_costs_as_of
from shelfworth.plans.core.stock import (
    filter_non_null_stock,
    latest_units,
    stock_levels,
    stock_as_of,
    stock_spans,
)
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import materialize


def find_stockouts(stock: DataFrame, period: Period) -> DataFrame:
    """Return each run of consecutive days in the period on which a branch-item's stock was zero or negative."""
    # Gaps and islands: the end date minus the cumulative stockout days is constant across adjacent spans.
    cumulative_stockout_days = F.sum(span_days()).over(
        Window.partitionBy(*BRANCH_ITEM_KEYS).orderBy("first_day")
    )
    return (
        stock_spans(stock, period)
        .filter("stock_units <= 0")
        .withColumn("spell", unix_date("last_day") - cumulative_stockout_days)
        .groupBy(*BRANCH_ITEM_KEYS, "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum(span_days()).cast("int").alias("days_out"),
            F.min("stock_units").alias("lowest_stock"),
            (F.max("last_day") == lit(period.last)).alias("still_out"),
        )
        .drop("spell")
    )


def find_unsold_stock(
    data: RetailData, day: date, min_idle_days: int = 60
) -> DataFrame:
    """Return stock on ``day`` whose last sale, or first count if it never sold, is at least ``min_idle_days`` old."""
    on_hand = (
        filter_non_null_stock(data.stock, day)
        .groupBy(*BRANCH_ITEM_KEYS)
        .agg(
            latest_units().alias("stock_units"),
            F.min("fecha_stock").alias("first_count"),
        )
        .filter("stock_units > 0")
    )
    last_sales = (
        data.movements.filter(
            is_movement_type(SALE)
            & (col("cantidad_movimiento") > 0)
            & (col("fecha") <= lit(day))
        )
        .groupBy("sucursal", item_code())
        .agg(F.max("fecha").alias("last_sale"))
    )
    return (
        on_hand.join(last_sales, BRANCH_ITEM_KEYS, "left")
        .withColumn(
            "idle_days", datediff(lit(day), coalesce("last_sale", "first_count"))
        )
        .filter(col("idle_days") >= min_idle_days)
        .join(item_costs_as_of(data, day), "codigo", "left")
        .withColumn("stock_value", (col("stock_units") * col("unit_cost")).cast(MONEY))
        .select(
            *BRANCH_ITEM_KEYS, "last_sale", "idle_days", "stock_units", "stock_value"
        )
    )


def compute_weekly_cover(
    data: RetailData, period: Period, trailing_weeks: int = 4
) -> DataFrame:
    """Compute days of cover for every Sunday of the period, using the sales rate over the trailing weeks."""
    trailing_days = 7 * trailing_weeks
    weekly_levels = stock_levels(
        data.stock, period.last, week_end(greatest("fecha_stock", lit(period.first)))
    )
    sundays = sequence("first_day", "last_day", expr("INTERVAL 7 DAYS"))
    stock = changes_to_spans(weekly_levels, BRANCH_ITEM_KEYS, "fecha", period).select(
        *BRANCH_ITEM_KEYS, explode(sundays).alias("week_end"), "stock_units"
    )

    sales_period = Period(period.first - timedelta(trailing_days - 1), period.last)
    weekly_sales = units_sold_by(
        data.movements.filter(sales_period.covers("fecha")),
        "sucursal",
        item_code(),
        week_end("fecha").alias("week"),
    )
    window_end_dates = array(
        *[date_add("week", 7 * week_offset) for week_offset in range(trailing_weeks)]
    )
    trailing_sales = (
        weekly_sales.withColumn("week_end", explode(window_end_dates))
        .groupBy(*BRANCH_ITEM_KEYS, "week_end")
        .agg(F.sum("units_sold").alias("units_sold"))
    )
    units_sold = col("units_sold")
    return (
        stock.join(trailing_sales, [*BRANCH_ITEM_KEYS, "week_end"], "left")
        .fillna(0, ["units_sold"])
        .withColumn(
            "cover_days",
            when(
                units_sold > 0,
                clamp_non_negative("stock_units") * float(trailing_days) / units_sold,
            ),
        )
    )


def compute_reorder_levels(
    data: RetailData, lookback: Period, lead_days: int = 7, safety_factor: float = 1.65
) -> DataFrame:
    """Compute the reorder point and order quantity for each branch-item sold in ``lookback``, as of its last day.

    ``reorder_point`` is the mean demand over ``lead_days`` plus ``safety_factor`` standard deviations of that demand;
    1.65 gives a service level of about 95%. Demand covers every day from the branch's first sale in the period and
    includes all sales, net of voids; ``bulk_units`` reports the units sold on unusually large lines.
    """
    units_sold = col("units_sold").cast("decimal(18,0)")
    days_observed = datediff(lit(lookback.last), "opened") + 1
    sales_stats = materialize(
        sales_with_bulk_units(
            filter_complete_keys(data.movements).filter(lookback.covers("fecha")),
            "sucursal",
            item_code(),
            "fecha",
        )
        .groupBy(*BRANCH_ITEM_KEYS)
        .agg(
            F.min("fecha").alias("first_sale"),
            F.sum(units_sold).alias("units"),
            F.sum(units_sold * units_sold).alias("squares"),
            F.sum("bulk_units").alias("bulk_units"),
        )
    )
    branch_first_sales = sales_stats.groupBy("sucursal").agg(
        F.min("first_sale").alias("opened")
    )
    mean = col("units").cast("double") / days_observed
    stddev = (
        sqrt(col("squares") * days_observed - col("units") * col("units"))
        / days_observed
    )
    reorder_point = col("daily_units") * lead_days + col(
        "daily_deviation"
    ) * safety_factor * math.sqrt(lead_days)
    return (
        sales_stats.join(broadcast_within_limit(branch_first_sales), "sucursal")
        .select(
            *BRANCH_ITEM_KEYS,
            mean.alias("daily_units"),
            stddev.alias("daily_deviation"),
            "bulk_units",
        )
        .withColumn("reorder_point", ceil(reorder_point))
        .join(stock_as_of(data.stock, lookback.last), BRANCH_ITEM_KEYS, "left")
        .withColumn(
            "order_units",
            clamp_non_negative(
                col("reorder_point") - clamp_non_negative("stock_units")
            ),
        )
    )
