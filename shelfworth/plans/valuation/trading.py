"""Sales margins, purchase timing gains and write-downs, measured against replacement cost."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    date_sub,
    explode,
    lit,
    max_by,
    when,
)

from shelfworth.functions.amounts import MONEY, PRICE, sum_money, safe_divide, total
from shelfworth.functions.days import month_start
from shelfworth.operators.asof import asof_join
from shelfworth.period import Period
from shelfworth.plans.core.branches import branch_lookup
from shelfworth.plans.core.items import with_section
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.plans.core.movements import daily_purchases, item_code, units_sold_by
from shelfworth.plans.core.prices import (
    AMOUNT_COLUMNS,
    has_plausible_markup,
    forward_fill_item_prices,
    item_costs,
    item_prices,
    list_price,
    with_unit_cost,
)
from shelfworth.plans.core.stock import stock_as_of
from shelfworth.sources.dataset import RetailData


def compute_sales_margins(data: RetailData) -> DataFrame:
    """Compute revenue and gross margin per branch, section and month, using each day's list price and cost."""
    units = col("units_sold")
    unit_margin = list_price() - col("costo")
    return (
        with_section(_get_sales_with_prices(data, col("fecha").isNotNull()), data.items)
        .groupBy("sucursal", "id_seccion", month_start("fecha").alias("month_start"))
        .agg(
            F.sum(units).alias("units_sold"),
            total(when(unit_margin.isNull(), units)).alias("unpriced_units"),
            sum_money(when(unit_margin.isNotNull(), units * list_price())).alias(
                "revenue"
            ),
            sum_money(units * unit_margin).alias("margin"),
            total(when(unit_margin < 0, units)).alias("below_cost_units"),
        )
    )


def decompose_margin_changes(data: RetailData, months: Period) -> DataFrame:
    """Decompose the month-over-month change in gross margin per branch and section.

    For items sold in both months, the change in units is valued at the previous month's margin, and changes
    in mean price and mean cost are weighted by the current month's units. Items sold in only one of the two
    months make up ``range_effect``. The four effects sum to the total change.
    """
    is_current_month = col("month_start") == month_start("fecha")
    units = col("units_sold")
    metrics = {
        "units": units,
        "revenue": units * list_price(),
        "cost": units * col("costo"),
    }
    month_over_month = (
        _get_sales_with_prices(data, months.covers("fecha"))
        .filter(list_price().isNotNull() & col("costo").isNotNull())
        .withColumn(
            "month_start",
            explode(array(month_start("fecha"), add_months(month_start("fecha"), 1))),
        )
        .filter(
            col("month_start").between(date_add(lit(months.first), 1), lit(months.last))
        )
        .groupBy(*BRANCH_ITEM_KEYS, "month_start")
        .agg(
            *[
                total(when(is_current_month, value)).alias(name)
                for name, value in metrics.items()
            ],
            *[
                total(when(~is_current_month, value)).alias(f"old_{name}")
                for name, value in metrics.items()
            ],
        )
    )

    margin = col("revenue") - col("cost")
    old_margin = col("old_revenue") - col("old_cost")
    new_units = col("units")
    old_units = col("old_units")
    sold_in_both_months = (new_units > 0) & (old_units > 0)

    def sum_effect(numerator: Column) -> Column:
        return total(when(sold_in_both_months, safe_divide(numerator, old_units)))

    return (
        with_section(month_over_month, data.items)
        .groupBy("sucursal", "id_seccion", "month_start")
        .agg(
            sum_money(old_margin).alias("previous_margin"),
            sum_effect((new_units - old_units) * old_margin).alias("volume_effect"),
            sum_effect(
                col("revenue") * old_units - col("old_revenue") * new_units
            ).alias("price_effect"),
            sum_effect(col("old_cost") * new_units - col("cost") * old_units).alias(
                "cost_effect"
            ),
            sum_money(when(~sold_in_both_months, margin - old_margin)).alias(
                "range_effect"
            ),
            sum_money(margin).alias("margin"),
        )
    )


def evaluate_purchase_timing(data: RetailData, days_later: int = 14) -> DataFrame:
    """Compute the gain or loss on purchases versus buying ``days_later`` days later, per branch, section and month."""
    costs = item_costs(data)
    future_costs = costs.select(
        "codigo",
        date_sub("fecha", days_later).alias("fecha"),
        col("unit_cost").alias("later_cost"),
    )
    purchases = with_unit_cost(daily_purchases(data.movements), costs).filter(
        "unit_cost IS NOT NULL"
    )
    units = col("units_bought")
    cost_change = col("later_cost") - col("unit_cost")
    return (
        with_section(
            asof_join(purchases, future_costs, ["codigo"], "fecha"), data.items
        )
        .groupBy("sucursal", "id_seccion", month_start("fecha").alias("month_start"))
        .agg(
            F.sum(units).alias("units_bought"),
            sum_money(units * col("unit_cost")).alias("purchase_value"),
            total(when(cost_change > 0, units)).alias("units_before_rise"),
            sum_money(units * cost_change).alias("timing_gain"),
        )
    )


def compute_writedowns(
    data: RetailData, day: date, selling_cost_share: Decimal
) -> DataFrame:
    """Compute write-downs for stock whose net realizable value on ``day`` is below its cost.

    Net realizable value is the branch's list price less selling costs; the latest known price and cost are used.
    ``is_doubtful`` flags rows with an implausible markup, which may indicate a mistyped price or cost.
    """
    latest_amounts = [max_by(name, "fecha").alias(name) for name in AMOUNT_COLUMNS]
    prices = forward_fill_item_prices(data, day).groupBy("codigo").agg(*latest_amounts)
    realizable_value = F.round(list_price() * lit(1 - selling_cost_share), 2).cast(
        PRICE
    )
    return (
        stock_as_of(data.stock, day)
        .filter("stock_units > 0")
        .join(branch_lookup(data.branches, "canal"), "sucursal")
        .join(prices, "codigo")
        .filter(realizable_value < col("costo"))
        .select(
            "sucursal",
            "codigo",
            "stock_units",
            col("costo").alias("unit_cost"),
            realizable_value.alias("realizable_value"),
            (col("stock_units") * (col("costo") - realizable_value))
            .cast(MONEY)
            .alias("writedown"),
            (~has_plausible_markup(list_price())).alias("is_doubtful"),
        )
    )


def _get_sales_with_prices(data: RetailData, date_filter: Column) -> DataFrame:
    """Return ``units_sold`` per known branch, item and day matching ``date_filter``, as-of joined to prices."""
    sales = units_sold_by(
        data.movements.filter(date_filter), "sucursal", item_code(), "fecha"
    )
    sales_with_channel = sales.join(branch_lookup(data.branches, "canal"), "sucursal")
    return asof_join(sales_with_channel, item_prices(data), ["codigo"], "fecha")
