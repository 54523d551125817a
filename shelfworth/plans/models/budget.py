"""Forecast the holding result for stock on hand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shelfworth.functions.amounts import MONEY, sum_money
from shelfworth.plans.core.items import join_items_by_barcode, with_section
from shelfworth.plans.core.stock import stock_as_of
from shelfworth.plans.models.costs import forecast_costs
from shelfworth.sources.dataset import RetailData


def forecast_holding_result(
    data: RetailData, cutoff: date, horizon_days: int = 30
) -> DataFrame:
    """Forecast the ``budgeted_result`` of holding the stock at ``cutoff`` for ``horizon_days``, per branch and section.

    The budget uses ``forecast_costs``. ``actual_result`` is the holding result of the same stock
    at actual costs, so any difference between the two is due to cost forecast error alone.
    """
    forecasts = join_items_by_barcode(
        forecast_costs(data.prices, cutoff, horizon_days), data.items
    )
    stock_on_hand = (
        stock_as_of(data.stock, cutoff)
        .filter("stock_units > 0")
        .join(forecasts, "codigo")
    )
    units = col("stock_units")
    cost = col("current_cost")
    return (
        with_section(stock_on_hand, data.items)
        .groupBy("sucursal", "id_seccion")
        .agg(
            count("*").alias("item_count"),
            sum_money(units * cost).alias("stock_value"),
            sum_money((units * (col("forecast_cost") - cost)).cast(MONEY)).alias(
                "budgeted_result"
            ),
            sum_money(units * (col("actual_cost") - cost)).alias("actual_result"),
        )
    )
