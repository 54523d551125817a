"""Detect phantom stock: units that are recorded as on hand but are not on the shelf.

Such an item can't be sold, and isn't reordered because it appears to be in stock. It is detected
by a gap in sales that is improbably long given the item's historical sales frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, max_by, size, when

from shelfworth.functions.amounts import MONEY
from shelfworth.operators.joins import MAX_BROADCAST_ROWS, broadcast_within_limit
from shelfworth.period import Period
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.plans.core.movements import (
    SALE,
    is_movement_type,
    item_code,
    filter_positive_lines,
)
from shelfworth.plans.core.prices import item_costs_as_of
from shelfworth.plans.core.stock import stock_spans
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import materialize


def detect_phantom_stock(
    data: RetailData,
    lookback: Period,
    max_probability: float = 0.01,
    min_selling_days: int = 5,
) -> DataFrame:
    """Return suspected phantom stock to recount, as of the end of ``lookback``.

    ``selling_share`` estimates the probability of a sale on a branch's trading day: the fraction of trading
    days with a sale, from the item's first sale through the day after its last. ``silent_days`` counts the
    trading days since its last sale or last stockout, whichever is later. ``chance`` is the probability of
    that many days without a sale if the item were really in stock.
    """
    sales = filter_positive_lines(data.movements).filter(
        is_movement_type(SALE) & lookback.covers("fecha")
    )
    trading_calendars = materialize(
        sales.groupBy("sucursal").agg(collect_set("fecha").alias("trading_days"))
    )
    sales_stats = sales.groupBy("sucursal", item_code()).agg(
        size(collect_set("fecha")).alias("selling_days"),
        F.min("fecha").alias("first_sale"),
        F.max("fecha").alias("last_sale"),
    )
    stock_stats = (
        stock_spans(data.stock, lookback)
        .groupBy(*BRANCH_ITEM_KEYS)
        .agg(
            max_by("stock_units", "last_day").alias("stock_units"),
            F.max(when(col("stock_units") <= 0, col("last_day"))).alias("last_out"),
        )
    )

    def count_trading_days_after(day: Column) -> Column:
        return size(F.filter("trading_days", lambda trading_day: trading_day > day))

    days_observed = (
        count_trading_days_after(col("first_sale"))
        - count_trading_days_after(col("last_sale"))
        + 2
    )
    return (
        sales_stats.filter(col("selling_days") >= min_selling_days)
        .join(stock_stats.filter("stock_units > 0"), BRANCH_ITEM_KEYS)
        .join(
            broadcast_within_limit(
                trading_calendars, MAX_BROADCAST_ROWS // lookback.days
            ),
            "sucursal",
        )
        .withColumn("selling_share", col("selling_days") / days_observed)
        .withColumn(
            "silent_days", count_trading_days_after(greatest("last_sale", "last_out"))
        )
        .withColumn("chance", F.pow(1 - col("selling_share"), "silent_days"))
        .filter(col("chance") < max_probability)
        .join(item_costs_as_of(data, lookback.last), "codigo", "left")
        .withColumn("stock_value", (col("stock_units") * col("unit_cost")).cast(MONEY))
        .select(
            *BRANCH_ITEM_KEYS,
            "stock_units",
            "stock_value",
            "last_sale",
            "silent_days",
            "selling_share",
            "chance",
        )
    )
