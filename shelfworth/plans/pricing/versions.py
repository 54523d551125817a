"""Price history per barcode: versioning and cost pass-through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from shelfworth.plans.core.prices import (
    AMOUNT_COLUMNS,
    PRICE_DAY,
    daily_costs,
    daily_prices,
    with_previous_daily_cost,
)
from shelfworth.sources.tables import TableLayout, Table

PRICE_VERSIONS_LAYOUT = TableLayout(
    {
        "barras": "string",
        "valid_from": "date",
        "valid_to": "date",
        "version_number": "int",
        **dict.fromkeys(AMOUNT_COLUMNS, "decimal(12,2)"),
    }
)


def price_versions(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per barcode; the current version has a null ``valid_to``."""
    barcode_window = Window.partitionBy("barras").orderBy(PRICE_DAY)
    amounts = struct(*AMOUNT_COLUMNS)
    return (
        daily_prices(prices)
        .withColumn("is_repeat", amounts.eqNullSafe(lag(amounts).over(barcode_window)))
        .filter(~col("is_repeat"))
        .select(
            "barras",
            col(PRICE_DAY).alias("valid_from"),
            date_sub(lead(PRICE_DAY).over(barcode_window), 1).alias("valid_to"),
            row_number().over(barcode_window).alias("version_number"),
            *AMOUNT_COLUMNS,
        )
    )


def publish_versions(prices: DataFrame, output_table: str) -> Table:
    """Overwrite ``output_table`` with the result of ``price_versions``."""
    table = Table.open(prices.sparkSession, output_table, PRICE_VERSIONS_LAYOUT)
    table.replace_all(price_versions(prices))
    return table


def compute_cost_pass_through(prices: DataFrame) -> DataFrame:
    """For each cost increase, find the first day the shelf price exceeded its level before the increase.

    That can only happen on a day the shelf price increased, so each cost increase searches only the
    barcode's array of price increases, which has at most one element per calendar day.
    """
    barcode_window = Window.partitionBy("barras").orderBy(PRICE_DAY)
    day = col(PRICE_DAY)
    price = col("precio_minorista")
    price_rise = when(
        price > col("old_price"),
        struct(day.alias("follow_day"), price.alias("new_price")),
    )
    price_rises = collect_list(price_rise).over(
        barcode_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    candidates = F.filter(
        "markups",
        lambda rise: (rise["follow_day"] >= day)
        & (rise["new_price"] > col("old_price")),
    )
    return (
        with_previous_daily_cost(daily_costs(prices.filter(price > 0)))
        .withColumn("old_price", lag(price).over(barcode_window))
        .withColumn("markups", price_rises)
        .filter(col("costo") > col("old_cost"))
        .withColumn("answer", coalesce(price_rise, array_min(candidates)))
        .select(
            "barras",
            day.alias("rise_day"),
            "old_cost",
            col("costo").alias("new_cost"),
            "old_price",
            "answer.*",
        )
        .withColumn("lag_days", datediff("follow_day", "rise_day"))
    )
