"""Book stock: the expected on-hand quantity derived from stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit

from shelfworth.operators.sizing import spread
from shelfworth.period import Period
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.plans.core.movements import daily_net_units
from shelfworth.plans.core.stock import stock_levels, stock_as_of
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.tables import TableLayout, Table

LEDGER_LAYOUT = TableLayout(
    {
        "sucursal": "string",
        "codigo": "bigint",
        "fecha_stock": "date",
        "net_units": "bigint",
        "existencia": "bigint",
    },
    partition_by=["sucursal"],
)


def compute_book_balances(data: RetailData, period: Period) -> DataFrame:
    """Compute book stock (``existencia``) as a running balance after each day with movements.

    The opening balance is the stock count as of the day before the period.
    """
    opening_balances = stock_as_of(data.stock, period.eve).select(
        *BRANCH_ITEM_KEYS,
        lit(period.eve).alias("fecha"),
        col("stock_units").alias("net_units"),
    )
    ledger_entries = spread(
        daily_net_units(data.movements.filter(period.covers("fecha"))).unionByName(
            opening_balances
        ),
        *BRANCH_ITEM_KEYS,
    )
    return ledger_entries.withColumn(
        "existencia",
        F.sum("net_units").over(Window.partitionBy(*BRANCH_ITEM_KEYS).orderBy("fecha")),
    )


def rebuild_ledger(data: RetailData, period: Period, output_table: str) -> Table:
    """Overwrite a stock table with the period's book balances. The table can be used as input to the holding job."""
    table = Table.open(data.spark, output_table, LEDGER_LAYOUT)
    balances = compute_book_balances(data, period).filter(period.covers("fecha"))
    table.replace_all(balances.withColumnRenamed("fecha", "fecha_stock"))
    return table


def find_stock_discrepancies(data: RetailData) -> DataFrame:
    """Return snapshots that differ from the previous snapshot plus the movements in between.

    Differences indicate shrinkage or unrecorded movements.
    """
    date_window = Window.partitionBy(*BRANCH_ITEM_KEYS).orderBy("fecha")
    cumulative_net_units = coalesce(F.sum("net_units").over(date_window), lit(0))
    expected_units = lag(col("stock_units") - col("moved_so_far")).over(
        date_window
    ) + col("moved_so_far")
    return (
        stock_levels(data.stock)
        .unionByName(daily_net_units(data.movements), allowMissingColumns=True)
        .transform(spread, *BRANCH_ITEM_KEYS)
        .withColumn("moved_so_far", cumulative_net_units)
        .filter(col("stock_units").isNotNull())
        .select(
            *BRANCH_ITEM_KEYS,
            col("fecha").alias("fecha_stock"),
            lag("fecha").over(date_window).alias("previous_day"),
            "stock_units",
            expected_units.alias("expected_units"),
        )
        .withColumn("difference", col("stock_units") - col("expected_units"))
        .filter("difference != 0")
    )
