"""Stock snapshot transformations.

The holding job uses the raw rows, including recounts and duplicates. All other plans deduplicate
to the most recently loaded snapshot per branch, item and day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit, struct

from shelfworth.operators.asof import carry_forward
from shelfworth.operators.sizing import spread
from shelfworth.operators.spans import changes_to_spans
from shelfworth.period import Period
from shelfworth.plans.core.items import active_items
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.sources.dataset import RetailData

# A stored snapshot takes about a quarter of the bytes of a movement line.
_SNAPSHOT_DENSITY = 4


def units_on_hand() -> Column:
    """Return the snapshot's stock quantity as an integer."""
    return col("existencia").cast("bigint")


def filter_branch_stock(stock: DataFrame, branch: str) -> DataFrame:
    """Return a branch's snapshots. A table without a branch column is assumed to belong to that branch."""
    branch_stock = (
        stock.filter(col("sucursal") == branch)
        if "sucursal" in stock.columns
        else stock
    )
    return branch_stock.select(
        "codigo", "fecha_stock", units_on_hand().alias("existencia")
    )


def forward_fill_stock(data: RetailData, branch: str, period: Period) -> DataFrame:
    """Return all the branch's snapshots for each active item from its latest day strictly before each ``fecha``."""
    item_codes = active_items(data.items).select("codigo").distinct()
    filled_df = carry_forward(
        filter_branch_stock(data.stock, branch),
        item_codes,
        "fecha_stock",
        period,
        "fecha",
    )
    return filled_df.select("codigo", "fecha", "fecha_stock", "existencia")


def filter_non_null_stock(stock: DataFrame, end_date: date | None = None) -> DataFrame:
    """Keep snapshots with a non-null quantity, through ``end_date`` if given."""
    non_null_stock = stock.filter(col("existencia").isNotNull())
    return (
        non_null_stock
        if end_date is None
        else non_null_stock.filter(col("fecha_stock") <= lit(end_date))
    )


def latest_units() -> Column:
    """Return an aggregate for the latest snapshot's quantity, ordering by date, then load time, then quantity."""
    return F.max(struct("fecha_stock", "fecha_carga", units_on_hand().alias("units")))[
        "units"
    ]


def stock_levels(
    stock: DataFrame, end_date: date | None = None, report_date: Column | None = None
) -> DataFrame:
    """Return each branch-item's stock history, with ``stock_units`` valid from ``fecha`` until its next row.

    ``report_date`` maps a snapshot's date to the first reporting date on or after it, such as
    month end; snapshots superseded by then are dropped before the shuffle.
    """
    date_col = col("fecha_stock") if report_date is None else report_date
    daily_groups = filter_non_null_stock(stock, end_date).groupBy(
        *BRANCH_ITEM_KEYS, date_col.alias("fecha")
    )
    return daily_groups.agg(latest_units().alias("stock_units"))


def stock_levels_during(stock: DataFrame, period: Period) -> DataFrame:
    """Return ``stock_levels`` within a period, with the opening stock dated on its first day."""
    return stock_levels(stock, period.last, greatest("fecha_stock", lit(period.first)))


def stock_spans(stock: DataFrame, period: Period) -> DataFrame:
    """Return the validity spans of each branch-item's ``stock_units`` within a period."""
    return changes_to_spans(
        stock_levels_during(stock, period), BRANCH_ITEM_KEYS, "fecha", period
    ).drop("fecha")


def stock_as_of(stock: DataFrame, as_of_date: date) -> DataFrame:
    """Return the ``stock_units`` of each branch-item with a known stock level on ``as_of_date``."""
    return stock_levels(stock, as_of_date, lit(as_of_date)).drop("fecha")


def chain_stock(stock: DataFrame) -> DataFrame:
    """Return each item's chain-wide ``units_held`` and ``branches_holding``, effective from each snapshot date.

    Branches count stock on different days, so the totals are running sums of per-branch deltas. All three
    steps reuse one partitioning by item, with at most one row per branch and day for each item.
    """
    units = col("stock_units")
    previous_units = lag(units, default=0).over(
        Window.partitionBy("codigo", "sucursal").orderBy("fecha")
    )
    deltas = {
        "units_held": units - previous_units,
        "branches_holding": (units > 0).cast("int") - (previous_units > 0).cast("int"),
    }
    cumulative_window = Window.partitionBy("codigo").orderBy("fecha")
    return (
        stock_levels(stock)
        .repartition("codigo")
        .transform(spread, "codigo", density=_SNAPSHOT_DENSITY)
        .withColumns(deltas)
        .groupBy("codigo", "fecha")
        .agg(*[F.sum(name).alias(name) for name in deltas])
        .withColumns({name: F.sum(name).over(cumulative_window) for name in deltas})
    )
