"""Intermediate queries of the holding job, defaulting to the main branch and the quarter being closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.defaults import MAIN_BRANCH, QUARTER
from shelfworth.period import Period
from shelfworth.plans.core import items, movements, prices, stock
from shelfworth.sources.dataset import RetailData


def active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item master rows whose barcode is used to price the item."""
    return items.active_items(RetailData.from_folder(spark, data_dir).items)


def scoped_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the movement lines for the branch and period."""
    return movements.filter_branch_movements(
        RetailData.from_folder(spark, data_dir).movements, branch, period
    )


def movements_with_item_barcode(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the branch's movement lines with both the master barcode and the scanned barcode."""
    data = RetailData.from_folder(spark, data_dir)
    return movements.with_master_barcode(
        movements.filter_branch_movements(data.movements, branch, period), data.items
    )


def net_daily_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the branch's net units moved per active item, master barcode and day."""
    data = RetailData.from_folder(spark, data_dir)
    lines = movements.filter_branch_movements(data.movements, branch, period)
    return movements.net_movement_by_barcode(lines, data.items)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price entries, regardless of date."""
    return prices.price_history(RetailData.from_folder(spark, data_dir).prices)


def previous_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price entry with the previous entry's cost."""
    return prices.with_previous_cost(RetailData.from_folder(spark, data_dir).prices)


def latest_price_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing entry and its previous cost per barcode and day, over the full history."""
    return prices.get_closing_entries(previous_cost(spark, data_dir))


def price_changes_in_period(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return the closing price for each day in the period on which a barcode was repriced."""
    return prices.price_changes(RetailData.from_folder(spark, data_dir).prices, period)


def asof_price(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return each active barcode's price entries as of the start of each day in the period."""
    return prices.get_effective_prices(RetailData.from_folder(spark, data_dir), period)


def stock_snapshots(
    spark: SparkSession, data_dir: str, *, branch: str = MAIN_BRANCH
) -> DataFrame:
    """Return all stock snapshots for the branch, regardless of date."""
    return stock.filter_branch_stock(
        RetailData.from_folder(spark, data_dir).stock, branch
    )


def stock_in_period(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the stock snapshots for the branch and period."""
    return stock_snapshots(spark, data_dir, branch=branch).filter(
        period.covers("fecha_stock")
    )


def asof_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the branch's snapshots for each active item as of the start of each day in the period."""
    return stock.forward_fill_stock(
        RetailData.from_folder(spark, data_dir), branch, period
    )
