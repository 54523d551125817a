"""Inventory reports. Dates default to the standard reporting calendar."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfworth.defaults import QUARTER, SEASON
from shelfworth.period import Period
from shelfworth.plans.inventory import (
    availability,
    ledger,
    phantoms,
    purchasing,
    rotation,
    shrinkage,
    transfers,
)
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import create_scratch_database

PURCHASE_BUDGET_SHARE = Decimal("0.5")


def stock_ledger_rebuild(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Rebuild a daily stock table from the opening count and the period's movements, and return its contents."""
    data = RetailData.from_folder(spark, data_dir)
    return ledger.rebuild_ledger(
        data, period, f"{create_scratch_database(spark)}.ledger"
    ).read()


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock changes between consecutive snapshots that are not explained by movements."""
    return ledger.find_stock_discrepancies(RetailData.from_folder(spark, data_dir))


def shrinkage_by_section(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Return monthly waste, adjustments and unrecorded losses per branch and section, compared with cost of sales."""
    return shrinkage.compute_section_shrinkage(
        RetailData.from_folder(spark, data_dir), period
    )


def phantom_stock(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return recorded stock that is probably missing, based on an abrupt stop in its sales."""
    return phantoms.detect_phantom_stock(
        RetailData.from_folder(spark, data_dir), period
    )


def stockout_spells(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Return the date ranges within the period in which a branch-item was out of stock."""
    return availability.find_stockouts(
        RetailData.from_folder(spark, data_dir).stock, period
    )


def dead_stock(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Return stock that has not sold for at least 60 days as of ``day``, with its value at cost."""
    return availability.find_unsold_stock(RetailData.from_folder(spark, data_dir), day)


def days_of_cover(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return the number of days each branch-item's stock would last, for every Sunday of the period."""
    return availability.compute_weekly_cover(
        RetailData.from_folder(spark, data_dir), period
    )


def reorder_points(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Return each branch's order quantities on ``day`` for a one-week lead time, based on the last 12 weeks' sales."""
    return availability.compute_reorder_levels(
        RetailData.from_folder(spark, data_dir), Period.ending(day, 84)
    )


def inventory_turnover(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return inventory turnover per branch and section for the period."""
    return rotation.compute_turnover(RetailData.from_folder(spark, data_dir), period)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each branch's items as A, B or C by cost of sales, to set their cycle count frequency."""
    return rotation.compute_abc_ranking(RetailData.from_folder(spark, data_dir))


def transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile inter-branch shipments with their receipts to find goods that are lost or still in transit."""
    return transfers.reconcile_transfers(
        RetailData.from_folder(spark, data_dir).movements
    )


def goods_in_transit(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Return the month-end value of goods in transit, which are not included in either branch's stock."""
    return transfers.compute_month_end_transit(
        RetailData.from_folder(spark, data_dir), period
    )


def stock_rebalancing(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Propose transfers that would cover the next two weeks' sales from other branches' surplus."""
    return transfers.propose_transfers(
        RetailData.from_folder(spark, data_dir), Period.ending(day, 14)
    )


def announced_rise_purchase_plan(
    spark: SparkSession, data_dir: str, *, day: date = SEASON.last
) -> DataFrame:
    """Plan each branch's most profitable purchases before announced cost increases, budgeting half the full cost."""
    data = RetailData.from_folder(spark, data_dir)
    return purchasing.build_purchase_plan(
        data, Period.ending(day, 28), PURCHASE_BUDGET_SHARE
    )
