"""Entry points for the holding job, its steps and its reports. The period defaults to the quarter being closed.

Queries that write tables create a new database in the shared folder and return the data read back from it.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfworth.defaults import MAIN_BRANCH, QUARTER, QUARTER_CLOSED_AT
from shelfworth.period import Period
from shelfworth.plans.holding import backfill, closing, coverage, reports
from shelfworth.plans.holding.position import DayCase, build_daily_positions
from shelfworth.plans.holding.result import build_holding_rows
from shelfworth.plans.holding.scope import filter_to_branch
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import create_scratch_database

DAILY_INFLATION = Decimal("0.002")


def calendar_spine(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return one row per active item master row and day of the period."""
    return coverage.build_item_calendar(
        RetailData.from_folder(spark, data_dir).items, period
    )


def days_without_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the days on which an active item had no movement in the branch."""
    return coverage.find_days_without_movement(
        RetailData.from_folder(spark, data_dir), branch, period
    )


def idle_item_days(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the days on which an active item had no movement in the branch and was not repriced."""
    return coverage.idle_days(RetailData.from_folder(spark, data_dir), branch, period)


def dropped_item_days(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the item-days missing from the branch's holding table, with the reason for each."""
    return coverage.find_missing_days(
        RetailData.from_folder(spark, data_dir), branch, period
    )


def moved_and_repriced(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the branch's position on days when an item moved and its barcode was repriced."""
    return _build_branch_position(
        spark, data_dir, branch, period, DayCase.MOVED_AND_REPRICED
    )


def moved_not_repriced(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the branch's position on days when an item moved, with prices carried forward."""
    return _build_branch_position(spark, data_dir, branch, period, DayCase.MOVED)


def repriced_not_moved(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the branch's position on days when a barcode was repriced, with stock carried forward."""
    return _build_branch_position(spark, data_dir, branch, period, DayCase.REPRICED)


def quiet_days(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the branch's position on days when both stock and prices are carried forward."""
    return _build_branch_position(spark, data_dir, branch, period, DayCase.QUIET)


def daily_position(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the branch's daily position for all four day cases."""
    return _build_branch_position(spark, data_dir, branch, period, None)


def holding_result(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = MAIN_BRANCH,
    period: Period = QUARTER,
) -> DataFrame:
    """Return the branch's position and holding result in the holding table's schema, without writing it."""
    return build_holding_rows(
        filter_to_branch(RetailData.from_folder(spark, data_dir), branch), period
    )


def holding_run_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued scheduler requests and return the resulting holding table."""
    data = RetailData.from_folder(spark, data_dir)
    database = create_scratch_database(spark)
    return backfill.run_queue(data, f"{database}.holding", f"{database}.run_log").read()


def holding_ledger_close(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Close each month and return the accounting journal, with late changes to closed months as adjustments."""
    data = RetailData.from_folder(spark, data_dir)
    return closing.close_months(
        data, period, f"{create_scratch_database(spark)}.journal"
    ).read()


def holding_control_totals(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return control totals for the chain's holding table per branch, day and case."""
    return reports.compute_control_totals(
        reports.build_chain_spans(RetailData.from_folder(spark, data_dir), period)
    )


def holding_category_rollup(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return the chain's monthly holding gains and losses at every level of the merchandise hierarchy."""
    data = RetailData.from_folder(spark, data_dir)
    return reports.roll_up_by_category(
        reports.build_chain_spans(data, period), data.items
    )


def top_holding_items(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return the ten largest holding gains and the ten largest losses per branch and month."""
    return reports.rank_top_items(
        reports.build_chain_spans(RetailData.from_folder(spark, data_dir), period)
    )


def holding_net_of_inflation(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return the nominal and inflation-adjusted holding result per branch, section and month."""
    data = RetailData.from_folder(spark, data_dir)
    return reports.adjust_for_inflation(
        reports.build_chain_spans(data, period), data.items, DAILY_INFLATION
    )


def holding_audit_sample(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return an audit sample of 500 item-days, weighted by absolute holding result."""
    return reports.draw_audit_sample(
        reports.build_chain_spans(RetailData.from_folder(spark, data_dir), period)
    )


def _build_branch_position(
    spark: SparkSession,
    data_dir: str,
    branch: str,
    period: Period,
    case: DayCase | None,
) -> DataFrame:
    data = filter_to_branch(RetailData.from_folder(spark, data_dir), branch)
    return build_daily_positions(data, period, case).drop("sucursal")
