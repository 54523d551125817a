"""Valuation reports, by default on the standard reporting calendar."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfworth.defaults import QUARTER, SEASON, SEASON_TO_CLOSE
from shelfworth.period import Period
from shelfworth.plans.valuation import (
    audit,
    distortions,
    historical,
    replacement,
    trading,
)
from shelfworth.sources.dataset import RetailData

SELLING_COST_SHARE = Decimal("0.05")


def gapless_daily_position(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return one row per branch, item and day of the period, with a holding result independent of the period bounds."""
    return replacement.build_gapless_position(
        RetailData.from_folder(spark, data_dir), period
    )


def holding_result_audit(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Reconcile the period's booked and actual holding results, showing amounts the job duplicated or missed."""
    return audit.audit_holding_results(RetailData.from_folder(spark, data_dir), period)


def holding_by_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the chain-wide revaluation to individual cost changes."""
    return replacement.compute_revaluations(RetailData.from_folder(spark, data_dir))


def month_end_valuation(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Value month-end stock at replacement cost per branch and section, starting from the day before the period."""
    return replacement.compute_section_values(
        RetailData.from_folder(spark, data_dir), Period(period.eve, period.last)
    )


def inventory_value_bridge(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Break down each branch's monthly change in stock value by cause."""
    return replacement.build_value_bridge(
        RetailData.from_folder(spark, data_dir), period
    )


def stale_cost_exposure(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Return closing stock valued at a cost more than 60 days old."""
    return replacement.find_stale_costs(RetailData.from_folder(spark, data_dir), day)


def fifo_closing_layers(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Return the FIFO purchase layers of the closing stock, with their unrealized holding gain."""
    return historical.compute_fifo_layers(RetailData.from_folder(spark, data_dir), day)


def stock_ageing(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Return closing stock and its purchase cost per branch, section and age band."""
    return historical.aggregate_by_age_band(
        RetailData.from_folder(spark, data_dir), day
    )


def fifo_realized_gain(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Return the holding gain realized by the period's outflows under FIFO."""
    return historical.compute_fifo_outflows(
        RetailData.from_folder(spark, data_dir), period
    )


def lifo_closing_layers(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON_TO_CLOSE
) -> DataFrame:
    """Return the LIFO layers of the period's closing book stock, with the gain deferred under LIFO."""
    return historical.compute_lifo_layers(
        RetailData.from_folder(spark, data_dir), period
    )


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch-item's moving average cost after every purchase day."""
    return historical.compute_moving_average_costs(
        RetailData.from_folder(spark, data_dir)
    )


def replacement_cost_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly gross margin at replacement cost, with the units sold below that cost."""
    return trading.compute_sales_margins(RetailData.from_folder(spark, data_dir))


def margin_bridge(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Decompose month-over-month gross margin changes into volume, price, cost and assortment effects."""
    return trading.decompose_margin_changes(
        RetailData.from_folder(spark, data_dir), period
    )


def forward_buying_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gain or loss on purchases compared with buying two weeks later."""
    return trading.evaluate_purchase_timing(RetailData.from_folder(spark, data_dir))


def stock_writedowns(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Return closing stock that must be written down because its net realizable value is below cost."""
    return trading.compute_writedowns(
        RetailData.from_folder(spark, data_dir), day, SELLING_COST_SHARE
    )


def cost_spike_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false holding result of each cost spike and the residual left after its correction."""
    return distortions.compute_spike_residuals(RetailData.from_folder(spark, data_dir))


def backdated_cost_exposure(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Return the margin misstatement caused by cost entries loaded after their effective date."""
    return distortions.find_sales_at_outdated_cost(
        RetailData.from_folder(spark, data_dir), period
    )
