"""Model queries. Models are trained up to a cutoff date; later rows are used only for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfworth.defaults import QUARTER, SEASON
from shelfworth.period import Period
from shelfworth.plans.holding.reports import build_chain_spans
from shelfworth.plans.models import anomalies, budget, costs, demand, segments
from shelfworth.sources.dataset import RetailData


def demand_forecast(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Forecast daily unit sales per branch and item for the two weeks after ``day``."""
    return demand.forecast_demand(
        RetailData.from_folder(spark, data_dir).movements, day
    )


def lost_sales_estimate(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Estimate the units, revenue and margin each branch lost to stockouts during the period."""
    return demand.estimate_lost_sales(RetailData.from_folder(spark, data_dir), period)


def cost_change_probability(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Estimate each barcode's probability of a cost change within two weeks, so buyers can stock up first."""
    return costs.change_probabilities(
        RetailData.from_folder(spark, data_dir).prices, day
    )


def replacement_cost_forecast(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Forecast each barcode's cost one month after ``day``, for budgeting the holding result."""
    return costs.forecast_costs(RetailData.from_folder(spark, data_dir).prices, day)


def holding_result_budget(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Return the budgeted and actual holding result per branch and section for the month after ``day``."""
    return budget.forecast_holding_result(RetailData.from_folder(spark, data_dir), day)


def missing_cost_imputation(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Impute missing costs in price entries, and estimate costs for entries after ``day`` for validation."""
    return costs.impute_costs(RetailData.from_folder(spark, data_dir).prices, day)


def item_segments(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Cluster items into six segments by their sales in the period, so each can have its own stock policy."""
    return segments.segment_items(
        RetailData.from_folder(spark, data_dir).movements, period
    )


def holding_anomaly_scores(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Return the anomaly score and top contributing signal for each item-day in the chain's holding table."""
    return anomalies.compute_anomaly_scores(
        build_chain_spans(RetailData.from_folder(spark, data_dir), period)
    )
