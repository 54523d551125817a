"""Pricing queries. Periods default to the standard reporting calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.defaults import SEASON, SEASON_TO_CLOSE
from shelfworth.period import Period
from shelfworth.plans.pricing import elasticity, indexes, shelf, versions
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import create_scratch_database


def price_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price history as a table of versions with validity intervals, and read it back."""
    prices = RetailData.from_folder(spark, data_dir).prices
    return versions.publish_versions(
        prices, f"{create_scratch_database(spark)}.price_versions"
    ).read()


def cost_pass_through_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each cost increase and its pass-through to the shelf price."""
    return versions.compute_cost_pass_through(
        RetailData.from_folder(spark, data_dir).prices
    )


def chained_cost_index(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Compute sales-weighted monthly cost inflation per section for the period."""
    return indexes.compute_chained_index(
        RetailData.from_folder(spark, data_dir), period
    )


def panel_cost_index(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Compute weekly cost inflation for the period, controlling for which barcodes were repriced."""
    return indexes.compute_panel_index(
        RetailData.from_folder(spark, data_dir).prices, period
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the markup elasticity of each section's weekly sales, to guide cost pass-through decisions."""
    return elasticity.estimate_markup_elasticity(
        RetailData.from_folder(spark, data_dir)
    )


def shelf_price_proposals(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON_TO_CLOSE
) -> DataFrame:
    """Propose new retail prices for items whose markup is below its typical level at the end of the period."""
    return shelf.find_eroded_markups(RetailData.from_folder(spark, data_dir), period)


def promotion_lift(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Detect the period's promotions from the price history and measure the sales lift of each."""
    return shelf.detect_promotions(RetailData.from_folder(spark, data_dir), period)
