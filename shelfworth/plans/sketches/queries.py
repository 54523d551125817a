"""Approximate reports over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.plans.sketches import summaries
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import create_scratch_database


def approx_items_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct items moved per branch and month, with totals, from stored daily sketches."""
    movements = RetailData.from_folder(spark, data_dir).movements
    summary_table = summaries.upsert_daily_summaries(
        movements, f"{create_scratch_database(spark)}.daily_summaries"
    )
    return summaries.items_moved(summary_table.read())


def approx_cost_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each month's relative cost changes."""
    return summaries.estimate_cost_change_quantiles(
        RetailData.from_folder(spark, data_dir).prices
    )


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which items account for at least 0.5% of a branch's monthly movement rows."""
    return summaries.find_heavy_hitters(
        RetailData.from_folder(spark, data_dir).movements
    )
