"""Data quality reports, by default on the standard reporting calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfworth.defaults import QUARTER, SEASON
from shelfworth.period import Period
from shelfworth.plans.quality import families, feeds, keying, master
from shelfworth.sources.dataset import RetailData


def item_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item master errors that cause the holding job to duplicate or drop an item's rows."""
    return master.find_master_conflicts(RetailData.from_folder(spark, data_dir))


def scanned_barcode_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize movements whose scanned barcode doesn't belong to the recorded item."""
    return master.find_barcode_mismatches(RetailData.from_folder(spark, data_dir))


def cost_spike_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mistyped costs that produced false holding results until they were corrected."""
    return keying.detect_cost_spikes(RetailData.from_folder(spark, data_dir).prices)


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movements whose quantity is an outlier for the item and likely a data entry error."""
    return keying.detect_quantity_outliers(
        RetailData.from_folder(spark, data_dir).movements
    )


def branch_feed_completeness(
    spark: SparkSession, data_dir: str, *, period: Period = SEASON
) -> DataFrame:
    """Report the completeness and timeliness of the movement and stock feeds per branch and day of the period."""
    return feeds.check_feed_completeness(
        RetailData.from_folder(spark, data_dir), period
    )


def barcode_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item codes into product families, the connected components formed by shared barcodes."""
    return families.build_item_families(RetailData.from_folder(spark, data_dir).items)


def family_cost_fallback(
    spark: SparkSession, data_dir: str, *, day: date = QUARTER.last
) -> DataFrame:
    """Impute missing closing-day costs from each item's family so that its stock can be valued."""
    return families.impute_costs_from_family(
        RetailData.from_folder(spark, data_dir), day
    )
