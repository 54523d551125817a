"""Load jobs. Each run writes to a new database or directory in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfworth.plans.loading import movements, price_lists
from shelfworth.plans.loading.price_lists import LINE_KEY, LIST_FIELDS
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.delimited import read_delimited, write_delimited
from shelfworth.sources.schemas import ITEMS
from shelfworth.sources.scratch import create_scratch_database, new_scratch_path


def movement_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw movements into curated and quarantine tables, and return the load report."""
    data = RetailData.from_folder(spark, data_dir)
    database = create_scratch_database(spark)
    return movements.load_movements(
        data, f"{database}.movements", f"{database}.quarantine"
    )


def price_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load supplier price lists and read back each line's status, with typed values for accepted lines."""
    lines = RetailData.from_folder(spark, data_dir).price_lists
    database = create_scratch_database(spark)
    accepted, quarantine = price_lists.load_price_lists(
        lines, f"{database}.price_lines", f"{database}.quarantine"
    )
    accepted_lines = accepted.read().select(
        *LINE_KEY, lit("ok").alias("status"), *LIST_FIELDS
    )
    rejected_lines = quarantine.read().select(*LINE_KEY, col("reason").alias("status"))
    return accepted_lines.unionByName(rejected_lines, allowMissingColumns=True)


def price_list_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each supplier price list to help detect schema drift."""
    return price_lists.infer_column_types(
        RetailData.from_folder(spark, data_dir).price_lists
    )


def price_list_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accepted supplier lines into the daily prices table and return its contents."""
    data = RetailData.from_folder(spark, data_dir)
    table = f"{create_scratch_database(spark)}.daily_prices"
    price_lists.initialize_daily_prices(data.prices, table)
    return (
        price_lists.merge_price_lists(data.price_lists, table)
        .read()
        .drop("month_start")
    )


def delimited_item_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the item master to pipe-delimited files and read it back as a downstream consumer would."""
    export_path = new_scratch_path(spark)
    write_delimited(RetailData.from_folder(spark, data_dir).items, export_path)
    return read_delimited(spark, export_path, ITEMS.schema)
