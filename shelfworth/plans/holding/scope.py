"""Filter the inputs of a holding run to the relevant branches and items."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from shelfworth.operators.joins import join_lookup
from shelfworth.period import Period
from shelfworth.plans.core.branches import branch_lookup
from shelfworth.plans.core.items import active_items
from shelfworth.plans.core.movements import item_code
from shelfworth.plans.core.prices import PRICE_DAY, price_history_as_of
from shelfworth.sources.dataset import RetailData


def filter_to_branch(data: RetailData, branch: str) -> RetailData:
    """Filter movements and stock to one branch. A stock table without a branch column is assigned to that branch."""
    if "sucursal" not in data.stock.columns:
        data = data.replace(stock=data.stock.withColumn("sucursal", lit(branch)))
    branch_filter = col("sucursal") == branch
    return data.replace(
        movements=data.movements.filter(branch_filter),
        stock=data.stock.filter(branch_filter),
    )


def filter_to_runs(
    data: RetailData, runs: Collection[tuple[str, Period]]
) -> RetailData:
    """Filter to one or more (branch, period) runs, keeping movements within each period and stock up to its end.

    A day's position doesn't depend on the movements of other days. Both filters are pushed down to the scans.
    """
    movement_filters = [
        (col("sucursal") == branch) & period.covers("fecha") for branch, period in runs
    ]
    stock_filters = [
        (col("sucursal") == branch) & (col("fecha_stock") <= lit(period.last))
        for branch, period in runs
    ]
    return data.replace(
        movements=data.movements.filter(reduce(operator.or_, movement_filters)),
        stock=data.stock.filter(reduce(operator.or_, stock_filters)),
    )


def filter_to_listed_branches(data: RetailData) -> RetailData:
    """Filter movements and stock to the branches present in the branches table."""
    branches = branch_lookup(data.branches)
    return data.replace(
        movements=data.movements.join(branches, "sucursal", "left_semi"),
        stock=data.stock.join(branches, "sucursal", "left_semi"),
    )


def find_affected_items(new_data: RetailData, period: Period) -> DataFrame:
    """Return items whose position in ``period`` may be affected by new rows; ``since`` is the first affected day."""
    items = active_items(new_data.items).select("codigo", "barras")
    min_since = F.min("since").alias("since")

    def select_change_dates(
        df: DataFrame, key: Column | str, date_column: str
    ) -> DataFrame:
        return df.select(key, greatest(date_column, lit(period.first)).alias("since"))

    movement_changes = (
        select_change_dates(
            new_data.movements.filter(period.covers("fecha")), item_code(), "fecha"
        )
        .groupBy("codigo")
        .agg(min_since)
    )
    price_changes = select_change_dates(
        price_history_as_of(new_data.prices, period.last), "barras", PRICE_DAY
    )
    stock_changes = select_change_dates(
        new_data.stock.filter(col("fecha_stock") <= lit(period.last)),
        "codigo",
        "fecha_stock",
    )
    # A movement also affects other items that share the same barcode.
    barcodes = (
        join_lookup(items, movement_changes, ["codigo"])
        .drop("codigo")
        .unionByName(price_changes)
        .groupBy("barras")
        .agg(min_since)
    )
    return (
        join_lookup(items, barcodes, ["barras"])
        .drop("barras")
        .unionByName(stock_changes)
        .groupBy("codigo")
        .agg(min_since)
    )
