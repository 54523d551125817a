"""Calendar coverage of active items: idle days and days missing from the holding table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from shelfworth.operators.bags import explode_copies, split_copies_into_chunks
from shelfworth.operators.joins import join_lookup
from shelfworth.period import Period
from shelfworth.plans.core.items import active_barcodes, active_items
from shelfworth.plans.core.prices import PRICE_DAY
from shelfworth.plans.holding.position import (
    get_movement_days,
    get_shared_barcode_movements,
)
from shelfworth.plans.holding.scope import filter_to_branch
from shelfworth.sources.dataset import RetailData


def build_item_calendar(items: DataFrame, period: Period) -> DataFrame:
    """Build a date spine with one row per active item master row and day of the period."""
    return active_items(items).select(
        "codigo", "barras", period.each_day().alias("fecha")
    )


def find_days_without_movement(
    data: RetailData, branch: str, period: Period
) -> DataFrame:
    """Return the ``build_item_calendar`` rows for days when the item had no movement in the branch."""
    return _exclude_calendar_days(
        data.items,
        period,
        {"codigo": get_movement_days(filter_to_branch(data, branch).movements, period)},
    )


def idle_days(data: RetailData, branch: str, period: Period) -> DataFrame:
    """Return the ``find_days_without_movement`` rows for days when the barcode was not repriced either."""
    movement_days = get_movement_days(filter_to_branch(data, branch).movements, period)
    return _exclude_calendar_days(
        data.items,
        period,
        {"codigo": movement_days, "barras": _repriced_days(data.prices, period)},
    )


def find_missing_days(data: RetailData, branch: str, period: Period) -> DataFrame:
    """Return each active item, barcode and day missing from the holding table, with the first matching ``reason``.

    Only candidate days are generated: days before the item has both a price and stock, days with a movement
    but no snapshot, and days when a shared barcode's repricing is attributed to another item.
    """
    data = filter_to_branch(data, branch)
    day = col("fecha")
    first_price = data.prices.groupBy("barras").agg(
        F.min(PRICE_DAY).alias("priced_from")
    )
    first_stock = data.stock.groupBy("codigo").agg(
        date_add(F.min("fecha_stock"), 1).alias("carried_from")
    )
    day_after_period = date_add(lit(period.last), 1)
    item_barcodes = (
        active_barcodes(data.items)
        .drop("master_rows")
        .transform(join_lookup, first_price, ["barras"], "left")
        .transform(join_lookup, first_stock, ["codigo"], "left")
        .withColumns(
            {
                name: least(name, day_after_period)
                for name in ("priced_from", "carried_from")
            }
        )
    )

    coverage_start = greatest("priced_from", "carried_from")
    early_candidates = item_barcodes.filter(
        coverage_start > lit(period.first)
    ).withColumn(
        "fecha", explode(sequence(lit(period.first), date_sub(coverage_start, 1)))
    )
    snapshot_days = data.stock.filter(period.covers("fecha_stock")).select(
        "codigo", col("fecha_stock").alias("fecha")
    )
    movement_days = get_movement_days(data.movements, period).select(
        "codigo", "fecha", lit(True).alias("moved")
    )
    movement_days = movement_days.join(
        snapshot_days.distinct().withColumn("counted", lit(True)),
        ["codigo", "fecha"],
        "left",
    )
    movement_candidates = item_barcodes.join(movement_days, "codigo").filter(
        col("counted").isNull() | (day < coverage_start)
    )
    shared_repricings = get_shared_barcode_movements(data, period).join(
        _repriced_days(data.prices, period), ["barras", "fecha"]
    )
    shared_candidates = item_barcodes.join(
        shared_repricings.select("barras", "fecha", lit(True).alias("taken")), "barras"
    ).join(movement_days, ["codigo", "fecha"], "left_anti")

    reason = (
        when(col("barras").isNull(), "no_barcode")
        .when(day < col("priced_from"), "no_price")
        .when(col("taken"), "shared_barcode")
        .when(col("moved") & ~col("counted"), "no_same_day_stock")
        .when(~col("moved") & (day < col("carried_from")), "no_earlier_stock")
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            [early_candidates, movement_candidates, shared_candidates],
        )
        .groupBy(*early_candidates.columns)
        .agg(*[(count(flag) > 0).alias(flag) for flag in ("moved", "counted", "taken")])
        .select("codigo", "barras", "fecha", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def _repriced_days(prices: DataFrame, period: Period) -> DataFrame:
    return (
        prices.filter(period.covers(PRICE_DAY))
        .select("barras", col(PRICE_DAY).alias("fecha"))
        .distinct()
    )


def _exclude_calendar_days(
    items: DataFrame, period: Period, exclusions_by_key: dict[str, DataFrame]
) -> DataFrame:
    """Build the item calendar, excluding the days each DataFrame lists for its join key.

    Excluded days are collected into one set per key, bounded by the period length, and removed
    before the date array is exploded, so the full calendar is never shuffled.
    """
    calendar = active_barcodes(items).withColumn(
        "days", sequence(lit(period.first), lit(period.last))
    )
    for key, exclusions in exclusions_by_key.items():
        calendar = join_lookup(
            calendar,
            exclusions.groupBy(key).agg(collect_set("fecha").alias("busy")),
            [key],
            "left",
        )
        calendar = calendar.withColumn(
            "days", array_except("days", coalesce("busy", array()))
        ).drop("busy")
    chunks = split_copies_into_chunks(
        calendar.withColumnRenamed("master_rows", "copies")
    ).repartition("codigo", "barras", "lot")
    return explode_copies(chunks).select(
        "codigo", "barras", explode("days").alias("fecha")
    )
