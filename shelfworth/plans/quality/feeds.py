"""Completeness and timeliness checks for the daily branch feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    to_date,
    when,
)

from shelfworth.period import Period
from shelfworth.plans.core.movements import deduplicate_lines
from shelfworth.sources.dataset import RetailData


def check_feed_completeness(data: RetailData, period: Period) -> DataFrame:
    """Return movement counts, load delays, stocked item counts and a feed ``status`` for every branch and day."""
    branch_day_keys = ["sucursal", "fecha"]
    delay = datediff(to_date("fecha_carga"), "fecha").alias("delay")
    movement_stats = (
        deduplicate_lines(
            data.movements.filter(period.covers("fecha")), *branch_day_keys, delay
        )
        .groupBy(*branch_day_keys)
        .agg(
            count("*").alias("movements"),
            count_if(col("delay") > 0).alias("late_movements"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    stock_stats = (
        data.stock.filter(period.covers("fecha_stock"))
        .groupBy("sucursal", col("fecha_stock").alias("fecha"))
        .agg(count_distinct("codigo").alias("stocked_items"))
    )
    no_movements = col("movements") == 0
    no_stock = col("stocked_items") == 0
    status = (
        when(no_movements & no_stock, "silent")
        .when(no_movements, "no_movements")
        .when(no_stock, "no_stock")
        .when(col("late_movements") * 2 > col("movements"), "late")
        .otherwise("ok")
    )
    return (
        data.branches.select("sucursal", period.each_day().alias("fecha"))
        .join(movement_stats, branch_day_keys, "left")
        .join(stock_stats, branch_day_keys, "left")
        .fillna(0, ["movements", "late_movements", "stocked_items"])
        .withColumn("status", status)
    )
