"""Consistency checks within the item master and against the price history and point-of-sale scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from shelfworth.functions.text import has_text
from shelfworth.operators.joins import join_lookup
from shelfworth.plans.core.items import ACTIVE, LINKED, active_barcodes, is_active
from shelfworth.plans.core.movements import deduplicate_lines
from shelfworth.sources.dataset import RetailData


def find_master_conflicts(data: RetailData) -> DataFrame:
    """For each item, count the ``occurrences`` of each ``problem`` that duplicates or drops its holding rows."""
    row_count = count("*")
    active_row_count = count_if(is_active())
    row_problems = data.items.groupBy("codigo").agg(
        (row_count - count_if(col("enganchado").isin(ACTIVE, LINKED))).alias(
            "odd_flag"
        ),
        when(active_row_count == 0, row_count).alias("no_active_row"),
        count_if(is_active() & ~has_text("barras")).alias("no_barcode"),
    )
    valid_barcodes = active_barcodes(data.items).filter(has_text("barras"))
    priced_barcodes = data.prices.select("barras", lit(True).alias("priced")).distinct()
    barcode_stats = (
        valid_barcodes.groupBy("barras")
        .agg(row_count.alias("owners"))
        .join(priced_barcodes, "barras", "left")
    )
    barcode_problems = (
        join_lookup(valid_barcodes, barcode_stats, ["barras"])
        .groupBy("codigo")
        .agg(
            when(row_count > 1, row_count).alias("several_barcodes"),
            F.sum(col("master_rows") - 1).alias("repeated_row"),
            count_if(col("owners") > 1).alias("shared_barcode"),
            count_if(col("priced").isNull()).alias("never_priced"),
        )
    )
    problems = row_problems.join(barcode_problems, "codigo", "left")
    return problems.unpivot("codigo", None, "problem", "occurrences").filter(
        "occurrences > 0"
    )


def find_barcode_mismatches(data: RetailData) -> DataFrame:
    """Return scanned item-barcode pairs missing from the item master, with the item each barcode belongs to."""
    scan_keys = ["codigo_articulo", "codigo_barra"]
    lines = data.movements.filter(
        "codigo_articulo IS NOT NULL AND codigo_barra IS NOT NULL"
    )
    item_barcodes = data.items.select("codigo", "barras").toDF(*scan_keys)
    known_items = item_barcodes.select(
        "codigo_articulo", lit(True).alias("item_known")
    ).distinct()
    barcode_owners = item_barcodes.groupBy("codigo_barra").agg(
        F.min("codigo_articulo").alias("barcode_owner")
    )
    return (
        deduplicate_lines(lines, *scan_keys, "sucursal", "fecha")
        .groupBy(*scan_keys)
        .agg(
            count("*").alias("movements"),
            count_distinct("sucursal").alias("branches"),
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
        )
        .join(item_barcodes.distinct(), scan_keys, "left_anti")
        .transform(join_lookup, known_items, ["codigo_articulo"], "left")
        .transform(join_lookup, barcode_owners, ["codigo_barra"], "left")
        .fillna(False, ["item_known"])
        .select(
            *scan_keys,
            "movements",
            "branches",
            "first_day",
            "last_day",
            "item_known",
            "barcode_owner",
        )
    )
