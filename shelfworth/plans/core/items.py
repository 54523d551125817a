"""Item master transformations. Items and barcodes have a many-to-many relationship."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfworth.operators.bags import count_copies
from shelfworth.operators.joins import join_lookup

# The merchandise hierarchy, top level first.
HIERARCHY_COLUMNS = ["id_seccion", "id_departamento", "id_grupo", "id_rubro"]

# Values of enganchado: ACTIVE marks the barcode used for pricing, LINKED an additional or former barcode.
ACTIVE = "0"
LINKED = "1"


def is_active() -> Column:
    """Return whether an item master row is active, meaning its barcode is used to price the item."""
    return col("enganchado") == ACTIVE


def active_items(items: DataFrame) -> DataFrame:
    """Return the item, barcode and hierarchy columns of active rows, including duplicates."""
    return items.filter(is_active()).select("codigo", "barras", *HIERARCHY_COLUMNS)


def active_barcodes(items: DataFrame) -> DataFrame:
    """Return distinct active item-barcode pairs, with their row count as ``master_rows``."""
    return count_copies(active_items(items).select("codigo", "barras"), "master_rows")


def pricing_barcodes(items: DataFrame) -> DataFrame:
    """Return the barcode used to value each item: its minimum active barcode."""
    with_barcode = active_items(items).filter(col("barras").isNotNull())
    return with_barcode.groupBy("codigo").agg(F.min("barras").alias("barras"))


def join_items_by_barcode(barcode_df: DataFrame, items: DataFrame) -> DataFrame:
    """Join barcode-level rows to every item with that pricing barcode, adding the item's ``codigo``."""
    return join_lookup(pricing_barcodes(items), barcode_df, ["barras"])


def find_shared_barcodes(item_barcodes: DataFrame) -> DataFrame:
    """Return the rows of ``item_barcodes`` whose barcode maps to more than one item."""
    barcode_flags = item_barcodes.groupBy("barras").agg(
        (F.min("codigo") != F.max("codigo")).alias("shared")
    )
    return join_lookup(
        item_barcodes, barcode_flags.filter("shared"), ["barras"], "left_semi"
    )


def category_paths(items: DataFrame) -> DataFrame:
    """Return one hierarchy path per active item, taking the minimum if its rows conflict."""
    paths = (
        active_items(items)
        .groupBy("codigo")
        .agg(F.min(struct(*HIERARCHY_COLUMNS)).alias("path"))
    )
    return paths.select("codigo", "path.*")


def with_section(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add each item's minimum ``id_seccion``, or null if it has none."""
    sections = items.groupBy("codigo").agg(F.min("id_seccion").alias("id_seccion"))
    return df.join(sections, "codigo", "left")
