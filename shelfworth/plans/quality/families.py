"""Item families: codes that identify the same product because a re-coded item keeps its predecessor's barcode.

Items are linked through their barcode rather than pairwise, so the number of edges grows linearly
with the number of items that share a barcode.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfworth.functions.amounts import total
from shelfworth.functions.text import has_text
from shelfworth.operators.graph import connected_components, find_nearest_sources
from shelfworth.operators.joins import join_lookup
from shelfworth.plans.core.prices import item_costs_as_of
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import materialize


def build_item_families(items: DataFrame) -> DataFrame:
    """Return each item with its family's minimum item code, item count and barcode count."""
    item_barcodes = _get_item_barcodes(items)
    barcode_owners = item_barcodes.groupBy("barras").agg(F.min("codigo").alias("owner"))
    edges = (
        join_lookup(item_barcodes, barcode_owners, ["barras"])
        .select("codigo", "owner")
        .toDF("a", "b")
    )
    members = (
        items.select("codigo")
        .distinct()
        .join(
            connected_components(edges).toDF("codigo", "family_code"), "codigo", "left"
        )
        .withColumn("family_code", coalesce("family_code", "codigo"))
    )
    # Count each barcode only under its minimum item code to avoid double counting within a family.
    barcode_counts = barcode_owners.groupBy(col("owner").alias("codigo")).agg(
        count("*").alias("barcodes")
    )
    family_sizes = (
        members.join(barcode_counts, "codigo", "left")
        .groupBy("family_code")
        .agg(
            count("*").alias("family_items"), total("barcodes").alias("family_barcodes")
        )
    )
    return join_lookup(members, family_sizes, ["family_code"]).select(
        "codigo", *family_sizes.columns
    )


def impute_costs_from_family(data: RetailData, day: date) -> DataFrame:
    """Impute each missing item cost on ``day`` from the nearest family member with a cost, ``hops`` links away.

    Barcodes shared by the same set of items collapse into one link node, keyed by a hash of those items. This removes
    parallel paths, so a linear chain is traversed in few iterations however many barcodes each link has.
    """
    item_node = concat(lit("item "), "codigo")
    costs = materialize(item_costs_as_of(data, day))
    item_barcodes = _get_item_barcodes(data.items).distinct()
    link_node = concat_ws(
        " ", lit("link"), F.min("codigo"), F.max("codigo"), bit_xor(xxhash64("codigo"))
    )
    links = (
        item_barcodes.groupBy("barras")
        .agg(when(count("*") > 1, link_node).alias("b"))
        .filter("b IS NOT NULL")
    )
    edges = join_lookup(item_barcodes, links, ["barras"]).select(
        item_node.alias("a"), "b"
    )
    sources = costs.select(
        item_node.alias("node"), struct("codigo", "unit_cost").alias("source")
    )
    return (
        data.items.select("codigo")
        .distinct()
        .join(costs, "codigo", "left_anti")
        .join(find_nearest_sources(edges, sources), item_node == col("node"), "left")
        .select(
            "codigo",
            col("source.codigo").alias("source_code"),
            (col("distance") / 2).cast("int").alias("hops"),
            "source.unit_cost",
        )
    )


def _get_item_barcodes(items: DataFrame) -> DataFrame:
    return items.filter(has_text("barras")).select("codigo", "barras")
