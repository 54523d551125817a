"""Movement lines and their daily aggregates.

The data is heavily skewed towards a few items and branches, so lines are aggregated per branch,
item and day before any join or window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfworth.functions.amounts import total
from shelfworth.functions.text import read_integer
from shelfworth.operators.sizing import spread
from shelfworth.period import Period
from shelfworth.plans.core.items import active_barcodes, active_items
from shelfworth.plans.core.keys import BRANCH_ITEM_DAY_KEYS

# Values of tipo_movimiento.
SALE = "VENTA"
PURCHASE = "COMPRA"
WASTE = "MERMA"
ADJUSTMENT = "AJUSTE"
TRANSFER_OUT = "ENVIO"
TRANSFER_IN = "RECEPCION"

# Larger quantities on one sale line are bulk sales or data entry errors, not regular demand.
MAX_REGULAR_SALE = 100


def quantity() -> Column:
    """Return the line quantity as an integer."""
    return col("cantidad_movimiento").cast("bigint")


def sign() -> Column:
    """Return the line's stock multiplier, or null if it cannot be parsed."""
    raw_sign = col("multiplicador_stock")
    # Fast path: nearly every value is "-1" or "1", which avoids the regex match.
    return (
        when(raw_sign == "-1", -1)
        .when(raw_sign == "1", 1)
        .otherwise(read_integer(raw_sign))
    )


def signed_units() -> Column:
    """Return the line's stock change in units, or null if its quantity or sign is missing."""
    return quantity() * sign()


def is_movement_type(movement_type: str) -> Column:
    """Return whether a line has the given movement type."""
    return col("tipo_movimiento") == movement_type


def item_code() -> Column:
    """Return the line's item code, aliased to the column name used by the other tables."""
    return col("codigo_articulo").alias("codigo")


def filter_complete_keys(movements: DataFrame) -> DataFrame:
    """Keep lines with a non-null branch, item and date."""
    return movements.filter(
        "sucursal IS NOT NULL AND codigo_articulo IS NOT NULL AND fecha IS NOT NULL"
    )


def deduplicate_lines(movements: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the movement id and the given columns, removing duplicate deliveries.

    Redelivered lines are exact duplicates, so a hash aggregate on just the required columns removes them.
    Partitioning by id distributes a hot item's lines across all tasks. Duplicates are rare, so a large
    table is repartitioned first; otherwise each scan task would buffer all its rows for partial aggregation.
    """
    return spread(
        movements.select("id_movimiento", *columns), "id_movimiento"
    ).distinct()


def filter_branch_movements(
    movements: DataFrame, branch: str, period: Period
) -> DataFrame:
    """Return the lines for a branch and period, including duplicate deliveries."""
    return movements.filter(
        (col("sucursal") == branch) & period.covers("fecha")
    ).select(
        "codigo_barra",
        "codigo_articulo",
        "cantidad_movimiento",
        "fecha",
        "multiplicador_stock",
    )


def with_master_barcode(movements: DataFrame, items: DataFrame) -> DataFrame:
    """Join each line to every active master row for its item, adding that row's barcode as ``barras``."""
    master_barcodes = active_items(items).select(
        col("codigo").alias("codigo_articulo"), "barras"
    )
    return movements.join(master_barcodes, "codigo_articulo").select(
        *movements.columns, "barras"
    )


def net_movement_by_barcode(movements: DataFrame, items: DataFrame) -> DataFrame:
    """Sum net units per active item, master barcode and day, following the holding table's rules.

    Duplicate lines and duplicate master rows are all counted. The total is null on days with no parseable line.
    """
    daily_totals = movements.groupBy(item_code(), "fecha").agg(
        F.sum(signed_units()).alias("net_units")
    )
    return daily_totals.join(active_barcodes(items), "codigo").select(
        "codigo",
        "barras",
        "fecha",
        (col("net_units") * col("master_rows")).alias("movimientos_agrupados"),
    )


def daily_net_units(movements: DataFrame) -> DataFrame:
    """Sum ``net_units`` per branch, item and day with movements; unparseable lines contribute nothing."""
    return _sum_lines(
        filter_complete_keys(movements), _daily_grain(), signed_units(), "net_units"
    )


def units_sold_by(movements: DataFrame, *grain: Column | str) -> DataFrame:
    """Sum ``units_sold``, net of voided sales, by the ``grain`` columns, including null groups."""
    return _sum_lines(
        movements.filter(is_movement_type(SALE)), grain, quantity(), "units_sold"
    )


def daily_sales(movements: DataFrame) -> DataFrame:
    """Sum ``units_sold`` per branch, item and day with sales."""
    return units_sold_by(filter_complete_keys(movements), *_daily_grain())


def sales_with_bulk_units(movements: DataFrame, *grain: Column | str) -> DataFrame:
    """Aggregate like ``units_sold_by``, adding ``bulk_units``: the subset on lines large enough to be entry errors."""
    lines = deduplicate_lines(
        movements.filter(is_movement_type(SALE)), *grain, quantity().alias("units")
    )
    bulk_units = when(col("units") > MAX_REGULAR_SALE, col("units"))
    return _group_by_grain(lines).agg(
        total("units").alias("units_sold"), total(bulk_units).alias("bulk_units")
    )


def filter_positive_lines(movements: DataFrame) -> DataFrame:
    """Keep lines with complete keys and a positive quantity, with no upper limit."""
    return filter_complete_keys(movements).filter(col("cantidad_movimiento") > 0)


def filter_regular_lines(movements: DataFrame) -> DataFrame:
    """Keep lines with complete keys, excluding voids and bulk quantities: the regular demand used to fit models."""
    return filter_complete_keys(movements).filter(
        col("cantidad_movimiento").between(1, MAX_REGULAR_SALE)
    )


def daily_purchases(movements: DataFrame) -> DataFrame:
    """Sum ``units_bought`` per branch, item and day over purchases with a positive quantity."""
    purchases = filter_complete_keys(movements).filter(
        is_movement_type(PURCHASE) & (col("cantidad_movimiento") > 0)
    )
    return _sum_lines(purchases, _daily_grain(), quantity(), "units_bought")


def _daily_grain() -> list[Column | str]:
    return ["sucursal", item_code(), "fecha"]


def _sum_lines(
    movements: DataFrame, grain: Sequence[Column | str], units: Column, output_col: str
) -> DataFrame:
    return _group_by_grain(
        deduplicate_lines(movements, *grain, units.alias(output_col))
    ).agg(total(output_col).alias(output_col))


def _group_by_grain(lines: DataFrame) -> GroupedData:
    """Group the output of ``deduplicate_lines`` by all columns except the first (id) and last (units).

    There are nearly as many branch-item-days as lines, so at that grain the partition count must scale with the input.
    Coarser grains benefit from partial aggregation before the shuffle.
    """
    keys = lines.columns[1:-1]
    return (
        spread(lines, *keys) if set(BRANCH_ITEM_DAY_KEYS) <= set(keys) else lines
    ).groupBy(*keys)
