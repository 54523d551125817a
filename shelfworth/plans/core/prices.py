"""Price history transformations.

A barcode may have any number of entries per day; the one with the highest id is the closing entry.
The daily series here have one row per barcode and day, so window size is bounded by the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from shelfworth.operators.asof import asof_join, carry_forward
from shelfworth.operators.neighbours import with_neighbour
from shelfworth.operators.sizing import spread
from shelfworth.operators.spans import changes_to_spans
from shelfworth.period import Period
from shelfworth.plans.core.items import active_items, join_items_by_barcode
from shelfworth.sources.dataset import RetailData

PRICE_ID = "id_costo_unificado"
PRICE_DAY = "fecha_vigencia_desde"
AMOUNT_COLUMNS = ["costo", "precio_minorista", "precio_mayorista"]

# Ids are unique within a barcode and day, so a block of 2**16 ids has at most that many entries.
_ID_BLOCK_BITS = 16

# The value of canal for a branch that sells at wholesale prices.
WHOLESALE = "MAYORISTA"


def list_price() -> Column:
    """Return the wholesale or retail price, depending on the branch's ``canal``."""
    return when(col("canal") == WHOLESALE, col("precio_mayorista")).otherwise(
        col("precio_minorista")
    )


def has_plausible_markup(price: Column | None = None) -> Column:
    """Return whether a price (retail by default) is 0.5 to 4 times a positive cost. Outliers may be entry errors."""
    cost = col("costo")
    price = col("precio_minorista") if price is None else price
    return (cost > 0) & (price * 2 >= cost) & (price <= cost * 4)


def price_history(prices: DataFrame) -> DataFrame:
    """Select the id, effective date, barcode and amounts of every entry."""
    return prices.select(PRICE_ID, PRICE_DAY, "barras", *AMOUNT_COLUMNS)


def id_block() -> Column:
    """Return the id range bucket used to partition a barcode's entries within a day while preserving order."""
    return shiftright(PRICE_ID, _ID_BLOCK_BITS)


def with_previous_cost(prices: DataFrame) -> DataFrame:
    """Return the history with ``costo_anterior``: the barcode's previous cost, falling back to the entry's own.

    Entries are ordered by date, nulls first, and then by id. Pass the history from its
    beginning, since the previous entry may be arbitrarily old.
    """
    entries = price_history(prices).withColumn("id_block", id_block())
    lagged_df = with_neighbour(
        entries,
        "cost_before",
        col("costo"),
        side="previous",
        keys=["barras"],
        blocks=[PRICE_DAY, "id_block"],
        order=[PRICE_ID],
    )
    return lagged_df.withColumn(
        "costo_anterior", coalesce("cost_before", "costo")
    ).drop("id_block", "cost_before")


def price_history_as_of(prices: DataFrame, as_of_date: date) -> DataFrame:
    """Drop entries dated after ``as_of_date``, which cannot affect earlier entries."""
    return prices.filter(col(PRICE_DAY).isNull() | (col(PRICE_DAY) <= lit(as_of_date)))


def get_closing_entries(entries: DataFrame) -> DataFrame:
    """Return the entry with the highest id per barcode and day, including groups with a null barcode or date."""
    value_cols = [name for name in entries.columns if name not in ("barras", PRICE_DAY)]
    return entries.groupBy("barras", PRICE_DAY).agg(
        *[max_by(name, PRICE_ID).alias(name) for name in value_cols]
    )


def price_changes(prices: DataFrame, period: Period) -> DataFrame:
    """Return the closing entry and its previous cost for each day in the period on which a barcode was repriced."""
    return get_closing_entries(
        with_previous_cost(price_history_as_of(prices, period.last)).filter(
            period.covers(PRICE_DAY)
        )
    )


def get_effective_prices(
    data: RetailData, period: Period, closing_only: bool = False
) -> DataFrame:
    """Return each active barcode's entries (all or closing only) from the latest day strictly before each ``fecha``."""
    barcodes = active_items(data.items).select("barras").distinct()
    history = daily_prices(data.prices) if closing_only else price_history(data.prices)
    filled_df = carry_forward(history, barcodes, PRICE_DAY, period, "fecha")
    return filled_df.select("barras", "fecha", PRICE_ID, PRICE_DAY, *AMOUNT_COLUMNS)


def filter_dated_entries(prices: DataFrame) -> DataFrame:
    """Keep entries with a non-null barcode and date."""
    return price_history(prices).filter(
        col("barras").isNotNull() & col(PRICE_DAY).isNotNull()
    )


def daily_prices(prices: DataFrame) -> DataFrame:
    """Return the closing entry per barcode and day, regardless of its amounts."""
    return get_closing_entries(filter_dated_entries(prices))


def daily_costs(prices: DataFrame) -> DataFrame:
    """Return the closing entry per barcode and day among entries with a positive cost."""
    return daily_prices(prices.filter(col("costo") > 0))


def with_previous_daily_cost(costs: DataFrame) -> DataFrame:
    """Add each barcode's previous daily cost as ``old_cost`` and its date as ``previous_day``."""
    window = Window.partitionBy("barras").orderBy(PRICE_DAY)
    return costs.withColumns(
        {
            "old_cost": lag("costo").over(window),
            "previous_day": lag(PRICE_DAY).over(window),
        }
    )


def item_prices(data: RetailData) -> DataFrame:
    """Return the closing entries for each item's pricing barcode, valid from ``fecha`` until the item's next row.

    Nearly every entry is a closing entry, so a large history is repartitioned first; otherwise each scan task
    would buffer all its rows for partial aggregation.
    """
    item_entries = join_items_by_barcode(
        daily_prices(spread(data.prices, "barras", PRICE_DAY)), data.items
    )
    return item_entries.select("codigo", col(PRICE_DAY).alias("fecha"), *AMOUNT_COLUMNS)


def forward_fill_item_prices(data: RetailData, end_date: date) -> DataFrame:
    """Return ``item_prices`` through ``end_date``, forward-filling null amounts with the last known value."""
    closing_aggs = [
        max_by(name, when(col(name).isNotNull(), col(PRICE_ID))).alias(name)
        for name in AMOUNT_COLUMNS
    ]
    fill_window = Window.partitionBy("barras").orderBy("fecha")
    filled_df = (
        filter_dated_entries(price_history_as_of(data.prices, end_date))
        .groupBy("barras", col(PRICE_DAY).alias("fecha"))
        .agg(*closing_aggs)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(fill_window)
                for name in AMOUNT_COLUMNS
            }
        )
    )
    return join_items_by_barcode(filled_df, data.items).select(
        "codigo", "fecha", *AMOUNT_COLUMNS
    )


def item_costs(
    data: RetailData, end_date: date | None = None, report_date: Column | None = None
) -> DataFrame:
    """Return each item's replacement cost history, with ``unit_cost`` valid from ``fecha`` until its next row.

    The cost is the latest non-null cost for the item's pricing barcode. ``report_date`` maps an entry's
    date to the first reporting date on or after it, such as month end; entries superseded by
    then are dropped before the shuffle.
    """
    entries = filter_dated_entries(data.prices).filter(col("costo").isNotNull())
    if end_date is not None:
        entries = entries.filter(col(PRICE_DAY) <= lit(end_date))
    date_col, sort_key = (
        (col(PRICE_DAY), PRICE_ID)
        if report_date is None
        else (report_date, struct(PRICE_DAY, PRICE_ID))
    )
    costs = entries.groupBy("barras", date_col.alias("fecha")).agg(
        max_by("costo", sort_key).alias("unit_cost")
    )
    return join_items_by_barcode(costs, data.items).select(
        "codigo", "fecha", "unit_cost"
    )


def item_costs_during(data: RetailData, period: Period) -> DataFrame:
    """Return ``item_costs`` within a period, with the opening cost dated on its first day."""
    return item_costs(data, period.last, greatest(PRICE_DAY, lit(period.first)))


def item_cost_spans(data: RetailData, period: Period) -> DataFrame:
    """Return the validity spans of each item's ``unit_cost`` within a period."""
    return changes_to_spans(
        item_costs_during(data, period), ["codigo"], "fecha", period
    ).drop("fecha")


def item_costs_as_of(data: RetailData, as_of_date: date) -> DataFrame:
    """Return the ``unit_cost`` of each item with a known cost on ``as_of_date``."""
    return item_costs(data, as_of_date, lit(as_of_date)).drop("fecha")


def item_cost_changes(costs: DataFrame) -> DataFrame:
    """Keep the ``item_costs`` rows where the cost changed, adding ``old_cost`` (null for an item's first row)."""
    lagged_df = costs.withColumn(
        "old_cost", lag("unit_cost").over(Window.partitionBy("codigo").orderBy("fecha"))
    )
    return lagged_df.filter(~col("unit_cost").eqNullSafe(col("old_cost")))


def with_unit_cost(daily_df: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the item's ``unit_cost`` as of ``fecha`` to each daily row, or null if it has none."""
    return asof_join(daily_df, costs, ["codigo"], "fecha")
