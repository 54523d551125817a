"""Accounting impact of mistyped and late-arriving cost entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    date_add,
    explode,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from shelfworth.functions.amounts import MONEY, sum_money, total
from shelfworth.functions.days import month_start
from shelfworth.operators.asof import asof_join
from shelfworth.operators.spans import explode_spans_to_days, changes_to_spans
from shelfworth.period import Period
from shelfworth.plans.core.items import join_items_by_barcode, with_section
from shelfworth.plans.core.movements import daily_sales
from shelfworth.plans.core.prices import PRICE_DAY, PRICE_ID
from shelfworth.plans.core.stock import chain_stock
from shelfworth.plans.quality.keying import detect_cost_spikes
from shelfworth.sources.dataset import RetailData


def compute_spike_residuals(data: RetailData) -> DataFrame:
    """For each item and cost spike, compute the ``false_result`` booked and the ``residue`` left after correction.

    The error is booked on the chain-wide closing stock of the day before the spike and reversed on that
    of the day before the correction. The error on units bought or sold in between never cancels out.
    """
    spikes = join_items_by_barcode(detect_cost_spikes(data.prices), data.items).select(
        "codigo",
        col(PRICE_DAY).alias("slip_day"),
        date_add(PRICE_DAY, col("days_in_force")).alias("corrected_on"),
        (col("costo") - col("cost_before")).alias("cost_error"),
    )
    spike_events = spikes.withColumn(
        "fecha", explode(array("slip_day", "corrected_on"))
    )
    units_at_spike, units_at_correction = (
        total(when(col("fecha") == col(day_col), col("units_held")))
        for day_col in ("slip_day", "corrected_on")
    )
    return (
        asof_join(
            spike_events, chain_stock(data.stock), ["codigo"], "fecha", strict=True
        )
        .groupBy(*spikes.columns)
        .agg(
            units_at_spike.alias("units_at_slip"),
            units_at_correction.alias("units_at_correction"),
            (units_at_spike * col("cost_error")).cast(MONEY).alias("false_result"),
            ((units_at_spike - units_at_correction) * col("cost_error"))
            .cast(MONEY)
            .alias("residue"),
        )
    )


def find_sales_at_outdated_cost(data: RetailData, period: Period) -> DataFrame:
    """Aggregate sales made while a backdated cost was effective but not yet loaded, per branch, section and month.

    ``margin_overstated`` is the margin as known on the day of sale minus the actual margin.
    """
    outdated_spans = join_items_by_barcode(
        _build_outdated_cost_spans(data.prices, period), data.items
    )
    sales = daily_sales(data.movements.filter(period.covers("fecha")))
    units = col("units_sold")
    return (
        with_section(
            sales.join(
                explode_spans_to_days(outdated_spans, "fecha"), ["codigo", "fecha"]
            ),
            data.items,
        )
        .groupBy("sucursal", "id_seccion", month_start("fecha").alias("month_start"))
        .agg(
            count("*").alias("item_days"),
            F.sum(units).alias("units_sold"),
            sum_money(units * col("known_cost")).alias("cost_as_known"),
            sum_money(units * (col("unit_cost") - col("known_cost"))).alias(
                "margin_overstated"
            ),
        )
    )


def _build_outdated_cost_spans(prices: DataFrame, period: Period) -> DataFrame:
    """Return the spans in which a barcode's ``unit_cost`` differed from the ``known_cost`` loaded at the time.

    An entry applies to ``unit_cost`` from its effective date, and to ``known_cost`` once it has also been loaded.
    """
    entry = struct(PRICE_DAY, PRICE_ID, "costo")
    known_from = greatest(PRICE_DAY, to_date("fecha_carga"))
    running_window = Window.partitionBy("barras").orderBy("fecha")
    bitemporal_costs = (
        prices.filter((col(PRICE_DAY) <= lit(period.last)) & col("costo").isNotNull())
        .withColumn("fecha", explode(array_distinct(array(PRICE_DAY, known_from))))
        .groupBy("barras", "fecha")
        .agg(
            F.max(entry).alias("unit_cost"),
            F.max(when(col("fecha") == known_from, entry)).alias("known_cost"),
        )
        .withColumns(
            {
                name: F.max(name).over(running_window)["costo"]
                for name in ("unit_cost", "known_cost")
            }
        )
    )
    return changes_to_spans(bitemporal_costs, ["barras"], "fecha", period).filter(
        "unit_cost != known_cost"
    )
