"""Shelf price analysis: markup erosion and promotion detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    date_sub,
    datediff,
    lag,
    lead,
    lit,
    when,
)

from shelfworth.functions.amounts import MONEY, safe_divide, total
from shelfworth.operators.histograms import with_median
from shelfworth.operators.spans import (
    to_single_day_spans,
    intersect_spans,
    span_days,
    changes_to_spans,
)
from shelfworth.period import Period
from shelfworth.plans.core.movements import (
    filter_complete_keys,
    sales_with_bulk_units,
    item_code,
)
from shelfworth.plans.core.prices import has_plausible_markup, forward_fill_item_prices
from shelfworth.sources.dataset import RetailData


def find_eroded_markups(
    data: RetailData,
    history: Period,
    min_erosion_percent: int = 5,
    sales_days: int = 28,
) -> DataFrame:
    """Return items whose markup at the end of ``history`` is below their usual markup, with a price that restores it.

    The usual markup is the day-weighted median over ``history``, as a whole percentage of cost.
    ``margin_forgone`` is the price gap times the units sold in the last ``sales_days`` days.
    ``is_doubtful`` flags markups so low that the price or cost may be a data entry error.
    """
    cost = col("costo")
    price = col("precio_minorista")
    usual_percent = col("usual_percent")
    spans = (
        changes_to_spans(
            forward_fill_item_prices(data, history.last), ["codigo"], "fecha", history
        )
        .filter((cost > 0) & price.isNotNull())
        .withColumns(
            {
                "current_percent": call_function("div", price * 100, cost),
                "days": span_days(),
            }
        )
    )
    eroded_items = with_median(
        spans, "usual_percent", ["codigo"], "current_percent", "days"
    ).filter(
        (col("last_day") == lit(history.last))
        & (col("current_percent") * 100 <= usual_percent * (100 - min_erosion_percent))
    )
    sales_period = Period.ending(history.last, sales_days)
    sales = sales_with_bulk_units(
        filter_complete_keys(data.movements).filter(sales_period.covers("fecha")),
        item_code(),
    )
    proposed_price = F.round(cost * usual_percent / 100, 2).cast(MONEY)
    return (
        eroded_items.join(sales, "codigo", "left")
        .fillna(0, ["units_sold", "bulk_units"])
        .select(
            *(
                "codigo",
                "costo",
                "precio_minorista",
                "current_percent",
                "usual_percent",
            ),
            proposed_price.alias("proposed_price"),
            "units_sold",
            ((proposed_price - price) * col("units_sold"))
            .cast(MONEY)
            .alias("margin_forgone"),
            "bulk_units",
            (~has_plausible_markup()).alias("is_doubtful"),
        )
    )


def detect_promotions(
    data: RetailData,
    period: Period,
    min_cut_percent: int = 5,
    max_days: int = 21,
    baseline_days: int = 28,
) -> DataFrame:
    """Return temporary retail price cuts with their ``lift``, the ratio of promotion to baseline daily sales.

    A cut is temporary if the next price change is an increase within ``max_days``. The promotion and the
    preceding ``baseline_days`` must fall within ``period``. All sales are included, net of voids; ``bulk_units``
    counts units from unusually large lines. ``is_doubtful`` flags cuts so deep that they may be data entry errors.
    """
    item_window = Window.partitionBy("codigo").orderBy("fecha")
    price = col("precio_minorista")
    promotions = (
        forward_fill_item_prices(data, period.last)
        .withColumn("regular_price", lag(price).over(item_window))
        .filter(~price.eqNullSafe(col("regular_price")))
        .select(
            "codigo",
            col("fecha").alias("start_day"),
            datediff(lead("fecha").over(item_window), "fecha").alias("days"),
            "regular_price",
            price.alias("promotion_price"),
            has_plausible_markup().eqNullSafe(False).alias("is_doubtful"),
            (lead(price).over(item_window) > price).alias("is_undone"),
        )
        .filter(
            col("promotion_price") * 100
            <= col("regular_price") * (100 - min_cut_percent)
        )
        .filter(col("is_undone") & (col("days") <= max_days))
        .filter(date_sub("start_day", baseline_days) >= lit(period.first))
        .drop("is_undone")
    )
    analysis_spans = promotions.withColumns(
        {
            "first_day": date_sub("start_day", baseline_days),
            "last_day": date_add("start_day", col("days") - 1),
        }
    )
    sales = sales_with_bulk_units(
        filter_complete_keys(data.movements).filter(period.covers("fecha")),
        item_code(),
        "fecha",
    )
    is_baseline = col("fecha") < col("start_day")
    units = col("units_sold")
    units_before = when(is_baseline, units)
    units_during = when(~is_baseline, units)
    metrics = {
        "units_before": units_before,
        "units_during": units_during,
        "bulk_units": col("bulk_units"),
    }
    return (
        intersect_spans(analysis_spans, to_single_day_spans(sales, "fecha"), ["codigo"])
        .unionByName(promotions, allowMissingColumns=True)
        .groupBy(*promotions.columns)
        .agg(*(total(metric).alias(name) for name, metric in metrics.items()))
        .withColumn(
            "lift",
            safe_divide(
                col("units_during") * baseline_days, col("units_before") * col("days")
            ),
        )
    )
