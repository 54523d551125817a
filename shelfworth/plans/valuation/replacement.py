"""Stock valuation at replacement cost, and changes in stock value."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    last,
    last_day,
    lead,
    lit,
    max_by,
    transform,
    when,
)

from shelfworth.functions.amounts import MONEY, sum_money
from shelfworth.functions.days import month_start, month_starts
from shelfworth.operators.asof import asof_join
from shelfworth.operators.spans import (
    SPAN_COLUMNS,
    to_single_day_spans,
    intersect_spans,
    explode_spans_to_days,
    changes_to_spans,
)
from shelfworth.period import Period
from shelfworth.plans.core.items import with_section
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS, BRANCH_ITEM_DAY_KEYS
from shelfworth.plans.core.movements import daily_net_units
from shelfworth.plans.core.prices import (
    PRICE_DAY,
    item_cost_changes,
    item_costs,
    item_costs_during,
    with_unit_cost,
)
from shelfworth.plans.core.stock import (
    chain_stock,
    stock_levels,
    stock_levels_during,
    stock_as_of,
    stock_spans,
)
from shelfworth.sources.dataset import RetailData


def build_gapless_position(data: RetailData, period: Period) -> DataFrame:
    """Return exactly one row per branch, item and day with a known stock level and cost.

    ``holding_result`` is the stock multiplied by the cost change from that day to the next. Costs are read
    one day past the end of the period, so a row is identical in every period that contains it.
    """
    branch_item_window = Window.partitionBy(*BRANCH_ITEM_KEYS).orderBy("fecha")
    events = (
        stock_levels_during(data.stock, period)
        .join(
            daily_net_units(data.movements.filter(period.covers("fecha"))),
            BRANCH_ITEM_DAY_KEYS,
            "full",
        )
        .withColumn(
            "stock_units",
            last("stock_units", ignorenulls=True).over(branch_item_window),
        )
        .filter(col("stock_units").isNotNull())
    )
    stock = changes_to_spans(
        events, BRANCH_ITEM_KEYS, "fecha", period
    ).withColumnRenamed("fecha", "event_day")

    item_window = Window.partitionBy("codigo").orderBy("fecha")
    costs = item_costs_during(
        data, Period(period.first, period.last + timedelta(1))
    ).withColumns(
        {
            "step": lead("unit_cost").over(item_window) - col("unit_cost"),
            "step_eve": date_sub(lead("fecha").over(item_window), 1),
        }
    )
    spans = intersect_spans(
        stock,
        changes_to_spans(costs, ["codigo"], "fecha", period).drop("fecha"),
        ["codigo"],
    )

    day = col("fecha")
    holding_result = when(
        day == col("step_eve"), col("stock_units") * col("step")
    ).otherwise(0)
    return explode_spans_to_days(spans, "fecha").select(
        *BRANCH_ITEM_DAY_KEYS,
        coalesce(when(day == col("event_day"), col("net_units")), lit(0)).alias(
            "net_units"
        ),
        "stock_units",
        "unit_cost",
        holding_result.cast(MONEY).alias("holding_result"),
    )


def compute_overnight_results(data: RetailData, period: Period) -> DataFrame:
    """Compute ``holding_result`` as in ``build_gapless_position``, but only for the day before each cost change."""
    costs = item_costs_during(data, Period(period.first, period.last + timedelta(1)))
    changes = (
        item_cost_changes(costs)
        .filter("old_cost IS NOT NULL")
        .withColumn("fecha", date_sub("fecha", 1))
    )
    holdings = intersect_spans(
        stock_spans(data.stock, period),
        to_single_day_spans(changes, "fecha"),
        ["codigo"],
    )
    holding_result = col("stock_units") * (col("unit_cost") - col("old_cost"))
    return holdings.select(
        *BRANCH_ITEM_DAY_KEYS, holding_result.alias("holding_result")
    )


def compute_revaluations(data: RetailData) -> DataFrame:
    """Return each item cost change with the previous day's chain-wide stock and the resulting gain or loss."""
    changes = item_cost_changes(item_costs(data)).filter(col("old_cost").isNotNull())
    holdings = asof_join(
        changes, chain_stock(data.stock), ["codigo"], "fecha", strict=True
    )
    return holdings.fillna(0, ["units_held", "branches_holding"]).select(
        "codigo",
        "fecha",
        "old_cost",
        col("unit_cost").alias("new_cost"),
        "units_held",
        "branches_holding",
        (col("units_held") * (col("unit_cost") - col("old_cost")))
        .cast(MONEY)
        .alias("revaluation"),
    )


def get_month_end_stock(data: RetailData, period: Period) -> DataFrame:
    """Return ``stock_units`` and ``unit_cost`` (null if unknown) per branch, item and ``month_end`` in the period."""

    def snapshot_at_month_ends(changes: DataFrame, keys: list[str]) -> DataFrame:
        month_ends = transform(
            month_starts(*SPAN_COLUMNS), lambda start: last_day(start)
        )
        snapshots = changes_to_spans(changes, keys, "fecha", period).withColumn(
            "month_end", explode(month_ends)
        )
        return snapshots.filter(col("month_end") <= col("last_day")).drop(
            "fecha", *SPAN_COLUMNS
        )

    period_start = lit(period.first)
    stock = stock_levels(
        data.stock, period.last, last_day(greatest("fecha_stock", period_start))
    )
    costs = item_costs(data, period.last, last_day(greatest(PRICE_DAY, period_start)))
    return snapshot_at_month_ends(stock, BRANCH_ITEM_KEYS).join(
        snapshot_at_month_ends(costs, ["codigo"]), ["codigo", "month_end"], "left"
    )


def compute_section_values(data: RetailData, period: Period) -> DataFrame:
    """Aggregate month-end stock value by branch and section, with counts of uncosted and negative-stock items."""
    return (
        with_section(get_month_end_stock(data, period), data.items)
        .groupBy("month_end", "sucursal", "id_seccion")
        .agg(
            count("*").alias("item_count"),
            F.sum("stock_units").alias("stock_units"),
            sum_money(col("stock_units") * col("unit_cost")).alias("stock_value"),
            count_if(col("unit_cost").isNull()).alias("uncosted_items"),
            count_if(col("stock_units") < 0).alias("negative_items"),
        )
    )


def build_value_bridge(data: RetailData, months: Period) -> DataFrame:
    """Split each branch's monthly change in stock value into movements, holding result and an unexplained residual."""
    if months.first.day != 1 or (months.last + timedelta(1)).day != 1:
        raise ValueError("a value bridge covers whole months")
    branch_month_keys = ["sucursal", "month_start"]

    is_closing = col("month_start") <= col("month_end")
    balances = (
        get_month_end_stock(data, Period(months.eve, months.last))
        .groupBy("sucursal", "month_end")
        .agg(F.sum(col("stock_units") * col("unit_cost")).alias("value"))
        .withColumn(
            "month_start",
            explode(array(month_start("month_end"), date_add("month_end", 1))),
        )
        .groupBy(*branch_month_keys)
        .agg(
            F.sum(when(~is_closing, col("value"))).alias("opening_value"),
            F.sum(when(is_closing, col("value"))).alias("closing_value"),
        )
    )

    costs = item_costs_during(data, Period(months.eve, months.last))
    movement_values = (
        with_unit_cost(
            daily_net_units(data.movements.filter(months.covers("fecha"))), costs
        )
        .groupBy("sucursal", month_start("fecha").alias("month_start"))
        .agg(F.sum(col("net_units") * col("unit_cost")).alias("movement_value"))
    )
    holding_results = (
        compute_overnight_results(data, months.shifted(-1))
        .groupBy("sucursal", month_start(date_add("fecha", 1)).alias("month_start"))
        .agg(F.sum("holding_result").alias("holding_result"))
    )

    month_spine = explode(month_starts(lit(months.first), lit(months.last))).alias(
        "month_start"
    )
    bridge = data.branches.select("sucursal", month_spine)
    for component_df in (balances, movement_values, holding_results):
        bridge = bridge.join(component_df, branch_month_keys, "left")
    component_columns = ["opening_value", "movement_value", "holding_result"]
    unexplained = (
        col("closing_value")
        - col("opening_value")
        - col("movement_value")
        - col("holding_result")
    )
    return bridge.withColumns(
        {
            name: coalesce(name, lit(0)).cast(MONEY)
            for name in (*component_columns, "closing_value")
        }
    ).select(
        *branch_month_keys,
        *component_columns,
        unexplained.alias("unexplained"),
        "closing_value",
    )


def find_stale_costs(data: RetailData, day: date, max_age_days: int = 60) -> DataFrame:
    """Return items in stock on ``day`` whose cost is unchanged for over ``max_age_days``, with their stock value."""
    stale_costs = (
        item_cost_changes(item_costs(data, day))
        .groupBy("codigo")
        .agg(
            max_by("unit_cost", "fecha").alias("unit_cost"),
            F.max("fecha").alias("unchanged_since"),
        )
        .withColumn("age_days", datediff(lit(day), "unchanged_since"))
        .filter(col("age_days") > max_age_days)
    )
    stock_by_item = (
        stock_as_of(data.stock, day).filter("stock_units > 0").groupBy("codigo")
    )
    return stale_costs.join(
        stock_by_item.agg(F.sum("stock_units").alias("stock_units")), "codigo"
    ).withColumn("stock_value", (col("stock_units") * col("unit_cost")).cast(MONEY))
