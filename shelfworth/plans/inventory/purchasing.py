"""Plan forward purchases ahead of cost increases announced by suppliers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, floor, least, lit, max_by, struct

from shelfworth.functions.amounts import MONEY, clamp_non_negative
from shelfworth.operators.running import with_running_total
from shelfworth.period import Period
from shelfworth.plans.core.branches import branch_lookup
from shelfworth.plans.core.items import join_items_by_barcode
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.plans.core.movements import item_code, units_sold_by
from shelfworth.plans.core.prices import PRICE_DAY, item_costs_as_of
from shelfworth.plans.core.stock import stock_as_of
from shelfworth.plans.loading.price_lists import LINE_KEY, parse_price_lists
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import materialize, working_folder


def build_purchase_plan(
    data: RetailData, lookback: Period, budget_share: Decimal
) -> DataFrame:
    """Plan each branch's purchases as of the end of ``lookback``, before announced costs take effect.

    An item's shortfall is the units the branch sold in that period minus its stock. The budget is ``budget_share`` of
    the cost of all such shortfalls. It is allocated to the largest relative cost increases first, which give the best
    return on spend, until it no longer covers an item's full shortfall; ``place`` is the rank in that order.
    """
    day = lookback.last
    unit_cost = col("unit_cost")
    needed_units = col("needed_units")
    announced_costs = (
        parse_price_lists(data.price_lists)
        .filter((col("status") == "ok") & (col(PRICE_DAY) > lit(day)))
        .groupBy("barras")
        .agg(max_by("costo", struct(PRICE_DAY, *LINE_KEY)).alias("announced_cost"))
    )
    cost_changes = item_costs_as_of(data, day).join(
        join_items_by_barcode(announced_costs, data.items), "codigo"
    )
    shortfalls = (
        units_sold_by(
            data.movements.filter(lookback.covers("fecha")), "sucursal", item_code()
        )
        .join(branch_lookup(data.branches), "sucursal", "left_semi")
        .join(stock_as_of(data.stock, day), BRANCH_ITEM_KEYS, "left")
        .select(
            *BRANCH_ITEM_KEYS,
            (col("units_sold") - clamp_non_negative("stock_units")).alias(
                "needed_units"
            ),
        )
        .filter(needed_units > 0)
        .join(
            cost_changes.filter((unit_cost > 0) & (col("announced_cost") > unit_cost)),
            "codigo",
        )
        .withColumn("outlay", (needed_units * unit_cost).cast(MONEY))
    )
    cost_ratio_desc = [
        digits.desc() for digits in _quotient_digits("announced_cost", "unit_cost")
    ]
    with working_folder(data.spark) as scratch_dir:
        ranked = with_running_total(
            materialize(shortfalls, scratch_dir),
            ["sucursal"],
            [*cost_ratio_desc, "codigo"],
            "outlay",
        )
    remaining_budget = (
        floor(col("group_total") * lit(budget_share), 2)
        - col("running_total")
        + col("outlay")
    )
    order_units = least(
        needed_units,
        call_function("div", clamp_non_negative(remaining_budget), unit_cost),
    )
    expected_gain = (order_units * (col("announced_cost") - unit_cost)).cast(MONEY)
    detail_columns = "unit_cost", "announced_cost", "needed_units", "place"
    return ranked.select(
        *BRANCH_ITEM_KEYS,
        *detail_columns,
        order_units.alias("order_units"),
        expected_gain.alias("expected_gain"),
    )


def _quotient_digits(numerator: str, denominator: str) -> list[Column]:
    """Divide two prices by long division to 24 decimal places, enough to distinguish any two unequal price ratios."""
    remainder, divisor = (
        (col(name) * 100).cast("bigint") for name in (numerator, denominator)
    )
    digits = []
    for _ in range(5):
        digits.append(call_function("div", remainder, divisor))
        remainder = remainder % divisor * 10**6
    return digits
