"""Inter-branch transfers: reconciliation, goods in transit and rebalancing proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    explode,
    last_day,
    lit,
    when,
)

from shelfworth.functions.amounts import sum_money, clamp_non_negative, total
from shelfworth.functions.days import month_starts
from shelfworth.operators.joins import join_lookup
from shelfworth.operators.matching import match_in_order
from shelfworth.period import Period
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.plans.core.movements import (
    TRANSFER_IN,
    TRANSFER_OUT,
    deduplicate_lines,
    is_movement_type,
    item_code,
    quantity,
    units_sold_by,
)
from shelfworth.plans.core.prices import item_costs, with_unit_cost
from shelfworth.plans.core.stock import stock_as_of
from shelfworth.sources.dataset import RetailData

TRANSFER_KEY = ["id_remito", "codigo_articulo"]


def reconcile_transfers(movements: DataFrame) -> DataFrame:
    """Compare the outbound and inbound legs of each transfer note and item, and assign a match ``status``."""
    is_outbound = is_movement_type(TRANSFER_OUT)
    is_inbound = is_movement_type(TRANSFER_IN)
    units_sent, units_received = (
        total(when(leg_filter, quantity())) for leg_filter in (is_outbound, is_inbound)
    )
    sent_day = F.min(when(is_outbound, col("fecha")))
    received_day = F.max(when(is_inbound, col("fecha")))
    status = (
        when(~bool_or(is_inbound), "not_received")
        .when(~bool_or(is_outbound), "not_sent")
        .when(units_sent != units_received, "quantity_differs")
        .otherwise("matched")
    )
    return (
        _get_transfer_legs(movements)
        .groupBy(*TRANSFER_KEY)
        .agg(
            F.min(when(is_outbound, col("sucursal"))).alias("from_branch"),
            F.max(when(is_inbound, col("sucursal"))).alias("to_branch"),
            sent_day.alias("sent_day"),
            received_day.alias("received_day"),
            units_sent.alias("units_sent"),
            units_received.alias("units_received"),
            datediff(received_day, sent_day).alias("transit_days"),
            status.alias("status"),
        )
    )


def compute_month_end_transit(data: RetailData, period: Period) -> DataFrame:
    """Compute goods in transit per month end and sending branch, valued at their cost on the shipping date.

    These goods are in no branch's stock, so the sum over branches understates the chain's stock by this value. A
    transfer is open until its last receipt; its in-transit quantity is units sent minus units received by month end.
    ``unreceived_value`` is the portion from transfers that still have no receipt.
    """
    month_end = col("month_end")
    net_outbound_units = when(is_movement_type(TRANSFER_OUT), quantity()).otherwise(
        -quantity()
    )
    in_transit = (
        reconcile_transfers(data.movements)
        .withColumn(
            "month_end", explode(month_starts(lit(period.first), lit(period.last)))
        )
        .withColumn("month_end", last_day(month_end))
        .filter(month_end.between(col("sent_day"), lit(period.last)))
        .withColumn("is_unreceived", col("status") == "not_received")
        .filter(col("is_unreceived") | (col("received_day") > month_end))
        .transform(join_lookup, _get_transfer_legs(data.movements), TRANSFER_KEY)
        .filter(col("fecha") <= month_end)
        .groupBy(*TRANSFER_KEY, month_end, "from_branch", "sent_day", "is_unreceived")
        .agg(F.sum(net_outbound_units).alias("units"))
        .filter("units > 0")
        .groupBy(
            month_end,
            "from_branch",
            item_code(),
            col("sent_day").alias("fecha"),
            "is_unreceived",
        )
        .agg(count("*").alias("transfers"), F.sum("units").alias("units"))
    )
    transit_value = col("units") * col("unit_cost")
    return (
        with_unit_cost(in_transit, item_costs(data, period.last))
        .groupBy(month_end, "from_branch")
        .agg(
            F.sum("transfers").alias("transfers"),
            F.sum("units").alias("units"),
            sum_money(transit_value).alias("transit_value"),
            sum_money(when(col("is_unreceived"), transit_value)).alias(
                "unreceived_value"
            ),
        )
    )


def propose_transfers(
    data: RetailData, lookback: Period, reserve_factor: int = 3
) -> DataFrame:
    """Propose transfers to branches whose stock at the end of ``lookback`` is below their sales in that period.

    A branch's surplus is its stock above ``reserve_factor`` times its own sales. Supply and demand
    are matched in branch code order.
    """
    sales = units_sold_by(
        data.movements.filter(lookback.covers("fecha")), "sucursal", item_code()
    )
    stock_units = clamp_non_negative("stock_units")
    units_sold = clamp_non_negative("units_sold")
    surplus = clamp_non_negative(
        stock_units - units_sold * reserve_factor
    ) - clamp_non_negative(units_sold - stock_units)
    balances = (
        stock_as_of(data.stock, lookback.last)
        .join(sales, BRANCH_ITEM_KEYS, "left")
        .select(*BRANCH_ITEM_KEYS, surplus.alias("units"))
    )
    return (
        match_in_order(balances, ["codigo"], "sucursal", "units")
        .filter("supply IS NOT NULL AND demand IS NOT NULL")
        .selectExpr(
            "codigo",
            "supply.sucursal AS from_branch",
            "demand.sucursal AS to_branch",
            "units",
        )
    )


def _get_transfer_legs(movements: DataFrame) -> DataFrame:
    legs = movements.filter(
        col("tipo_movimiento").isin(TRANSFER_OUT, TRANSFER_IN)
    ).filter("id_remito IS NOT NULL AND codigo_articulo IS NOT NULL")
    return deduplicate_lines(
        legs,
        *TRANSFER_KEY,
        "tipo_movimiento",
        "sucursal",
        "fecha",
        "cantidad_movimiento",
    )
