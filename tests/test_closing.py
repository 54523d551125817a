"""Tests for month-end close, archiving of closed periods, and purchase planning."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfworth.period import Period
from shelfworth.plans.holding.closing import close_months
from shelfworth.plans.inventory.purchasing import build_purchase_plan
from shelfworth.sources.tables import Table
from tests.tables import (
    to_multiset,
    item,
    jan,
    movement,
    price,
    make_retail_data,
    snapshot,
)
from tests.watching import list_data_files

FEBRUARY = Period(date(2024, 2, 1), date(2024, 2, 29))
WEEK = Period(date(2024, 1, 29), date(2024, 2, 4))


def stop(*arguments) -> None:
    raise InterruptedError


def test_late_price_posts_adjustment_and_resumed_close_is_idempotent(
    spark, tmp_path, database, monkeypatch
):
    # Five units gain 2 each in January. A cost decrease of 1, also effective in January, arrives after that month's close.
    late_price = price("A", jan(20), 11, fecha_carga=datetime(2024, 2, 9))
    data = make_retail_data(
        spark,
        tmp_path,
        branches=[{"sucursal": "01"}],
        items=[item(1, "A")],
        prices=[price("A", jan(1), 10), price("A", jan(9), 12), late_price],
        stock=[snapshot(1, jan(1), 5)],
    )
    close_period = Period(jan(1), FEBRUARY.last)
    close_months(data, Period(jan(1), jan(31)), f"{database}.journal")
    january_files = list_data_files(spark, database)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Table, "append", stop)
        close_months(data, close_period, f"{database}.journal")

    assert to_multiset(
        close_months(data, close_period, f"{database}.journal").read()
    ) == {
        (jan(1), "01", None, jan(1), "inventory", 10, 0): 1,
        (jan(1), "01", None, jan(1), "holding_result", 0, 10): 1,
        (FEBRUARY.first, "01", None, jan(1), "inventory", 0, 5): 1,
        (FEBRUARY.first, "01", None, jan(1), "holding_result", 5, 0): 1,
    }
    files = list_data_files(spark, database)
    close_months(data, close_period, f"{database}.journal")
    assert january_files < files == list_data_files(spark, database)


def test_purchase_plan_allocates_budget_to_largest_cost_increases_first(
    spark, tmp_path
):
    # Synthetic supplier price list. Each item needs 10 units at a unit cost of 10, so the 50% budget is 150.
    lines = [
        "barras|fecha_vigencia_desde|costo",
        "A|2024-02-05|11",
        "B|2024-02-05|15",
        "C|2024-02-05|11",
    ]
    data = make_retail_data(
        spark,
        tmp_path,
        branches=[{"sucursal": "01"}],
        items=[item(code, barcode) for code, barcode in enumerate("ABC", 1)],
        prices=[price(barcode, jan(1), 10) for barcode in "ABC"],
        movements=[
            movement(1, jan(20), 13),
            movement(2, jan(20), 10),
            movement(3, jan(20), 10),
        ],
        stock=[snapshot(1, jan(20), 3)],
        price_lists=[
            {"archivo": "a", "nro_linea": line_no, "linea": line}
            for line_no, line in enumerate(lines)
        ],
    )
    plan_df = build_purchase_plan(data, Period(jan(1), jan(31)), Decimal("0.5"))
    assert sorted(
        plan_df.select("place", "codigo", "order_units", "expected_gain").collect()
    ) == [
        (1, 2, 10, 50),
        (2, 1, 5, 5),
        (3, 3, 0, 0),
    ]
