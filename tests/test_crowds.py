"""Skew handling in full runs: a non-skewed item uses one task and a skewed item uses several, with identical results."""

from __future__ import annotations

import pytest
from shelfworth.period import Period
from shelfworth.plans.holding.result import build_holding_rows
from tests.tables import to_multiset, item, jan, price, make_retail_data, snapshot

DAYS = Period(jan(1), jan(3))


def test_prices_with_null_dates_set_previous_cost_but_produce_no_rows(spark, tmp_path):
    prices = [price("A", None, 7), price("A", None, 8), price("A", jan(2), 9)]
    data = make_retail_data(
        spark,
        tmp_path,
        items=[item(1, "A")],
        prices=prices,
        stock=[snapshot(1, DAYS.eve, 5)],
    )
    holding_df = build_holding_rows(data, DAYS, gathered=True).select(
        "fecha_stock", "costo_unitario", "costo_anterior"
    )
    assert to_multiset(holding_df) == {(jan(2), 9, 8): 1, (jan(3), 9, 8): 1}
