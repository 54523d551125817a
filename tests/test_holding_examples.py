"""Tests for the holding result rules against hand-calculated examples for January 2-4."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import SparkSession

from shelfworth.operators.bags import COPIES_PER_CHUNK
from shelfworth.period import Period
from shelfworth.plans.core.prices import get_effective_prices
from shelfworth.plans.holding.coverage import find_missing_days
from shelfworth.plans.holding.result import build_holding_rows
from shelfworth.plans.valuation.audit import audit_holding_results
from tests.cases import run_cases_concurrently
from tests.tables import (
    to_multiset,
    item,
    jan,
    movement,
    price,
    make_retail_data,
    snapshot,
)

DAYS = Period(jan(2), jan(4))

# One item that sells five units on the 2nd and whose cost rises from 10 to 12 on the 3rd.
BASE_TABLES = {
    "branches": [{"sucursal": "01"}],
    "items": [item(1, "B1")],
    "prices": [price("B1", jan(1), 10), price("B1", jan(3), 12)],
    "stock": [snapshot(1, jan(1), 100), snapshot(1, jan(2), 95)],
    "movements": [movement(1, jan(2), 5)],
}
RESTOCKED = {"movements": [*BASE_TABLES["movements"], movement(1, jan(3), 3, "1")]}
RECOUNTED = {"stock": [*BASE_TABLES["stock"], snapshot(1, jan(3), 98)]}
UNMOVED = {"movements": [], "stock": [snapshot(1, jan(1), 100)]}
CORRECTED = {"prices": [*BASE_TABLES["prices"], price("B1", jan(3), 13)]}

# Expected row layout: (item, day, net movement, stock, cost, previous cost, holding result).
EXAMPLES = {
    "stock held through a rise gains": (
        {},
        [
            (1, 2, -5, 95, 10, 10, 190),
            (1, 3, 0, 95, 12, 10, 0),
            (1, 4, 0, 95, 12, 10, 0),
        ],
    ),
    "a day that moves and is repriced takes its own stock": (
        RESTOCKED | RECOUNTED,
        [
            (1, 2, -5, 95, 10, 10, 190),
            (1, 3, 3, 98, 12, 10, 0),
            (1, 4, 0, 98, 12, 10, 0),
        ],
    ),
    "a day that moves without a snapshot has no row": (
        RESTOCKED,
        [(1, 2, -5, 95, 10, 10, 190), (1, 4, 0, 95, 12, 10, 0)],
    ),
    "a count on a day without movement shows from the next day": (
        RECOUNTED,
        [
            (1, 2, -5, 95, 10, 10, 190),
            (1, 3, 0, 95, 12, 10, 0),
            (1, 4, 0, 98, 12, 10, 0),
        ],
    ),
    "the last entry closes its day but all are carried forward": (
        CORRECTED,
        [
            (1, 2, -5, 95, 10, 10, 95),
            (1, 3, 0, 95, 13, 12, 190),
            (1, 4, 0, 95, 12, 10, 95),
            (1, 4, 0, 95, 13, 12, 0),
        ],
    ),
    "a repricing belongs to the item that moved under a shared barcode": (
        RESTOCKED
        | {
            "items": [item(1, "B1"), item(2, "B1")],
            "stock": [*RECOUNTED["stock"], snapshot(2, jan(1), 7)],
        },
        [
            (1, 2, -5, 95, 10, 10, 190),
            (1, 3, 3, 98, 12, 10, 0),
            (1, 4, 0, 98, 12, 10, 0),
        ]
        + [(2, 2, 0, 7, 10, 10, 14), (2, 4, 0, 7, 12, 10, 0)],
    ),
    "a linked barcode prices nothing": ({"items": [item(1, "B1", enganchado="1")]}, []),
    "an item without a barcode has no rows": ({"items": [item(1, None)]}, []),
    "an unreadable sign still counts as a movement": (
        {"movements": [movement(1, jan(2), 5, "x")]},
        [
            (1, 2, None, 95, 10, 10, 190),
            (1, 3, 0, 95, 12, 10, 0),
            (1, 4, 0, 95, 12, 10, 0),
        ],
    ),
    "an unknown stock gives an unknown result": (
        {"stock": [snapshot(1, jan(2), None)]},
        [
            (1, 2, -5, None, 10, 10, None),
            (1, 3, 0, None, 12, 10, 0),
            (1, 4, 0, None, 12, 10, 0),
        ],
    ),
    "two barcodes follow each other every day": (
        UNMOVED
        | {
            "items": [item(1, "B1"), item(1, "B2")],
            "prices": [
                price("B1", jan(1), 10),
                price("B2", date(2023, 12, 30), 15),
                price("B2", jan(1), 20),
            ],
        },
        [
            row
            for day in (2, 3, 4)
            for row in [(1, day, 0, 100, 10, 10, 500), (1, day, 0, 100, 20, 15, 0)]
        ],
    ),
    "repeats multiply on quiet days only and earn once": (
        UNMOVED | {"stock": [snapshot(1, jan(1), 100)] * (COPIES_PER_CHUNK + 2)},
        [(1, 2, 0, 100, 10, 10, 200), (1, 3, 0, 100, 12, 10, 0)]
        + [(1, 2, 0, 100, 10, 10, 0)] * (COPIES_PER_CHUNK + 1)
        + [(1, 4, 0, 100, 12, 10, 0)] * (COPIES_PER_CHUNK + 2),
    ),
}


@pytest.fixture(scope="module")
def computed(request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory):
    data_dirs = {rule: tmp_path_factory.mktemp("example") for rule in EXAMPLES}
    value_columns = [
        "movimientos_agrupados",
        "total_unidades",
        "costo_unitario",
        "costo_anterior",
        "resultado_por_tenencia",
    ]

    def run_example(spark: SparkSession, rule: str) -> Counter:
        overrides, _ = EXAMPLES[rule]
        holding_df = build_holding_rows(
            make_retail_data(spark, data_dirs[rule], **BASE_TABLES | overrides), DAYS
        )
        return to_multiset(
            holding_df.selectExpr("codigo", "day(fecha_stock)", *value_columns)
        )

    yield from run_cases_concurrently(request, run_example)


@pytest.mark.parametrize("rule", EXAMPLES)
def test_holding_rows(computed, rule):
    _, expected = EXAMPLES[rule]
    assert computed(rule=rule) == Counter(expected)


def test_missing_day_is_reported_with_reason(spark, tmp_path):
    data = make_retail_data(spark, tmp_path, **BASE_TABLES | RESTOCKED)
    assert find_missing_days(data, "01", DAYS).collect() == [
        (1, "B1", jan(3), "no_same_day_stock")
    ]


def test_audit_reports_mismatches_between_booked_and_actual_results(spark, tmp_path):
    findings_df = audit_holding_results(
        make_retail_data(spark, tmp_path, **BASE_TABLES | CORRECTED), DAYS
    )
    assert set(
        to_multiset(
            findings_df.select("finding", "item_days", "booked_result", "actual_result")
        )
    ) == {
        ("misstated", 1, 95, 285),
        ("phantom", 2, 285, 0),
    }


@pytest.mark.parametrize(("closing_only", "costs"), [(False, [12, 13]), (True, [13])])
def test_effective_prices_come_from_latest_prior_date(
    spark, tmp_path, closing_only, costs
):
    prices_df = get_effective_prices(
        make_retail_data(spark, tmp_path, **BASE_TABLES | CORRECTED), DAYS, closing_only
    )
    expected = [(jan(2), 10), (jan(3), 10), *[(jan(4), cost) for cost in costs]]
    assert to_multiset(prices_df.select("fecha", "costo")) == Counter(expected)
