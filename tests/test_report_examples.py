"""Test the reports against hand-calculated examples."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfworth.period import Period
from shelfworth.plans.inventory.availability import compute_reorder_levels
from shelfworth.plans.inventory.phantoms import detect_phantom_stock
from shelfworth.plans.inventory.shrinkage import compute_section_shrinkage
from shelfworth.plans.inventory.transfers import compute_month_end_transit
from shelfworth.plans.pricing.shelf import find_eroded_markups, detect_promotions
from shelfworth.plans.quality.families import impute_costs_from_family
from shelfworth.plans.valuation.distortions import (
    find_sales_at_outdated_cost,
    compute_spike_residuals,
)
from shelfworth.plans.valuation.historical import (
    aggregate_by_age_band,
    compute_lifo_layers,
)
from shelfworth.plans.valuation.trading import (
    decompose_margin_changes,
    compute_writedowns,
)
from tests.tables import (
    to_multiset,
    item,
    jan,
    movement,
    price,
    make_retail_data,
    snapshot,
)
from tests.watching import watching_writes

FEBRUARY = Period(date(2024, 2, 1), date(2024, 2, 29))
TWO_MONTHS = Period(jan(1), FEBRUARY.last)


def test_margin_change_is_decomposed_by_driver(spark, tmp_path):
    # Item 1 goes from 10 units at a unit margin of 15 - 10 to 8 units at 18 - 12. Item 2 is new and adds 4.
    data = make_retail_data(
        spark,
        tmp_path,
        branches=[{"sucursal": "01", "canal": "MINORISTA"}],
        items=[item(1, "A"), item(2, "B")],
        prices=[
            price("A", jan(1), 10, precio_minorista=15),
            price("A", FEBRUARY.first, 12, precio_minorista=18),
            price("B", jan(1), 1, precio_minorista=3),
        ],
        movements=[
            movement(1, jan(9), 10),
            movement(1, FEBRUARY.last, 8),
            movement(2, FEBRUARY.first, 2),
        ],
    )
    assert decompose_margin_changes(data, TWO_MONTHS).collect() == [
        ("01", None, FEBRUARY.first, 50, -10, 24, -16, 4, 52)
    ]


def test_units_sold_during_cost_spike_leave_residual_gain(spark, tmp_path):
    data = make_retail_data(
        spark,
        tmp_path,
        items=[item(1, "A")],
        prices=[
            price("A", jan(1), 10),
            price("A", jan(5), 100),
            price("A", jan(7), 10),
        ],
        stock=[
            snapshot(1, jan(1), 8),
            snapshot(1, jan(6), 5),
            snapshot(1, jan(2), 2, sucursal="02"),
        ],
    )
    assert compute_spike_residuals(data).collect() == [
        (1, jan(5), jan(7), 90, 10, 7, 900, 270)
    ]


def test_outdated_cost_affects_only_sales_between_effective_and_load_dates(
    spark, tmp_path
):
    data = make_retail_data(
        spark,
        tmp_path,
        items=[item(1, "A")],
        prices=[
            price("A", jan(1), 10, fecha_carga=datetime(2023, 12, 30)),
            price("A", jan(5), 13, fecha_carga=datetime(2024, 1, 7, 9)),
        ],
        movements=[movement(1, jan(day), 2) for day in range(4, 9)],
    )
    assert find_sales_at_outdated_cost(data, TWO_MONTHS).collect() == [
        ("01", None, jan(1), 2, 4, 40, 12)
    ]


def test_stock_aging_allocates_units_to_latest_purchases(spark, tmp_path):
    data = make_retail_data(
        spark,
        tmp_path,
        items=[item(1, "A")],
        prices=[price("A", jan(1), 10), price("A", jan(20), 12)],
        movements=[
            movement(1, jan(day), 4, "1", tipo_movimiento="COMPRA") for day in (1, 25)
        ],
        stock=[snapshot(1, jan(31), 9)],
    )
    bands_df = aggregate_by_age_band(data, jan(31)).select(
        "min_age_days", "stock_units", "purchase_value", "unrealized_gain"
    )
    assert set(to_multiset(bands_df)) == {
        (0, 4, 48, 0),
        (30, 4, 40, 8),
        (None, 1, 0, 0),
    }


def test_transfers_are_in_transit_at_each_month_end_until_received(spark, tmp_path):
    def make_shipment(delivery_note_id: int, day: date, units: int) -> dict:
        return movement(
            1, day, units, tipo_movimiento="ENVIO", id_remito=delivery_note_id
        )

    def make_receipt(delivery_note_id: int, day: date, units: int) -> dict:
        return movement(
            1,
            day,
            units,
            "1",
            tipo_movimiento="RECEPCION",
            id_remito=delivery_note_id,
            sucursal="02",
        )

    same_month = [make_shipment(1, jan(30), 1), make_receipt(1, jan(31), 1)]
    cross_month = [make_shipment(2, jan(31), 2), make_receipt(2, FEBRUARY.first, 2)]
    tables = {"items": [item(1, "A")], "prices": [price("A", jan(1), 10)]}
    data = make_retail_data(
        spark,
        tmp_path,
        movements=[*same_month, *cross_month, make_shipment(3, jan(10), 4)],
        **tables,
    )

    assert set(to_multiset(compute_month_end_transit(data, TWO_MONTHS))) == {
        (jan(31), "01", 2, 6, 60, 40),
        (FEBRUARY.last, "01", 1, 4, 40, 40),
    }


def test_sales_gap_flags_phantom_stock_unless_slow_moving_or_out_of_stock(
    spark, tmp_path
):
    selling_days = {
        1: range(1, 31),
        2: range(1, 20),
        3: range(1, 20),
        4: range(1, 26, 6),
    }
    data = make_retail_data(
        spark,
        tmp_path,
        movements=[
            movement(code, jan(day), 1)
            for code, days in selling_days.items()
            for day in days
        ],
        stock=[
            *(snapshot(code, jan(1), 9) for code in selling_days),
            snapshot(3, jan(19), 0),
            snapshot(3, jan(30), 9),
        ],
    )
    (flagged_row,) = detect_phantom_stock(data, Period(jan(1), jan(31))).collect()
    assert (flagged_row.codigo, flagged_row.silent_days, flagged_row.selling_share) == (
        2,
        11,
        0.95,
    )
    assert flagged_row.chance == pytest.approx(0.05**11, rel=1e-9, abs=0)


def test_partial_receipt_leaves_only_remainder_in_transit(spark, tmp_path):
    receipt = {
        "sign": "1",
        "tipo_movimiento": "RECEPCION",
        "id_remito": 1,
        "sucursal": "02",
    }
    movements = [movement(1, jan(29), 10, tipo_movimiento="ENVIO", id_remito=1)]
    movements += [
        movement(1, jan(30), 6, **receipt),
        movement(1, date(2024, 2, 2), 4, **receipt),
    ]
    data = make_retail_data(
        spark,
        tmp_path,
        movements=movements,
        items=[item(1, "A")],
        prices=[price("A", jan(1), 10)],
    )
    assert compute_month_end_transit(data, TWO_MONTHS).collect() == [
        (jan(31), "01", 1, 4, 40, 0)
    ]


def test_extreme_price_cuts_are_flagged_in_writedowns_and_eroded_markups(
    spark, tmp_path
):
    # Both items start at cost 100 and retail price 150. Item 1's latest entry repeats the cost with no retail price.
    data = make_retail_data(
        spark,
        tmp_path,
        branches=[{"sucursal": "01", "canal": "MINORISTA"}],
        items=[item(1, "A"), item(2, "B")],
        prices=[
            *(price(barcode, jan(1), 100, precio_minorista=150) for barcode in "AB"),
            price("A", jan(25), None, precio_minorista=60),
            price("A", jan(26), 100),
            price("B", jan(25), 100, precio_minorista=40),
        ],
        stock=[snapshot(1, jan(1), 10), snapshot(2, jan(1), 10)],
        movements=[movement(2, jan(30), 120)],
    )
    assert set(to_multiset(compute_writedowns(data, jan(31), Decimal("0.05")))) == {
        ("01", 1, 10, 100, 57, 430, False),
        ("01", 2, 10, 100, 38, 620, True),
    }
    assert set(to_multiset(find_eroded_markups(data, Period(jan(1), jan(31))))) == {
        (1, 100, 60, 60, 150, 150, 0, 0, 0, False),
        (2, 100, 40, 40, 150, 150, 120, 13_200, 120, True),
    }


def test_reorder_levels_include_bulk_sales_and_average_over_branch_open_days(
    spark, tmp_path
):
    full_month_sales = [movement(1, jan(day), 120) for day in range(1, 32)]
    new_branch_sales = [
        movement(1, jan(day), 30, sucursal="07") for day in range(22, 32)
    ]
    data = make_retail_data(
        spark,
        tmp_path,
        movements=full_month_sales + new_branch_sales,
        stock=[snapshot(1, jan(31), 40)],
    )
    assert set(to_multiset(compute_reorder_levels(data, Period(jan(1), jan(31))))) == {
        ("01", 1, 120, 0, 3720, 840, 40, 800),
        ("07", 1, 30, 0, 0, 210, None, 210),
    }


def test_phantom_stock_detection_counts_bulk_sales_as_activity(spark, tmp_path):
    sales = [
        movement(code, jan(day), units)
        for day in range(1, 31)
        for code, units in ((1, 90 + day), (2, 1))
    ]
    data = make_retail_data(
        spark, tmp_path, movements=sales, stock=[snapshot(1, jan(1), 9)]
    )
    assert detect_phantom_stock(data, Period(jan(1), jan(30))).collect() == []


def test_promotion_lift_is_two_when_sales_double_net_of_voids(spark, tmp_path):
    sales = [
        movement(1, jan(day), 120 if day in (10, 11) else 60) for day in range(1, 15)
    ]
    data = make_retail_data(
        spark,
        tmp_path,
        items=[item(1, "A")],
        prices=[
            price("A", jan(day), 10, precio_minorista=retail_price)
            for day, retail_price in ((1, 15), (10, 12), (12, 15))
        ],
        movements=[*sales, movement(1, jan(10), 7), movement(1, jan(10), -7)],
    )
    promotions = detect_promotions(data, TWO_MONTHS, baseline_days=7).collect()
    assert promotions == [(1, jan(10), 2, 15, 12, False, 420, 240, 240, 2)]


def test_shrinkage_sums_waste_adjustments_and_unexplained_loss(spark, tmp_path):
    # Of 100 units, 50 are sold, 3 are wasted and 1 is removed by an adjustment, but only 40 remain.
    data = make_retail_data(
        spark,
        tmp_path,
        items=[item(1, "A", id_seccion="S")],
        prices=[price("A", jan(1), 10)],
        stock=[snapshot(1, jan(1), 100), snapshot(1, jan(5), 40)],
        movements=[
            movement(1, jan(2), 50),
            movement(1, jan(3), 3, tipo_movimiento="MERMA"),
            movement(1, jan(4), 1, tipo_movimiento="AJUSTE"),
        ],
    )
    assert compute_section_shrinkage(data, TWO_MONTHS).collect() == [
        ("01", "S", jan(1), 500, 30, 10, 60, 0.2)
    ]


def test_lifo_retains_oldest_layers(spark, tmp_path):
    # Opening stock is 5 units, followed by two purchases of 4. Selling 6 consumes the second and half of the first.
    purchases = [
        movement(1, jan(day), 4, "1", tipo_movimiento="COMPRA") for day in (5, 9)
    ]
    data = make_retail_data(
        spark,
        tmp_path,
        items=[item(1, "A")],
        prices=[
            price("A", jan(day), cost) for day, cost in ((1, 10), (5, 12), (9, 15))
        ],
        stock=[snapshot(1, jan(1), 5)],
        movements=[*purchases, movement(1, jan(20), 6)],
    )
    layers_df = compute_lifo_layers(data, Period(jan(2), jan(31))).select(
        "inflow_day", "layer_units", "unrealized_gain"
    )
    assert set(to_multiset(layers_df)) == {(jan(1), 5, 25), (jan(5), 2, 6)}


def test_duplicate_links_between_recoded_items_add_no_iterations(spark, tmp_path):
    def count_writes(suffixes: str) -> int:
        links = [
            (link + offset, f"{link}{suffix}")
            for link in range(24)
            for offset in (0, 1)
            for suffix in suffixes
        ]
        items = [
            item(0, "A"),
            *(item(code, barcode, enganchado="1") for code, barcode in links),
        ]
        data = make_retail_data(
            spark, tmp_path / suffixes, items=items, prices=[price("A", jan(1), 10)]
        )
        writes = []
        with watching_writes(writes.append):
            assert sorted(impute_costs_from_family(data, jan(1)).collect()) == [
                (code, 0, code, 10) for code in range(1, 25)
            ]
        return len(writes)

    assert count_writes("xy") == count_writes("x") <= 10
