"""Tests for the output tables of the load jobs, including after reruns."""

from __future__ import annotations

from collections import Counter

from shelfworth.plans.loading.movements import load_movements
from shelfworth.plans.loading.price_lists import (
    load_price_lists,
    merge_price_lists,
    initialize_daily_prices,
)
from tests.tables import to_multiset, item, jan, movement, make_retail_data
from tests.watching import list_data_files


def test_load_movements_is_idempotent(spark, messy, database):
    table_names = f"{database}.curated", f"{database}.quarantine"
    load_movements(messy, *table_names)
    curated_rows, quarantined_rows = (
        to_multiset(spark.table(name)) for name in table_names
    )
    files = list_data_files(spark, database)

    load_movements(messy, *table_names)

    assert list_data_files(spark, database) == files
    assert [to_multiset(spark.table(name)) for name in table_names] == [
        curated_rows,
        quarantined_rows,
    ]
    assert sorted(
        row[0] for row in (curated_rows + quarantined_rows).elements()
    ) == list(range(900))


def test_movement_is_released_from_quarantine_once_item_exists(
    spark, tmp_path, database
):
    table_names = f"{database}.curated", f"{database}.quarantine"
    inputs = {
        "branches": [{"sucursal": "01"}],
        "movements": [movement(1, jan(5), 2, " +1"), movement(2, jan(5), 3)],
    }
    load_movements(
        make_retail_data(spark, tmp_path / "before", items=[item(1, "A")], **inputs),
        *table_names,
    )
    assert spark.table(table_names[1]).select(
        "codigo_articulo", "status"
    ).collect() == [(2, "item")]

    load_movements(
        make_retail_data(
            spark, tmp_path / "after", items=[item(1, "A"), item(2, "B")], **inputs
        ),
        *table_names,
    )

    assert to_multiset(
        spark.table(table_names[0]).select("codigo_articulo", "multiplicador_stock")
    ) == Counter([(1, 1), (2, -1)])
    assert spark.table(table_names[1]).isEmpty()


def test_rejected_price_lines_preserve_raw_text(spark, tmp_path, database):
    # Synthetic supplier price list.
    lines = [
        "costo|barras|fecha_vigencia_desde",
        "1.5|007|2024-01-05",
        "1,5|007|2024-01-05",
        "",
        "1|007",
    ]
    rows = [
        {"archivo": "a.txt", "nro_linea": line_no, "linea": line}
        for line_no, line in enumerate(lines, 1)
    ]
    data = make_retail_data(spark, tmp_path, price_lists=rows)

    accepted_table, quarantine_table = load_price_lists(
        data.price_lists, f"{database}.accepted", f"{database}.quarantine"
    )

    assert accepted_table.read().collect() == [
        ("a.txt", 2, "007", jan(5), 1.5, None, None)
    ]
    assert set(to_multiset(quarantine_table.read())) == {
        ("a.txt", 3, lines[2], "amount"),
        ("a.txt", 5, lines[4], "field_count"),
    }


def test_repeated_price_list_merge_leaves_amounts_unchanged(messy, database):
    table = initialize_daily_prices(messy.prices, f"{database}.prices")
    initial_rows = to_multiset(table.read().drop("outcome"))
    merged_rows = to_multiset(
        merge_price_lists(messy.price_lists, table.name).read().drop("outcome")
    )

    rerun_df = merge_price_lists(messy.price_lists, table.name).read()

    assert initial_rows != merged_rows == to_multiset(rerun_df.drop("outcome"))
    assert set(to_multiset(rerun_df.select("outcome"))) == {("kept",), ("confirmed",)}
