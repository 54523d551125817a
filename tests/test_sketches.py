"""Test the approximate reports against exact counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from shelfworth.plans.sketches import queries, summaries
from shelfworth.statements import load_statement
from tests.comparing import connect_duckdb
from tests.tables import jan, movement, make_retail_data

MOVEMENT_LINES_SQL = """(
    SELECT sucursal, CAST(date_trunc('month', fecha) AS DATE) AS month_start, codigo_articulo FROM movimientos
    WHERE sucursal IS NOT NULL AND fecha IS NOT NULL AND codigo_articulo IS NOT NULL
)"""


@pytest.fixture(params=["training_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_distinct_item_counts_are_within_five_percent_at_every_cube_level(
    spark, data_dir
):
    sql = f"SELECT sucursal, month_start, count(*), count(DISTINCT codigo_articulo) FROM {MOVEMENT_LINES_SQL} GROUP BY CUBE (1, 2)"
    assert {
        row[:2]: row[2:]
        for row in queries.approx_items_moved(spark, data_dir).collect()
    } == {
        (branch, month): (row_count, pytest.approx(item_count, rel=0.05, abs=2))
        for branch, month, row_count, item_count in run_exact_query(data_dir, sql)
    }


def test_upsert_replaces_existing_daily_summary(spark, tmp_path, database):
    initial = make_retail_data(
        spark,
        tmp_path / "first",
        movements=[movement(1, jan(1), 1), movement(2, jan(2), 1)],
    )
    updated = make_retail_data(
        spark,
        tmp_path / "again",
        movements=[movement(code, jan(2), 1) for code in (1, 2, 3)],
    )
    summaries.upsert_daily_summaries(initial.movements, f"{database}.summaries")
    table = summaries.upsert_daily_summaries(updated.movements, f"{database}.summaries")
    assert ("01", jan(1), 4, 3) in summaries.items_moved(table.read()).collect()


def test_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    ratios = defaultdict(list)
    sql = f"SELECT fecha_vigencia_desde, costo / old_cost FROM ({load_statement('daily_costs')}) WHERE costo <> old_cost"
    for day, ratio in run_exact_query(data_dir, sql):
        ratios[day.replace(day=1)].append(round(ratio, 9))

    monthly_rows = queries.approx_cost_change_quantiles(spark, data_dir).collect()

    assert {row.month_start: row.change_count for row in monthly_rows} == {
        key: len(ratios[key]) for key in ratios
    }
    for row in monthly_rows:
        sorted_ratios = sorted(ratios[row.month_start])
        tolerance = 0.005 * row.change_count + 1
        for name, quantile in summaries.QUANTILES.items():
            min_rank = bisect_left(sorted_ratios, round(row[name], 9)) + 1
            max_rank = bisect_right(sorted_ratios, round(row[name], 9))
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * row.change_count
                <= max_rank + tolerance
            )


def assert_heavy_items_within_bounds(heavy_hitters_df, data_dir: str) -> None:
    estimates = {row[:3]: row[3:] for row in heavy_hitters_df.collect()}
    item_counts_sql = (
        f"SELECT *, count(*) AS lines FROM {MOVEMENT_LINES_SQL} GROUP BY ALL"
    )
    sql = f"SELECT *, sum(lines) OVER (PARTITION BY sucursal, month_start) FROM ({item_counts_sql})"
    for *key, row_count, total in run_exact_query(data_dir, sql):
        if tuple(key) in estimates:
            assert row_count >= 0.0025 * total
            assert estimates.pop(tuple(key)) == (
                total,
                pytest.approx(row_count, abs=0.0025 * total),
            )
        else:
            assert row_count < 0.005 * total
    assert estimates == {}


def test_finds_all_heavy_hitters(spark, data_dir):
    assert_heavy_items_within_bounds(
        queries.approx_heavy_items(spark, data_dir), data_dir
    )


def test_finds_heavy_hitters_when_long_tail_overflows_sketch(spark, tmp_path):
    codes = [1] * 320 + [2] * 140 + [3] * 20_000 + list(range(10, 40_000))
    data = make_retail_data(
        spark, tmp_path, movements=[movement(code, jan(1), 1) for code in codes]
    )
    assert_heavy_items_within_bounds(
        summaries.find_heavy_hitters(data.movements), str(tmp_path)
    )
