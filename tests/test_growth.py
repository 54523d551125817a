"""Tests for how shuffle volume and partitioning scale with input size."""

from __future__ import annotations

import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from shelfworth.catalog import discover_queries
from shelfworth.operators import sizing
from shelfworth.period import Period
from shelfworth.plans.core.movements import daily_sales
from shelfworth.plans.core.prices import item_prices
from shelfworth.plans.holding import closing, result
from shelfworth.sources import tables
from shelfworth.sources.dataset import RetailData
from shelfworth.statements import load_statement
from tests.comparing import assert_matches_sql
from tests.tables import (
    to_multiset,
    item,
    jan,
    movement,
    price,
    make_retail_data,
    snapshot,
)
from tests.watching import count_shuffled_rows

ITEMS, JANUARY = 200, Period(jan(1), jan(31))
ITEM_DAYS = ITEMS * JANUARY.days
DAILY_SUM_KEYS = "sucursal, codigo, fecha"
DAILY_PRICE_KEYS = "barras, fecha_vigencia_desde"


@pytest.fixture
def cluster(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """Return a session that simulates large tables: auto-broadcast joins are disabled and no file counts as small."""
    monkeypatch.setattr(tables, "MIN_ROWS_PER_FILE", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_idle_stock_data(
    spark: SparkSession, folder: Path, num_branches: int = 1, recounts: tuple = ()
) -> RetailData:
    """Build a dataset of items with prices and stock snapshots from before January and no movements."""
    branches = [f"{i + 1:02}" for i in range(num_branches)]
    return make_retail_data(
        spark,
        folder,
        branches=[{"sucursal": branch} for branch in branches],
        items=[item(code, f"B{code}") for code in range(ITEMS)],
        prices=[price(f"B{code}", JANUARY.eve, 10) for code in range(ITEMS)],
        stock=[
            *(
                snapshot(code, JANUARY.eve, 5, sucursal=branch)
                for code in range(ITEMS)
                for branch in branches
            ),
            *recounts,
        ],
    )


def test_partition_count_scales_with_input_and_smaller_session_limits_are_preserved(
    cluster, tmp_path, monkeypatch
):
    stock_df = make_idle_stock_data(cluster, tmp_path / "a b").stock
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_TASK", 1)
    cluster.conf.set("spark.sql.files.maxPartitionBytes", "2MB")
    original_conf = cluster.conf.getAll
    with sizing.tune_session_for(stock_df):
        num_partitions = int(
            cluster.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        )
        assert (
            num_partitions == (tmp_path / "a b" / "existencias.parquet").stat().st_size
        )
        assert cluster.conf.get("spark.sql.files.maxPartitionBytes") == "2MB"
    assert cluster.conf.getAll == original_conf


@pytest.fixture
def growing_shuffles(
    cluster: SparkSession, messy_dir: str, monkeypatch: pytest.MonkeyPatch
):
    """Return a function that validates a query's output with a task size small enough to treat the messy tables as large.

    The function returns the partition keys of the shuffles whose partition count scales with input size.
    """
    min_file_bytes = min(
        Path(messy_dir, f"{name}.parquet").stat().st_size
        for name in ("movimientos", "existencias")
    )
    monkeypatch.setattr(
        sizing,
        "INPUT_BYTES_PER_TASK",
        min_file_bytes // (cluster.sparkContext.defaultParallelism + 1),
    )

    def run_query(query_name: str) -> Counter:
        result_df = discover_queries()[query_name](cluster, messy_dir)
        plan = re.sub(
            r"#\d+L?", "", result_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_matches_sql(result_df, load_statement(query_name), messy_dir)
        return Counter(
            re.findall(r"hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", plan)
        )

    return run_query


def test_fifo_realized_gain_partitions_scale_with_input(growing_shuffles):
    assert set(growing_shuffles("fifo_realized_gain")) == {
        "id_movimiento",
        DAILY_SUM_KEYS,
        "codigo",
        "sucursal, codigo",
    }


def test_barcode_scan_deduplication_partitions_scale_with_input(growing_shuffles):
    assert set(growing_shuffles("scanned_barcode_mismatches")) == {"id_movimiento"}


def test_cost_spike_residue_partitions_scale_with_input(growing_shuffles):
    assert growing_shuffles("cost_spike_residue") == {"codigo": 2}


def test_close_shuffles_non_skewed_snapshots_fewer_than_seven_times(
    cluster, tmp_path, database
):
    snapshots = tuple(
        snapshot(code, jan(1) + timedelta(offset), offset)
        for code in range(ITEMS)
        for offset in range(31)
    )
    data = make_idle_stock_data(cluster, tmp_path, recounts=snapshots)
    assert count_shuffled_rows(
        cluster, lambda: closing.close_months(data, JANUARY, f"{database}.journal")
    ) < 7 * len(snapshots)


def test_stock_reconciliation_partitions_scale_with_input(growing_shuffles):
    assert set(growing_shuffles("stock_reconciliation")) == {
        "id_movimiento",
        DAILY_SUM_KEYS,
        "sucursal, codigo",
    }


def test_replacement_cost_margin_partitions_scale_with_input(growing_shuffles):
    assert set(growing_shuffles("replacement_cost_margin")) == {
        "id_movimiento",
        DAILY_SUM_KEYS,
        DAILY_PRICE_KEYS,
        "codigo",
    }


@pytest.mark.parametrize("days", [10, 31])
def test_daily_sales_partition_size_stays_bounded_as_input_grows(
    cluster, tmp_path, monkeypatch, days
):
    monkeypatch.setattr(
        sizing, "INPUT_BYTES_PER_TASK", 4_000 // cluster.sparkContext.defaultParallelism
    )
    movements = [
        movement(code, jan(day + 1), 2) for code in range(ITEMS) for day in range(days)
    ]
    sales_df = daily_sales(
        make_retail_data(
            cluster, tmp_path, movements=movements + movements[:9]
        ).movements
    )
    assert to_multiset(sales_df.select("units_sold")) == {(2,): len(movements)}
    assert (
        max(to_multiset(sales_df.select(spark_partition_id(), "units_sold")).values())
        < 500
    )


def test_inventory_value_bridge_partitions_scale_with_input(growing_shuffles):
    assert set(growing_shuffles("inventory_value_bridge")) == {
        "id_movimiento",
        DAILY_SUM_KEYS,
        "codigo",
        "sucursal, codigo",
    }


def test_margin_bridge_partitions_scale_with_input(growing_shuffles):
    assert set(growing_shuffles("margin_bridge")) == {
        "id_movimiento",
        DAILY_SUM_KEYS,
        DAILY_PRICE_KEYS,
        "codigo",
    }


@pytest.mark.parametrize("days", [10, 31])
def test_closing_price_partition_size_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, days
):
    monkeypatch.setattr(
        sizing, "INPUT_BYTES_PER_TASK", 8_000 // spark.sparkContext.defaultParallelism
    )
    prices = [
        price(f"B{code}", jan(day + 1), cost)
        for cost in (9, 7)
        for code in range(ITEMS)
        for day in range(days)
    ]
    items = [item(code, f"B{code}") for code in range(ITEMS)]
    closing_prices_df = item_prices(
        make_retail_data(spark, tmp_path, items=items, prices=prices)
    )
    assert to_multiset(closing_prices_df.select("costo")) == {(7,): ITEMS * days}
    assert (
        max(
            Counter(
                row.task
                for row in closing_prices_df.withColumn(
                    "task", spark_partition_id()
                ).collect()
            ).values()
        )
        < 500
    )


def test_lifo_closing_layers_partitions_scale_with_input(growing_shuffles):
    assert set(growing_shuffles("lifo_closing_layers")) == {
        "id_movimiento",
        DAILY_SUM_KEYS,
        "codigo",
        "sucursal, codigo",
    }
