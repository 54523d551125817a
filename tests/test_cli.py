"""CLI tests that run on the shared test Spark context."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelfworth import cli
from shelfworth.catalog import discover_queries
from shelfworth.sources.schemas import SOURCES
from shelfworth.sources.scratch import get_scratch_root
from tests.tables import (
    to_multiset,
    item,
    jan,
    movement,
    price,
    make_retail_data,
    snapshot,
    write_tables,
)

TABLES = {
    "branches": [{"sucursal": "01"}],
    "items": [item(1, "A")],
    "prices": [price("A", jan(1), 10), price("A", jan(3), 12)],
    "stock": [snapshot(1, jan(1), 5)],
    "run_requests": [
        {
            "id_corrida": 1,
            "sucursal": "01",
            "fecha_inicial": "2024-01-02",
            "fecha_final": "2024-01-03",
        }
    ],
}

# Synthetic supplier price list.
PRICE_LIST = ["barras|fecha_vigencia_desde|costo", "A|2024-01-09|17"]

LATER_TABLES = TABLES | {
    "movements": [movement(1, jan(4), 2)],
    "prices": [*TABLES["prices"], price("A", jan(5), 16)],
    "price_lists": [
        {"archivo": "a", "nro_linea": line_no, "linea": line}
        for line_no, line in enumerate(PRICE_LIST)
    ],
}

EXPECTED_HOLDING_RESULTS = ["fecha_stock", "resultado_por_tenencia"], [
    (jan(2), 10),
    (jan(3), 0),
]

# Maps each command line to the output columns to check and their expected rows.
EXPECTED_BY_COMMAND = {
    "run 01 {db}.stock {db}.out 2024-01-02 2024-01-03": EXPECTED_HOLDING_RESULTS,
    "chain {db}.out 2024-01-02 2024-01-03": EXPECTED_HOLDING_RESULTS,
    "night 01 {db}.out 2024-01-02; night 01 {db}.out 2024-01-03": EXPECTED_HOLDING_RESULTS,
    "restate 01 {db}.out 2024-01-02 2024-01-03 2024-01-04T06:00": EXPECTED_HOLDING_RESULTS,
    "backfill {db}.out {db}.log": EXPECTED_HOLDING_RESULTS,
    "chain {db}.out 2024-01-02 2024-01-03 --ties latest_id": EXPECTED_HOLDING_RESULTS,
    "close {db}.out 2024-01-02 2024-01-31": (
        ["account", "debit"],
        [("holding_result", 0), ("inventory", 30)],
    ),
    "chain {db}.days 2024-01-02 2024-01-03; archive-period {db}.days {db}.old 2024-01-01 2024-01-31;"
    " restore 01 {db}.old {db}.out 2024-01-01 2024-01-09": EXPECTED_HOLDING_RESULTS,
    "load-movements {db}.out {db}.quarantine": (["multiplicador_stock"], [(-1,)]),
    "load-price-lists {db}.out {db}.quarantine": (["costo"], [(17,)]),
    "rebuild-prices {db}.out": (["costo"], [(10,), (12,), (16,)]),
    "merge-price-lists {db}.out": (["outcome"], [("inserted",)]),
    "rebuild-ledger {db}.out 2024-01-02 2024-01-09": (["existencia"], [(3,)]),
    "keep-holding {inbox} 01 {db}.out 2024-01-03 2024-01-03 {checkpoint}": (
        ["costo_unitario"],
        [(12,)],
    ),
    "keep-totals {inbox} {db}.out {checkpoint}": (["net_units"], [(-2,)]),
    "keep-journal {inbox} {db}.out {checkpoint}": (["movement_value"], [(-24,)]),
    "keep-balances {inbox} {db}.out 2024-01-02 2024-01-09 {checkpoint}": (
        ["balance"],
        [(3,)],
    ),
    "keep-overdue-stock {inbox} {db}.out {checkpoint}": (["status"], [("missing",)]),
    "keep-prices {inbox} {db}.out {checkpoint}": (["costo"], [(16,)]),
    "keep-alerts {inbox} {db}.out {checkpoint}": (["old_cost"], [(12,)]),
}


@pytest.fixture(scope="module", autouse=True)
def shared_context(spark):
    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(cli, "build_session", lambda app_name: spark.newSession())
        yield


def test_verify_reports_outdated_days_and_fails_only_when_found(
    tmp_path, database, capsys
):
    original_dir = write_tables(tmp_path / "original", **TABLES)
    recounted_dir = write_tables(
        tmp_path / "recounted",
        **TABLES | {"stock": [*TABLES["stock"], snapshot(1, jan(2), 4)]},
    )
    common_args = [f"{database}.out", "2024-01-02", "2024-01-03"]
    cli.main(["chain", *common_args, "--data-dir", original_dir])

    assert cli.main(["verify", "01", *common_args, "--data-dir", original_dir]) == 0
    assert cli.main(["verify", "01", *common_args, "--data-dir", recounted_dir]) == 1
    assert capsys.readouterr().out == "2024-01-03 is outdated: 1 rows stored, 1 now\n"


def test_reads_inputs_from_catalog_tables(spark, tmp_path, database):
    data = make_retail_data(spark, tmp_path, **TABLES)
    for role in SOURCES:
        getattr(data, role).write.saveAsTable(f"{database}.{role}")
    table_args = [f"--table={role}={database}.{role}" for role in SOURCES]
    cli.main(["chain", f"{database}.out", "2024-01-02", "2024-01-03", *table_args])
    assert spark.table(f"{database}.out").count() == 2


def test_query_writes_parquet_output(spark, tmp_path):
    cli.main(
        [
            "query",
            "previous_cost",
            write_tables(tmp_path / "in", **TABLES),
            str(tmp_path / "out"),
        ]
    )
    assert set(
        to_multiset(
            spark.read.parquet(str(tmp_path / "out")).select("costo", "costo_anterior")
        )
    ) == {(10, 10), (12, 10)}


@pytest.mark.parametrize("name", ["abc_classes"])
def test_query_cleans_up_scratch_directory_and_catalog(spark, tmp_path, name):
    def get_scratch_state() -> tuple[set, int]:
        return (
            set(Path(get_scratch_root(spark)).iterdir()),
            spark.sql("SHOW DATABASES").count(),
        )

    initial_state = get_scratch_state()
    cli.main(
        [
            "query",
            name,
            write_tables(tmp_path / "in", **LATER_TABLES),
            str(tmp_path / "out"),
        ]
    )
    assert (
        get_scratch_state() == initial_state
        and spark.read.parquet(str(tmp_path / "out")).count() == 1
    )


def test_query_accepts_branch_and_period_overrides(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", **TABLES | {"stock": [snapshot(1, jan(1), 7, sucursal="02")]}
    )
    options = ["--branch", "02", "--period", "2025-06-01", "2025-06-02"]
    cli.main(["query", "asof_stock", data_dir, str(tmp_path / "out"), *options])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(output_df.selectExpr("string(fecha)", "existencia").collect()) == [
        ("2025-06-01", 7),
        ("2025-06-02", 7),
    ]


def test_list_prints_one_line_per_query(capsys):
    cli.main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())


@pytest.mark.parametrize(
    "command",
    [
        "chain out 2024-01-03 2024-01-02",
        "chain out 2024-01-02 2024-01-03 --table articles=erp.items",
        "chain out",
        "night 01 out 2024-02-30",
        "query unknown in out",
        "query previous_cost in out --day 2024-01-02",
    ],
)
def test_invalid_arguments_exit_with_usage_error(command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split())
    assert exc_info.value.code == 2
