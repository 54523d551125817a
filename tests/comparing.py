"""Helpers for comparing a DataFrame with the result of a reference SQL query on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfworth.sources.schemas import SOURCES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for source in SOURCES.values():
        path = Path(data_dir, f"{source.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {source.name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns match and rows are equal as multisets, comparing floating-point values with a tolerance."""
    actual = result.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
        assert actual.column_names == expected.column_names
        float_columns = [
            field.name for field in actual.schema if pa.types.is_floating(field.type)
        ]
        exact_columns = ", ".join(
            f'"{name}"' for name in actual.column_names if name not in float_columns
        )
        connection.register("actual", actual)
        connection.register("expected", expected)

        def find_extra_rows(left: str, right: str) -> list[tuple]:
            return connection.execute(
                f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right}"
            ).fetchmany(5)

        assert (
            find_extra_rows("actual", "expected"),
            find_extra_rows("expected", "actual"),
        ) == ([], [])
        for name in float_columns:
            actual_values, expected_values = (
                connection.sql(
                    f"SELECT coalesce({name}, 'nan') AS value FROM {view} ORDER BY {exact_columns}, 1"
                ).fetchnumpy()
                for view in ("actual", "expected")
            )
            np.testing.assert_allclose(
                actual_values["value"],
                expected_values["value"],
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
