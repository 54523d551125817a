"""Helpers for building small input tables from Python rows. Omitted columns get neutral defaults."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfworth.sources.dataset import RetailData
from shelfworth.sources.schemas import SOURCES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,0)": pa.decimal128(12, 0),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,0)": pa.decimal128(18, 0),
}

_DEFAULT_LOAD_TIME = datetime(2024, 2, 1)
_id_counter = count(1)


def jan(day: int) -> date:
    """Return the date for the given day of January 2024."""
    return date(2024, 1, day)


def item(code: int, barcode: str | None, **overrides) -> dict:
    return {"codigo": code, "barras": barcode, "enganchado": "0", **overrides}


def movement(
    code: int | None,
    day: date | None,
    quantity: int | None,
    sign: str | None = "-1",
    **overrides,
) -> dict:
    fields = {
        "codigo_articulo": code,
        "fecha": day,
        "cantidad_movimiento": quantity,
        "multiplicador_stock": sign,
    }
    defaults = {
        "id_movimiento": next(_id_counter),
        "sucursal": "01",
        "tipo_movimiento": "VENTA",
        "fecha_carga": _DEFAULT_LOAD_TIME,
    }
    return {**defaults, **fields, **overrides}


def price(
    barcode: str | None, day: date | None, cost: int | Decimal | None, **overrides
) -> dict:
    """Build a price row with a monotonically increasing ID."""
    fields = {"barras": barcode, "fecha_vigencia_desde": day, "costo": cost}
    return {
        "id_costo_unificado": next(_id_counter),
        "fecha_carga": _DEFAULT_LOAD_TIME,
        **fields,
        **overrides,
    }


def snapshot(code: int, day: date, units: int | None, **overrides) -> dict:
    return {
        "codigo": code,
        "fecha_stock": day,
        "existencia": units,
        "sucursal": "01",
        "fecha_carga": _DEFAULT_LOAD_TIME,
        **overrides,
    }


def make_arrow_table(role: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the source schema for ``role``."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in SOURCES[role].columns.items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for role, source in SOURCES.items():
        pq.write_table(
            make_arrow_table(role, tables.get(role, [])),
            folder / f"{source.name}.parquet",
        )
    return str(folder)


def make_retail_data(
    spark: SparkSession, folder: Path, **tables: Iterable[Mapping]
) -> RetailData:
    """Write the tables with ``write_tables`` and load them as ``RetailData``."""
    return RetailData.from_folder(spark, write_tables(folder, **tables))


def to_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame into a ``Counter`` of row tuples."""
    return Counter(map(tuple, df.collect()))
