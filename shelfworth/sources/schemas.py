"""Input table definitions: default names and the columns that the plans read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import DecimalType, IntegralType


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class SourceTable:
    """An input table's default name, columns with their SQL types, and optional ``quantity`` column."""

    name: str
    columns: Mapping[str, str]
    quantity: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return to_ddl(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns present in ``df`` and cast them to their declared types.

        Dates stored as timestamps or strings are cast to dates. A missing column only fails the
        plans that use it, so the holding job can run on tables without IDs or load timestamps.
        A quantity stored as a decimal keeps its scale; in any other type it must be a whole number.
        """
        input_types = {field.name.lower(): field.dataType for field in df.schema}
        exprs = {
            name: col(name).cast(sql_type)
            for name, sql_type in self.columns.items()
            if name in input_types
        }
        if self.decimals(df):
            exprs[self.quantity] = col(self.quantity)
        elif self.quantity in input_types and not isinstance(
            input_types[self.quantity], DecimalType | IntegralType
        ):
            exprs[self.quantity] = self._whole_quantity()
        return df.select([column.alias(name) for name, column in exprs.items()])

    def decimals(self, df: DataFrame) -> int:
        """Return the scale of the quantity column in ``df``, or 0 if it is missing or not a decimal."""
        data_types = [
            field.dataType for field in df.schema if field.name.lower() == self.quantity
        ]
        return (
            data_types[0].scale
            if data_types and isinstance(data_types[0], DecimalType)
            else 0
        )

    def with_decimals(self, scale: int) -> SourceTable:
        """Return this definition with the quantity column widened to ``scale``, preserving its integer digits."""
        if not (self.quantity and scale):
            return self
        precision = DecimalType.fromDDL(self.columns[self.quantity]).precision + scale
        return replace(
            self,
            columns={**self.columns, self.quantity: f"decimal({precision},{scale})"},
        )

    def in_whole_units(self, df: DataFrame) -> DataFrame:
        """Cast decimal quantities to whole units. Fractional values raise on evaluation instead of being rounded."""
        return (
            df.withColumn(self.quantity, self._whole_quantity())
            if self.decimals(df)
            else df
        )

    def _whole_quantity(self) -> Column:
        message = f"{self.name}.{self.quantity} has fractions; only the holding job takes them, stored as decimals"
        is_fractional = col(self.quantity).cast("decimal(38,12)") % 1 != 0
        whole_units = col(self.quantity).cast(self.columns[self.quantity])
        return when(is_fractional, raise_error(message)).otherwise(whole_units)


ITEMS = SourceTable(
    "articulos",
    {
        "codigo": "bigint",
        "barras": "string",
        "id_seccion": "string",
        "id_departamento": "string",
        "id_grupo": "string",
        "id_rubro": "string",
        "enganchado": "string",
        "descripcion": "string",
    },
)

MOVEMENTS = SourceTable(
    "movimientos",
    {
        "id_movimiento": "bigint",
        "codigo_barra": "string",
        "codigo_articulo": "bigint",
        "cantidad_movimiento": "decimal(12,0)",
        "fecha": "date",
        "multiplicador_stock": "string",
        "sucursal": "string",
        "tipo_movimiento": "string",
        "id_remito": "bigint",
        "fecha_carga": "timestamp_ntz",
    },
    quantity="cantidad_movimiento",
)

PRICES = SourceTable(
    "costos",
    {
        "id_costo_unificado": "bigint",
        "fecha_vigencia_desde": "date",
        "barras": "string",
        "costo": "decimal(12,2)",
        "precio_minorista": "decimal(12,2)",
        "precio_mayorista": "decimal(12,2)",
        "fecha_carga": "timestamp_ntz",
    },
)

STOCK = SourceTable(
    "existencias",
    {
        "codigo": "bigint",
        "fecha_stock": "date",
        "existencia": "decimal(18,0)",
        "sucursal": "string",
        "fecha_carga": "timestamp_ntz",
    },
    quantity="existencia",
)

PRICE_LISTS = SourceTable(
    "listas_precios", {"archivo": "string", "nro_linea": "bigint", "linea": "string"}
)

BRANCHES = SourceTable(
    "sucursales", {"sucursal": "string", "nombre": "string", "canal": "string"}
)

RUN_REQUESTS = SourceTable(
    "corridas",
    {
        "id_corrida": "bigint",
        "sucursal": "string",
        "fecha_inicial": "string",
        "fecha_final": "string",
    },
)

SOURCES = {
    "items": ITEMS,
    "movements": MOVEMENTS,
    "prices": PRICES,
    "stock": STOCK,
    "price_lists": PRICE_LISTS,
    "branches": BRANCHES,
    "run_requests": RUN_REQUESTS,
}
