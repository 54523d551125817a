"""Storage-independent access to all input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfworth.sources.schemas import MOVEMENTS, SOURCES, STOCK


class RetailData:
    """The retail chain's input tables with their declared schemas. Each table is loaded lazily."""

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        weighed: bool = False,
    ) -> None:
        self.spark = spark
        self._open = cache(load_table)
        self._weighed = weighed

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RetailData:
        """Load tables from ``<folder>/<table>.parquet``, each a Parquet file or a folder of Parquet files."""

        def load_table(role: str) -> DataFrame:
            source = SOURCES[role]
            return spark.read.schema(source.schema).parquet(
                f"{folder}/{source.name}.parquet"
            )

        return cls(spark, load_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, **table_names: str) -> RetailData:
        """Load catalog tables or views by their default names, unless overridden, e.g. ``items="erp.items"``."""
        _validate_roles(table_names)

        def load_table(role: str) -> DataFrame:
            source = SOURCES[role]
            return source.conform(spark.table(table_names.get(role, source.name)))

        return cls(spark, load_table)

    def replace(self, **tables: DataFrame) -> RetailData:
        """Return a copy with the given tables replaced, e.g. ``data.replace(stock=recounted)``."""
        _validate_roles(tables)
        return RetailData(
            self.spark,
            lambda role: tables[role] if role in tables else self._open(role),
            self._weighed,
        )

    def weighed(self) -> RetailData:
        """Return a copy that allows fractional quantities, for plans that support them. Other plans reject them."""
        return RetailData(self.spark, self._open, weighed=True)

    @property
    def units_type(self) -> str:
        """The SQL type that represents any sum of movement or stock quantities without loss of precision."""
        scale = max(MOVEMENTS.decimals(self.movements), STOCK.decimals(self.stock))
        return f"decimal(38,{scale})" if scale else "bigint"

    @property
    def items(self) -> DataFrame:
        """The item master, with one row per item and barcode."""
        return self._open("items")

    @property
    def movements(self) -> DataFrame:
        """Stock movement lines for all branches, including redelivered duplicates."""
        return self._quantities("movements")

    @property
    def prices(self) -> DataFrame:
        """Cost and sale price history per barcode, shared by all branches."""
        return self._open("prices")

    @property
    def stock(self) -> DataFrame:
        """Closing stock per branch, item and day, including recounts."""
        return self._quantities("stock")

    @property
    def price_lists(self) -> DataFrame:
        """The raw lines of suppliers' pipe-delimited price files."""
        return self._open("price_lists")

    @property
    def branches(self) -> DataFrame:
        """The chain's branches."""
        return self._open("branches")

    @property
    def run_requests(self) -> DataFrame:
        """Requests to run the holding job, with their unparsed arguments."""
        return self._open("run_requests")

    def _quantities(self, role: str) -> DataFrame:
        return (
            self._open(role)
            if self._weighed
            else SOURCES[role].in_whole_units(self._open(role))
        )


def _validate_roles(roles: Iterable[str]) -> None:
    unknown_roles = sorted(set(roles) - set(SOURCES))
    if unknown_roles:
        raise ValueError(
            f"unknown input tables {unknown_roles}; expected some of {sorted(SOURCES)}"
        )
