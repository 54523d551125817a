"""Output tables in the session's catalog, with support for idempotent writes."""

from __future__ import annotations

import hashlib
import logging
import operator
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, input_file_name, lit, when
from pyspark.sql.types import DataType, DecimalType, StructType

from shelfworth.session import session_settings
from shelfworth.sources.schemas import to_ddl
from shelfworth.sources.scratch import make_folder, materialize, working_folder

logger = logging.getLogger(__name__)

# Without these settings, INSERT OVERWRITE truncates the whole table, or fails on a Hive-format table.
# Spark ignores them as per-insert options, so they are set on the session.
_PARTITION_OVERWRITE_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}

# File creation dominates the cost of writing small files, so even small writes should use every core.
_SMALL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}

# A rewrite rebalances its data only if the output would otherwise average fewer rows per file than this.
MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class TableLayout:
    """A table's columns with their SQL types, and its non-null partition columns."""

    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()

    @property
    def data_columns(self) -> list[str]:
        """The non-partition columns, which are stored in the data files."""
        return [name for name in self.columns if name not in self.partition_by]


@dataclass(frozen=True)
class Table:
    """A catalog table written by a job. Use ``Table.open`` to get an instance."""

    spark: SparkSession
    name: str
    layout: TableLayout
    writer: str | None = None
    gathers: bool = True

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        layout: TableLayout,
        writer: str | None = None,
    ) -> Table:
        """Open table ``name`` for writing, creating it as Parquet if it doesn't exist.

        An existing table must have the layout's columns and partitioning, with types that store them losslessly.
        Jobs that write disjoint partitions (e.g. one branch each) can run concurrently if each passes a unique
        ``writer`` ID; a job without one assumes exclusive access to the table. Any interrupted rewrite from a
        previous run of the same writer is completed first.
        """
        table = cls(spark, name, layout, writer)
        if not spark.catalog.tableExists(name):
            table._create()
            return table
        table._check_layout()
        for pending_name in table._left_pending():
            logger.warning(
                "finishing a rewrite of %s that an earlier run left halfway", name
            )
            table._publish_pending(pending_name)
        return table

    @classmethod
    def inspect(cls, spark: SparkSession, name: str, layout: TableLayout) -> Table:
        """Open an existing table for reading, without creating anything or recovering pending rewrites."""
        table = cls(spark, name, layout)
        table._check_layout()
        return table

    @property
    def location(self) -> str:
        """The table's storage location."""
        metadata = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        return next(row.data_type for row in metadata if row.col_name == "Location")

    def as_dealt(self) -> Table:
        """Return a copy that skips the rebalance shuffle on write, for data that is already well partitioned."""
        return replace(self, gathers=False)

    def read(self) -> DataFrame:
        """Refresh and read the table, with columns in layout order."""
        self.spark.catalog.refreshTable(self.name)
        # Spark stores empty-string partition values as null; partition columns never contain real nulls.
        return (
            self.spark.table(self.name)
            .select(*self.layout.columns)
            .fillna("", list(self.layout.partition_by))
        )

    def read_groups(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df``, which contains the partition columns and any additional keys.

        Only the partitions present in ``keys_df`` are scanned.
        """
        pruned = self.read().filter(self._within(self.partitions_of(keys_df)))
        return pruned.join(keys_df, keys_df.columns, "left_semi").select(
            *self.layout.columns
        )

    def partitions_of(self, df: DataFrame) -> set[tuple]:
        """Collect the distinct partition values in ``df``. The result grows with partition count, not row count."""
        return {
            tuple(values)
            for values in df.select(*self.layout.partition_by).distinct().collect()
        }

    def has_partitions(self) -> bool:
        """Return whether this partitioned table has any partitions, using only catalog metadata."""
        return not self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.name}
        ).isEmpty()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        with session_settings(df.sparkSession, _SMALL_WRITE_SETTINGS):
            self._arranged(df).write.insertInto(self.name)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        with session_settings(
            df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            self._arranged(df).write.insertInto(self.name, overwrite=True)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        with session_settings(
            df.sparkSession, _PARTITION_OVERWRITE_SETTINGS | _SMALL_WRITE_SETTINGS
        ):
            self._arranged(df).write.insertInto(self.name, overwrite=True)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows with the same ``keys``. A key must not move between partitions.

        ``df`` is evaluated only once and may be derived from the table itself.
        """
        if not self.has_partitions():
            self.replace_partitions(df)
            return
        with working_folder(self.spark) as folder:
            staged = materialize(df, folder)
            self.replace_groups(
                staged.select(*dict.fromkeys([*keys, *self.layout.partition_by])),
                staged,
            )

    def replace_groups(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match ``keys_df`` and insert ``df``.

        ``keys_df`` contains the partition columns and any additional non-null keys, and must cover all of ``df``.
        """
        if self.has_partitions():
            self.rewrite(self.partitions_of(keys_df), keys_df, df)
        else:
            self.replace_partitions(df)

    def rewrite(
        self,
        partitions: Collection[tuple],
        keys_df: DataFrame,
        df: DataFrame,
        match: Column | None = None,
    ) -> None:
        """Within ``partitions``, replace the existing rows that match ``keys_df`` with ``df``.

        Rows are matched on the columns of ``keys_df``, or on the join condition ``match`` if given.

        No other partition is read or written. The new data is staged in a pending table before any
        partition is overwritten, so an interruption loses no data: opening the table completes the
        rewrite, and the call is idempotent.
        """
        logger.info("rewriting %d partitions of %s", len(partitions), self.name)
        if not partitions:
            return
        in_partitions = self._within(partitions)
        existing = self.read().filter(in_partitions)
        incoming = df.filter(in_partitions).select(*self.layout.columns)
        if existing.isEmpty():
            self.replace_partitions(incoming)
            return
        merged = existing.join(
            keys_df, keys_df.columns if match is None else match, "left_anti"
        ).unionByName(incoming)
        # Add a marker row per existing partition so the pending table also records partitions that become empty.
        markers = existing.select(
            *self.layout.partition_by, lit(True).alias("is_marker")
        ).distinct()
        pending = merged.withColumn("is_marker", lit(False)).unionByName(
            markers, allowMissingColumns=True
        )
        with working_folder(self.spark) as folder:
            pending.write.saveAsTable(
                self._pending_name, format="parquet", path=f"{folder}/pending"
            )
            self._publish_pending(self._pending_name)

    def empty_partition(self, partition: tuple) -> None:
        """Truncate a partition by overwriting it with an empty result."""
        spec = ", ".join(f"{name} = :{name}" for name in self.layout.partition_by)
        nulls = ", ".join("NULL" for _ in self.layout.data_columns)
        self.spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:table_name) PARTITION ({spec}) SELECT {nulls} WHERE false",
            {
                "table_name": self.name,
                **dict(zip(self.layout.partition_by, partition, strict=True)),
            },
        )

    def drop_partitions(self, partitions: Collection[tuple]) -> None:
        """Drop partitions from the catalog. Whether their files are deleted depends on the catalog and table type."""
        specs, sql_params = [], {}
        for index, partition in enumerate(partitions):
            params = {
                f"{name}_{index}": value
                for name, value in zip(self.layout.partition_by, partition, strict=True)
            }
            specs.append(
                f"PARTITION ({', '.join(map('{} = :{}'.format, self.layout.partition_by, params))})"
            )
            sql_params |= params
        if specs:
            drop_sql = (
                f"ALTER TABLE IDENTIFIER(:table_name) DROP IF EXISTS {', '.join(specs)}"
            )
            self.spark.sql(drop_sql, {"table_name": self.name, **sql_params})

    @property
    def _pending_name(self) -> str:
        suffix = (
            ""
            if self.writer is None
            else f"_{hashlib.sha256(self.writer.encode()).hexdigest()[:16]}"
        )
        return f"{self.name}__pending{suffix}"

    def _left_pending(self) -> list[str]:
        """List leftover pending tables for this writer, or for all writers if no ``writer`` is set."""
        if self.writer is not None:
            return (
                [self._pending_name]
                if self.spark.catalog.tableExists(self._pending_name)
                else []
            )
        database, _, prefix = self._pending_name.rpartition(".")
        database = database or self.spark.catalog.currentDatabase()
        tables = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
        ).collect()
        return [
            f"{database}.{row.tableName}"
            for row in tables
            if row.tableName.startswith(prefix.lower())
        ]

    def _publish_pending(self, pending_name: str) -> None:
        pending = self.spark.table(pending_name)
        is_data_row = ~col("is_marker")
        partition_stats = (
            pending.withColumn("_file", when(is_data_row, input_file_name()))
            .groupBy(*self.layout.partition_by)
            .agg(
                count("_file").alias("row_count"),
                count_distinct("_file").alias("file_count"),
            )
            .collect()
        )
        for *partition, row_count, _ in partition_stats:
            if not row_count:
                self.empty_partition(tuple(partition))
        needs_rebalance = (
            sum(
                stats.row_count - stats.file_count * MIN_ROWS_PER_FILE
                for stats in partition_stats
            )
            < 0
        )
        (self if needs_rebalance else self.as_dealt()).replace_partitions(
            pending.filter(is_data_row)
        )
        # The pending table is external, so dropping it removes the catalog entry but keeps the files.
        self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": pending_name})

    def _create(self) -> None:
        """Create the table under its database location, registering any files left by a previous session."""
        catalog = self.spark.catalog
        database, _, table_name = self.name.rpartition(".")
        location = f"{catalog.getDatabase(database or catalog.currentDatabase()).locationUri}/{table_name.lower()}"
        is_new = make_folder(self.spark, location)
        logger.info(
            "%s table %s in %s",
            "creating" if is_new else "adopting",
            self.name,
            location,
        )
        partition_by = ", ".join(self.layout.partition_by)
        partitioning = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(self.layout.columns)}) USING parquet {partitioning} "
            "OPTIONS (path :location)",
            {"name": self.name, "location": location},
        )
        if partition_by and not is_new:
            catalog.recoverPartitions(self.name)

    def _check_layout(self) -> None:
        catalog_columns = self.spark.catalog.listColumns(self.name)
        column_names = {column.name.lower() for column in catalog_columns}
        partition_by = {
            column.name.lower() for column in catalog_columns if column.isPartition
        }
        if column_names != set(self.layout.columns) or partition_by != set(
            self.layout.partition_by
        ):
            raise ValueError(
                f"table {self.name} must have the columns {list(self.layout.columns)} "
                f"and be partitioned by {list(self.layout.partition_by)}"
            )
        table_types = {
            field.name.lower(): field.dataType
            for field in self.spark.table(self.name).schema
        }
        for field in StructType.fromDDL(to_ddl(self.layout.columns)):
            if not _is_lossless_cast(table_types[field.name], field.dataType):
                raise ValueError(
                    f"column {field.name} of table {self.name} is {table_types[field.name].simpleString()}, "
                    f"which can't hold every {field.dataType.simpleString()}"
                )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Reorder columns to match the table and, if enabled, rebalance by partition to produce well-sized files.

        Unlike a repartition, a rebalance splits a skewed partition across several tasks.
        """
        ordered = df.select(*self.spark.table(self.name).columns)
        partition_by = self.layout.partition_by
        return (
            ordered.hint("rebalance", *partition_by)
            if partition_by and self.gathers
            else ordered
        )

    def _within(self, partitions: Collection[tuple]) -> Column:
        *prefix_columns, leaf_column = self.layout.partition_by
        values_by_prefix = defaultdict(list)
        for *prefix, value in partitions:
            values_by_prefix[tuple(prefix)].append(value)
        predicates = [
            reduce(
                operator.and_,
                map(operator.eq, map(col, prefix_columns), prefix),
                col(leaf_column).isin(values),
            )
            for prefix, values in values_by_prefix.items()
        ]
        return reduce(operator.or_, predicates, lit(False))


def _is_lossless_cast(target: DataType, source: DataType) -> bool:
    """Return whether a column of type ``target`` can store every value of type ``source`` without loss."""
    integer_digits = {"int": 10, "bigint": 19}.get(source.simpleString())
    if integer_digits and isinstance(target, DecimalType):
        source = DecimalType(integer_digits, 0)
    if isinstance(target, DecimalType) and isinstance(source, DecimalType):
        return (
            target.scale >= source.scale
            and target.precision - target.scale >= source.precision - source.scale
        )
    return target.simpleString() in (source.simpleString(), integer_digits and "bigint")
