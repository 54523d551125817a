"""Shared DataFrame helpers for the text operators, designed to avoid shuffling text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    shiftright,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfworth.llm.texts import SLICE_BYTES, iter_row_slices
from shelfworth.operators.joins import broadcast_within_limit

# Maximum number of ids or hashes to broadcast in a join.
BROADCAST_VALUES = 1_000_000

# Maximum size of an Arrow batch sent to Python. Spark's default uses hundreds of megabytes outside the executor heap.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once regardless of how often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def whole_text(column: Column | str) -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if within the limit; otherwise joins shuffle it."""
    return broadcast_within_limit(lookup_df, BROADCAST_VALUES)


def with_id_membership(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``doc_id`` is in the materialized ``ids`` (null-safe).

    The ids are packed into bitmaps of 64 consecutive ids per row, so tens of millions of densely numbered documents
    fit within the broadcast limit.
    """
    key = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    bitmap = unique_column_name(docs, "packed_ids")
    bucket = shiftright(key, 6)
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(key, 64).cast("int"))
    bitmaps = (
        ids.groupBy(bucket.alias("cell"))
        .agg(bit_or(bit).alias("bits"))
        .select(struct("*").alias(bitmap))
    )
    is_member = (col(bitmap).bits.bitwiseAND(bit) != 0).eqNullSafe(True)
    joined = docs.join(broadcast_if_small(bitmaps), bucket == col(bitmap).cell, "left")
    return joined.withColumn(name, is_member).drop(bitmap)


def filter_by_ids(docs: DataFrame, ids: DataFrame, *, keep: bool) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in the materialized ``ids``, or drop them if ``keep`` is false."""
    flag_col = unique_column_name(docs, "is_listed")
    return (
        with_id_membership(docs, ids, flag_col)
        .where(col(flag_col) == keep)
        .drop(flag_col)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping one row whose text sorts last. All rows with a null id are kept.

    Finding duplicates shuffles only the ids, and resolving them shuffles only the duplicate rows.
    """
    duplicate_ids = (
        docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    max_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated = (
        filter_by_ids(docs, duplicate_ids, keep=True)
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )
    return filter_by_ids(docs, duplicate_ids, keep=False).union(deduplicated)


def get_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects for task output."""
    return to_arrow_schema(StructType.fromDDL(schema))


def with_text_metrics(
    df: DataFrame,
    name: str,
    metrics_fn: Callable[..., Mapping],
    schema: str,
    text: Column | str,
    *cols: Column | str,
) -> DataFrame:
    """Add a struct column ``name`` by applying ``metrics_fn`` to slices of ``text`` and any additional ``cols``.

    ``metrics_fn`` returns one sequence per field of ``schema``. The struct is wrapped in ``explode`` so that
    filters on its fields cannot cause Spark to evaluate the UDF twice.
    """
    arrow_schema = get_arrow_schema(schema)

    def compute_metrics(*columns: pa.Array) -> pa.Array:
        chunks = [
            metrics_fn(*(column[row_slice] for column in columns))
            for row_slice in iter_row_slices(columns[0])
        ]
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(chunk, arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(
        name, explode(array(arrow_udf(compute_metrics, schema)(text, *cols)))
    )


def map_texts(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``map_fn``, which returns a mapping of output columns, to slices of ``df`` bounded by ``text`` size."""
    arrow_schema = get_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], slice_bytes):
                yield pa.RecordBatch.from_pydict(map_fn(batch[row_slice]), arrow_schema)
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and the sanitized ``text``."""
    return docs.select(col("doc_id").cast("long"), whole_text("text").alias("text"))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured. Spark reads it at execution time, so it is session-wide."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
