"""Partition sizing that keeps task size constant as the input grows.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count. The retail data
compresses so well that one task can hold millions of rows, which take gigabytes of memory to sort or aggregate.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from shelfworth.session import session_settings
from shelfworth.sources.scratch import estimate_total_bytes

INPUT_BYTES_PER_TASK = 8 * 2**20

_MAX_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
}
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate the number of tasks from the file sizes of ``inputs``, without reading any rows."""
    files = sorted(
        {file for df in inputs if not df.isStreaming for file in df.inputFiles()}
    )
    return math.ceil(
        estimate_total_bytes(inputs[0].sparkSession, files) / INPUT_BYTES_PER_TASK
    )


def spread(
    rows: DataFrame, *keys: str, density: int = 1, sized_by: Sequence[DataFrame] = ()
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``estimate_task_count`` partitions, replacing the next step's shuffle.

    ``density`` multiplies the partition count for files with more rows per byte than usual. The input is returned
    unchanged if it needs no more partitions than there are cores. Pass the same ``sized_by`` tables for both sides
    of a join to give them the same partition count.
    """
    num_partitions = estimate_task_count(*(sized_by or [rows])) * density
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


def tune_session_for(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for ``inputs`` to avoid spills and write compact files.

    Smaller size limits, a higher partition count or a codec already set on the session take precedence.
    """
    spark = inputs[0].sparkSession
    size_settings = {
        key: min(spark.conf.get(key, None) or limit, limit, key=_parse_bytes)
        for key, limit in _MAX_SIZE_SETTINGS.items()
    }
    current_partitions = int(
        spark.conf.get(_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    other_settings = {
        _PARTITIONS_SETTING: str(max(current_partitions, estimate_task_count(*inputs))),
        _CODEC_SETTING: spark.conf.get(_CODEC_SETTING, None) or "zstd",
    }
    return session_settings(spark, size_settings | other_settings)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
