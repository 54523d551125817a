"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``.

Data written there survives executor failures, so losing an executor only loses its running tasks.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Stack of active scopes per session, outermost first. Each entry is (folder, databases created in the scope).
_SCRATCH_SCOPES: WeakKeyDictionary[SparkSession, list[tuple[str, list[str]]]] = (
    WeakKeyDictionary()
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root folder shared by all executors.

    In local mode, fall back to a temporary folder if no checkpoint directory is configured.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_temp_folder()


@cache
def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="shelfworth-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the session's innermost scope, or under the scratch root if no scope is active."""
    scopes = _SCRATCH_SCOPES.get(spark)
    return f"{scopes[-1][0] if scopes else get_scratch_root(spark)}/shelfworth-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the session's catalog, backed by scratch storage, and return its name."""
    name = f"shelfworth_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder", {"folder": new_scratch_path(spark)}
    )
    if scopes := _SCRATCH_SCOPES.get(spark):
        scopes[-1][1].append(name)
    return name


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and its lineage is truncated.

    The data is written under ``folder`` if given, otherwise to a new scratch path.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder for a step's intermediate results and delete it on success.

    The folder is kept on failure because the next run may need it for recovery.
    """
    folder = new_scratch_path(spark)
    make_folder(spark, folder)
    yield folder
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch data and databases that the session creates in this block, and delete them on success.

    DataFrames built in the block may depend on that data, so write out any results before it exits. Threads
    doing unrelated work concurrently should use separate sessions.
    """
    with working_folder(spark) as folder:
        scopes = _SCRATCH_SCOPES.setdefault(spark, [])
        databases = []
        scopes.append((folder, databases))
        try:
            yield
        finally:
            scopes.pop()
        for name in databases:
            spark.sql(f"DROP DATABASE {name} CASCADE")


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names of a folder on any Hadoop file system, or an empty list if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def estimate_total_bytes(
    spark: SparkSession, uris: Sequence[str], max_lookups: int = 64
) -> int:
    """Estimate total file size, extrapolating from an evenly spaced sample if there are over ``max_lookups`` files."""
    sample = [
        _resolve_hadoop_path(spark, unquote(uri))
        for uri in uris[:: max(len(uris) - 1, 0) // max_lookups + 1]
    ]
    sizes = [fs.getContentSummary(path).getLength() for fs, path in sample]
    return sum(sizes) * len(uris) // max(len(sizes), 1)


def make_folder(spark: SparkSession, location: str) -> bool:
    """Create a folder on any file system accessible to the session, and return whether it was newly created."""
    fs, path = _resolve_hadoop_path(spark, location)
    return not fs.exists(path) and fs.mkdirs(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
