"""Spark session settings."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# Resource sizing, the catalog and spark.checkpoint.dir are left to the cluster configuration.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams and reruns repeat plans whose generated classes exceed the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # By default, partition discovery runs one task per directory, and the task overhead outweighs the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SETTINGS_LOCKS: WeakKeyDictionary[SparkSession, threading.RLock] = WeakKeyDictionary()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` and restore the previous values on exit.

    A per-session lock is held throughout, so one thread cannot restore a setting that another still relies on.
    """
    with _SETTINGS_LOCKS.setdefault(spark, threading.RLock()):
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
