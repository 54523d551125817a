"""Test helpers for inspecting the writes, shuffle metrics and output files of Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@contextmanager
def watching_writes(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``watch`` on each DataFrame before any thread writes it while the context is active."""

    def wrap_write(write_method):
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            watch(writer._df)
            write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as mp:
        for method_name in ("parquet", "insertInto", "saveAsTable"):
            mp.setattr(
                DataFrameWriter,
                method_name,
                wrap_write(getattr(DataFrameWriter, method_name)),
            )
        yield


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of shuffle records written. Assumes no other jobs run concurrently."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = jvm_sc.dagScheduler().numTotalJobs()
    job()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        tracker.getJobInfo, range(first_job_id, jvm_sc.dagScheduler().numTotalJobs())
    )
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def list_data_files(spark: SparkSession, database: str) -> set[Path]:
    """Return the Parquet file paths of all tables in a database."""
    return set(
        Path(
            spark.catalog.getDatabase(database).locationUri.removeprefix("file:")
        ).rglob("*.parquet")
    )
