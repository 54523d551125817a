"""Shared test fixtures: a Spark session, sample datasets and a scratch database."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfworth.session import build_session
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import CHECKPOINT_SETTING, create_scratch_database
from tests.messy import generate_messy_tables
from tests.tables import write_tables

# The tests run many queries on few rows, so compilation, reporting and file creation dominate the runtime.
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shelfworth tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            CHECKPOINT_SETTING: str(base_dir / "shared"),
            **LOW_OVERHEAD_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample of the retail dataset."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Return the directory of a sample large enough to evaluate models and sketches."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with every kind of data quality issue and return its directory."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty and return its directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def messy(spark: SparkSession, messy_dir: str) -> RetailData:
    return RetailData.from_folder(spark, messy_dir)


@pytest.fixture
def database(spark: SparkSession) -> str:
    """Create an empty scratch database and return its name."""
    return create_scratch_database(spark)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
