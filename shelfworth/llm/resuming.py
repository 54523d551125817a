"""Checkpoint the steps of a long-running job so that it can resume after an interruption."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from shelfworth.sources.scratch import make_folder, list_folder, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckpointStore:
    """Step checkpoints stored under ``folder`` for one ``version`` of a job's inputs."""

    spark: SparkSession
    folder: str
    version: str

    def path_of(self, step_name: str, compute: Callable[[], DataFrame]) -> str:
        """Return the path of a step's Parquet checkpoint, computing it unless an earlier run completed it.

        Each attempt writes to its own directory and creates a success marker on completion. Output from interrupted
        attempts or other versions is neither read nor deleted, and committing does not rely on directory renames.
        """
        step_dir = f"{self.folder.rstrip('/')}/{step_name}"
        marker_dir = f"{step_dir}/_finished/{self.version}"
        if completed_attempts := list_folder(self.spark, marker_dir):
            logger.info("%s was finished earlier", step_name)
            return f"{step_dir}/{completed_attempts[0]}"
        logger.info("computing %s", step_name)
        attempt_id = uuid.uuid4().hex
        with scratch_scope(self.spark):
            compute().write.parquet(f"{step_dir}/{attempt_id}")
        make_folder(self.spark, f"{marker_dir}/{attempt_id}")
        return f"{step_dir}/{attempt_id}"


def fingerprint_tables(tables: Iterable[DataFrame]) -> str:
    """Return a digest of file-based tables that changes when a non-empty data file is added, removed or rewritten."""
    return hashlib.sha256(
        repr([_hash_input_files(df) for df in tables]).encode()
    ).hexdigest()[:16]


def _hash_input_files(df: DataFrame) -> int | None:
    meta = df.metadataColumn("_metadata")
    file_hashes = df.select(
        xxhash64(meta.file_path, meta.file_size, meta.file_modification_time).alias(
            "hash"
        )
    )
    return file_hashes.distinct().agg(bit_xor("hash")).first()[0]
