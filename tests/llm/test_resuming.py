"""Tests for step checkpoints and the input fingerprints that version them."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfworth.llm.resuming import CheckpointStore, fingerprint_tables


def test_computes_step_once_per_version_and_ignores_uncommitted_output(spark, tmp_path):
    uncommitted_path = tmp_path / "step" / "stopped"
    spark.range(9).write.parquet(str(uncommitted_path))
    store_a, store_b = (
        CheckpointStore(spark, str(tmp_path), version) for version in "ab"
    )
    paths = [
        store_a.path_of("step", lambda: spark.range(2)),
        store_b.path_of("step", lambda: spark.range(0)),
        store_a.path_of("step", pytest.fail),
        store_b.path_of("step", pytest.fail),
        str(uncommitted_path),
    ]
    assert [spark.read.parquet(path).count() for path in paths] == [2, 0, 2, 0, 9]


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    def write_and_fingerprint(**files: list[int]) -> str:
        for name, ids in files.items():
            column = pa.array(ids, pa.int64())
            pq.write_table(
                pa.table({"doc_id": column, "_metadata": column}),
                tmp_path / f"{name}.parquet",
            )
        return fingerprint_tables([spark.read.parquet(str(tmp_path))])

    fingerprints = [
        write_and_fingerprint(one=[]),
        write_and_fingerprint(one=[1]),
        write_and_fingerprint(two=[2]),
        write_and_fingerprint(one=[1, 3]),
    ]
    assert len(set(fingerprints)) == 4 and write_and_fingerprint() == fingerprints[-1]
