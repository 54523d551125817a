"""Tests for the command-line interface to the corpus operators."""

from __future__ import annotations

import pytest

from shelfworth.llm import queries
from shelfworth.llm.__main__ import main
from shelfworth.sources.scratch import list_folder, get_scratch_root
from tests.tables import to_multiset


def test_command_writes_output_keeps_cache_and_cleans_up_scratch(
    spark, sample_dir, tmp_path
):
    scratch_before = list_folder(spark, get_scratch_root(spark))
    cache_dir = tmp_path / "cache"
    for run in ("cold", "warm"):
        main(
            [
                "token_counts",
                sample_dir,
                str(tmp_path / run),
                "--cache-folder",
                str(cache_dir),
            ]
        )
    assert list_folder(spark, get_scratch_root(spark)) == scratch_before
    assert len(list(cache_dir.glob("tokenizer=*/batch=*"))) == 1
    assert to_multiset(spark.read.parquet(str(tmp_path / "warm"))) == to_multiset(
        queries.token_counts(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "arguments",
    ["", "unknown in out", "main_text in", "main_text in out --cache-folder cache"],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
