"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns, regardless of
their names. Every stage handles nulls in any column, texts of any length, duplicate rows and empty input.
``run`` materializes each stage's output in shared storage to limit recomputation after an executor failure.
``build``, which the CLI calls, retains those outputs as checkpoints, writes the token ids and resumes interrupted runs.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfworth.llm.decontamination import drop_contaminated
from shelfworth.llm.frames import unique_column_name
from shelfworth.llm.line_dedup import remove_boilerplate_lines
from shelfworth.llm.near_duplicates import drop_near_duplicates
from shelfworth.llm.quality import filter_by_quality
from shelfworth.llm.queries import packing_manifest, read_table, training_sequences
from shelfworth.llm.resuming import CheckpointStore, fingerprint_tables
from shelfworth.session import build_session
from shelfworth.sources.scratch import materialize, new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter by quality rules calibrated per language on the ``labels`` table. Null and empty texts are dropped."""
    return filter_by_quality(docs, read_table(spark, data_dir, "labels"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``.

    No rows are dropped. A document that would lose all its lines is left unchanged, so deduplication keeps one copy.
    """
    temp_names = {
        name: unique_column_name(docs, f"own_{name}")
        for name in ("n_lines", "n_lines_removed")
    }
    cleaned = remove_boilerplate_lines(
        docs.withColumnsRenamed(temp_names), spare_whole_pages=True
    )
    if dtype := dict(docs.dtypes).get("n_chars"):
        cleaned = cleaned.withColumn("n_chars", length("text").cast(dtype))
    return cleaned.drop(*temp_names).toDF(*docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no words or a null id are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row and assign its chunks to training sequences. A null or empty text yields only the EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output, cleaning up intermediate results."""
    docs = read_table(spark, data_dir, "documents")
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            stage_path = (
                result_path if stage_number == len(STAGES) else new_scratch_path(spark)
            )
            with scratch_scope(spark):
                docs = materialize(stage(spark, docs, data_dir), stage_path)
    return docs


def build(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Write each cleaning stage's output and the training ``sequences`` under ``output_dir``, and return their paths.

    Stages already completed for the same input files are skipped. If any input file changes, all stages rerun
    into new directories. Use a different ``output_dir`` after changing a stage or the tokenizer.
    """
    inputs = {
        name: read_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    store = CheckpointStore(spark, output_dir, fingerprint_tables(inputs.values()))
    docs = inputs["documents"]
    paths = {}
    for name, stage in STAGES[:-1]:
        paths[name] = store.path_of(name, partial(stage, spark, docs, data_dir))
        docs = spark.read.parquet(paths[name])
    return paths | {
        "sequences": store.path_of("sequences", partial(training_sequences, docs))
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Build training sequences from a directory's documents and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="a folder that all executors share; name it again to resume"
    )
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfworth").setLevel(logging.INFO)

    spark = build_session("shelfworth corpus")
    for name, path in build(spark, options.data_dir, options.output_dir).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
