"""End-to-end pipeline tests on a corpus that exercises every filtering stage."""

from __future__ import annotations

import time
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from shelfworth.llm.tokenizing import Vocabulary
from shelfworth.sources.scratch import materialize
from tests.llm.corpus import documents, edited, prose, with_conflicting_columns
from tests.tables import to_multiset

ITEM, MENU = prose(1, 30), "Home About Contact"
CLEAN_DOCS = {doc_id: prose(100 + doc_id, 120) for doc_id in range(130)}
LOW_QUALITY_DOCS = [
    (200, "too short"),
    (201, None),
    (202, ""),
    (203, prose(2, 100).replace(" ", "### ")),
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0]),
    (301, edited(CLEAN_DOCS[1], [60])),
    (2, f"{CLEAN_DOCS[2]}\n{MENU}"),
]
CONTAMINATED_DOCS = [(400, f"{prose(3, 80)} {edited(ITEM, [9, 19])}")]
EDGE_CASE_DOCS = [(None, prose(4, 50), None, None), (500, prose(5, 30_000))]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *((doc_id, f"{text}\n{MENU}") for doc_id, text in CLEAN_DOCS.items()),
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        *EDGE_CASE_DOCS,
    ]
    pq.write_table(
        with_conflicting_columns(documents(spark, rows)).toArrow(),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table(
            {"doc_id": [*CLEAN_DOCS, 203], "quality": [1] * len(CLEAN_DOCS) + [0]}
        ),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, corpus_dir))
        assert filtered.dtypes == docs.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(filtered.select("doc_id"))
                .collect()
            )
        )
        docs = filtered
    assert removed_ids == [[200, 201, 202, 203], [], [2, 300, 301], [400]]
    rows = docs.collect()
    assert {row.doc_id: row.text for row in rows} == CLEAN_DOCS | {
        row[0]: row[1] for row in EDGE_CASE_DOCS
    }
    assert all(row.n_chars == len(row.text) and set(row[5:]) == {"own"} for row in rows)


@pytest.fixture(scope="module")
def manifest(spark, corpus_dir):
    return corpus_pipeline.run(spark, corpus_dir)


def test_result_is_unchanged_after_repeated_shuffle_output_loss(
    spark, corpus_dir, manifest
):
    """Simulate executor loss by unregistering all shuffle output every few jobs."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_counts_at_loss = [jvm_context.dagScheduler().numTotalJobs()]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(corpus_pipeline.run, spark, corpus_dir)
        while not future.done():
            if (
                n_jobs := jvm_context.dagScheduler().numTotalJobs()
            ) >= job_counts_at_loss[-1] + 5:
                jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
                    jvm_context.env().executorId()
                )
                job_counts_at_loss.append(n_jobs)
            time.sleep(0.02)
    assert len(job_counts_at_loss) > 10 and to_multiset(future.result()) == to_multiset(
        manifest
    )


def test_packed_token_counts_match_retained_documents(manifest):
    tokenizer = tokenizers.Tokenizer.from_buffer(
        Vocabulary.read("byte_bpe_50k.json").content
    )
    packed_counts = manifest.groupBy("doc_id").sum("length").collect()
    expected_docs = CLEAN_DOCS | {row[0]: row[1] for row in EDGE_CASE_DOCS}
    assert dict(packed_counts) == {
        doc_id: len(tokenizer.encode(text).ids) + 1
        for doc_id, text in expected_docs.items()
    }


def test_failed_build_resumes_and_output_matches_manifest(
    spark, corpus_dir, manifest, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, data_dir):
        return docs.filter("raise_error('stopped on purpose') IS NULL")

    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path / "built")
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.build(spark, corpus_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main([corpus_dir, output_dir])

    _, counts, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert counts[:4] == ("136", "136", "133", "132")
    chunks = []
    for row in spark.read.parquet(paths[4]).collect():
        assert len(row.ids) == 4 * 2048 and not any(row.ids[4 * sum(row.lengths) :])
        for doc_id, start, length, end in zip(
            row.doc_ids, row.starts, row.lengths, accumulate(row.lengths)
        ):
            checksum = zlib.crc32(row.ids[4 * (end - length) : 4 * end])
            chunks.append(
                (doc_id, start, length, checksum, row.sequence_id, end - length)
            )
    assert Counter(chunks) == to_multiset(manifest.drop("doc_tokens"))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_nulls_and_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    null_docs = documents(
        spark, [(None, None, None, None), (1, None, None, None), (2, "", "", "")]
    )
    assert stage(spark, null_docs, corpus_dir).count() == (
        0 if name == "quality_rules" else 3
    )
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []
