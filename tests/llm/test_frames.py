"""Tests for the DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pytest

from shelfworth.llm import frames
from tests.llm.corpus import documents, get_executed_plan

EDGE_CASE_IDS = [None, -(2**62), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**63 - 1]


@pytest.mark.parametrize(
    ("bound", "join"), [(100, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_filters_by_edge_case_ids_below_and_above_broadcast_threshold(
    spark, monkeypatch, bound, join
):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", bound)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(session, ((doc_id, "") for doc_id in EDGE_CASE_IDS))
    for filter_ids, other_ids in (
        (EDGE_CASE_IDS[::2], EDGE_CASE_IDS[1::2]),
        (EDGE_CASE_IDS[1::2], EDGE_CASE_IDS[::2]),
    ):
        ids_df = documents(session, ((doc_id, "") for doc_id in filter_ids * 2))
        for keep, expected in ((True, filter_ids), (False, other_ids)):
            filtered_docs = frames.filter_by_ids(docs, ids_df, keep=keep)
            assert (
                sorted(
                    (row.doc_id for row in filtered_docs.collect()),
                    key=EDGE_CASE_IDS.index,
                )
                == expected
            )
            assert (
                join in get_executed_plan(filtered_docs)
                and filtered_docs.columns == docs.columns
            )


def test_preserves_user_configured_arrow_batch_size(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    session.conf.set(config_key, "1000")
    frames.map_texts(documents(session, []), dict, "doc_id long")
    assert session.conf.get(config_key) == "1000"
