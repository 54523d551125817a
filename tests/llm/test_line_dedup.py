"""Tests for boilerplate line removal, using synthetic hosts and the reference SQL."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfworth.llm import frames, queries
from shelfworth.llm.line_dedup import remove_boilerplate_lines
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_executed_plan,
    collect_statement_rows,
    with_conflicting_columns,
)
from tests.tables import to_multiset


def test_removes_only_lines_above_per_host_share_threshold(spark):
    def make_host_rows(
        first_id: int, source: str | None, n_pages: int, n_with_menu: int
    ) -> list[tuple]:
        return [
            (first_id + n, f"own {n}" + "\n Menu\r" * (n < n_with_menu), "en", source)
            for n in range(n_pages)
        ]

    rows = [
        *make_host_rows(0, "above", 10, 4),
        *make_host_rows(100, "tie", 10, 3),
        *make_host_rows(200, "small", 2, 2),
        *make_host_rows(300, None, 3, 3),
    ]
    cleaned = collect_by_id(
        remove_boilerplate_lines(documents(spark, rows), max_share=0.3, min_pages=3)
    )
    assert {doc_id for doc_id, row in cleaned.items() if row.n_lines_removed} == {
        0,
        1,
        2,
        3,
        300,
        301,
        302,
    }
    assert (cleaned[0].text, cleaned[100].text) == ("own 0", "own 0\n Menu\r")


@pytest.mark.parametrize("broadcast_values", [10**6, 0])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_values):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", broadcast_values)
    long_text = "\n".join(map(str, range(100_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "echo\n\necho\n\necho"),
        (None, f"{long_text}\nmenu"),
        (5, "\n"),
    ]
    rows += [(4, "menu")] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned = remove_boilerplate_lines(docs, min_pages=3)
    assert cleaned.columns == [*docs.columns, "n_lines_removed"]
    assert to_multiset(
        cleaned.select("doc_id", "text", "n_lines", "n_lines_removed", "host")
    ) == {
        (1, None, 0, 0, "own"): 1,
        (2, "", 1, 0, "own"): 1,
        (3, "echo\n\necho\n\necho", 5, 0, "own"): 1,
        (None, long_text, 100_001, 1, "own"): 1,
        (4, "", 1, 1, "own"): 2,
        (5, "\n", 2, 0, "own"): 1,
    }


def test_empties_long_duplicate_pages_unless_spare_whole_pages_is_set(spark):
    long_text = "\n".join(map(str, range(50_000)))
    docs = documents(
        spark, [*((doc_id, long_text) for doc_id in range(5)), (5, "7\nown\n49999")]
    )
    assert to_multiset(remove_boilerplate_lines(docs).select("text")) == {
        ("",): 5,
        ("own",): 1,
    }
    assert to_multiset(
        remove_boilerplate_lines(docs, spare_whole_pages=True).select("text")
    ) == {(long_text,): 5, ("own",): 1}


def test_large_host_does_not_skew_partitions_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cleaned = remove_boilerplate_lines(
        documents(session, ((n, f"menu\nown {n}") for n in range(2000)))
    )
    rows = cleaned.select("text", spark_partition_id()).collect()
    assert {text for text, _ in rows} == {f"own {n}" for n in range(2000)}
    assert max(Counter(partition for _, partition in rows).values()) < 700


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, training_dir):
    cleaned = queries.line_dedup(spark, training_dir)
    assert to_multiset(cleaned) == collect_statement_rows("line_dedup", training_dir)
    assert not cleaned.filter("n_lines_removed > 0").isEmpty()
    assert "Python" not in get_executed_plan(cleaned)
