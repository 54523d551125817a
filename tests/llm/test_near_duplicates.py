"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfworth.llm import frames, metric_join, queries, voronoi
from shelfworth.llm.metric_join import JoinSettings, join_regions
from shelfworth.llm.near_duplicates import (
    drop_near_duplicates,
    count_links,
    group_near_duplicates,
    find_similar_pairs,
)
from shelfworth.sources.scratch import new_scratch_path
from tests.llm.corpus import (
    documents,
    edited,
    prose,
    collect_statement_rows,
    with_conflicting_columns,
)
from tests.tables import to_multiset

JACCARD_THRESHOLD = Fraction(4, 5)


def shingles(text: str) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1) if words else 0)
    )


def reference_similar_pairs(
    sets: dict[int, frozenset], threshold: Fraction = JACCARD_THRESHOLD
) -> set[tuple[int, int]]:
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    return {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return a shuffled mix of edited copies, sliding windows, texts sharing a passage, and unrelated texts."""
    rng = Random(1)
    edited_copies = [
        edited(prose(1, 120), rng.sample(range(120), rng.randrange(6)), i)
        for i in range(70)
    ]
    words = prose(2, 700).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 600, 8)
    ]
    shared_passage_texts = [
        f"{prose(3, 80)} {prose(100 + n_extra, n_extra)}" for n_extra in range(1, 40)
    ]
    all_texts = [
        *edited_copies,
        *sliding_windows,
        *shared_passage_texts,
        *(prose(seed, 30) for seed in range(200, 230)),
    ]
    rng.shuffle(all_texts)
    return all_texts


@pytest.fixture(scope="module")
def clustered_sets() -> dict[int, frozenset]:
    """Return 12 clusters of sets, plus a chain of overlapping sets that spans several Voronoi cells."""
    rng = Random(2)
    clusters = [
        frozenset(rng.sample(range(100 * (doc_id % 12), 100 * (doc_id % 12) + 44), 40))
        for doc_id in range(240)
    ]
    return dict(
        enumerate(
            [
                *clusters,
                *(
                    frozenset(range(2000 + 2 * step, 2040 + 2 * step))
                    for step in range(80)
                ),
            ]
        )
    )


def make_members_batch(sets: dict[int, frozenset]) -> pa.RecordBatch:
    common_fields = {"region": 0, "home": True}
    return pa.RecordBatch.from_pylist(
        [
            {
                **common_fields,
                "doc_id": doc_id,
                "size": len(passages),
                "passages": sorted(passages),
                "weights": [1] * len(passages),
            }
            for doc_id, passages in sets.items()
        ]
    )


@pytest.mark.parametrize(
    ("threshold", "block_sets"), [(0.8, 1024), (0.8, 12), (0.5, 30)]
)
def test_finds_all_similar_pairs_regardless_of_block_size(
    spark, texts, threshold, block_sets
):
    pairs, members = find_similar_pairs(
        documents(spark, enumerate(texts)), threshold=threshold, block_sets=block_sets
    )
    representatives = {doc_id: texts.index(text) for doc_id, text in enumerate(texts)}
    assert {
        row.doc_id: row.representative for row in members.collect()
    } == representatives
    distinct_sets = {
        doc_id: shingles(texts[doc_id]) for doc_id in representatives.values()
    }
    assert sorted(to_multiset(pairs).elements()) == sorted(
        reference_similar_pairs(distinct_sets, Fraction(str(threshold)))
    )


@pytest.mark.parametrize(("block_sets", "broadcast_values"), [(1024, 10**6), (10, 0)])
def test_groups_match_connected_components(
    spark, texts, monkeypatch, block_sets, broadcast_values
):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", broadcast_values)
    sets = dict(enumerate(map(shingles, texts)))
    expected = {
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in reference_connected_components(
            sets, reference_similar_pairs(sets)
        ).items()
    }
    assert (
        set(
            to_multiset(
                group_near_duplicates(
                    documents(spark, enumerate(texts)), block_sets=block_sets
                )
            )
        )
        == expected
    )


def test_pivots_prune_most_comparisons_without_missing_pairs(
    clustered_sets, monkeypatch
):
    comparison_counts = []
    original_similar_between = voronoi.similar_between

    def spy_similar_between(sets, left, right, threshold):
        comparison_counts.append(len(left) * len(right))
        return original_similar_between(sets, left, right, threshold)

    monkeypatch.setattr(voronoi, "similar_between", spy_similar_between)
    n_sets = len(clustered_sets)
    sets = voronoi.WeightedSets.of(make_members_batch(clustered_sets))
    pair_batches = voronoi.join_region(
        sets, np.arange(n_sets), np.ones(n_sets, bool), JACCARD_THRESHOLD, pivots=16
    )
    assert sorted(
        tuple(sorted(pair)) for pairs in pair_batches for pair in zip(*pairs)
    ) == sorted(reference_similar_pairs(clustered_sets))
    assert sum(comparison_counts) < n_sets**2 / 4


def test_splits_large_region_in_multiple_passes(spark, clustered_sets, monkeypatch):
    splits, original_cells = [], metric_join._cells
    monkeypatch.setattr(
        metric_join,
        "_cells",
        lambda assignments: splits.append(1) or original_cells(assignments),
    )
    members = spark.createDataFrame(pa.table(make_members_batch(clustered_sets)))
    pairs = join_regions(
        members, JoinSettings(JACCARD_THRESHOLD, False, 16, 60), new_scratch_path(spark)
    )
    assert sorted(tuple(sorted(pair)) for pair in pairs.collect()) == sorted(
        reference_similar_pairs(clustered_sets)
    )
    assert len(splits) >= 2


def test_dense_cluster_is_connected_through_pivots_without_block_pairs(
    spark, monkeypatch
):
    block_pair_counts = []
    original_block_pairs = metric_join._block_pairs

    def spy_block_pairs(assignments):
        block_pair_counts.append(original_block_pairs(assignments).count())
        return original_block_pairs(assignments)

    monkeypatch.setattr(metric_join, "_block_pairs", spy_block_pairs)
    docs = documents(
        spark, ((doc_id, f"{prose(1, 100)} page{doc_id}") for doc_id in range(1500))
    )
    assert to_multiset(
        group_near_duplicates(docs, block_sets=100).select("component_id")
    ) == {(0,): 1500}
    assert block_pair_counts == [0]


def test_handles_edge_case_rows(spark):
    nine_words = prose(1, 9)
    long_text = prose(2, 200_000)
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two words"),
            (5, "two\tWORDS"),
            (6, "É"),
            (7, "é"),
        ),
        *(
            (8, nine_words),
            (9, nine_words.rpartition(" ")[0]),
            (10, long_text),
            (11, edited(long_text, [199_990])),
        ),
        *(
            (12, "repeated row"),
            (12, "repeated row"),
            (13, "a smaller text"),
            (13, "two words"),
            (None, "two words"),
        ),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected_groups = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 5, 8),
        (9, 4, 8),
    ]
    expected_groups += [
        (10, 199_996, 10),
        (11, 199_996, 10),
        (12, 1, 12),
        (13, 1, 4),
        (None, 1, None),
    ]
    assert to_multiset(group_near_duplicates(docs)) == dict.fromkeys(expected_groups, 1)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id")) == {
        (doc_id,): 1 for doc_id in (1, 2, 3, 4, 6, 7, 8, 10, 12, None)
    }


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(documents(spark, []), threshold=0)


def test_query_matches_reference_sql(spark, sample_dir):
    assert to_multiset(
        queries.near_duplicates(spark, sample_dir)
    ) == collect_statement_rows("near_duplicates", sample_dir)


def test_link_counts_include_exact_duplicates(spark):
    text = prose(1, 100)
    chain = [text, edited(text, [10, 30]), edited(text, [10, 30, 50, 70])]
    texts = [*[chain[0]] * 3, chain[1], *[chain[2]] * 2, prose(2, 100), "", "", None]
    counts = count_links(
        *find_similar_pairs(documents(spark, [*enumerate(texts), (None, text)]))
    )
    assert dict(counts.collect()) == {
        **dict(enumerate([3, 3, 3, 5, 2, 2, 0, 0, 0, 0])),
        None: 0,
    }
