"""Tests for sequence packing: the packing plan and the round trip between documents and packed sequences."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfworth.llm import queries
from shelfworth.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    pack_sequences,
)
from shelfworth.llm.packing_plan import (
    pack_best_fit,
    enumerate_full_patterns,
    plan_packing,
    solve_pattern_counts,
)
from shelfworth.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.tables import to_multiset

VOCABULARY = Vocabulary.read("byte_bpe_50k.json")
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_buffer(VOCABULARY.content)
COUNT_STRATEGY = st.integers(0, 30) | st.integers(0, 10**11)
HISTOGRAM_STRATEGY = st.lists(COUNT_STRATEGY, min_size=1, max_size=24).map(
    lambda counts: np.array([0, *counts])
)


def reference_token_ids(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def get_validated_sequence_lengths(chunks: list, window: int) -> list[int]:
    """Return the sequence lengths, asserting that IDs and offsets are contiguous and each sequence fits the window."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    sequence_lengths = []
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= window
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


def test_enumerates_all_full_patterns_up_to_max_depth():
    sizes = range(20, 0, -1)
    expected = {
        pattern
        for depth in (1, 2, 3)
        for pattern in combinations_with_replacement(sizes, depth)
        if sum(pattern) == 20
    }
    assert sorted(enumerate_full_patterns(20, 3, 20)) == sorted(expected)


@given(HISTOGRAM_STRATEGY)
@settings(deadline=None, database=None)
def test_pattern_counts_satisfy_nnls_optimality_conditions(histogram):
    window = len(histogram) - 1
    patterns = np.array(
        [(*pattern, 0, 0)[:3] for pattern in enumerate_full_patterns(window, 3, window)]
    )
    matrix = np.array(
        [np.bincount(pattern, minlength=window + 1)[1:] for pattern in patterns]
    ).T
    pattern_counts = solve_pattern_counts(patterns, histogram)
    neg_gradient = (
        matrix.T @ (histogram[1:] - matrix @ pattern_counts) / max(histogram.max(), 1)
    )
    assert (
        pattern_counts.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[pattern_counts > 0]).max(initial=0) < 1e-6
    )


@given(HISTOGRAM_STRATEGY, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_plan_covers_length_histogram_exactly(histogram, depth):
    planned_histogram = np.zeros_like(histogram)
    for pattern, count in plan_packing(histogram, depth).items():
        assert count > 0 and 0 < sum(pattern) < len(histogram)
        np.add.at(planned_histogram, list(pattern), count)
    assert planned_histogram.tolist() == histogram.tolist()


def test_least_squares_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([9, 6, 5] * 600, minlength=21)
    assert plan_packing(histogram, 3) == {(9, 6, 5): 600}
    assert pack_best_fit(histogram).total() == 650


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "twice")] * 2,
        (4, " a" * 63),
        (5, prose(1, 20_000)),
    ]
    rows += [(10 + i, prose(i, i % 9)) for i in range(200)]
    chunks = split_into_chunks(
        with_conflicting_columns(documents(spark, rows)),
        VOCABULARY,
        window=64,
        end_id=1,
    )
    packed = pack_chunks(
        chunks.selectExpr("*", "'own' AS size", "'own' AS place"), window=64, unit=1
    )
    sequences = collect_by_id(assemble_sequences(packed, window=64, pad_id=7))
    chunk_rows = packed.collect()
    get_validated_sequence_lengths(chunk_rows, 64)

    unpacked_tokens = Counter()
    for chunk in chunk_rows:
        sequence = sequences[chunk.sequence_id]
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(token_ids) == 64
            and set(token_ids[sum(sequence.lengths) :]) <= {7}
            and chunk["size"] == "own"
        )
        chunk_tokens = token_ids[chunk.offset : chunk.offset + chunk.length]
        unpacked_tokens.update(
            (chunk.doc_id, *token) for token in enumerate(chunk_tokens, chunk.start)
        )
    assert unpacked_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(reference_token_ids(text))
    )


def test_sequences_record_token_provenance(spark):
    def collect_sequences(rows: list[tuple]) -> list:
        chunks = split_into_chunks(
            documents(spark, rows), VOCABULARY, window=64, end_id=1
        )
        return pack_sequences(
            chunks.selectExpr("*", "'own' AS piece_id"), window=64, pad_id=7, unit=1
        ).collect()

    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "twice")] * 2,
        (3, "other"),
        (4, prose(1, 900)),
    ]
    unpacked_tokens = Counter()
    for sequence in collect_sequences(rows):
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        for doc_id, start, chunk_tokens in zip(
            sequence.doc_ids, sequence.starts, chunks
        ):
            unpacked_tokens.update(
                (doc_id, *token) for token in enumerate(chunk_tokens.tolist(), start)
            )
    assert unpacked_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(reference_token_ids(text))
    )
    assert collect_sequences([]) == []


def test_placement_does_not_depend_on_partitioning(spark):
    chunks = spark.range(600).selectExpr(
        "id AS doc_id", "0 AS start", "IF(id % 3 = 0, 7, 1 + id * id % 32) AS length"
    )
    assert to_multiset(pack_chunks(chunks, window=32, unit=2)) == to_multiset(
        pack_chunks(chunks.repartition(5), window=32, unit=2)
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert queries.packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length from 1 to 32"):
        pack_chunks(
            spark.range(1).selectExpr("id AS doc_id", "0 AS start", "33 AS length"),
            window=32,
        )


def test_query_packs_every_token_once_with_little_padding(spark, training_dir):
    chunks = queries.packed_pieces(spark, training_dir).collect()
    expected = []
    for doc in table(training_dir, "documents"):
        token_ids = np.array(reference_token_ids(doc["text"]), "<u4")
        doc_chunks = (
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        )
        expected += [
            (
                doc["doc_id"],
                start,
                len(chunk_tokens),
                zlib.crc32(chunk_tokens),
                len(token_ids),
            )
            for start, chunk_tokens in doc_chunks
        ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert np.mean(get_validated_sequence_lengths(chunks, 2048)) > 0.99 * 2048
