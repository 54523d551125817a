"""Tests for decontamination, checked against a brute-force alignment of every document with every benchmark item."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfworth.llm import decontamination, frames, queries
from shelfworth.llm.alignment import align
from shelfworth.llm.bloom import BloomFilter
from shelfworth.llm.decontamination import drop_contaminated, find_leaks
from shelfworth.llm.texts import mix64
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edited,
    prose,
    table,
    with_conflicting_columns,
)
from tests.tables import to_multiset

ITEM, LONG_ITEM = prose(1, 40), prose(2, 300)
WORDS_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=15)


def reference_alignment_score(item: list, passage: list) -> int:
    best_score = 0
    previous_row = [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    previous_row[j] + (2 if item_word == passage_word else -1),
                    previous_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best_score = max(best_score, *row)
        previous_row = row
    return best_score


def benchmark(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def embed_in_prose(passage: str, seed: int, before: int = 50) -> str:
    return f"{prose(1000 + seed, before)} {passage} {prose(2000 + seed, 50)}"


def reference_match_scores(texts: list[str], items: list[str]) -> dict:
    """Align every text with every item and return the scores of the matches, keyed by ``(doc_id, item_id)``."""
    scores = {}
    for item_id, words in enumerate(map(str.split, items)):
        for doc_id, text in enumerate(texts):
            raw_score = reference_alignment_score(words, text.split())
            max_score = 2 * len(words)
            if raw_score >= min(max_score / 2, 26) and raw_score >= min(max_score, 16):
                scores[doc_id, item_id] = raw_score / max_score
    return scores


def collect_match_scores(spark, texts: list[str], items: list[str]) -> dict:
    leaks = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, *enumerate(items))
    )
    return {(leak.doc_id, leak.item_id): leak.score for leak in leaks.collect()}


@given(st.lists(st.tuples(WORDS_STRATEGY, WORDS_STRATEGY), min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_alignment_matches_reference_smith_waterman(pairs):
    alignments = align(
        *(pa.array(sequences, pa.list_(pa.int32())) for sequences in zip(*pairs))
    )
    for (item, passage), score, first, last in zip(pairs, *alignments):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[first : last + 1])
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(101_000))
    hit_indices = BloomFilter.of(
        spark.createDataFrame(pa.table({"seed": hashes[:1000].view(np.int64)}))
    ).passing(hashes)
    assert hit_indices[:1000].tolist() == list(range(1000)) and len(hit_indices) < 1010


@pytest.mark.parametrize("broadcast_values", [10**6, 0])
def test_edited_copy_scores_match_full_alignment(spark, monkeypatch, broadcast_values):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", broadcast_values)
    words = ITEM.split()
    passages = [
        ITEM,
        ITEM.upper().replace(" ", ",\n"),
        edited(ITEM, range(0, 40, 4)),
        " ".join(word for position, word in enumerate(words) if position % 6),
        " ".join(
            word + " indeed" * (position % 4 == 0)
            for position, word in enumerate(words)
        ),
        " ".join(words[25:] + words[:25]),
        " ".join(words[:20]),
        " ".join(words[:19]),
        " ".join(words[:12]),
        " ".join(reversed(words)),
    ]
    texts = [
        embed_in_prose(passage, doc_id, before=37 * doc_id + 1)
        for doc_id, passage in enumerate(passages)
    ]
    scores = {
        doc_id: reference_alignment_score(words, re.findall(r"\w+", text.lower())) / 80
        for doc_id, text in enumerate(texts)
    }
    leaks = collect_by_id(
        find_leaks(documents(spark, enumerate(texts)), benchmark(spark, (7, ITEM)))
    )
    assert {doc_id: leak.score for doc_id, leak in leaks.items()} == {
        doc_id: scores[doc_id] for doc_id in range(8)
    }
    assert leaks[1] == (1, 7, 1.0, 38, 77)


def test_ignores_common_phrase_but_flags_frequently_copied_item(spark):
    item = f"which of the following is {ITEM}"
    clean = [
        (doc_id, embed_in_prose("which of the following is", doc_id))
        for doc_id in range(600)
    ]
    copies = [
        (doc_id, embed_in_prose(edited(item, range(0, 45, 5)), doc_id))
        for doc_id in range(600, 900)
    ]
    assert set(
        collect_by_id(
            find_leaks(documents(spark, clean + copies), benchmark(spark, (1, item)))
        )
    ) == set(range(600, 900))


@pytest.mark.parametrize("repeats", [1, 2000])
def test_finds_heavily_edited_copies_regardless_of_frequency(spark, repeats):
    # The items and their corrupted copies are synthetic.
    items = [prose(10 + i, 40) for i in range(4)]
    copies = [
        edited(items[0], range(2, 30, 3)),
        edited(items[1], range(3, 40, 4)),
        edited(items[2], range(2, 40, 3)),
        items[3].replace(" ", " indeed "),
    ]
    texts = [f"page{i} {copy}" for copy in copies for i in range(repeats)]
    expected = reference_match_scores(texts, items)
    assert len(expected) == len(texts)
    assert collect_match_scores(spark, texts, items) == expected


def test_random_edit_scores_match_full_alignment_with_batched_benchmark(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SEGMENTS_AT_ONCE", 3)
    # Synthetic texts with randomly corrupted copies. The small vocabulary makes every alignment seed frequent.
    rng, vocabulary = Random(1), prose(6, 60).split()
    items = [
        " ".join(rng.choices(vocabulary, k=length))
        for length in (3, 8, 12, 16, 27, 40, 59, 64)
    ]
    texts = []
    for item in items * 30:
        words = rng.choices(vocabulary, k=rng.randrange(450))
        edit_weights = [12, *(rng.randrange(5) for _ in range(4))]
        for word in item.split():
            noise_word = rng.choice(vocabulary)
            words += rng.choices(
                [
                    [word],
                    [],
                    [noise_word],
                    [word, noise_word],
                    [word, noise_word, noise_word],
                ],
                edit_weights,
            )[0]
        texts.append(" ".join(words + rng.choices(vocabulary, k=rng.randrange(100))))
    expected = reference_match_scores(texts, items)
    assert 50 < len(expected) < len(texts)
    assert collect_match_scores(spark, texts, items) == expected


def test_fully_aligns_copy_with_insertions_at_any_offset(spark):
    words = prose(7, 64).split()
    copy = " ".join([*words[:32], " um er ".join(["", *words[32:]])])
    texts = [f"{prose(8, offset)} {copy}" for offset in range(0, 600, 7)]
    texts += [
        f"{prose(8, offset)} {' um '.join(words)} {prose(9, 200)}"
        for offset in range(0, 400, 7)
    ]
    assert collect_match_scores(
        spark, texts, [" ".join(words)]
    ) == reference_match_scores(texts, [" ".join(words)])


def test_breaks_ties_in_favor_of_later_occurrence(spark):
    rows = [(gap, f"{ITEM} {prose(8, gap)} {ITEM}") for gap in (0, 200, 900)]
    leaks = collect_by_id(
        find_leaks(documents(spark, rows), benchmark(spark, (1, ITEM)))
    )
    assert {gap: leak.first_word for gap, leak in leaks.items()} == {
        0: 40,
        200: 240,
        900: 940,
    }


@pytest.mark.parametrize("item_words", [65, 127, 128, 191])
def test_finds_excerpt_of_long_item_at_any_offset(spark, item_words):
    words = prose(4, item_words).split()
    excerpts = [
        (start, embed_in_prose(" ".join(words[start : start + 33]), start))
        for start in range(item_words - 32)
    ]
    leaks = find_leaks(
        documents(spark, [*excerpts, (-1, prose(5, 200))]),
        benchmark(spark, (1, " ".join(words))),
    )
    assert set(collect_by_id(leaks)) == set(dict(excerpts))


def test_13_gram_overlap_matches_regardless_of_item_length(spark):
    words = prose(14, 59).split()
    long_item_words = LONG_ITEM.split()
    excerpts = [
        words[:29],
        words[20:33],
        words[20:32],
        *(long_item_words[start : start + 13] for start in range(288)),
    ]
    texts = [
        embed_in_prose(" ".join(excerpt), doc_id)
        for doc_id, excerpt in enumerate(excerpts)
    ]
    scores = collect_match_scores(spark, texts, [" ".join(words), LONG_ITEM])
    assert set(scores) == {
        (0, 0),
        (1, 0),
        *((doc_id, 1) for doc_id in range(3, len(texts))),
    }
    assert (scores[0, 0], scores[1, 0]) == (29 / 59, 13 / 59)


def test_handles_edge_case_rows(spark):
    items = benchmark(
        spark,
        (5, ITEM),
        (4, ITEM),
        (None, LONG_ITEM),
        (6, None),
        (7, ""),
        (8, "two words"),
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "two words"),
        *[(4, ITEM)] * 2,
        (None, ITEM),
        (5, f"{prose(3, 200_000)} {ITEM}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (6, " ".join(LONG_ITEM.split()[120:180]))])
    )
    expected = [
        (4, 4, 1.0, 0, 39),
        (None, 4, 1.0, 0, 39),
        (5, 4, 1.0, 200_000, 200_039),
        (6, None, 1.0, 0, 59),
    ]
    assert to_multiset(
        find_leaks(docs, with_conflicting_columns(items))
    ) == dict.fromkeys(expected, 1)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and set(collect_by_id(clean_docs)) == {
        1,
        2,
        3,
    }


def test_empty_inputs_return_no_matches(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, (1, ITEM))).collect() == []
    assert find_leaks(documents(spark, [(1, ITEM)]), benchmark(spark)).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, training_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize_text(item["text"]) for item in table(training_dir, "benchmark")]
    texts = {
        doc["doc_id"]: normalize_text(doc["text"])
        for doc in table(training_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    flags = {
        doc_id: row.contaminated
        for doc_id, row in collect_by_id(
            queries.benchmark_leaks(spark, training_dir)
        ).items()
    }
    assert flags == expected and any(flags.values())
