"""Tests for vectorised TextBatch operations against Python string operations."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfworth.llm.texts import ALPHANUMERIC, NOT_SPACE, TextBatch, iter_row_slices

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\t\x00é😀", max_size=60), min_size=1, max_size=8
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_whitespace_split(texts):
    words = TextBatch.of(pa.array(texts, pa.string())).runs(NOT_SPACE)
    expected = [(text or "").encode().split() for text in texts]
    actual = [words.raw[start:end] for start, end in zip(words.starts, words.ends)]
    assert (words.counts.tolist(), actual) == (
        [len(text_words) for text_words in expected],
        sum(expected, []),
    )
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_ngrams_respect_text_boundaries_and_map_one_to_one_to_hashes(texts):
    hashes, _ = TextBatch.of(pa.array(texts, pa.string())).runs(NOT_SPACE).ngrams(3)
    words_per_text = [(text or "").encode().split() for text in texts]
    expected = [
        ngram for words in words_per_text for ngram in zip(words, words[1:], words[2:])
    ]
    assert len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_folding_normalises_case_and_unicode_punctuation():
    words = (
        TextBatch.of(pa.array(["«Été»\xa0“ÜBER”—Niño’s 中"]))
        .folded()
        .runs(ALPHANUMERIC)
    )
    actual = [
        words.raw[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == ["été", "über", "niño", "s", "中"]


def test_slices_cover_every_row_once():
    column = pa.array(["a" * 7, None, "b" * 30, "", "c" * 4])
    batches = [
        column[row_slice].to_pylist() for row_slice in iter_row_slices(column, 10)
    ]
    assert len(batches) > 1 and sum(batches, []) == column.to_pylist()
