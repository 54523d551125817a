"""Tests for token counts against the tokenizer libraries, and for the token count cache."""

from __future__ import annotations

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, replace, sha2, unhex

from shelfworth.llm import frames, queries, token_counts
from shelfworth.llm.byte_bpe import get_mergeable_ranks
from shelfworth.llm.token_counts import TokenCountCache, count_tokens
from shelfworth.llm.tokenizing import Encoder, Vocabulary
from shelfworth.sources.scratch import new_scratch_path
from tests.llm.corpus import documents, prose, table, with_conflicting_columns
from tests.tables import to_multiset
from tests.watching import count_shuffled_rows

PIECES = Vocabulary.read("piece_bpe_32k.model")
BYTES = Vocabulary.read("byte_bpe_50k.json")
SENTENCEPIECE_MODEL = sentencepiece.SentencePieceProcessor(model_proto=PIECES.content)
BYTE_MODEL = tokenizers.Tokenizer.from_buffer(BYTES.content)
BYTE_ENCODER = Encoder(BYTES)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0    　",
    "  ",
    "the",
    "é",
    "à",
    "'s",
    "12",
    "!",
    "<|endoftext|>",
]
LATIN_TEXT_STRATEGY = st.text(st.characters(max_codepoint=0x24F))


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join)
        | LATIN_TEXT_STRATEGY
        | st.text(),
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_encoding_distinct_words_equals_encoding_whole_texts(texts):
    token_ids, offsets = BYTE_ENCODER.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        BYTE_MODEL.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_mergeable_ranks_are_none_when_merging_by_id_would_differ():
    def build_tokenizer(*merges: tuple[str, str]) -> tokenizers.Tokenizer:
        tokens = [
            *tokenizers.pre_tokenizers.ByteLevel.alphabet(),
            *map("".join, merges),
        ]
        tokenizer = tokenizers.Tokenizer(
            tokenizers.models.BPE(
                {token: n for n, token in enumerate(tokens)}, list(merges)
            )
        )
        tokenizer.pre_tokenizer = BYTE_MODEL.pre_tokenizer
        return tokenizer

    assert get_mergeable_ranks(build_tokenizer(("a", "b"), ("ab", "c")))[b"abc"] == 257
    assert (
        get_mergeable_ranks(build_tokenizer(("b", "c"), ("a", "b"), ("ab", "c")))
        is None
    )
    assert len(get_mergeable_ranks(BYTE_MODEL)) == 50_256


def test_tokenizer_with_normaliser_encodes_whole_texts():
    vocabulary = Vocabulary.read("word_bpe_49k.json")
    text = "Two  WORDS, é"
    expected = (
        tokenizers.Tokenizer.from_buffer(vocabulary.content)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert Encoder(vocabulary).encode(pa.array([text]))[0].tolist() == expected


@pytest.mark.parametrize(("bound", "shuffles_cache"), [(100, False), (1, True)])
def test_shuffles_cache_only_when_batch_exceeds_broadcast_threshold(
    spark, monkeypatch, bound, shuffles_cache
):
    monkeypatch.setattr(token_counts, "BROADCAST_VALUES", bound)
    cache_dir = new_scratch_path(spark)
    batch = ["text 7", "text 7", "a new text"]
    results = []
    count_tokens(
        documents(spark, ((doc_id, f"text {doc_id}") for doc_id in range(2000))),
        PIECES,
        cache_dir,
    )
    docs = documents(spark, enumerate(batch))
    n_shuffled = count_shuffled_rows(
        spark, lambda: results.extend(count_tokens(docs, PIECES, cache_dir).collect())
    )
    assert [row[2:] for row in sorted(results)] == [
        (len(SENTENCEPIECE_MODEL.encode(text)), "7" in text) for text in batch
    ]
    assert n_shuffled > 2000 if shuffles_cache else n_shuffled < 200


def test_only_distinct_cache_misses_are_encoded_and_appended(spark):
    cache_dir = new_scratch_path(spark)

    def run_batch(vocabulary: Vocabulary, *texts: str) -> tuple[list[bool], int]:
        counts = count_tokens(
            documents(spark, enumerate(texts)), vocabulary, cache_dir
        ).orderBy("doc_id")
        return [row.cached for row in counts.collect()], TokenCountCache(
            spark, cache_dir, vocabulary
        ).read().count()

    assert run_batch(PIECES, "one", "two", "one") == ([False, False, False], 2)
    assert run_batch(PIECES, "two", "three", "one") == ([True, False, True], 3)
    assert run_batch(PIECES, "three") == ([True], 3)
    assert run_batch(BYTES, "three") == ([False], 1)


def test_uses_cached_count_and_deduplicates_cache_entries(spark):
    cache_dir = new_scratch_path(spark)
    docs = documents(spark, [(1, "one")])
    entry = docs.select(
        unhex(sha2("text", 256)).alias("digest"), lit(99).cast("long").alias("n_tokens")
    )
    TokenCountCache(spark, cache_dir, PIECES).append(entry.union(entry))
    assert count_tokens(docs, PIECES, cache_dir).collect() == [(1, 3, 99, True)]


def test_texts_equal_after_normalisation_share_cache_entry(spark):
    cache_dir = new_scratch_path(spark)
    docs = documents(spark, [(1, "a\r\nb"), (2, "a\nb")])
    counts = count_tokens(
        docs, PIECES, cache_dir, normalise=lambda text: replace(text, lit("\r"))
    )
    assert to_multiset(counts.select("n_bytes", "n_tokens")) == {
        (3, len(SENTENCEPIECE_MODEL.encode("a\nb"))): 2
    }
    assert TokenCountCache(spark, cache_dir, PIECES).read().count() == 1


@pytest.mark.parametrize("broadcast_values", [10**6, 0])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_values):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", broadcast_values)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "é <s>"),
        (3, "é <s>"),
        (3, "other"),
        (4, prose(1, 50_000)),
    ]
    rows += [(None, "other"), (5, "other"), (5, "and more")]
    cache_dir = new_scratch_path(spark)
    counts = count_tokens(
        with_conflicting_columns(documents(spark, rows)), PIECES, cache_dir
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(SENTENCEPIECE_MODEL.encode(text or "")),
            False,
        )
        for doc_id, text in rows
    ]
    assert sorted(to_multiset(counts).elements(), key=str) == sorted(expected, key=str)
    assert TokenCountCache(spark, cache_dir, PIECES).read().count() == 6


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), PIECES, new_scratch_path(spark)).collect()
        == []
    )


def test_query_matches_sentencepiece_counts(spark, sample_dir):
    counts = [
        (doc, len(SENTENCEPIECE_MODEL.encode(doc["text"])))
        for doc in table(sample_dir, "documents")
    ]
    expected = {
        (doc["doc_id"], len(doc["text"].encode()), count, count > 4096): 1
        for doc, count in counts
    }
    assert to_multiset(queries.token_counts(spark, sample_dir)) == expected
