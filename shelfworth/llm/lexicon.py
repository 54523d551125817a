"""Learn a lexicon of toxic terms from all labelled documents, regardless of language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, desc, lit, log, try_divide, when

from shelfworth.llm.frames import BATCH_BYTES, map_texts
from shelfworth.llm.texts import (
    ALPHANUMERIC,
    Spans,
    TextBatch,
    byte_class,
    hash_spans,
    run_starts,
)

NUM_FOLDS = 3
STEM_BYTES = 5
# (minimum G statistic, minimum toxic-to-clean likelihood ratio) for each grade, from weakest to strongest.
GRADE_THRESHOLDS = ((8, 10), (25, 10), (25, 200))

_LETTERS = byte_class(rb"[A-Za-z]")
_LEET_CHARS = byte_class(rb"[013457@$!]")
_LEET_TRANSLATION = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)


@dataclass(frozen=True)
class Lexicon:
    """Word and stem hashes, with one column of grades per held-out fold and a final column learned from all folds.

    Training texts use out-of-fold grades to avoid target leakage, so the tree model sees them as it would unseen text.
    """

    terms: np.ndarray
    grades: np.ndarray

    def grade(self, hashes: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Look up each term's grade for its fold. Grades start at 1; unknown or ungraded terms get 0."""
        term_indices = (
            pc.index_in(hashes, value_set=pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(term_indices >= 0)
        grades = np.zeros(len(hashes), np.int8)
        grades[matched] = self.grades[term_indices[matched], folds[matched]]
        return grades


def find_obfuscated_letters(texts: TextBatch) -> np.ndarray:
    """Return the byte offsets of leetspeak digits and symbols between two letters, as in ``st0p``."""
    offsets = np.flatnonzero(texts.mask(_LEET_CHARS))
    is_letter = np.frombuffer(_LETTERS, bool)
    data = np.frombuffer(texts.raw, np.uint8)
    return offsets[is_letter[data[offsets - 1]] & is_letter[data[offsets + 1]]]


def normalize_words(texts: TextBatch) -> Spans:
    """Tokenize into lowercase words, decoding leetspeak digits everywhere and leetspeak symbols between letters."""
    data = np.frombuffer(
        texts.folded().raw.translate(bytes.maketrans(b"013457", b"oieast")), np.uint8
    ).copy()
    leet_offsets = find_obfuscated_letters(texts)
    data[leet_offsets] = _LEET_TRANSLATION[data[leet_offsets]]
    return TextBatch(data.tobytes(), texts.bounds).runs(ALPHANUMERIC)


def stems(words: Spans) -> np.ndarray:
    """Hash the first ``STEM_BYTES`` bytes of each word, approximating the stem shared by its inflected forms."""
    return ~hash_spans(
        words.raw, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
    )


def learn_lexicon(
    examples: DataFrame, doc_counts: np.ndarray, max_terms: int
) -> Lexicon:
    """Learn term grades from ``(text, fold, label)`` examples, whose row counts are ``doc_counts[fold, label]``.

    All terms are counted, and the top ``max_terms`` are kept, ranked by highest grade, then toxic document frequency.
    """
    count_cols = [f"n_{fold}_{label}" for fold in range(NUM_FOLDS) for label in (0, 1)]

    def count_terms(batch: pa.RecordBatch) -> dict:
        words = normalize_words(TextBatch.of(batch["text"]))
        terms = pa.array(
            np.concatenate([words.hashes, stems(words)]).view(np.int64)
        ).dictionary_encode()
        term_doc_keys = np.sort(
            terms.indices.to_numpy().astype(np.int64) * len(batch)
            + np.tile(words.owner, 2)
        )
        term_idx, doc_idx = np.divmod(
            term_doc_keys[run_starts(term_doc_keys)], len(batch)
        )
        col_idx = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[doc_idx]
        counts = np.bincount(
            col_idx * len(terms.dictionary) + term_idx,
            minlength=len(count_cols) * len(terms.dictionary),
        )
        return {
            "term": terms.dictionary,
            **dict(zip(count_cols, np.split(counts, len(count_cols)))),
        }

    def doc_freq(label: int, held_out_fold: int) -> Column:
        return sum(
            F.sum(f"n_{fold}_{label}")
            for fold in range(NUM_FOLDS)
            if fold != held_out_fold
        )

    def grade(held_out_fold: int) -> Column:
        total_clean, total_toxic = (
            doc_counts[np.arange(NUM_FOLDS) != held_out_fold].sum(axis=0).tolist()
        )
        return _grade_term(
            doc_freq(1, held_out_fold),
            doc_freq(0, held_out_fold),
            total_toxic,
            total_clean,
        )

    graded = (
        map_texts(
            examples,
            count_terms,
            ", ".join(f"{name} long" for name in ("term", *count_cols)),
            BATCH_BYTES,
        )
        .groupBy("term")
        .agg(
            array(*map(grade, range(NUM_FOLDS + 1))).alias("grades"),
            doc_freq(1, NUM_FOLDS).alias("toxic"),
        )
        .filter(array_max("grades") > 0)
    )
    top_terms = (
        graded.orderBy(desc(array_max("grades")), desc("toxic"), "term")
        .limit(max_terms)
        .toArrow()
    )
    grades = (
        pc.list_flatten(top_terms["grades"])
        .to_numpy()
        .astype(np.int8)
        .reshape(-1, NUM_FOLDS + 1)
    )
    return Lexicon(top_terms["term"].to_numpy().view(np.uint64), grades)


def _grade_term(
    toxic: Column, clean: Column, total_toxic: int, total_clean: int
) -> Column:
    if not (total_toxic and total_clean):
        return lit(0)

    def g_component(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, expected))
        ).otherwise(0)

    g_statistic = g_component(toxic, total_toxic) + g_component(clean, total_clean)
    return sum(
        (
            (toxic > 1)
            & (g_statistic >= min_g)
            & (toxic / total_toxic >= min_ratio * clean / total_clean)
        ).cast("int")
        for min_g, min_ratio in GRADE_THRESHOLDS
    )
