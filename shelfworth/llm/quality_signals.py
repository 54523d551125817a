"""Text statistics used by the quality rules. Words are split on ASCII whitespace, and lines on line feeds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfworth.llm.frames import whole_text, with_text_metrics
from shelfworth.llm.texts import (
    NOT_SPACE,
    Spans,
    TextBatch,
    byte_class,
    mix64,
    run_starts,
)

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

_CHARACTER_COUNTS = {
    "word_chars": byte_class(rb"[^ \t-\r\x80-\xbf]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_punctuation": byte_class(rb"[!-/:-@\[-`{-~]"),
}
COUNT_FIELDS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_short_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
_NOT_NEWLINE = byte_class(rb"[^\n]")


def with_text_counts(docs: DataFrame, output_col: str) -> DataFrame:
    """Add the struct ``output_col`` with all ``COUNT_FIELDS`` computed over the full ``text``. Null text yields zeros.

    ``word_chars`` counts the code points in words, ``n_echo_words`` the words identical to the previous word, and
    ``n_repeat_words`` the words covered by a 5-gram that occurs more than once in the text. ``n_lines`` counts the
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    """
    return with_text_metrics(
        docs,
        output_col,
        _compute_text_counts,
        ", ".join(f"{field} long" for field in COUNT_FIELDS),
        whole_text("text"),
    )


def _compute_text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    texts = TextBatch.of(column)
    words = texts.runs(NOT_SPACE)
    lines = texts.runs(_NOT_NEWLINE)
    nonblank = np.flatnonzero(
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.ends)
    )
    _, first_occurrences = np.unique(
        lines.hashes[nonblank] + mix64(lines.owner[nonblank]), return_index=True
    )
    word_keys = words.hashes + words.owner.astype(np.uint64)
    return {
        "n_words": words.counts,
        **{
            name: texts.count(char_class)
            for name, char_class in _CHARACTER_COUNTS.items()
        },
        "n_short_words": words.count(words.ends - words.starts <= SHORT_WORD_BYTES),
        "n_echo_words": words.counts - words.count(run_starts(word_keys)),
        "n_repeat_words": words.count(_in_repeated_window(words)),
        "n_lines": lines.count(nonblank),
        "n_dup_lines": lines.count(nonblank) - lines.count(nonblank[first_occurrences]),
    }


def _in_repeated_window(words: Spans) -> np.ndarray:
    hashes, ngram_starts = words.ngrams(REPEAT_WINDOW)
    keys = hashes + words.owner[ngram_starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = ngram_starts[
        order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    ]
    covered = np.zeros(len(words.starts), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered
