"""Detect license notices in text using ordered signature rules.

Text is tokenized into words (runs of digits, letters and non-ASCII characters) with ASCII letters lowercased, so
comment markers, line breaks and punctuation don't prevent a match. Each signature has a keyword that appears in all
of its matches. The keyword acts as a prefilter, so the regex runs only on the few texts that contain it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfworth.llm.frames import whole_text, with_text_metrics
from shelfworth.llm.license_signatures import SIGNATURES, Signature
from shelfworth.llm.texts import ALPHANUMERIC

_SCAN_SCHEMA = (
    "n_words long, detections array<struct<"
    "label: string, evidence: string, first_word: long, last_word: long, score: double, suppressed: boolean>>"
)
_NORMALIZATION_TABLE = bytes(
    value if ALPHANUMERIC[value] else ord(" ") for value in range(256)
).lower()


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add a ``licenses`` struct column with ``n_words`` and ``detections``, sorted by start position.

    Each detection has a ``label``, an ``evidence`` type with its ``score``, and zero-based ``first_word`` and
    ``last_word`` offsets. It is ``suppressed`` if it overlaps an unsuppressed detection of higher priority, or is
    contained in one of equal priority. If span and priority are equal, the earlier signature takes precedence. A
    denial such as "not in the public domain" has no label and only serves to suppress other detections.

    Rows are scanned independently without a shuffle, so duplicate rows are preserved. Null or empty text yields no
    words and no detections, and text is never truncated. An existing ``licenses`` column is overwritten.
    """
    rules_by_keyword = defaultdict(list)
    for rank, signature in enumerate(signatures):
        rules_by_keyword[signature.keyword.encode()].append(
            (rank, signature, f" (?:{signature.pattern})(?= )".encode())
        )
    keywords = frozenset(rules_by_keyword)

    def scan_batch(column: pa.Array) -> dict:
        n_words, detections = [], []
        for text in column.cast(pa.large_binary()).to_pylist():
            words = text.translate(_NORMALIZATION_TABLE).split()
            candidate_rules = sorted(
                rule
                for keyword in keywords.intersection(words)
                for rule in rules_by_keyword[keyword]
            )
            n_words.append(len(words))
            detections.append(
                _resolve_overlaps(_match(words, candidate_rules))
                if candidate_rules
                else []
            )
        return {"n_words": n_words, "detections": detections}

    return with_text_metrics(
        docs, "licenses", scan_batch, _SCAN_SCHEMA, whole_text("text")
    )


def _match(
    words: list[bytes], rules: list[tuple[int, Signature, bytes]]
) -> list[tuple[int, int, Signature]]:
    """Return each rule's matches as half-open word ranges, in rule order."""
    padded_text = b" ".join([b"", *words, b""])
    space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
    return [
        (*np.searchsorted(space_offsets, match.span()).tolist(), signature)
        for _, signature, pattern in rules
        for match in re.finditer(pattern, padded_text)
    ]


def _resolve_overlaps(matches: list[tuple[int, int, Signature]]) -> list[tuple]:
    """Convert matches to detections and flag suppressed ones, preferring higher priority, then longer spans."""
    spans_by_word: dict[int, list[tuple[int, int]]] = defaultdict(list)
    detections = []
    for start, end, signature in sorted(
        matches, key=lambda match: (-match[2].priority, match[0] - match[1])
    ):
        outranked = any(
            priority > signature.priority
            for word in range(start, end)
            for priority, _ in spans_by_word[word]
        )
        suppressed = outranked or any(
            other_end >= end for _, other_end in spans_by_word[start]
        )
        for word in () if suppressed else range(start, end):
            spans_by_word[word].append((signature.priority, end))
        detections.append(
            (
                signature.label,
                signature.evidence,
                start,
                end - 1,
                signature.score,
                suppressed,
            )
        )
    return sorted(detections, key=lambda detection: detection[2])
