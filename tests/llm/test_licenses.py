"""Tests for license signatures: keyword prefiltering, suppression, and base phrases against a Python reference."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfworth.llm import queries
from shelfworth.llm.license_signatures import SIGNATURES, Signature
from shelfworth.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General\n * Public License": ["lgpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License,"
    " or (at your option) any later version": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "see https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa-4.0"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "It was never released into the public domain. All rights reserved.": [
        None,
        "reserved",
    ],
    "Dual: BSD-3-Clause or MPL 2.0. Alle Rechte vorbehalten": [
        "bsd-3-clause",
        "mpl-2.0",
        "reserved",
    ],
    "Er kam mit einer Lizenz, the general public liked the apache.": [],
}
PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def detections(spark, texts: list[str], signatures=SIGNATURES) -> list[list]:
    rows_by_id = collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)), signatures)
    )
    return [rows_by_id[doc_id].licenses.detections for doc_id in range(len(texts))]


@given(st.data())
@settings(deadline=None, database=None, max_examples=1500)
def test_keyword_prefilter_has_no_false_negatives(data):
    signature = data.draw(st.sampled_from(SIGNATURES))
    assert signature.keyword in data.draw(
        st.from_regex(signature.pattern, fullmatch=True)
    ).split(" ")


def test_patterns_are_unique_normalized_and_contain_their_keyword():
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 300
    assert [
        signature
        for signature in SIGNATURES
        if re.search(r"(?<!\\)[A-Z]|[.-]", signature.pattern)
    ] == []
    assert [
        signature
        for signature in SIGNATURES
        if signature.keyword not in signature.pattern
    ] == []


def test_keeps_most_specific_signature(spark):
    unsuppressed_labels = [
        [match.label for match in matches if not match.suppressed]
        for matches in detections(spark, list(NOTICES))
    ]
    assert unsuppressed_labels == list(NOTICES.values())


def test_suppresses_by_priority_then_containment_then_order(spark):
    signatures = [
        Signature("inner", "name", "b", "b"),
        Signature("first", "name", "b", "a b"),
        Signature("twin", "name", "a", "a b"),
        Signature("crossing", "name", "b", "b c"),
        Signature("weak", "family", "c", "c d e"),
    ]
    (matches,) = detections(spark, ["A, b c d e"], signatures)
    assert {match.label: match.suppressed for match in matches} == {
        **dict.fromkeys(["first", "crossing"], False),
        **dict.fromkeys(["inner", "twin", "weak"], True),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, f"{prose(1, 200_000)} CC BY"),
        *[(3, "cc by " * 5000)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scanned = scan_licenses(docs)
    assert scanned.columns == [*docs.columns, "licenses"]
    counts = [
        (row.licenses.n_words, len(row.licenses.detections))
        for row in scanned.collect()
    ]
    assert counts == [(0, 0), (0, 0), (200_002, 1), (10_000, 5000), (10_000, 5000)]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_reports_every_base_phrase(spark, training_dir):
    rows_by_id = collect_by_id(queries.license_labels(spark, training_dir))
    for doc in table(training_dir, "documents"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower().decode()
        )
        ngrams = (
            (offset, tuple(words[offset : offset + n]))
            for offset in range(len(words))
            for n in (2, 3)
        )
        labels_by_offset = {
            offset: PHRASES[ngram] for offset, ngram in ngrams if ngram in PHRASES
        }
        row = rows_by_id[doc["doc_id"]]
        labels = sorted(set(labels_by_offset.values()))
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)
        assert ("mit" in row.labels.split(",")) == ("MIT License" in doc["text"])
