"""Tests for PII detection against reference regular expressions. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

from shelfworth.llm import queries
from shelfworth.llm.pii import detect_pii
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_executed_plan,
    table,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

POSITIVE_CASES = {
    "pay to DE89 3704 0044 0532 0130 00 EUR": ("iban", "DE89 3704 0044 0532 0130 00"),
    "GB82WEST12345698765432.": ("iban", "GB82WEST12345698765432"),
    "from 2001:db8::8a2e:370:7334 today": ("ipv6", "2001:db8::8a2e:370:7334"),
    "device 00:1A:2B:3C:4D:5E": ("mac", "00:1A:2B:3C:4D:5E"),
    "call (212) 555-0147": ("local_phone", "(212) 555-0147"),
    "SSN: 219-09-9999": ("us_ssn", "219-09-9999"),
    "social insurance 046 454 286": ("ca_sin", "046 454 286"),
    "12345678Z": ("es_dni", "12345678Z"),
    "Sécurité sociale 2 69 05 49 588 157 80": ("fr_nir", "2 69 05 49 588 157 80"),
}
NEGATIVE_CASES = [
    "DE89 3704 0044 0532 0130 01",
    "4111 1111 1111 1112",
    "at 12:30:45 in std::vector",
    "219-09-9999",
    "SSN: 666-09-9999",
    "social insurance 046 454 287",
    "12345678A",
    "serial 12345678Z",
    "1.2.3.256",
]


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts: list[str | None]) -> list[list]:
    rows_by_id = collect_by_id(detect_pii(documents(spark, enumerate(texts))))
    return [rows_by_id[doc_id].personal_data for doc_id in range(len(texts))]


def test_basic_pii_types_match_reference_on_random_text(spark):
    rng = Random(1)
    fragments = [
        *"ab_@@...-+ ()0129é😀\n",
        "x@y.z",
        "10.0.0.1",
        "0255",
        "4111 1111 1111 1111",
        "+1 555 010 0100",
        " order ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    actual = [
        [(s.kind, s.start, s.end) for s in spans if s.kind in REFERENCE_PATTERNS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [reference_pii_spans(text) for text in texts]


def test_validates_extended_pii_types_by_checksum_and_context(spark):
    actual = [
        [(span.kind, span.value) for span in spans]
        for spans in collect_pii_spans(spark, [*POSITIVE_CASES, *NEGATIVE_CASES])
    ]
    assert actual == [
        *([span] for span in POSITIVE_CASES.values()),
        *([] for _ in NEGATIVE_CASES),
    ]


def test_context_words_adjust_score(spark):
    texts = [
        f"{prefix} 4111111111111111"
        for prefix in ("Visa card", "so", "invoice", "card" + " far" * 20)
    ]
    assert [spans[0].score for spans in collect_pii_spans(spark, texts)] == [
        1.0,
        0.8,
        0.6,
        0.8,
    ]


def test_handles_long_character_runs_and_many_matches(spark):
    many_emails = " ".join(f"é{number}@example.org" for number in range(5_000))
    texts = ["a" * 10**6 + " @", "1 " * 10**5, "a@" + "b." * 10**5 + "c", many_emails]
    letter_run_spans, digit_run_spans, (long_email_span,), email_spans = (
        collect_pii_spans(spark, texts)
    )
    assert (letter_run_spans, digit_run_spans, long_email_span.end) == (
        [],
        [],
        len(texts[2]),
    )
    assert [
        (span.kind, span.start, span.end) for span in email_spans
    ] == reference_pii_spans(many_emails)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), (None, "a@b.c"), *[(3, "a@b.c")] * 2])
    )
    result = detect_pii(docs)
    assert result.columns == [*docs.columns, "personal_data"]
    assert [len(row.personal_data) for row in result.collect()] == [0, 0, 1, 1, 1]
    assert detect_pii(documents(spark, [])).collect() == []


def test_query_computes_counts_and_digests_without_udfs_or_shuffles(
    spark, training_dir
):
    result = queries.personal_data(spark, training_dir)
    rows_by_id = collect_by_id(result)
    for doc in table(training_dir, "documents"):
        spans = reference_pii_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert rows_by_id[doc["doc_id"]][1:6] == (*counts, digest)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
