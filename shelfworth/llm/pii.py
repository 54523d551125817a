"""Detect personally identifiable information (PII) using Spark's built-in string and array functions.

For each PII kind, a regex finds candidate spans, a validator checks them, and nearby context words raise or lower
their scores. Detection runs as a single projection, with no Python UDFs and no shuffle.

The patterns use possessive quantifiers and match only at the start of a character run. They find the same leftmost
matches as their backtracking equivalents, but in linear time and without recursion on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    element_at,
    flatten,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfworth.llm import checksums
from shelfworth.llm.frames import let, whole_text

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.2
# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = "order|invoice|serial|tracking|sku|isbn|version|build|release|sample|dummy|placeholder"
_SUM_BLOCK_SIZE = 128
_SPANS_SCHEMA = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double,value:string>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``score`` is the base score of a validated match, and ``context`` lists the words that boost it.
    ``marker`` is a prefilter: only texts containing it are searched. If it is unset, the text must contain a digit.
    """

    kind: str
    pattern: str
    score: float
    context: str
    validator: Callable[[Column], Column] | None = None
    marker: str | None = None


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|mail|contact|courriel|correo|kontakt",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "ip|ipv4|address|host|client|server",
        checksums.is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        "card|visa|mastercard|amex|credit|debit|carte|tarjeta|kreditkarte",
        checksums.is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        checksums.is_international_phone,
        marker="+",
    ),
    Recognizer(
        "iban",
        checksums.IBAN_PATTERN,
        0.9,
        "iban|account|bank|konto|compte|cuenta",
        checksums.is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?=[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]{0,4}:)[0-9A-Fa-f:]{6,39}+(?![\w:])",
        0.6,
        "ip|ipv6|address|host|client|server",
        checksums.is_ipv6,
    ),
    Recognizer(
        "mac",
        r"(?<![\w:-])[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}(?![\w:-])",
        0.6,
        "mac|ethernet|bssid",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        0.4,
        "phone|tel|call|mobile|fax",
    ),
    Recognizer(
        "us_ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "ssn|social security",
        checksums.is_us_ssn,
    ),
    Recognizer(
        "ca_sin",
        r"(?<![\w-])[0-9]{3}(?:[ -]?[0-9]{3}){2}(?![\w-])",
        0.2,
        "sin|social insurance",
        checksums.passes_luhn,
    ),
    Recognizer(
        "es_dni",
        r"(?<!\w)[0-9XYZ][0-9]{7}-?[A-Z](?!\w)",
        0.6,
        "dni|nie|nif",
        checksums.is_spanish_id,
    ),
    Recognizer(
        "fr_nir",
        r"(?<!\w)[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}(?!\w)",
        0.45,
        "nir|insee|sécurité sociale|sécu",
        checksums.is_french_nir,
    ),
)


def detect_pii(
    docs: DataFrame,
    *,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``personal_data`` column with the PII spans in ``text`` that score at least ``min_score``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``score`` and a ``value``.
    Spans are sorted by start, then by the order of ``recognizers``. Only spans of different kinds can overlap.
    A match that fails validation is dropped without retrying a shorter one. At the default threshold, negative
    context can't filter out a valid email address, IPv4 address, card number, IBAN or international phone number.

    Rows are processed independently using only ``text``, so duplicates are preserved. Null or empty text yields no
    spans, long text is never truncated, and an existing ``personal_data`` column is replaced.
    """

    def detect_spans(text: Column, has_digit: Column) -> Column:
        span_arrays = [
            when(
                text.contains(rec.marker) if rec.marker else has_digit,
                _recognize(text, rec, rank),
            ).otherwise(array().cast(_SPANS_SCHEMA))
            for rank, rec in enumerate(recognizers)
        ]
        accepted_spans = F.filter(
            concat(*span_arrays), lambda span: span.score >= min_score
        )
        return transform(
            sort_array(accepted_spans), lambda span: span.dropFields("rank")
        )

    spans = let(
        whole_text("text"),
        lambda text: let(
            text.rlike("[0-9]"), lambda has_digit: detect_spans(text, has_digit)
        ),
    )
    return docs.withColumn("personal_data", spans)


def _recognize(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's validated spans. Offsets are derived from the lengths of preceding matches and gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            return struct(
                (end - length(matches[idx])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_with_context(recognizer, gaps[idx], gaps[idx + 1]).alias(
                    "score"
                ),
                matches[idx].alias("value"),
            )

        offset_deltas = transform(
            matches, lambda match, idx: (length(gaps[idx]) + length(match)).cast("long")
        )
        spans = transform(let(offset_deltas, _running_sums), build_span)
        return (
            F.filter(spans, lambda span: recognizer.validator(span.value))
            if recognizer.validator
            else spans
        )

    def locate_matches(matches: Column) -> Column:
        valid_spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, valid_spans).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context = concat_ws(
        " ", right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))
    )

    def has_keyword(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    score = (
        recognizer.score
        + SUPPORT * has_keyword(recognizer.context)
        - DOUBT * has_keyword(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(score, lit(1.0)), 2)


def _running_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array. They are computed in blocks because each append copies the array."""

    def prefix_sums(initial: Column, values: Column) -> Column:
        initial_acc = array(initial).cast("array<bigint>")
        return aggregate(
            values,
            initial_acc,
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        block_totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        bases = F.slice(prefix_sums(zero, block_totals), 1, size(blocks))
        return flatten(
            zip_with(
                bases,
                blocks,
                lambda base, block: F.slice(
                    prefix_sums(base, block), 2, _SUM_BLOCK_SIZE
                ),
            )
        )

    block_starts = sequence(lit(1), size(numbers), lit(_SUM_BLOCK_SIZE))
    return let(
        transform(block_starts, lambda start: F.slice(numbers, start, _SUM_BLOCK_SIZE)),
        accumulate_blocks,
    )
