"""Quality filters with thresholds calibrated to bound the false rejection rate in each stratum.

Two base rules are fixed: a text needs at least ten words, and at most 20% of them may be in repeated n-grams. The
other rules each cap a ratio and are tightened together by a shared strictness level (``rung`` in column and field
names). Each stratum's level is selected by exact binomial tests on labelled documents. Nothing else is fitted on those
documents, so they are a true holdout set.

Null or empty text fails the base rules, and long text is never truncated. A ratio equal to its cutoff passes. Rows are
evaluated independently, so duplicates get the same result. Null is treated as its own stratum, and rows without an id
or label are excluded from calibration. With too few labels (e.g. an empty table), only the base rules apply.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from shelfworth.llm.frames import (
    get_arrow_schema,
    broadcast_if_small,
    filter_by_ids,
    unique_column_name,
)
from shelfworth.llm.quality_signals import with_text_counts
from shelfworth.llm.risk_control import (
    select_strictness_level,
    clopper_pearson_upper_bound,
)
from shelfworth.sources.scratch import materialize

MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
NUM_STRICTNESS_LEVELS = 40


@dataclass(frozen=True)
class QualityRule:
    """An upper limit on the ratio ``count`` / ``per`` that tightens from ``lenient`` to ``strict`` across levels."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, level: int) -> float:
        """Return the maximum ratio allowed at ``level``. Level 0 has no limit; later cutoffs decrease geometrically."""
        return (
            self.lenient
            * (self.strict / self.lenient)
            ** ((level - 1) / (NUM_STRICTNESS_LEVELS - 1))
            if level
            else math.inf
        )

    def first_rung(self, counts: Column) -> Column:
        """Return the lowest level at which this rule rejects the text, or ``NUM_STRICTNESS_LEVELS + 1`` if none."""
        ratio = coalesce(try_divide(counts[self.count], counts[self.per]), lit(0.0))
        cutoffs = lit(
            [self.cutoff(level) for level in range(NUM_STRICTNESS_LEVELS + 1)]
        )
        return size(F.filter(cutoffs, lambda cutoff: ratio <= cutoff))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 1.0, 0.03),
    QualityRule("punctuation", "n_punctuation", "word_chars", 0.6, 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.8, 0.15),
    QualityRule("digits", "n_digits", "word_chars", 0.9, 0.4),
    QualityRule("long_words", "word_chars", "n_words", 30.0, 9.0),
    QualityRule("short_words", "n_short_words", "n_words", 0.98, 0.6),
    QualityRule("echoes", "n_echo_words", "n_words", 0.7, 0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
)


@dataclass(frozen=True)
class Calibration:
    """The strictness level (``rung``) for each ``stratum`` with enough labels, plus a pooled fallback for the rest.

    ``strata`` also holds the supporting statistics: the number of documents labelled good (``n_good``), how many of
    them are rejected (``n_rejected``), and the exact upper confidence ``bound`` on the false rejection rate.
    """

    strata: DataFrame
    pooled_rung: int


def measure_quality(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Add or replace the ``quality`` struct with the text's counts, its ``stratum`` and a ``base_failed`` flag.

    ``first_rung`` is the lowest strictness level that rejects the text, and ``weakest_rule`` is the rule that fails
    at that level. All other columns pass through.
    """
    temp_col = unique_column_name(docs, "counts")
    counts = col(temp_col)
    base_failed = (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )
    rejections = [
        struct(rule.first_rung(counts).alias("rung"), lit(rule.name).alias("rule"))
        for rule in RULES
    ]
    first_rejection = least(*rejections)
    quality = (
        counts.withField("stratum", col(stratum_col).cast("string"))
        .withField("base_failed", base_failed)
        .withField("first_rung", first_rejection.rung)
        .withField("weakest_rule", first_rejection.rule)
    )
    return (
        with_text_counts(docs, temp_col).withColumn("quality", quality).drop(temp_col)
    )


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    *,
    max_rate: float = 0.05,
    delta: float = 0.05,
) -> Calibration:
    """Select strictness levels from ``measured`` documents and ``labels`` ``(doc_id, quality)`` (1 = good, 0 = bad).

    With probability at least 1 - ``delta``, all calibrated strata simultaneously have a false rejection rate of at
    most ``max_rate`` among good documents that pass the base rules. To achieve this, ``delta`` is split across the
    strata and the pooled sample (Bonferroni correction), and each uses fixed-sequence testing over the levels.
    Documents are deduplicated by id and count as good if any of their labels is good.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(col("quality") == 1).alias("good"))
    )
    eligible = measured.select("doc_id", "quality.*").filter("NOT base_failed")
    deduped = eligible.groupBy("doc_id").agg(
        F.min(struct("first_rung", "stratum")).alias("seen")
    )
    totals = count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    histogram = materialize(
        deduped.join(doc_labels, "doc_id")
        .groupBy("seen.stratum", "seen.first_rung")
        .agg(*totals)
    )
    corrected_delta = delta / (histogram.select("stratum").distinct().count() + 1)

    def calibrate_counts(counts: pa.Table) -> list[dict]:
        levels = counts["first_rung"].to_numpy()
        good, bad = (
            np.bincount(
                levels, counts[label].to_numpy(), NUM_STRICTNESS_LEVELS + 2
            ).astype(int)
            for label in ("good", "bad")
        )
        if (
            level := select_strictness_level(good, bad, max_rate, corrected_delta)
        ) is None:
            return []
        n_good = int(good.sum())
        n_rejected = int(good[: level + 1].sum())
        bound = clopper_pearson_upper_bound(n_rejected, n_good, corrected_delta)
        return [
            {"rung": level, "n_good": n_good, "n_rejected": n_rejected, "bound": bound}
        ]

    def calibrate_stratum(key: tuple, counts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [{"stratum": key[0].as_py(), **row} for row in calibrate_counts(counts)],
            arrow_schema,
        )

    schema = "stratum string, rung int, n_good long, n_rejected long, bound double"
    arrow_schema = get_arrow_schema(schema)
    pooled_histogram = histogram.groupBy("first_rung").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    pooled_result = calibrate_counts(pooled_histogram.toArrow())
    strata = materialize(
        histogram.groupBy("stratum").applyInArrow(calibrate_stratum, schema)
    )
    return Calibration(strata, pooled_result[0]["rung"] if pooled_result else 0)


def apply_quality_rules(measured: DataFrame, calibration: Calibration) -> DataFrame:
    """Add a ``kept`` flag to ``quality``, and the name of the failing rule, if any, as ``rejected_by``.

    ``guaranteed`` is false for strata with too few labels. They fall back to the pooled level, which bounds the
    overall false rejection rate but not the rate within an individual stratum.
    """
    temp_col = unique_column_name(measured, "chosen")
    selected = col(temp_col)
    quality = col("quality")
    levels = broadcast_if_small(
        calibration.strata.select(struct("stratum", "rung").alias(temp_col))
    )
    exceeds_cutoff = quality.first_rung <= coalesce(
        selected.rung, lit(calibration.pooled_rung)
    )
    rejected_by = when(quality.base_failed, "base").when(
        exceeds_cutoff, quality.weakest_rule
    )
    updated_quality = (
        quality.withField("kept", rejected_by.isNull())
        .withField("rejected_by", rejected_by)
        .withField("guaranteed", selected.isNotNull())
    )
    with_level = measured.join(
        levels, quality.stratum.eqNullSafe(selected.stratum), "left"
    )
    return with_level.withColumn("quality", updated_quality).drop(temp_col)


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    **calibration_options: float,
) -> DataFrame:
    """Calibrate on the labelled subset of ``docs`` and return the rows that pass, preserving the input schema."""
    input_df = docs.withColumnRenamed(
        "quality", unique_column_name(docs, "own_quality")
    )
    labelled = filter_by_ids(input_df, labels.filter("quality IS NOT NULL"), keep=True)
    calibration = calibrate(
        measure_quality(labelled, stratum_col), labels, **calibration_options
    )
    evaluated = apply_quality_rules(measure_quality(input_df, stratum_col), calibration)
    return evaluated.filter("quality.kept").drop("quality").toDF(*docs.columns)
