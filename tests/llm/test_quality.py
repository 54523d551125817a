"""Tests for quality rules: counts against a Python reference, and the false rejection guarantee by simulation."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from shelfworth.llm import queries
from shelfworth.llm.quality import (
    RULES,
    calibrate,
    apply_quality_rules,
    filter_by_quality,
    measure_quality,
)
from shelfworth.llm.risk_control import (
    binomial_cdf,
    select_strictness_level,
    clopper_pearson_upper_bound,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.tables import to_multiset

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_text_with_symbols(seed: int, n_symbols: int) -> str:
    return prose(seed, 100).replace(" ", "# ", n_symbols)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_counts_match_reference_on_random_text(spark):
    rng, fragments = Random(1), [
        "a ",
        "a ",
        "b ",
        "A ",
        "é😀",
        "\n",
        "\n",
        "\r",
        "\xa0",
        "\x1c",
        "#",
        " ",
        "\x0b",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)),
    ]
    metrics = collect_by_id(measure_quality(documents(spark, enumerate(texts))))
    actual = [
        tuple(metrics[doc_id].quality[name] for name in BASE_COUNT_COLUMNS)
        for doc_id in range(len(texts))
    ]
    assert actual == [reference_counts(text) for text in texts]


@pytest.mark.parametrize(("errors", "trials"), [(0, 0), (0, 59), (3, 200), (40, 40)])
def test_binomial_cdf_and_upper_bound_match_exact_formula(errors, trials):
    def reference_cdf(rate: float) -> float:
        return sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(errors + 1)
        )

    assert binomial_cdf(errors, trials, 0.05) == pytest.approx(reference_cdf(0.05))
    assert reference_cdf(
        clopper_pearson_upper_bound(errors, trials, 0.01)
    ) == pytest.approx(0.01 if errors < trials else 1, rel=1e-5)


def test_selected_strictness_level_meets_risk_bound_with_required_confidence():
    # Each level rejects another 1% of good documents, and so many bad ones that only the binomial test limits strictness.
    rng = np.random.default_rng(1)
    probabilities = [0, *[0.0101] * 20, 0.798]
    levels = [
        select_strictness_level(
            rng.multinomial(400, probabilities), np.full(22, 1000), 0.05, 0.1
        )
        for _ in range(500)
    ]
    assert np.mean(np.array(levels) >= 5) <= 0.1 and np.median(levels) >= 3


def test_calibrates_cutoff_per_stratum(spark):
    # Twenty symbols indicate low quality in prose, but are normal in code. The last stratum is too small to calibrate.
    doc_specs = (
        [("prose", 0, 1)] * 120
        + [("prose", 20, 0)] * 30
        + [(None, 20, 1)] * 120
        + [(None, 70, 0)] * 30
    )
    doc_specs += [("rare", 0, 1), ("rare", 70, 0)]
    docs = documents(
        spark,
        (
            (n, make_text_with_symbols(n, n_symbols), lang)
            for n, (lang, n_symbols, _) in enumerate(doc_specs)
        ),
    )
    metrics = measure_quality(docs)
    calibration = calibrate(
        metrics,
        make_labels_df(spark, ((n, spec[2]) for n, spec in enumerate(doc_specs))),
    )

    strata = collect_by_id(calibration.strata)
    assert set(strata) == {"prose", None} and all(
        row.bound <= 0.05 for row in strata.values()
    )
    assert (
        RULES[0].cutoff(strata["prose"].rung)
        < 0.2
        <= RULES[0].cutoff(strata[None].rung)
        < 0.7
    )
    rows_by_id = collect_by_id(apply_quality_rules(metrics, calibration))
    actual = [
        (rows_by_id[n].quality.kept, rows_by_id[n].quality.guaranteed)
        for n in range(len(doc_specs))
    ]
    assert actual == [(bool(is_good), lang != "rare") for lang, _, is_good in doc_specs]


def test_applies_only_base_rules_to_edge_case_rows_with_too_few_labels(spark):
    text_at_repeat_limit = f"{prose(1, 5)} {prose(2, 40)} {prose(1, 5)}"
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3, 9)),
        (4, prose(3, 10), None),
        (5, text_at_repeat_limit),
        (6, "echo " * 10**5),
    ]
    rows += [(None, prose(4, 200_000)), *[(7, make_text_with_symbols(5, 90))] * 2]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered = filter_by_quality(
        docs, make_labels_df(spark, [(7, 0), (7, 0), (4, None), (None, 1), (5, 1)])
    )
    assert filtered.columns == docs.columns
    assert to_multiset(filtered.select("doc_id", "quality")) == {
        (4, "own"): 1,
        (5, "own"): 1,
        (None, "own"): 1,
        (7, "own"): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_by_quality(documents(spark, []), make_labels_df(spark, [])).collect()
        == []
    )


def test_query_matches_reference_counts_and_agrees_with_quality_labels(
    spark, training_dir
):
    rows_by_id = collect_by_id(queries.quality_verdicts(spark, training_dir))
    expected = {
        doc["doc_id"]: reference_counts(doc["text"])
        for doc in table(training_dir, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == expected
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labelled = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in table(training_dir, "labels")
    ]
    assert (
        np.mean(
            [row.kept for is_good, row in labelled if is_good and not row.base_failed]
        )
        > 0.98
    )
    assert np.mean([row.kept for is_good, row in labelled if not is_good]) < 0.05
