"""Tests for toxicity scoring: hand-computed features and held-out accuracy. The offensive texts are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfworth.llm import queries
from shelfworth.llm.lexicon import NUM_FOLDS, Lexicon
from shelfworth.llm.toxicity import train_toxicity
from shelfworth.llm.toxicity_features import FEATURES, compute_dense_features
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
    table,
    with_conflicting_columns,
)

EMPTY_LEXICON = Lexicon(np.empty(0, np.uint64), np.empty((0, NUM_FOLDS + 1), np.int8))
INVENTED_SLURS = ["zwarq", "quixxel", "jychor", "wozzyx"]


def example(seed: int) -> tuple[str, int]:
    """Return a (text, label) pair. Toxic texts contain invented slurs or an insult aimed at the reader."""
    rng = Random(seed)
    words = prose(seed, 20 + seed * 7 % 97).split()
    variant = seed % 6
    insertions = [
        rng.sample(INVENTED_SLURS, 2),
        ["you idiot"],
        ["idiot"],
        ["you"],
        [],
        [],
    ][variant]
    for insertion in insertions:
        words.insert(rng.randrange(20), insertion)
    return " ".join(words), int(variant < 2)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((doc_id, example(doc_id)[0]) for doc_id in range(600)),
        (600, None),
        (601, ""),
        (None, "no id"),
    ]
    labels = [
        *((doc_id, example(doc_id)[1]) for doc_id in range(600)),
        (0, 0),
        (600, 0),
        (601, None),
        (None, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    return train_toxicity(docs, make_labels_df(spark, labels), max_rows=500, n_trees=8)


def test_dense_features_match_hand_computed_values():
    texts = ["You are an ID!OT!!!", "idiot a b c d e f g you m0ron sooo", None]
    rows = compute_dense_features(pa.array(texts), np.full(3, NUM_FOLDS), EMPTY_LEXICON)
    shouted, mixed, empty = (dict(zip(FEATURES, row, strict=True)) for row in rows)
    feature_names = (
        "insults_density",
        "addressed_density",
        "disguise_rate",
        "second_person_closeness",
        "capital_rate",
    )
    assert {shouted[name] for name in feature_names} == {0.25} and shouted[
        "exclamation_rate"
    ] == 0.2
    assert (
        mixed["insults_burst"],
        mixed["addressed_density"],
        mixed["stretch_rate"],
    ) == (2, 1 / 11, 1 / 11)
    assert set(empty.values()) == {0}


def test_learned_lexicon_and_proximity_generalise_to_unseen_texts(spark, model):
    test_examples = {doc_id: example(doc_id) for doc_id in range(1000, 1300)}
    scored = model.score(
        documents(
            spark, ((doc_id, text) for doc_id, (text, _) in test_examples.items())
        )
    )
    errors = [
        abs(row.score - test_examples[doc_id][1])
        for doc_id, row in collect_by_id(scored).items()
    ]
    assert np.mean(np.array(errors) > 0.5) < 0.02 and np.mean(errors) < 0.05
    assert "Exchange" not in get_executed_plan(scored)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "you idiot"),
        *[(3, "you idiot")] * 2,
        (4, prose(1, 200_000)),
    ]
    scores = [
        row.score
        for row in model.score(
            with_conflicting_columns(documents(spark, rows))
        ).collect()
    ]
    assert (
        scores[0] == scores[1] < 0.5
        and scores[2] == scores[3] == scores[4] > 0.5 > scores[5] >= 0
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (2, None)], 0), ([(1, 1)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, "b")])
    assert train_toxicity(docs, make_labels_df(spark, labels)).score(
        docs
    ).collect() == [(1, score), (2, score)]


def test_predicts_label_mean_for_identical_texts_with_conflicting_labels(spark):
    docs = documents(spark, [(1, "same"), (2, "same")])
    scores = (
        train_toxicity(docs, make_labels_df(spark, [(1, 0), (2, 1)]), n_trees=2)
        .score(docs)
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx([0.5, 0.5])


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, training_dir, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = {
        label["doc_id"]: label["toxic"] for label in table(training_dir, "labels")
    }
    flipped_labels = [
        toxic ^ is_held_out(doc_id) for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{training_dir}/documents.parquet"),
        tmp_path / "documents.parquet",
    )

    predictions = collect_by_id(queries.toxicity_scores(spark, str(tmp_path)))

    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.5)
        for doc_id, row in predictions.items()
    )
    outcomes = np.array(
        [
            (predictions[doc_id].predicted, toxic)
            for doc_id, toxic in true_labels.items()
            if is_held_out(doc_id)
        ]
    )
    assert (outcomes[:, 0] == outcomes[:, 1]).mean() > 0.93 and outcomes[
        outcomes[:, 1] == 1, 0
    ].mean() > 0.5
