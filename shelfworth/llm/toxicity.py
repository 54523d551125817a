"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from shelfworth.llm.frames import (
    filter_by_ids,
    select_id_and_text,
    with_id_membership,
    with_text_metrics,
)
from shelfworth.llm.lexicon import NUM_FOLDS, Lexicon, learn_lexicon
from shelfworth.llm.texts import to_list_array
from shelfworth.llm.toxicity_features import FEATURES, compute_dense_features
from shelfworth.sources.scratch import materialize, working_folder

# One in this many training texts is held out for calibration.
_CALIBRATION_ONE_IN = 4
# Weight of the raw GBT score, which breaks ties between texts with the same calibrated score.
_TIE_BREAK_WEIGHT = 0.001
_SAMPLING_BUCKETS = 1 << 30


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by ``train_toxicity``. Only ``base_rate`` is set if either class had no training examples."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic, without a shuffle.

        The score depends only on the text, and nulls are scored as empty strings. Duplicate rows and identical texts
        therefore get the same score, regardless of their ids and other columns.
        """
        texts = select_id_and_text(docs)
        if self.trees is None:
            return texts.select("doc_id", lit(self.base_rate).alias("score"))
        features_df = _with_features(texts, lit(NUM_FOLDS), self.lexicon).select(
            "doc_id", "features"
        )
        calibrated_df = self.calibration.transform(
            _with_raw_score(features_df, self.trees)
        )
        score = (1 - _TIE_BREAK_WEIGHT) * col("calibrated") + _TIE_BREAK_WEIGHT * col(
            "raw_score"
        )
        return calibrated_df.select("doc_id", score.alias("score"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 200_000,
    max_terms: int = 20_000,
    n_trees: int = 25,
    depth: int = 3,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 1 or 0 in ``labels`` ``(doc_id, toxic)``.

    The lexicon is built from all labelled documents and keeps ``max_terms`` terms. The classifier and calibrator are
    fitted on separate splits of a hash-based sample of at most ``max_rows`` distinct texts.

    Null ids and labels are ignored, and an id with conflicting labels counts as toxic. Identical texts share a fold
    and split to prevent leakage between duplicates. Without labels every score is 0.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    texts = with_id_membership(
        filter_by_ids(select_id_and_text(docs), valid_labels, keep=True),
        valid_labels.filter("toxic = 1"),
        "label",
    )
    with working_folder(docs.sparkSession) as scratch_dir:
        keyed_df = texts.select(
            "text", col("label").cast("int"), xxhash64("text").alias("key")
        )
        examples = materialize(
            keyed_df.withColumn("fold", pmod("key", lit(NUM_FOLDS))), scratch_dir
        )
        class_counts = np.zeros((NUM_FOLDS, 2), np.int64)
        for fold, label, count in examples.groupBy("fold", "label").count().collect():
            class_counts[fold, label] = count
        base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
        if not class_counts.sum(axis=0).all():
            return ToxicityModel(base_rate)

        lexicon = learn_lexicon(examples, class_counts, max_terms)
        sampled_examples = examples.filter(
            pmod(xxhash64("key"), lit(_SAMPLING_BUCKETS))
            < _SAMPLING_BUCKETS * max_rows / int(class_counts.sum())
        )
        features_df = _with_features(sampled_examples, col("fold"), lexicon).select(
            "key", "label", "features"
        )
        sample_df = materialize(
            features_df.dropDuplicates(["key", "label"])
            .orderBy("key", "label")
            .limit(max_rows),
            scratch_dir,
        )
        train_df, calibration_df = _split_train_calibration(sample_df)
        gbt_model = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, maxBins=128, stepSize=0.3, seed=1
        ).fit(train_df)
        isotonic = IsotonicRegression(
            featuresCol="raw_score", predictionCol="calibrated"
        )
        return ToxicityModel(
            base_rate,
            lexicon,
            gbt_model,
            isotonic.fit(_with_raw_score(calibration_df, gbt_model)),
        )


def _split_train_calibration(sample_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and calibration sets. Use all rows for both if either split would lack a class."""
    is_calibration = pmod(shiftright("key", 32), lit(_CALIBRATION_ONE_IN)) == 0
    if sample_df.select(is_calibration, "label").distinct().count() < 4:
        return sample_df, sample_df
    return sample_df.filter(~is_calibration), sample_df.filter(is_calibration)


def _with_features(texts: DataFrame, fold: Column, lexicon: Lexicon) -> DataFrame:
    def extract_features(column: pa.Array, folds: pa.Array) -> dict:
        feature_matrix = compute_dense_features(column, folds.to_numpy(), lexicon)
        return {
            "values": to_list_array(
                feature_matrix.ravel(), np.full(len(feature_matrix), len(FEATURES))
            )
        }

    features_df = with_text_metrics(
        texts, "features", extract_features, "values array<double>", "text", fold
    )
    return features_df.withColumn(
        "features", array_to_vector(col("features")["values"])
    )


def _with_raw_score(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw_score", vector_to_array(col("probability"))[1]
    )
