"""A semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses the content view (words), the other the page view (layout and metadata). In each
round both score all unlabelled documents, and each one's most confident predictions become
pseudo-labels for the other. Both are then calibrated on ground-truth labels only, and combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, xxhash64

from kithgraph.llm.batches import lists_to_matrix, to_struct_array
from kithgraph.llm.quality_views import (
    NUM_INDICATOR_FEATURES,
    NUM_CONTINUOUS_FEATURES,
    VIEWS,
    build_document_views,
)
from kithgraph.llm.training import LogisticModel, fit_logistic, sample_by_label, sigmoid
from kithgraph.operators.ordering import top_per_group
from kithgraph.workspace import materialize, release

_QUANTILE_LEVELS = np.linspace(0, 1, 26)[1:-1]
_NUM_FOLDS = 3
_SCORES_SCHEMA = "score DOUBLE, content_score DOUBLE, page_score DOUBLE"


@dataclass(frozen=True)
class TrainingExamples:
    """Feature vectors, labels and sample weights for one view."""

    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, view: str) -> TrainingExamples:
        vectors = lists_to_matrix(
            table[view], NUM_CONTINUOUS_FEATURES + NUM_INDICATOR_FEATURES
        )
        return cls(vectors, table["label"].to_numpy(), table["weight"].to_numpy())

    def __getitem__(self, rows: np.ndarray) -> TrainingExamples:
        return TrainingExamples(
            self.vectors[rows], self.labels[rows], self.weights[rows]
        )


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression on indicator features and on continuous features binarized at quantile thresholds."""

    quantiles: np.ndarray
    model: LogisticModel

    @classmethod
    def fit(cls, *datasets: TrainingExamples) -> ViewClassifier:
        vectors = np.concatenate([dataset.vectors for dataset in datasets])
        labels = np.concatenate([dataset.labels for dataset in datasets])
        continuous_features = (
            vectors[:, :NUM_CONTINUOUS_FEATURES]
            if len(vectors)
            else np.zeros((1, NUM_CONTINUOUS_FEATURES))
        )
        quantiles = np.quantile(continuous_features, _QUANTILE_LEVELS, axis=0)
        return cls(
            quantiles,
            fit_logistic(cls._features(vectors, quantiles), labels, penalty=2.0),
        )

    @staticmethod
    def _features(vectors: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
        binarized = (vectors[:, None, :NUM_CONTINUOUS_FEATURES] > quantiles).reshape(
            len(vectors), quantiles.size
        )
        return np.hstack(
            [
                binarized - np.repeat(1 - _QUANTILE_LEVELS, NUM_CONTINUOUS_FEATURES),
                vectors[:, NUM_CONTINUOUS_FEATURES:],
            ],
            dtype=np.float32,
        )

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        return self.model.margins(self._features(vectors, self.quantiles))


@dataclass(frozen=True)
class QualityModel:
    """A classifier and its Platt scaling for each view, and the model that combines their log-odds."""

    classifiers: list[ViewClassifier]
    calibrations: list[LogisticModel]
    combination: LogisticModel

    @classmethod
    def fit(
        cls, labelled: list[TrainingExamples], pseudo_labelled: list[TrainingExamples]
    ) -> QualityModel:
        """Fit and combine the view classifiers, calibrating on out-of-fold margins of the labelled examples."""
        labels = labelled[0].labels
        weights = labelled[0].weights
        folds = np.arange(len(labels)) % _NUM_FOLDS
        calibrations = []
        log_odds = []
        for examples, pseudo_examples in zip(labelled, pseudo_labelled):
            margins = np.zeros((len(labels), 1))
            for fold in range(_NUM_FOLDS):
                fold_classifier = ViewClassifier.fit(
                    examples[folds != fold], pseudo_examples
                )
                margins[folds == fold, 0] = fold_classifier.margins(
                    examples.vectors[folds == fold]
                )
            calibrations.append(fit_logistic(margins, labels, 0.1, weights))
            log_odds.append(calibrations[-1].margins(margins))
        classifiers = [
            ViewClassifier.fit(examples, pseudo_examples)
            for examples, pseudo_examples in zip(labelled, pseudo_labelled)
        ]
        return cls(
            classifiers,
            calibrations,
            fit_logistic(np.column_stack(log_odds), labels, 0.1, weights),
        )

    def predict(self, content: pa.Array, page: pa.Array) -> pa.Array:
        log_odds = [
            calibration.margins(classifier.margins(lists_to_matrix(view))[:, None])
            for classifier, calibration, view in zip(
                self.classifiers, self.calibrations, (content, page)
            )
        ]
        scores = sigmoid(
            np.stack([self.combination.margins(np.column_stack(log_odds)), *log_odds])
        ).round(9)
        return to_struct_array(
            score=scores[0], content_score=scores[1], page_score=scores[2]
        )


def co_train(
    views: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 6000,
    exchanges: int = 3,
    rows_per_exchange: int = 300,
    min_confidence: float = 0.9,
) -> QualityModel:
    """Co-train a quality model on the materialized output of :func:`build_document_views`.

    Uses at most ``max_training_rows`` labels, given as ``doc_id, quality`` (0 or 1). In each of the
    ``exchanges`` rounds, a view pseudo-labels up to ``rows_per_exchange`` more documents per class, with
    at least ``min_confidence``. Pseudo-labels are reselected every round, so earlier ones can be dropped.
    """
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS label").dropna()
    sample = _collect_training_rows(
        sample_by_label(views, valid_labels, max_training_rows)
    )
    labelled = [TrainingExamples.of(sample, view) for view in VIEWS]
    model = QualityModel.fit(labelled, [examples[:0] for examples in labelled])
    if not exchanges or len(set(labelled[0].labels)) < 2:
        return model

    unlabelled = materialize(
        views.join(valid_labels.select("doc_id").distinct(), "doc_id", "left_anti")
    )
    stack_args = ", ".join(
        f"'{view}', scores.{view}_score, {other_view}"
        for view, other_view in zip(VIEWS, VIEWS[::-1])
    )
    for exchange in range(1, exchanges + 1):
        confident_predictions = (
            _with_scores(unlabelled, model)
            .selectExpr("doc_id", f"stack(2, {stack_args}) AS (teacher, score, vector)")
            .selectExpr(
                "*",
                "int(score >= 0.5) AS label",
                "greatest(score, 1 - score) AS weight",
            )
            .where(col("weight") >= min_confidence)
        )
        order = [desc("weight"), "doc_id", "vector"]
        pseudo_labelled = _collect_training_rows(
            top_per_group(
                confident_predictions,
                ["teacher", "label"],
                order,
                exchange * rows_per_exchange,
            )
        )
        teacher_views = pseudo_labelled["teacher"].to_numpy()
        model = QualityModel.fit(
            labelled,
            [
                TrainingExamples.of(pseudo_labelled, "vector")[teacher_views != view]
                for view in VIEWS
            ],
        )
    release(unlabelled)
    return model


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = ("source", "lang"),
    threshold: float = 0.5,
    **training_kwargs,
) -> DataFrame:
    """Return ``doc_id, score, content_score, page_score, predicted`` for every row.

    Scores are probabilities of good quality, and ``predicted`` is 1 at or above ``threshold``. Texts are
    read once, without truncation. Null text is scored as empty, and null is a regular category in
    ``metadata_cols``. Rows with the same text and metadata get the same score. Null labels are ignored:
    with no labels every score is 0.5, and with a single class every row is scored as that class. Other
    columns are ignored, and empty input gives no rows. ``training_kwargs`` are passed to :func:`co_train`.
    """
    views = materialize(build_document_views(docs, metadata_cols))
    scores = _with_scores(views, co_train(views, labels, **training_kwargs)).select(
        "doc_id", "scores.*"
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _with_scores(views: DataFrame, model: QualityModel) -> DataFrame:
    predict_udf = arrow_udf(
        lambda content, page: model.predict(content, page), _SCORES_SCHEMA
    )
    return views.withColumn("scores", predict_udf(*VIEWS))


def _collect_training_rows(df: DataFrame) -> pa.Table:
    """Collect a bounded training set to the driver, in an order that does not depend on the cluster."""
    table = df.withColumn("order", xxhash64(*df.columns)).toArrow()
    return table.sort_by([("label", "ascending"), ("order", "ascending")])
