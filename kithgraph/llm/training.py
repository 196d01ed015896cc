"""Shared classifier training utilities: bounded stratified sampling and logistic regression."""

from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from kithgraph.llm.batches import lists_to_matrix, lengths_to_offsets
from kithgraph.operators.ordering import top_per_group

_MAX_ITERATIONS = 150
_LBFGS_HISTORY_SIZE = 10


def sample_by_label(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` rows, with their ``label`` and sampling ``weight``.

    ``labels`` holds ``doc_id, label``. Every label gets an equal quota, sampled by a hash of the id,
    so rare labels are well covered. Null ids and labels are ignored. Rows are deduplicated by id, keeping
    the one that sorts first. Sampling runs on ids alone, before joining to the wide rows.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    label_counts = dict(valid_labels.groupBy("label").count().take(max_rows + 1))
    if len(label_counts) > max_rows:
        raise ValueError(
            f"there are more distinct labels than the {max_rows} rows of the sample"
        )
    rows_per_label = max_rows // max(1, len(label_counts))
    class_size = create_map(
        *(lit(part) for item in label_counts.items() for part in item)
    )[col("label")]
    class_size = class_size if label_counts else lit(1)
    hash_bucket = pmod(xxhash64("doc_id"), class_size)
    sampled_ids = top_per_group(
        valid_labels.where(hash_bucket < 2 * rows_per_label + 64),
        "label",
        [hash_bucket, "doc_id"],
        rows_per_label,
    )
    sampled_ids = sampled_ids.select(
        "doc_id",
        "label",
        greatest(class_size / rows_per_label, lit(1.0)).alias("weight"),
    )
    value_columns = [name for name in df.columns if name != "doc_id"]
    grouped = df.join(broadcast(sampled_ids), "doc_id").groupBy(
        "doc_id", "label", "weight"
    )
    return grouped.agg(F.min(struct(*value_columns)).alias("row")).select(
        "doc_id", "label", "weight", "row.*"
    )


def collect_training_matrix(
    sample: DataFrame, num_features: int
) -> tuple[pa.Table, np.ndarray]:
    """Collect a bounded sample of ``label, order, features`` as its non-feature columns and a feature matrix.

    Rows are sorted by label and order, so training is independent of the cluster. The features are copied once.
    """
    table = sample.toArrow()
    order = pc.sort_indices(table, [("label", "ascending"), ("order", "ascending")])
    positions = np.argsort(order.to_numpy())
    chunks = table["features"].chunks
    matrix = np.empty((len(table), num_features), np.float32)
    for start, chunk in zip(
        lengths_to_offsets([len(chunk) for chunk in chunks]), chunks
    ):
        matrix[positions[start : start + len(chunk)]] = lists_to_matrix(
            chunk, num_features
        )
    return table.drop_columns("features").take(order), matrix


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class LogisticModel(NamedTuple):
    """A linear model of log-odds. With multiple targets, ``weights`` has one column per target."""

    weights: np.ndarray
    bias: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    row_weights: np.ndarray | None = None,
) -> LogisticModel:
    """Fit logistic regression on 0/1 ``targets`` with an L2 ``penalty``, using L-BFGS.

    The bias is also lightly penalised, so single-class input gives finite odds and empty input gives even odds.
    """
    shape = (features.shape[1] + 1, *targets.shape[1:])
    broadcast_shape = (-1, *[1] * (targets.ndim - 1))
    penalties = np.append(np.full(features.shape[1], penalty), 0.01).reshape(
        broadcast_shape
    )
    loss_weights = np.ones(len(features)) if row_weights is None else row_weights
    loss_weights = (
        loss_weights * len(loss_weights) / max(loss_weights.sum(), 1e-9)
    ).reshape(broadcast_shape)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ params[:-1].astype(features.dtype) + params[-1]
        errors = loss_weights * (sigmoid(margins) - targets)
        loss = (loss_weights * (np.logaddexp(0, margins) - targets * margins)).sum()
        grad = np.concatenate(
            [features.T @ errors.astype(features.dtype), errors.sum(0, keepdims=True)]
        )
        return loss + (penalties * params**2).sum() / 2, grad + penalties * params

    params, history = np.zeros(shape), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * np.vdot(
            grad, step
        ) + 1e-9:
            step /= 2
        params, loss_decrease, grad_delta = (
            params + step,
            loss - trial[0],
            trial[1] - grad,
        )
        loss, grad = trial
        if loss_decrease <= 1e-5 * loss or np.vdot(step, grad_delta) <= 0:
            break
        history.append((step, grad_delta))
    return LogisticModel(params[:-1], params[-1])


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return grad / max(1.0, np.linalg.norm(grad))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, grad) / np.vdot(step, grad_delta))
        grad = grad - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    grad = grad * np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        grad = grad + step * (
            alpha - np.vdot(grad_delta, grad) / np.vdot(step, grad_delta)
        )
    return grad
