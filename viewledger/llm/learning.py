"""Shared classifier utilities: bounded training samples, sparse logistic regression and calibration."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every nth row of a training sample is held out to calibrate the model trained on the remaining rows.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 20, 200)
_NEWTON_STEPS = 50


class SparseRow(NamedTuple):
    """The distinct feature indices of a training row, and their values."""

    features: np.ndarray
    values: np.ndarray


def sample_labelled_documents(
    corpus: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, as are documents with both labels.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("label").cast("int").alias("label"),
    )
    mean_labels = (
        typed_labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = mean_labels.where(F.col("label").isin(0, 1)).join(
        corpus.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return corpus.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "label", F.col("label").cast("int")
    )


def calibration_mask(labels: np.ndarray) -> np.ndarray:
    """Return a stratified holdout mask of every fifth row per class, so that rare classes still appear in training."""
    is_holdout = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    return is_holdout


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute class probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_logistic(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    num_features: int,
    num_classes: int,
    epochs: int,
    learning_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression with AdaGrad and return its feature-by-class weights and intercepts."""
    weights = np.zeros((num_features, num_classes))
    intercepts = np.zeros(num_classes)
    # Initialise the squared-gradient accumulators above zero to keep early updates small for rare, weak features.
    grad_squares = np.full(num_features, 1e-3)
    intercept_grad_squares = 1.0
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row_index in rng.permutation(len(rows)):
            features, values = rows[row_index]
            errors = softmax(values @ weights[features] + intercepts)
            errors[labels[row_index]] -= 1
            squared_error = errors @ errors
            grad_squares[features] += values**2 * squared_error
            intercept_grad_squares += squared_error
            weights[features] -= np.outer(
                learning_rate * values / np.sqrt(grad_squares[features]), errors
            )
            intercepts -= errors / np.sqrt(intercept_grad_squares)
    return weights, intercepts


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on the held-out ``labels``, or 1 if there are none.

    ``logits`` has one column per class. Labels are smoothed with one pseudo-observation to avoid overconfidence on
    a perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    num_classes = logits.shape[1]
    targets = (np.eye(num_classes)[labels] * len(labels) + 1 / num_classes) / (
        len(labels) + 1
    )
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Platt scaling slope and offset that map ``margins`` to log odds, or (1, 0) if a class is missing."""
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    if not num_pos or not num_neg:
        return 1.0, 0.0
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    design, params = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (np.logaddexp(0, logits) - targets * logits).sum()

    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ params)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probabilities - targets))
        params = min(
            (params - step_size * step for step_size in (1, 0.5, 0.1, 0)), key=loss
        )
    return float(params[0]), float(params[1])
