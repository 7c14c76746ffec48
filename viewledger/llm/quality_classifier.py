"""Document quality classifier: a temperature-scaled two-layer network over pooled random-indexing word vectors."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.corpus import select_clean_texts, exclude_documents
from viewledger.llm.learning import (
    fit_temperature,
    calibration_mask,
    sample_labelled_documents,
    sigmoid,
)
from viewledger.llm.random_indexing import pool_documents, pooled_size, fit_word_vectors
from viewledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    small_batch_settings,
)

_TRAINING_STEPS = 3000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
# Scale all inputs uniformly. Standardizing each would let the many weak features dominate the few informative ones.
_GAIN = 10


@dataclass(frozen=True)
class Network:
    """A feed-forward network with mean-centred inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of label 1 for each row."""
        hidden = np.maximum(
            _GAIN * (pooled - self.centre) @ self.hidden_weights + self.hidden_biases, 0
        )
        return (hidden @ self.output_weights + self.output_bias) / self.temperature


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. Its size (16 MB by default) depends on the hyperparameters, not on the corpus."""

    vectors: np.ndarray
    network: Network


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    table_rows: int = 1 << 16,
    dimensions: int = 64,
    hidden_units: int = 32,
) -> QualityClassifier:
    """Fit word vectors on all documents, then train the network on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, 1 for high quality and 0 for low; null and conflicting labels are ignored.
    A fifth of the sample is held out for temperature scaling. Without any labels every score is 0.5.
    """
    corpus = select_clean_texts(docs)
    vectors = fit_word_vectors(corpus, table_rows, dimensions)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    pool = partial(_pool_sample, vectors=broadcast_vectors)
    sample = map_batches(
        sample_labelled_documents(corpus, labels, max_rows),
        pool,
        "doc_id long, label int, pooled binary",
    )
    with small_batch_settings(docs.sparkSession):
        sample = sample.toArrow()
    broadcast_vectors.destroy()

    order = np.argsort(sample["doc_id"].to_numpy())
    pooled = np.empty((len(order), pooled_size(dimensions)), np.float32)
    targets = sample["label"].to_numpy()[order]
    for position, row in zip(np.argsort(order), sample["pooled"]):
        pooled[position] = np.frombuffer(row.as_buffer(), np.float32)
    is_calibration = calibration_mask(targets)
    network = _fit_network(
        pooled[~is_calibration], targets[~is_calibration], hidden_units
    )
    logits = np.column_stack(
        [np.zeros(is_calibration.sum()), network.logits(pooled[is_calibration])]
    )
    return QualityClassifier(
        vectors,
        replace(network, temperature=fit_temperature(logits, targets[is_calibration])),
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1 based only on the document's full text.

    A null or empty text is scored as the zero vector. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(classifier.vectors)
    score = partial(
        _score_batches, vectors=broadcast_vectors, network=classifier.network
    )
    return map_batches(select_clean_texts(docs), score, "doc_id long, score double")


def drop_low_quality_documents(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the deduplicated documents that score at least ``threshold``, preserving all columns."""
    with small_batch_settings(docs.sparkSession):
        return exclude_documents(
            docs, score_quality(docs, classifier).where(F.col("score") < threshold)
        )


def _pool_sample(batches: Batches, vectors: Broadcast) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        pooled = pool_documents(batch["text"].to_pylist(), vectors.value)
        yield batch["doc_id"], batch["label"], [row.tobytes() for row in pooled]


def _score_batches(
    batches: Batches, vectors: Broadcast, network: Network
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        yield batch["doc_id"], sigmoid(
            network.logits(pool_documents(batch["text"].to_pylist(), vectors.value))
        )


def _fit_network(pooled: np.ndarray, labels: np.ndarray, hidden_units: int) -> Network:
    """Minimize cross-entropy with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    input_dim = pooled.shape[1]
    initial_weights = rng.normal(0, 0.1 * input_dim**-0.5, (input_dim, hidden_units))
    parameters = [
        initial_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(input_dim), *parameters)
    centre = pooled.mean(axis=0, dtype=np.float64)
    hidden_weights, hidden_biases, output_weights, output_bias = parameters
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )

    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs = _GAIN * (pooled[batch_indices] - centre)
        hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
        errors = (
            sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            errors @ hidden + _WEIGHT_DECAY * output_weights,
            errors.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, *parameters)
