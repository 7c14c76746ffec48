"""Latent Dirichlet allocation for large corpora of short documents, using online variational Bayes.

MLlib runs inference one document at a time, so setup overhead dominates for documents of only a few words.
This module vectorizes inference over each batch. Priors, updates and random draws match MLlib's ``LDA`` with
``subsamplingRate=1.0`` and ``learningOffset=1.0``, so the same seed produces the same topics.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.session import cached

_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
_GAMMA_SHAPE = 100.0
_CONVERGENCE_TOLERANCE = 1e-3
# A fitted MLlib model uses this seed for inference, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485

# The sufficient statistics have one row per term, followed by these two rows of document statistics.
_TEXT_COUNT, _LOG_MIXTURES = -2, -1
_BERNOULLI_NUMBERS = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6)
_ASYMPTOTIC_SHIFT = 6


@dataclass(frozen=True)
class TopicModel:
    """LDA parameters: a term-by-topic ``weights`` matrix over ``vocabulary`` and the document-topic ``prior``."""

    vocabulary: pd.Index
    weights: np.ndarray
    prior: np.ndarray

    def affinities(self) -> np.ndarray:
        """Return ``exp(E[log beta])``, the geometric mean of each term's probability in each topic."""
        return np.ascontiguousarray(np.exp(_dirichlet_expectation(self.weights.T)).T)


def fit_topics(
    docs_df: DataFrame, vocabulary: Sequence[int], topics: int, passes: int, seed: int
) -> TopicModel:
    """Fit an LDA model to the ``terms`` arrays in ``docs_df``. Reproducible for a fixed partitioning and row order."""
    spark = docs_df.sparkSession
    placeholder_df = spark.range(1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), len(vocabulary))).alias("features")
    )
    initial_model = LDA(k=topics, seed=seed, maxIter=0).fit(placeholder_df)
    model = TopicModel(
        pd.Index(vocabulary),
        initial_model.topicsMatrix().toArray(),
        np.full(topics, 1 / topics),
    )
    rng = spark._jvm.java.util.Random(seed)
    # Skip the first seed, which was used to initialize the weights.
    rng.nextLong()
    with cached(
        docs_df.select(F.monotonically_increasing_id().alias("text"), "terms")
    ) as corpus_df:
        num_partitions = corpus_df.rdd.getNumPartitions()
        for iteration in range(1, passes + 1):
            sample_df, init_seed = (
                corpus_df.sample(True, 1.0, rng.nextLong()),
                rng.nextLong(),
            )
            stats = _compute_sufficient_stats(
                sample_df,
                model,
                _init_topic_mixtures(
                    spark, range(init_seed, init_seed + num_partitions), topics
                ),
            )
            model = _update_model(
                model, stats, (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
            )
    return model


def predict_dominant_topic(
    spark: SparkSession, model: TopicModel, terms: Column
) -> Column:
    """Return the highest-weighted topic for an array of ``terms``, or null if the array is empty."""
    broadcast_model = spark.sparkContext.broadcast(
        (model.vocabulary, model.affinities(), model.prior)
    )
    (initial_mixture,) = _init_topic_mixtures(
        spark, [_INFERENCE_SEED], len(model.prior)
    )

    @F.arrow_udf("int")
    def predict_batch(docs: pa.Array) -> pa.Array:
        vocabulary, affinities, prior = broadcast_model.value
        term_indices, doc_lengths = _flatten_term_indices(docs, vocabulary)
        topic_ids = np.zeros(len(docs), np.int32)
        topic_ids[doc_lengths > 0] = _infer_topic_mixtures(
            affinities[term_indices],
            doc_lengths[doc_lengths > 0],
            prior,
            initial_mixture,
        ).argmax(axis=1)
        return pa.array(topic_ids, mask=doc_lengths == 0)

    return predict_batch(terms)


def _init_topic_mixtures(
    spark: SparkSession, seeds: Sequence[int], topics: int
) -> np.ndarray:
    """Draw a near-uniform initial topic mixture for each seed."""
    distributions = spark._jvm.breeze.stats.distributions
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    gamma = distributions.Gamma(
        _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    # Pass the seed as two 32-bit halves. A small scalar seed would select the 32-bit overload and change the draws.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)

    def draw_mixture(seed: int) -> list[float]:
        seed_halves[0], seed_halves[1] = struct.unpack(">ii", struct.pack(">q", seed))
        rng.setSeed(seed_halves)
        return [gamma.draw() for _ in range(topics)]

    return np.array([draw_mixture(seed) for seed in seeds])


def _compute_sufficient_stats(
    docs_df: DataFrame, model: TopicModel, initial_mixtures: np.ndarray
) -> np.ndarray:
    """Run one E-step and return the expected term-topic counts, followed by two rows of document statistics."""
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.affinities(), model.prior)
    )
    topic_cols = [f"topic_{topic}" for topic in range(len(model.prior))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, affinities, prior = broadcast_model.value
        initial_mixture = initial_mixtures[TaskContext.get().partitionId()]
        sums = np.zeros((len(prior), len(vocabulary) + 2))
        for batch in batches:
            batch = batch.filter(batch["terms"].value_lengths().to_numpy() > 0)
            _, first_indices, sample_counts = np.unique(
                batch["text"].to_numpy(), return_index=True, return_counts=True
            )
            term_indices, doc_lengths = _flatten_term_indices(
                batch["terms"].take(first_indices), vocabulary
            )
            term_affinities = affinities[term_indices]
            log_mixtures = _dirichlet_expectation(
                _infer_topic_mixtures(
                    term_affinities, doc_lengths, prior, initial_mixture
                )
            )
            expected_counts = (
                _compute_responsibilities(term_affinities, doc_lengths, log_mixtures)
                * np.repeat(sample_counts, doc_lengths)[:, None]
            )
            for topic_sums, topic_counts in zip(sums, expected_counts.T):
                np.add.at(topic_sums, term_indices, topic_counts)
            sums[:, _TEXT_COUNT] += sample_counts.sum()
            sums[:, _LOG_MIXTURES] += (log_mixtures * sample_counts[:, None]).sum(
                axis=0
            )
        nonzero_indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *sums[:, nonzero_indices]], ["place", *topic_cols]
        )

    partial_sums_df = docs_df.mapInArrow(
        aggregate_partition,
        ", ".join(["place bigint", *(f"{name} double" for name in topic_cols)]),
    )
    row_indices, *totals = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("place")
        .sum(*topic_cols)
        .toArrow()
        .columns
    )
    broadcast_model.destroy()
    stats = np.zeros((len(model.vocabulary) + 2, len(topic_cols)))
    stats[row_indices] = np.column_stack(totals)
    return stats


def _update_model(
    model: TopicModel, stats: np.ndarray, learning_rate: float
) -> TopicModel:
    """Run one M-step: update the weights from ``stats``, and the prior by a Newton step if it stays positive."""
    if not stats[_TEXT_COUNT].any():
        return model
    weights = (1 - learning_rate) * model.weights + learning_rate * (
        stats[:_TEXT_COUNT] + 1 / len(model.prior)
    )
    gradient = stats[_LOG_MIXTURES] / stats[_TEXT_COUNT] - _dirichlet_expectation(
        model.prior
    )
    hessian_diag = -_trigamma(model.prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(model.prior.sum()) + (1 / hessian_diag).sum()
    )
    prior = model.prior - learning_rate * (gradient - correction) / hessian_diag
    return TopicModel(
        model.vocabulary, weights, prior if (prior > 0).all() else model.prior
    )


def _flatten_term_indices(
    docs: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary indices of all terms, flattened in document order, and the length of each document."""
    return (
        vocabulary.get_indexer(docs.flatten().to_numpy()),
        docs.value_lengths().to_numpy(),
    )


def _infer_topic_mixtures(
    affinities: np.ndarray,
    doc_lengths: np.ndarray,
    prior: np.ndarray,
    initial_mixture: np.ndarray,
) -> np.ndarray:
    """Infer each document's topic weights from its term ``affinities``, iterating until convergence."""
    mixtures = np.tile(initial_mixture, (len(doc_lengths), 1))
    active_indices = np.arange(len(doc_lengths))
    current = mixtures
    while len(active_indices):
        responsibilities = _compute_responsibilities(
            affinities, doc_lengths, _digamma(current)
        )
        updated = (
            np.add.reduceat(responsibilities, np.cumsum(doc_lengths) - doc_lengths)
            + prior
        )
        not_converged = np.abs(updated - current).mean(axis=1) > _CONVERGENCE_TOLERANCE
        mixtures[active_indices] = current = updated
        if not not_converged.all():
            affinities = affinities.compress(
                np.repeat(not_converged, doc_lengths), axis=0
            )
            active_indices = active_indices[not_converged]
            current = current[not_converged]
            doc_lengths = doc_lengths[not_converged]
    return mixtures


def _compute_responsibilities(
    affinities: np.ndarray, doc_lengths: np.ndarray, log_mixtures: np.ndarray
) -> np.ndarray:
    """Return topic probabilities for each term of each document. Normalization cancels the mixture's scale."""
    responsibilities = np.repeat(np.exp(log_mixtures), doc_lengths, axis=0)
    responsibilities *= affinities
    responsibilities /= np.einsum("ij->i", responsibilities)[:, None] + 1e-100
    return responsibilities


def _dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Return ``E[log X]`` for Dirichlet distributions parameterized along the last axis of ``weights``."""
    return _digamma(weights) - _digamma(weights.sum(axis=-1, keepdims=True))


def _digamma(values: np.ndarray) -> np.ndarray:
    shifted = values + _ASYMPTOTIC_SHIFT
    inverse_square = 1 / (shifted * shifted)
    correction = np.zeros_like(shifted)
    for order in range(len(_BERNOULLI_NUMBERS), 0, -1):
        correction += _BERNOULLI_NUMBERS[order - 1] / (2 * order)
        correction *= inverse_square
    for step in range(_ASYMPTOTIC_SHIFT):
        correction += 1 / (values + step)
    return np.log(shifted) - 0.5 / shifted - correction


def _trigamma(values: np.ndarray) -> np.ndarray:
    shifted = values + _ASYMPTOTIC_SHIFT
    series = sum(
        bernoulli / shifted ** (2 * order + 1)
        for order, bernoulli in enumerate(_BERNOULLI_NUMBERS, start=1)
    )
    return (
        sum(1 / (values + step) ** 2 for step in range(_ASYMPTOTIC_SHIFT))
        + 1 / shifted
        + 0.5 / shifted**2
        + series
    )
