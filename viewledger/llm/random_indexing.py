"""Fit word vectors by random indexing and pool them into one vector per document.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbours' index vectors
across the corpus, so words used in similar contexts get similar vectors. See Sahlgren, "An Introduction to Random
Indexing" (2005). Words are hashed into a fixed number of buckets, regardless of vocabulary size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    small_batch_settings,
)
from viewledger.llm.words import Characters, Words, mix64

# Per-task tables are summed in row blocks by tree aggregation: first within groups of tasks, then across groups.
_NUM_BLOCKS = 256
_TASKS_PER_REDUCE_GROUP = 1000
_SUMS_SCHEMA = "block int, sums binary"
_WORDS_PER_CHUNK = 4096
# The document vector includes the mean cosine similarity between words at each of these distances.
_LAGS = (1, 2, 3)
_LOG_WORD_COUNT_SCALE = 10


def fit_word_vectors(
    corpus: DataFrame, num_buckets: int, dimensions: int
) -> np.ndarray:
    """Fit one unit vector per hash bucket on all texts. A bucket is zero if no word with a neighbour hashes to it.

    Each task accumulates its own table in integers, so the result does not depend on how the corpus is partitioned.
    """
    task_sums = map_batches(
        corpus, partial(_sum_contexts, shape=(num_buckets, dimensions)), _SUMS_SCHEMA
    )
    repartitioned = task_sums.withColumn(
        "team", F.floor(F.spark_partition_id() / _TASKS_PER_REDUCE_GROUP)
    ).repartition("block", "team")
    group_sums = map_batches(repartitioned, _sum_blocks, _SUMS_SCHEMA).repartition(
        "block"
    )
    with small_batch_settings(corpus.sparkSession):
        totals = map_batches(
            group_sums, partial(_sum_blocks, kind=np.float32), _SUMS_SCHEMA
        ).toArrow()
    vectors = np.zeros((num_buckets, dimensions), np.float32)
    blocks = np.array_split(vectors, _NUM_BLOCKS)
    for block_id, sums in zip(totals["block"].to_pylist(), totals["sums"]):
        blocks[block_id][:] = np.frombuffer(sums.as_buffer(), np.float32).reshape(
            -1, dimensions
        )

    # Frequent neighbours bias all vectors towards a few dominant directions. Whitening makes them more discriminative.
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block.astype(np.float64) for block in blocks)
    )
    whitening = eigenvectors / np.sqrt(np.maximum(eigenvalues, 1)) @ eigenvectors.T
    for block in blocks:
        block[:] = _normalize_rows(block @ whitening)
    return vectors


def pooled_size(dimensions: int) -> int:
    """Return the dimensionality of a pooled document vector."""
    return dimensions + len(_LAGS) + 2


def pool_documents(texts: Sequence[str], vectors: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, with values of at most about 1 in magnitude.

    Features are the mean word vector, the mean cosine similarity at each lag, the norm of the mean vector and the
    scaled log word count.
    """
    words = _tokenize(texts)
    buckets = (words.hashes % len(vectors)).astype(np.int64)
    sums = np.zeros((len(texts), vectors.shape[1]))
    cosines = np.zeros((len(texts), len(_LAGS)))
    ones = np.ones(_WORDS_PER_CHUNK, np.float32)
    for doc_index, (doc_start, doc_end) in enumerate(pairwise(words.bounds.tolist())):
        for start in range(doc_start, doc_end, _WORDS_PER_CHUNK):
            chunk = vectors.take(
                buckets[start : min(start + _WORDS_PER_CHUNK + max(_LAGS), doc_end)],
                axis=0,
            )
            sums[doc_index] += ones[: len(chunk)] @ chunk[:_WORDS_PER_CHUNK]
            for lag_index, lag in enumerate(_LAGS):
                shifted = chunk[lag : lag + _WORDS_PER_CHUNK]
                cosines[doc_index, lag_index] += np.vdot(chunk[: len(shifted)], shifted)
    counts = np.diff(words.bounds)[:, None]
    means = sums / np.maximum(counts, 1)
    norms = np.linalg.norm(means, axis=1, keepdims=True)
    log_counts = np.log1p(counts) / _LOG_WORD_COUNT_SCALE
    return np.hstack(
        [means, cosines / np.maximum(counts - _LAGS, 1), norms, log_counts]
    ).astype(np.float32)


def _tokenize(texts: Sequence[str]) -> Words:
    """Split texts into alphanumeric runs and symbol runs. Case is preserved because it is a quality signal."""
    characters = Characters(texts)
    char_classes = (~characters.is_space()).view(
        np.int8
    ) + characters.is_alphanumeric().view(np.int8)
    boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.int8(0)) != 0)
    start_indices = np.flatnonzero(char_classes[boundaries] != 0)
    return characters.words_at(boundaries[start_indices], boundaries[start_indices + 1])


def _sum_contexts(batches: Batches, shape: tuple[int, int]) -> Iterator[Columns]:
    """Sum a partition's context vectors. Each word has a left and a right index vector, each with one +1 and one -1."""
    num_buckets, dimensions = shape
    sums = np.zeros(num_buckets * dimensions, np.int64)
    index_dims = (
        (mix64(np.arange(1, 4 * num_buckets + 1)) % dimensions)
        .astype(np.min_scalar_type(dimensions))
        .reshape(2, 2, num_buckets)
    )
    for batch in slice_batches(batches):
        words = _tokenize(batch["text"].to_pylist())
        buckets = (words.hashes % num_buckets).astype(np.int64)
        bigram_starts = words.windows(2)
        left = buckets[bigram_starts]
        right = buckets[bigram_starts + 1]
        for word, neighbour, (positive_dims, negative_dims) in zip(
            (left, right), (right, left), index_dims
        ):
            np.add.at(sums, word * dimensions + positive_dims.take(neighbour), 1)
            np.add.at(sums, word * dimensions + negative_dims.take(neighbour), -1)
    for block_id, block in enumerate(np.array_split(sums.reshape(shape), _NUM_BLOCKS)):
        if block.any():
            yield [block_id], [block.tobytes()]


def _sum_blocks(batches: Batches, kind: type = np.int64) -> Iterator[Columns]:
    totals = defaultdict(int)
    for batch in batches:
        for block_id, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block_id] += np.frombuffer(sums.as_buffer(), np.int64)
    yield list(totals), [sums.astype(kind).tobytes() for sums in totals.values()]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
