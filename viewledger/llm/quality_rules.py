"""Quality filtering with heuristic rules and a calibrated logistic regression on hashed word and character n-grams.

The rules reject texts that are too short or too repetitive to classify, and the regression decides on the rest.
Features are relative frequencies within each n-gram type, so scores are comparable across text lengths.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.corpus import select_clean_texts
from viewledger.llm.learning import (
    SparseRow,
    fit_logistic,
    fit_sigmoid,
    calibration_mask,
    sample_labelled_documents,
    sigmoid,
)
from viewledger.llm.tasks import Batches, Columns, map_batches, slice_batches
from viewledger.llm.words import Characters, mix64, sum_segments, hash_windows

SYMBOLS = "#*$%&|<>"
_WHITE_SPACE = " \t\n\v\f\r"
_REPEAT_WINDOW = 3
_WORD_NGRAM_ORDERS = (1, 2)
_CHARACTER_NGRAM_ORDERS = (2, 4)
_EPOCHS = 5
_LEARNING_RATE = 4.0
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Thresholds:
    """Fixed thresholds for the heuristic rules and for the predicted probability of high quality."""

    min_words: int = 50
    max_repeat_percent: int = 50
    keep: float = 0.5
    confident: float = 0.9


@dataclass(frozen=True)
class NgramModel:
    """A weight for each hash bucket and an intercept, which together give calibrated log odds."""

    weights: np.ndarray
    intercept: float


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: Thresholds = Thresholds(),
    max_rows: int = 3000,
    hash_bits: int = 18,
) -> NgramModel:
    """Fit on a sample of at most ``max_rows`` labelled documents, excluding any that fail the heuristic rules.

    ``labels`` has ``doc_id`` and ``label``, 1 for high quality and 0 for low; null and conflicting labels are ignored.
    A fifth of the sample is held out for calibration. Without any labels every probability is 0.5.
    """
    featurize = partial(_featurize_sample, limits=limits, hash_bits=hash_bits)
    schema = "doc_id long, label int, features binary, shares binary"
    sample = map_batches(
        sample_labelled_documents(select_clean_texts(docs), labels, max_rows),
        featurize,
        schema,
    ).toArrow()
    order = np.argsort(sample["doc_id"].to_numpy())
    targets = sample["label"].to_numpy()[order]
    rows = [
        SparseRow(
            np.frombuffer(features.as_buffer(), np.int32),
            np.frombuffer(frequencies.as_buffer(), np.float32),
        )
        for features, frequencies in (
            (sample["features"][i], sample["shares"][i]) for i in order
        )
    ]

    is_calibration = calibration_mask(targets)
    coefs, intercepts = fit_logistic(
        list(compress(rows, ~is_calibration)),
        targets[~is_calibration],
        1 << hash_bits,
        2,
        _EPOCHS,
        _LEARNING_RATE,
    )
    weights = coefs[:, 1] - coefs[:, 0]
    intercept = intercepts[1] - intercepts[0]
    margins = np.array(
        [
            frequencies @ weights[features] + intercept
            for features, frequencies in compress(rows, is_calibration)
        ]
    )
    slope, offset = fit_sigmoid(margins, targets[is_calibration])
    return NgramModel(
        (slope * weights).astype(np.float32), float(slope * intercept + offset)
    )


def evaluate_documents(
    docs: DataFrame, model: NgramModel, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Compute quality metrics and classify each full text. Words are case-sensitive and split on ASCII whitespace.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words covered by a repeated trigram), ``base_failed`` (failed the heuristic
    rules), ``kept``, the model's ``probability`` and a ``tier``: rejected, doubtful or confident.

    A null or empty text has zero counts and fails. Rows with a null id are dropped; the rest are deduplicated by id.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    evaluate = partial(
        _evaluate_batches,
        weights=broadcast_weights,
        intercept=model.intercept,
        limits=limits,
    )
    metrics_schema = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    scored = map_batches(
        select_clean_texts(docs),
        evaluate,
        f"doc_id long, {metrics_schema}, base_failed boolean, probability double",
    )
    is_kept = ~F.col("base_failed") & (F.col("probability") >= limits.keep)
    tier = (
        F.when(~is_kept, "rejected")
        .when(F.col("probability") < limits.confident, "doubtful")
        .otherwise("confident")
    )
    return scored.select(
        "doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        "probability",
        tier.alias("tier"),
    )


class _TokenizedBatch:
    """A batch of texts, tokenized once into words and characters for both the rules and the model."""

    def __init__(self, contents: Sequence[str]):
        self._contents = contents
        self._characters = Characters(contents)
        self._words = self._characters.words(~self._characters.is_space())
        self._n_words, self._n_repeat_words = (
            np.diff(self._words.bounds),
            self._count_repeat_words(),
        )

    def measures(self) -> Columns:
        """Return the per-text metrics in ``_METRIC_COLUMNS`` order."""
        word_chars = sum_segments(
            self._words.ends - self._words.starts, self._words.bounds
        )
        n_symbols = np.diff(
            np.searchsorted(
                np.flatnonzero(self._characters.is_any(SYMBOLS)),
                self._characters.bounds,
            )
        )
        non_blank_lines = (
            [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
            for text in self._contents
        )
        n_dup_lines = [len(lines) - len(set(lines)) for lines in non_blank_lines]
        return self._n_words, word_chars, n_symbols, n_dup_lines, self._n_repeat_words

    def fails(self, limits: Thresholds) -> np.ndarray:
        """Return a boolean mask of the texts that fail the heuristic rules."""
        is_repetitive = (
            100 * self._n_repeat_words > limits.max_repeat_percent * self._n_words
        )
        return is_repetitive | (self._n_words < limits.min_words)

    def ngrams(self, hash_bits: int) -> Iterator[list[np.ndarray]]:
        """Yield the hash buckets of each text's n-grams, one list per n-gram type."""
        for tokens, bounds, orders in (
            (self._words.hashes, self._words.bounds.tolist(), _WORD_NGRAM_ORDERS),
            (
                self._characters.codes,
                self._characters.bounds.tolist(),
                _CHARACTER_NGRAM_ORDERS,
            ),
        ):
            for order in orders:
                buckets = (hash_windows(tokens, order) >> (64 - hash_bits)).view(
                    np.int64
                )
                yield [
                    buckets[start : max(end - order + 1, start)]
                    for start, end in zip(bounds, bounds[1:])
                ]

    def _count_repeat_words(self) -> np.ndarray:
        words = self._words
        window_starts = words.windows(_REPEAT_WINDOW)
        window_hashes = hash_windows(words.hashes, _REPEAT_WINDOW)[
            window_starts
        ] + mix64(words.owners[window_starts])
        order = np.argsort(window_hashes)
        duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
        repeat_starts = window_starts[
            order[np.concatenate([duplicates, duplicates + 1])]
        ]
        covered = np.zeros(len(words.hashes), bool)
        for offset in range(_REPEAT_WINDOW):
            covered[repeat_starts + offset] = True
        return sum_segments(covered, words.bounds)


def _featurize_sample(
    batches: Batches, limits: Thresholds, hash_bits: int
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        tokenized = _TokenizedBatch(batch["text"].to_pylist())
        passes_rules = ~tokenized.fails(limits)
        features = []
        frequencies = []
        for buckets_by_type in compress(
            zip(*tokenized.ngrams(hash_bits)), passes_rules
        ):
            counts = np.array([len(buckets) for buckets in buckets_by_type])
            unique_buckets, inverse = np.unique(
                np.concatenate(buckets_by_type), return_inverse=True
            )
            features.append(unique_buckets.astype(np.int32).tobytes())
            frequencies.append(
                np.bincount(inverse, 1 / np.repeat(counts, counts))
                .astype(np.float32)
                .tobytes()
            )
        yield batch["doc_id"].filter(passes_rules), batch["label"].filter(
            passes_rules
        ), features, frequencies


def _evaluate_batches(
    batches: Batches, weights: Broadcast, intercept: float, limits: Thresholds
) -> Iterator[Columns]:
    bucket_weights = weights.value
    for batch in slice_batches(batches):
        tokenized = _TokenizedBatch(batch["text"].to_pylist())
        logits = np.full(len(batch), intercept)
        for buckets_by_doc in tokenized.ngrams(len(bucket_weights).bit_length() - 1):
            logits += [
                bucket_weights.take(buckets).sum() / max(len(buckets), 1)
                for buckets in buckets_by_doc
            ]
        yield batch["doc_id"], *tokenized.measures(), tokenized.fails(limits), sigmoid(
            logits
        )
