"""Licence notice detection: a paragraph classifier predicts the family, and template matching confirms it.

The classifier is a multinomial logistic regression on the word n-grams that occur in known notices. Out-of-vocabulary
words are ignored, so notices embedded in long paragraphs are also detected. The ``unknown`` class covers ordinary text
and licences of no known family. Probabilities are calibrated by temperature scaling on held-out examples.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.corpus import select_clean_texts
from viewledger.llm.learning import (
    SparseRow,
    fit_logistic,
    fit_temperature,
    calibration_mask,
    softmax,
)
from viewledger.llm.licence_notices import HARD_NEGATIVES, NOTICES
from viewledger.llm.tasks import Batches, Columns, map_batches, slice_batches
from viewledger.llm.words import Characters, Words, is_run_start, hash_windows

UNKNOWN = "unknown"
_NGRAM_ORDERS = (1, 2, 3)
_NUM_VARIANTS = 40
_EPOCHS = 4
_LEARNING_RATE = 0.5
# Sampled paragraphs containing more than this fraction of a template's bigrams are not used as negative examples.
_BACKGROUND_SIMILARITY = 0.3
_SENTENCE_ENDS = [ord(char) for char in ".!?"]
_FINDING_SCHEMA = "struct<start: long, end: long, family: string, probability: double, similarity: double, confirmed: boolean>"


class NoticeVocabulary:
    """Word n-gram vocabulary of the templates. Case and punctuation are ignored, and digits are normalized to 0."""

    def __init__(self, templates: Sequence[str]):
        words = _words(Characters(templates))
        ngrams_by_order = {
            order: hash_windows(words.hashes, order)[words.windows(order)]
            for order in _NGRAM_ORDERS
        }
        self._ngrams = np.unique(np.concatenate(list(ngrams_by_order.values())))
        self._seen = np.zeros(1 << 16, bool)
        self._seen[self._ngrams.astype(np.uint16)] = True
        bigrams = np.zeros((len(templates), len(self)))
        bigrams[self.present(words)] = 1
        bigrams *= np.isin(self._ngrams, ngrams_by_order[2])
        self._pair_shares = (
            bigrams / np.maximum(bigrams.sum(axis=1, keepdims=True), 1)
        ).T

    def __len__(self) -> int:
        return len(self._ngrams)

    def present(self, paragraphs: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct, sorted (paragraph index, feature index) pairs of known n-grams as two arrays."""
        pairs = []
        for order in _NGRAM_ORDERS:
            hashes = hash_windows(paragraphs.hashes, order)
            positions = np.flatnonzero(self._seen.take(hashes.astype(np.uint16)))
            features = np.searchsorted(self._ngrams[:-1], hashes[positions])
            paragraph_ids = paragraphs.owners[positions]
            is_match = (self._ngrams[features] == hashes[positions]) & (
                paragraphs.owners[positions + order - 1] == paragraph_ids
            )
            pairs.append(paragraph_ids[is_match] * len(self) + features[is_match])
        pairs = np.sort(np.concatenate(pairs))
        return np.divmod(pairs[is_run_start(pairs)], len(self))

    def features(self, paragraphs: Words) -> list[np.ndarray]:
        """Return the feature indices of the known n-grams in each paragraph."""
        paragraph_ids, features = self.present(paragraphs)
        return [
            features[start:end]
            for start, end in pairwise(
                np.searchsorted(paragraph_ids, np.arange(len(paragraphs.bounds)))
            )
        ]

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Return the fraction of each template's bigrams that occur in a paragraph's ``features``."""
        return self._pair_shares[features].sum(axis=0).round(6)


@dataclass(frozen=True)
class LicenceModel:
    """A fitted logistic regression with temperature scaling already applied. Class 0 is ``unknown``."""

    families: tuple[str, ...]
    vocabulary: NoticeVocabulary
    template_classes: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray


def fit_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_background: int = 2000,
) -> LicenceModel:
    """Train on augmented ``notices`` labelled by family, with hard negatives and corpus paragraphs as ``unknown``.

    At most ``max_background`` paragraphs are used, from as many documents sampled by the hash of their id. The
    corpus may be empty.
    """
    templates = [text for examples in notices.values() for text in examples]
    classes = np.repeat(
        np.arange(1, len(notices) + 1), [len(examples) for examples in notices.values()]
    )
    vocabulary = NoticeVocabulary(templates)
    rng = np.random.default_rng(0)
    background = _sample_background_features(
        select_clean_texts(docs), vocabulary, max_background
    )

    sources = [*zip(templates, classes), *((text, 0) for text in HARD_NEGATIVES)]
    common_words = set(" ".join(HARD_NEGATIVES).lower().split())
    augmented = [
        _augment_notice(text, common_words, rng)
        for text, _ in sources
        for _ in range(_NUM_VARIANTS)
    ]
    examples = vocabulary.features(_words(Characters(augmented)))
    if background:
        # Add background features to every other example to simulate a notice embedded in an ordinary paragraph.
        examples[::2] = [
            np.union1d(features, background[rng.integers(len(background))])
            for features in examples[::2]
        ]
    rows = [
        SparseRow(features, np.ones(len(features)))
        for features in [*examples, *background]
    ]
    labels = np.concatenate(
        [
            np.repeat([label for _, label in sources], _NUM_VARIANTS),
            np.zeros(len(background), int),
        ]
    )

    is_calibration = calibration_mask(labels)
    families = (UNKNOWN, *notices)
    train_rows = list(compress(rows, ~is_calibration))
    weights, intercepts = fit_logistic(
        train_rows,
        labels[~is_calibration],
        len(vocabulary),
        len(families),
        _EPOCHS,
        _LEARNING_RATE,
    )
    logits = np.array(
        [
            weights[row.features].sum(axis=0) + intercepts
            for row in compress(rows, is_calibration)
        ]
    )
    temperature = fit_temperature(logits, labels[is_calibration])
    return LicenceModel(
        families, vocabulary, classes, weights / temperature, intercepts / temperature
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Classify every paragraph of every document. A paragraph ends at a blank line or a line that ends a sentence.

    Returns ``doc_id``, ``n_paragraphs``, ``licence`` (the most probable confirmed family, or ``unknown``), the sorted
    confirmed ``families`` and all ``findings``. A finding is the code point span of a paragraph whose predicted class
    is a family with at least ``min_probability``. It is ``confirmed`` if it contains at least ``min_similarity`` of
    the bigrams of one of that family's templates.

    A null or empty text has no paragraphs. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    scan = partial(
        _scan_batches,
        model=model,
        min_probability=min_probability,
        min_similarity=min_similarity,
    )
    scanned = map_batches(
        select_clean_texts(docs),
        scan,
        f"doc_id long, n_paragraphs long, findings array<{_FINDING_SCHEMA}>",
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    candidates = F.transform(
        confirmed,
        lambda finding: F.struct(
            finding["probability"], finding["family"].alias("family")
        ),
    )
    licence = F.coalesce(F.array_max(candidates)["family"], F.lit(UNKNOWN))
    families = F.sort_array(F.array_distinct(confirmed["family"]))
    return scanned.select(
        "doc_id",
        "n_paragraphs",
        licence.alias("licence"),
        families.alias("families"),
        "findings",
    )


def _words(characters: Characters) -> Words:
    codes = characters.lower_case()
    codes[characters.is_between("0", "9")] = ord("0")
    return characters.words(characters.is_alphanumeric(), codes)


def _split_paragraphs(characters: Characters) -> Words:
    """Group words by paragraph instead of by text. A line break inside a sentence is treated as a soft wrap."""
    words = _words(characters)
    codes = characters.codes
    newlines = np.flatnonzero(codes == ord("\n"))
    prev_codes = codes[newlines - 1 - (codes[newlines - 1] == ord("\r"))]
    ends = np.concatenate(
        [newlines[np.isin(prev_codes, [*_SENTENCE_ENDS, ord("\n")])], characters.bounds]
    )
    return Words(
        words.starts,
        words.ends,
        words.hashes,
        np.unique(np.searchsorted(words.starts, ends)),
    )


def _augment_notice(text: str, common_words: set[str], rng: np.random.Generator) -> str:
    """Randomly drop or replace common words to mimic real-world edits. Distinctive words are preserved."""
    words = text.split()
    for i, word in enumerate(words):
        is_common = word.lower() in common_words and (word.islower() or i == 0)
        if is_common and len(words) > 4 and rng.random() < 0.15:
            words[i] = rng.choice(["", "something"])
    return " ".join(words)


def _sample_background_features(
    corpus: DataFrame, vocabulary: NoticeVocabulary, limit: int
) -> list[np.ndarray]:
    sampled_ids = (
        corpus.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    featurize = partial(_extract_background_features, vocabulary=vocabulary)
    featurized = map_batches(
        corpus.join(F.broadcast(sampled_ids), "doc_id"),
        featurize,
        "features array<long>",
    )
    sample = (
        featurized.distinct().orderBy(F.xxhash64("features"), "features").limit(limit)
    )
    return [np.array(row.features, np.int64) for row in sample.collect()]


def _extract_background_features(
    batches: Batches, vocabulary: NoticeVocabulary
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        paragraphs = vocabulary.features(
            _split_paragraphs(Characters(batch["text"].to_pylist()))
        )
        yield [
            [
                features
                for features in paragraphs
                if vocabulary.similarities(features).max() <= _BACKGROUND_SIMILARITY
            ]
        ]


def _scan_batches(
    batches: Batches, model: LicenceModel, min_probability: float, min_similarity: float
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        characters = Characters(batch["text"].to_pylist())
        paragraphs = _split_paragraphs(characters)
        starts = paragraphs.starts[paragraphs.bounds[:-1]]
        ends = paragraphs.ends[paragraphs.bounds[1:] - 1]
        doc_indices = np.searchsorted(characters.bounds, starts, "right") - 1
        paragraph_ids, features = model.vocabulary.present(paragraphs)
        run_starts = np.flatnonzero(is_run_start(paragraph_ids))
        probabilities = softmax(
            np.add.reduceat(model.weights[features], run_starts) + model.intercepts
        )
        predictions = probabilities.argmax(axis=1)
        bounds = np.append(run_starts, len(paragraph_ids))

        findings = [[] for _ in range(len(batch))]
        for row in np.flatnonzero(
            (predictions > 0) & (probabilities.max(axis=1) >= min_probability)
        ):
            paragraph_id = paragraph_ids[run_starts[row]]
            label = predictions[row]
            similarities = model.vocabulary.similarities(
                features[bounds[row] : bounds[row + 1]]
            )
            similarity = float(similarities[model.template_classes == label].max())
            doc_start = characters.bounds[doc_indices[paragraph_id]]
            result = (
                model.families[label],
                probabilities[row, label],
                similarity,
                similarity >= min_similarity,
            )
            findings[doc_indices[paragraph_id]].append(
                (
                    starts[paragraph_id] - doc_start,
                    ends[paragraph_id] - doc_start,
                    *result,
                )
            )
        yield batch["doc_id"], np.bincount(doc_indices, minlength=len(batch)), findings
