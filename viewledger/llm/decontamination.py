"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were substituted.

Both sides are split into windows of normalised words (:mod:`viewledger.llm.templates`) and joined on the window hash.
Matches with the same offset between document and item form an *alignment*. Windows with substituted values count
only if the alignment's placeholders are filled consistently, so that item values map one-to-one to document values.
Windows are also joined without placeholders, which catches copies where a case change prevents name detection.

A size-bounded Bloom filter prunes nearly all corpus windows before the join. It does not affect the results.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.corpus import select_clean_texts, exclude_documents
from viewledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    small_batch_settings,
)
from viewledger.llm.templates import Templates, TermView
from viewledger.operators.joins import join_skewed
from viewledger.scratch import materialize

# ``place`` and ``width`` are measured in a view's terms, and a term can span several words.
_WINDOWS_SCHEMA = "id long, n_words long, place long, width int, first_word long, last_word long, key long, slots array<long>"
# The Bloom filter allocates one 64-bit word per benchmark window, within these log2 bounds, and sets three bits per key.
_FILTER_WORD_BITS = (12, 22)
_FILTER_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document leaks a benchmark item.

    Consistent alignments must cover at least ``enough_words`` words or an ``enough_share`` fraction of the item.
    An item shorter than ``window`` words forms a single window. Items shorter than ``min_item_words`` are skipped
    because they could match by chance. ``min_consistency`` is the fraction of an alignment's value pairs that must
    map one-to-one.
    """

    window: int = 8
    min_item_words: int = 4
    enough_words: int = 13
    enough_share: float = 0.7
    min_consistency: float = 0.85


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and leaked item. ``benchmark`` needs an integer ``item_id`` and a ``text`` column.

    The output has ``doc_id``, ``item_id``, the number (``n_words``) and fraction (``share``) of item words covered,
    and ``reparameterised``, which is true if any value was substituted. Null and empty texts never match, rows with
    a null id are dropped, and duplicate rows count once. An item with several texts is matched on each of them.
    """
    return _detect_leaks(select_clean_texts(docs), benchmark, rule)


def flag_documents(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Aggregate :func:`find_leaks` to one row per document: ``contaminated``, sorted ``item_ids`` and max ``share``."""
    corpus = select_clean_texts(docs)
    leaks_by_doc = _detect_leaks(corpus, benchmark, rule).groupBy("doc_id")
    summary = leaks_by_doc.agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("share").alias("share"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    flagged = (
        corpus.select("doc_id")
        .join(summary, "doc_id", "left")
        .fillna({"share": 0.0, "reparameterised": False})
    )
    item_ids = F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids")
    contaminated = F.col("item_ids").isNotNull().alias("contaminated")
    return flagged.select("doc_id", contaminated, item_ids, "share", "reparameterised")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the documents that leak no benchmark item, deduplicated and with all columns preserved."""
    return exclude_documents(docs, find_leaks(docs, benchmark, rule))


def _detect_leaks(corpus: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    items = (
        benchmark.select(
            F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        .dropna()
        .distinct()
    )
    items = items.withColumn("wording", F.xxhash64("text"))
    item_texts = items.select("wording", "text").distinct()
    item_windows = materialize(
        map_batches(item_texts, partial(_item_windows, rule=rule), _WINDOWS_SCHEMA),
        "windows",
    )
    num_windows, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()

    bloom_filter = corpus.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, num_windows)
    )
    extract_windows = partial(_document_windows, widths=widths, keys=bloom_filter)
    with small_batch_settings(corpus.sparkSession):
        doc_windows = materialize(
            map_batches(corpus, extract_windows, _WINDOWS_SCHEMA), "windows"
        )
    item_windows = item_windows.toDF(
        "wording",
        "item_words",
        "item_place",
        "width",
        "first_word",
        "last_word",
        "key",
        "item_slots",
    )
    doc_windows = doc_windows.select(
        F.col("id").alias("doc_id"), "place", "key", "slots"
    )
    alignments = _build_alignments(
        join_skewed(doc_windows, item_windows, ["key"], spread_by=["doc_id"])
    )

    is_consistent = F.col("consistency") >= rule.min_consistency
    matched_words = F.when(is_consistent, F.col("covered")).otherwise(F.col("verbatim"))
    coverage = alignments.groupBy("doc_id", "wording", "item_words").agg(
        F.size(_collect_array_union(matched_words)).cast("long").alias("n_words"),
        F.bool_or(is_consistent & F.col("changed")).alias("reparameterised"),
    )
    leaks = coverage.withColumn("share", F.col("n_words") / F.col("item_words")).where(
        (F.col("n_words") >= rule.enough_words) | (F.col("share") >= rule.enough_share)
    )
    item_leaks = join_skewed(
        materialize(leaks, "leaks"),
        items.drop("text"),
        ["wording"],
        spread_by=["doc_id"],
    )
    return item_leaks.groupBy("doc_id", "item_id").agg(
        *(F.max(name).alias(name) for name in ("n_words", "share", "reparameterised"))
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _build_alignments(matches: DataFrame) -> DataFrame:
    """Group matching windows into alignments, with the ``covered`` item words and the substitution consistency."""
    offset = (F.col("place") - F.col("item_place")).alias("shift")
    word_positions = F.sequence("first_word", "last_word")
    alignments = matches.groupBy("doc_id", "wording", "item_words", offset).agg(
        _collect_array_union(word_positions).alias("covered"),
        _collect_array_union(
            F.when(F.col("slots") == F.col("item_slots"), word_positions)
        ).alias("verbatim"),
        _collect_array_union(F.arrays_zip("item_slots", "slots")).alias("pairs"),
    )
    num_distinct = F.least(
        *(
            F.size(F.array_distinct(F.col("pairs")[side]))
            for side in ("item_slots", "slots")
        )
    )
    return alignments.withColumns(
        {
            "consistency": F.coalesce(
                F.try_divide(num_distinct, F.size("pairs")), F.lit(1.0)
            ),
            "changed": F.exists(
                "pairs", lambda pair: pair["item_slots"] != pair["slots"]
            ),
        }
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    size = 1 << int(np.clip(num_windows.bit_length(), *_FILTER_WORD_BITS))
    one = F.lit(1).cast("long")
    bits = (
        F.shiftrightunsigned("key", shift).bitwiseAND(63).cast("int")
        for shift in _FILTER_SHIFTS
    )
    set_bits = windows.select(
        F.col("key").bitwiseAND(size - 1).alias("word"),
        F.explode(F.array(*bits)).alias("bit"),
    )
    words = (
        set_bits.groupBy("word")
        .agg(F.bit_or(F.call_function("shiftleft", one, F.col("bit"))).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.uint64)
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bloom_filter


def _probe_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the keys whose bits are all set in the Bloom filter."""
    words = bloom_filter.take((keys & (len(bloom_filter) - 1)).view(np.int64))
    hits = np.uint64(1)
    for shift in _FILTER_SHIFTS:
        hits = hits & words >> (keys >> shift & 63)
    return np.flatnonzero(hits != 0)


def _item_windows(batches: Batches, rule: LeakRule) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        for view in Templates(batch["text"].to_pylist()).views:
            lengths = np.diff(view.terms.bounds)
            widths = np.where(
                lengths >= rule.min_item_words, np.minimum(lengths, rule.window), 0
            )
            for width in np.unique(widths[widths > 0]).tolist():
                starts = view.terms.windows(width)
                starts = starts[widths[view.terms.owners[starts]] == width]
                yield from _build_window_rows(
                    batch["wording"].to_numpy(), view, width, view.keys(width), starts
                )


def _document_windows(
    batches: Batches, widths: Sequence[int], keys: Broadcast
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        for view, width in product(Templates(batch["text"].to_pylist()).views, widths):
            hashes = view.keys(width)
            text_indices = view.terms.owners
            starts = _probe_bloom_filter(hashes, keys.value)
            starts = starts[text_indices[starts] == text_indices[starts + width - 1]]
            yield from _build_window_rows(
                batch["doc_id"].to_numpy(), view, width, hashes, starts
            )


def _build_window_rows(
    ids: np.ndarray, view: TermView, width: int, keys: np.ndarray, starts: np.ndarray
) -> Iterator[Columns]:
    """Yield rows for the windows at ``starts`` that are informative enough to join on."""
    starts = starts[view.is_telling(starts, width)]
    if len(starts):
        text_indices = view.terms.owners[starts]
        bounds = view.places[view.terms.bounds]
        position = (
            np.diff(bounds)[text_indices],
            starts - view.terms.bounds[text_indices],
            np.full(len(starts), width),
        )
        word_span = (
            view.places[starts] - bounds[text_indices],
            view.places[starts + width] - 1 - bounds[text_indices],
        )
        yield ids[text_indices], *position, *word_span, keys[starts].view(
            np.int64
        ), view.slots(starts, width)
