"""Compute shingle sets and select each document's rarest shingles by corpus-wide document frequency.

Two sufficiently similar sets must share one of their rarest shingles (the prefix filter of Chaudhuri, Ganti and
Kaushik, 2006). Most documents' rarest shingles are unique, which proves that they have no near-duplicate.

Counting takes two shuffles of packed arrays, at about six bytes per shingle. Each *shard* of documents sends its
distinct *terms* (truncated shingle hashes) once to the buckets that count them, and receives frequencies only for
shared terms. This limits skew: even a term found in a third of the corpus adds only one entry per shard to its bucket.
Hash collisions inflate frequencies, which can add false positive candidates but never causes false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    slice_batches,
)
from viewledger.llm.words import (
    Characters,
    lengths_to_offsets,
    is_run_start,
    hash_spans,
    hash_windows,
)

# A posting packs into 64 bits: the bucket, 32 more bits of the term, and the document's index within its shard.
_OWNER_BITS = 12
_OWNER_MASK = (1 << _OWNER_BITS) - 1
_BUCKET_SHIFT = 32 + _OWNER_BITS
_MAX_BUCKET_BITS = 32 - _OWNER_BITS
_SHARD_BYTES = 8 << 20
_TEXT_BYTES_PER_BUCKET = 4 << 20
_POSTINGS_PER_CHUNK = 1 << 16

# A negative bucket marks shard metadata, which passes through the counting stage to be grouped with the frequencies.
_MESSAGE_SCHEMA = "bucket long, shard long, parts array<binary>"
_SHARD_DOCS_DTYPES = (np.int64, np.int64, np.uint64)
_TERM_COUNT_DTYPES = (np.uint32, np.uint16, np.uint16)
_DOC_FREQUENCY_DTYPES = (np.uint64, np.int64)


def compute_shingle_sets(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, lowercasing ASCII letters only.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    characters = Characters(texts)
    lowered = characters.codes | characters.is_between("A", "Z") * np.uint32(0x20)
    words = characters.words(~characters.is_space(), lowered)
    window_hashes = hash_windows(words.hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if 0 < end - start < width:
            shingle_sets.append(
                hash_spans(words.hashes, np.array([start]), np.array([end]))
            )
        else:
            shingles = np.sort(window_hashes[start : max(end - width + 1, start)])
            shingle_sets.append(shingles[is_run_start(shingles)])
    return shingle_sets


def select_prefix_terms(
    corpus: DataFrame, text_bytes: int, width: int, percent: int
) -> DataFrame:
    """Return each document's ``n_shingles``, ``novelty`` and prefix filter ``terms``.

    Any two documents with at least ``percent`` similarity share a prefix term. ``novelty`` is the sum of
    1 / document frequency over the document's shingles. ``text_bytes`` is the corpus size, which determines the
    number of buckets.
    """
    bucket_bits = min(
        (text_bytes // _TEXT_BYTES_PER_BUCKET).bit_length(), _MAX_BUCKET_BITS
    )
    # Sort so that shard boundaries are deterministic across task retries.
    sorted_corpus = corpus.sortWithinPartitions("doc_id")
    term_counts = map_batches(
        sorted_corpus,
        partial(_emit_term_counts, width=width, bucket_bits=bucket_bits),
        _MESSAGE_SCHEMA,
    )
    frequencies = map_groups(
        term_counts, "bucket", _count_doc_frequencies, _MESSAGE_SCHEMA
    )
    select_terms = partial(_select_shard_prefix_terms, percent=percent)
    return map_groups(
        frequencies,
        "shard",
        select_terms,
        "doc_id long, n_shingles long, novelty double, terms array<long>",
    )


def _emit_term_counts(
    batches: Batches, width: int, bucket_bits: int
) -> Iterator[Columns]:
    """Emit each shard's terms by bucket, with the first document index and the document count for each term."""
    for shard in slice_batches(batches, _SHARD_BYTES, 1 << _OWNER_BITS):
        yield from _emit_shard_messages(shard, width, bucket_bits)


def _emit_shard_messages(
    shard: pa.RecordBatch, width: int, bucket_bits: int
) -> Iterator[Columns]:
    """Emit a shard's term counts, followed by its metadata.

    Buckets are processed a few at a time so that only the postings are ever fully held in memory.
    """
    doc_ids = shard["doc_id"].to_numpy()
    extra_postings = []
    shard_id = int(doc_ids[0])
    sizes, all_postings = _build_sorted_postings(shard, width, bucket_bits)
    split_keys = (
        np.unique(all_postings[::_POSTINGS_PER_CHUNK] >> _BUCKET_SHIFT) << _BUCKET_SHIFT
    )
    for postings in np.split(
        all_postings, np.searchsorted(all_postings, split_keys[1:])
    ):
        is_term_start = is_run_start(postings >> _OWNER_BITS)
        doc_counts = np.diff(np.flatnonzero(is_term_start), append=len(postings))
        extra_postings.append(postings[~is_term_start])
        postings = postings[is_term_start]
        buckets = postings >> _BUCKET_SHIFT
        bucket_starts = np.flatnonzero(is_run_start(buckets))
        payloads = [
            _pack(
                (
                    postings[start:end] >> _OWNER_BITS,
                    postings[start:end] & _OWNER_MASK,
                    doc_counts[start:end],
                ),
                _TERM_COUNT_DTYPES,
            )
            for start, end in pairwise([*bucket_starts, len(postings)])
        ]
        yield buckets[bucket_starts].tolist(), [shard_id] * len(payloads), payloads
    yield [min(shard_id, ~shard_id)], [shard_id], [
        _pack((doc_ids, sizes, np.concatenate(extra_postings)), _SHARD_DOCS_DTYPES)
    ]


def _build_sorted_postings(
    shard: pa.RecordBatch, width: int, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's shingle set size and all of the shard's postings in ascending order."""
    shingle_sets = [
        shingles
        for batch in slice_batches([shard])
        for shingles in compute_shingle_sets(batch["text"].to_pylist(), width)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    postings = np.concatenate(shingle_sets)
    postings >>= 32 - bucket_bits
    postings <<= _OWNER_BITS
    postings |= np.repeat(np.arange(len(shingle_sets), dtype=np.uint16), sizes)
    postings.sort()
    return sizes, postings


def _count_doc_frequencies(messages: pa.Table) -> Columns:
    """Return, for each shard, the corpus-wide document frequencies of its terms that occur more than once."""
    bucket = messages["bucket"][0].as_py()
    if bucket < 0:
        return messages.columns
    payloads = messages["parts"].to_pylist()
    terms, doc_indices, doc_counts = _unpack(payloads, _TERM_COUNT_DTYPES)
    terms = terms.astype(np.uint64)
    sorted_keys = np.sort(terms << 32 | np.arange(len(terms), dtype=np.uint64))
    order = sorted_keys.astype(np.uint32)
    term_starts = np.flatnonzero(is_run_start(sorted_keys >> 32))
    totals = np.add.reduceat(doc_counts[order], term_starts, dtype=np.int64)
    frequencies = np.empty(len(terms), np.int64)
    frequencies[order] = np.repeat(totals, np.diff(term_starts, append=len(terms)))

    shared = np.flatnonzero(frequencies > 1)
    postings, frequencies = (terms[shared] | bucket << 32) << _OWNER_BITS | doc_indices[
        shared
    ], frequencies[shared]
    offsets = np.searchsorted(
        shared, lengths_to_offsets([len(payload[0]) // 4 for payload in payloads])
    )
    shard_indices = np.flatnonzero(np.diff(offsets))
    results = [
        _pack(
            (
                postings[offsets[i] : offsets[i + 1]],
                frequencies[offsets[i] : offsets[i + 1]],
            ),
            _DOC_FREQUENCY_DTYPES,
        )
        for i in shard_indices
    ]
    return [bucket] * len(results), messages["shard"].take(shard_indices), results


def _select_shard_prefix_terms(messages: pa.Table, percent: int) -> Columns:
    """Select enough of each document's rarest shared terms that the rest cannot meet the similarity threshold alone."""
    metadata, *payloads = messages.sort_by("bucket")["parts"].to_pylist()
    doc_ids, sizes, extra_postings = _unpack([metadata], _SHARD_DOCS_DTYPES)
    postings, frequencies = _unpack(payloads, _DOC_FREQUENCY_DTYPES)
    term_indices = np.searchsorted(
        postings >> _OWNER_BITS, extra_postings >> _OWNER_BITS
    )
    postings = np.append(postings, extra_postings)
    frequencies = np.append(frequencies, frequencies[term_indices])
    terms = (postings >> _OWNER_BITS).astype(np.int64)
    doc_indices = (postings & _OWNER_MASK).astype(np.int64)

    shared_counts = np.bincount(doc_indices, minlength=len(sizes))
    min_overlap = -(-sizes * percent // 100)
    novelty = (
        sizes
        - shared_counts
        + np.bincount(doc_indices, 1 / frequencies, len(sizes)).astype(np.float64)
    )
    prefix_lengths = np.clip(shared_counts - min_overlap + 1, 0, sizes)
    candidates = np.flatnonzero(prefix_lengths[doc_indices])
    order = candidates[
        np.lexsort(
            (terms[candidates], frequencies[candidates], doc_indices[candidates])
        )
    ]
    terms = terms[order]
    doc_indices = doc_indices[order]
    ranks = np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
    return (
        doc_ids,
        sizes,
        novelty,
        pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths),
            terms[ranks < prefix_lengths[doc_indices]],
        ),
    )


def _pack(arrays: Sequence[np.ndarray], dtypes: Sequence[type]) -> list[bytes]:
    return [
        array.astype(dtype).tobytes()
        for array, dtype in zip(arrays, dtypes, strict=True)
    ]


def _unpack(
    messages: Sequence[Sequence[bytes]], dtypes: Sequence[type]
) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(parts[i] for parts in messages), dtype)
        for i, dtype in enumerate(dtypes)
    ]
