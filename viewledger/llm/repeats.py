"""Exact substring deduplication: remove every long substring that is repeated in a corpus, using suffix arrays.

A single suffix array over the whole corpus cannot be built in independent parts, so the corpus is first partitioned
so that equal windows are co-located. A window's *anchor* (its minimizer) is the minimum hash of its short substrings,
and a *piece* is a run of consecutive windows with the same anchor. Equal windows have equal anchors, so only pieces
with the same anchor need to be compared, and a piece whose anchor is unique contains no repeated window.

Identical pieces are deduplicated and counted. Distinct pieces are suffix-sorted by :mod:`viewledger.llm.column_bwt`,
and a window is repeated if its suffix has a common prefix of at least the window length with an adjacent suffix. A
skewed anchor with too many distinct pieces is first split using progressively longer context around it. Sorting is
quadratic in piece length, so the ends that cannot match another piece with the same anchor are trimmed beforehand.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.column_bwt import Block, sort_suffixes
from viewledger.llm.corpus import join_to_corpus, select_clean_texts
from viewledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_bytes_and_offsets,
    get_shuffle_partitions,
    slice_batches,
)
from viewledger.llm.words import is_run_start, find_true_runs, hash_windows
from viewledger.operators.joins import join_skewed
from viewledger.scratch import materialize, new_scratch_path
from viewledger.sources.folders import Folder

GROUP_SIZE = 2000
_ANCHORS_PER_WINDOW = 5
_DIVISION = 6
_FLANK_STEPS = 8
_WINDOWS_PER_CHUNK = 1 << 15
_PIECES_PER_BLOCK = 1000
_BLOCKS_PER_FILE = 100
_OUTPUT_BYTES = 4 << 20

# ``lead`` is the byte offset of the anchor within its piece.
_PIECES_SCHEMA = (
    "anchor long, digest long, doc_id long, start int, length int, lead int"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


class _Piece(NamedTuple):
    anchor: int
    doc_id: int
    start: int
    lead: int
    data: bytes


def remove_repeats(
    docs: DataFrame,
    window: int = 200,
    max_group_size: int = GROUP_SIZE,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs elsewhere, in any document.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as byte offsets, and the remaining bytes as ``kept``.
    All occurrences are removed, including overlapping ones, and a span boundary may split a multi-byte character.
    Nothing is removed from null or short texts. Rows with a null id are dropped and the rest are deduplicated by id,
    so rows with the same id do not count as repeats of each other.

    At most ``max_group_size`` pieces per anchor are sorted together. The sort writes its files under ``work_dir``,
    which defaults to the shared scratch space, and tasks access them through ``pyarrow.fs``.
    """
    if window < 1 or max_group_size < 1:
        raise ValueError("window and group_size must be at least 1")
    spark = docs.sparkSession
    corpus = select_clean_texts(docs)
    pieces = materialize(
        map_batches(corpus, partial(_split_into_pieces, window=window), _PIECES_SCHEMA),
        "pieces",
    )
    duplicate_keys = (
        pieces.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    )
    pieces = materialize(
        join_skewed(
            pieces, duplicate_keys, ["anchor"], "left_semi", spread_by=["doc_id"]
        ),
        "pieces",
    )
    pieces = pieces.withColumn("copies", F.lit(1))

    duplicate_span_dfs = []
    candidate_dfs = []
    band_width = window
    while True:
        variants = materialize(_deduplicate_pieces(pieces), "variants")
        duplicate_keys = variants.where(F.col("copies") > 1).select("anchor", "digest")
        duplicates = join_skewed(
            pieces,
            duplicate_keys,
            ["anchor", "digest"],
            "left_semi",
            spread_by=["doc_id"],
        )
        duplicate_span_dfs.append(duplicates.select("doc_id", "start", "length"))
        unresolved = _find_unresolved_pieces(variants)
        unresolved = materialize(
            (
                unresolved
                if "data" in unresolved.columns
                else _attach_piece_bytes(unresolved, corpus)
            ),
            "pieces",
        )
        candidate_dfs.append(
            unresolved.where(F.col("variants") <= max_group_size).select(
                *_Piece._fields
            )
        )
        skewed_pieces = unresolved.where(F.col("variants") > max_group_size)
        if skewed_pieces.isEmpty():
            break
        band_width = -(-band_width // _DIVISION)
        pieces = _split_into_bands(skewed_pieces, window, band_width)

    work_url = Folder(spark, work_dir or new_scratch_path(spark, "suffixes")).arrow_url
    partitioned = reduce(DataFrame.union, candidate_dfs).repartition(
        get_shuffle_partitions(spark), "anchor"
    )
    find_repeats = partial(_find_repeated_windows, window=window, work_url=work_url)
    repeated_spans = map_batches(
        partitioned.sortWithinPartitions("anchor"),
        find_repeats,
        "doc_id long, start int, length int",
    )
    spans = reduce(DataFrame.union, duplicate_span_dfs, repeated_spans).groupBy(
        "doc_id"
    )
    spans = spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans")
    )
    return map_batches(
        join_to_corpus(corpus, spans, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _split_into_pieces(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the metadata of each text's pieces. Pieces are also split at chunk boundaries, which drops no windows."""
    for batch in slice_batches(batches, _OUTPUT_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        chunk_starts = range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK)
        if runs := [
            _anchor_runs(data, offsets, chunk_start, window)
            for chunk_start in chunk_starts
        ]:
            anchors, starts, ends, leads = map(np.concatenate, zip(*runs))
            content, doc_indices = (
                data.tobytes(),
                np.searchsorted(offsets, starts, "right") - 1,
            )
            digests = [
                xxhash.xxh3_64_intdigest(content[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            ]
            keys = anchors.view(np.int64), np.array(digests, np.uint64).view(np.int64)
            yield *keys, batch["doc_id"].take(doc_indices), starts - offsets[
                doc_indices
            ], ends - starts, leads


def _anchor_bytes(window: int) -> int:
    return -(-window // _ANCHORS_PER_WINDOW)


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start, end and lead of each piece in the chunk of windows beginning at ``chunk_start``."""
    anchor_bytes = _anchor_bytes(window)
    hashes = hash_windows(
        data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1], anchor_bytes
    )
    # Pack the position into the low bits so that a window's minimum identifies its leftmost minimum hash.
    minimizers = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    hashes_per_window = window - anchor_bytes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    is_start = is_run_start(minimizers)
    is_start[
        offsets[
            slice(*np.searchsorted(offsets, [chunk_start, chunk_start + len(is_start)]))
        ]
        - chunk_start
    ] = True
    starts = np.flatnonzero(is_start)
    text_ends = (
        offsets[np.searchsorted(offsets, starts + chunk_start, "right")] - chunk_start
    )
    ends = np.minimum(np.append(starts[1:], len(is_start)) + window - 1, text_ends)
    has_full_window = ends - starts >= window
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    anchor_positions = minimizers[starts].astype(np.uint32).astype(np.int64)
    return (
        hashes[anchor_positions],
        starts + chunk_start,
        ends + chunk_start,
        anchor_positions - starts,
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Return one row per distinct piece, with its occurrence count in ``copies``."""
    occurrence = F.struct(
        *(name for name in pieces.columns if name not in ("anchor", "digest", "copies"))
    )
    deduped = pieces.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), F.min(occurrence).alias("one")
    )
    return deduped.select("anchor", "digest", "copies", "one.*")


def _find_unresolved_pieces(variants: DataFrame) -> DataFrame:
    """Return the pieces of anchors that have multiple distinct pieces, at least one of which occurs only once.

    The ``variants`` column holds the number of distinct pieces per anchor.
    """
    anchor_stats = variants.groupBy("anchor").agg(
        F.count("*").alias("variants"), F.min("copies").alias("fewest")
    )
    unresolved_anchors = anchor_stats.where(
        (F.col("variants") > 1) & (F.col("fewest") == 1)
    ).drop("fewest")
    return join_skewed(
        variants, unresolved_anchors, ["anchor"], spread_by=["digest"]
    ).drop("digest")


def _attach_piece_bytes(pieces: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add each piece's bytes. Pieces are grouped by document first to avoid copying or shuffling the text per piece."""
    fields = [name for name in pieces.columns if name != "doc_id"]
    pieces_by_doc = pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("pieces")
    )

    def extract_pieces(content):
        return F.transform(
            "pieces",
            lambda p: p.withField(
                "data", F.substring(content, p["start"] + 1, p["length"])
            ),
        )

    pieces_with_data = F.flatten(
        F.transform(F.array(F.col("text").cast("binary")), extract_pieces)
    )
    return join_to_corpus(corpus, pieces_by_doc, "inner").select(
        "doc_id", F.inline(pieces_with_data)
    )


def _split_into_bands(pieces: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split pieces into bands of at most ``band_width`` windows, by each window's offset from the anchor.

    Equal windows fall into the same band. The bytes common to all windows in a band determine its new anchor, so at
    a band width of one, only equal windows share an anchor.
    """
    lead = F.col("lead")
    band = F.col("band")
    last_window = F.col("length") - window
    bands = F.sequence(
        F.floor((lead - last_window) / band_width).cast("int"),
        F.floor(lead / band_width).cast("int"),
    )
    max_start = lead - band * band_width
    first = F.greatest(max_start - band_width + 1, F.lit(0))
    last = F.least(max_start, last_window)
    data = F.substring("data", first + 1, last - first + window)
    return pieces.withColumn("band", F.explode(bands)).select(
        F.xxhash64(
            "anchor", band, F.substring("data", max_start + 1, window - band_width + 1)
        ).alias("anchor"),
        F.xxhash64(data).alias("digest"),
        "doc_id",
        (F.col("start") + first).alias("start"),
        F.length(data).alias("length"),
        (lead - first).alias("lead"),
        data.alias("data"),
        "copies",
    )


def _find_repeated_windows(
    batches: Batches, window: int, work_url: str
) -> Iterator[Columns]:
    """Suffix-sort the pieces and yield a span for each run of repeated windows. Input must be sorted by anchor."""
    pieces = (
        _Piece(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    anchor_groups = (
        _trim_pieces(list(group), window)
        for _, group in groupby(pieces, attrgetter("anchor"))
    )
    for file_batch in _batch_lists(
        ([block] for block in _batch_lists(anchor_groups, _PIECES_PER_BLOCK)),
        _BLOCKS_PER_FILE,
    ):
        blocks = [
            Block([piece.data for piece in block_pieces], window)
            for block_pieces in file_batch
        ]
        for (suffix_array, lcp), block, block_pieces in zip(
            sort_suffixes(blocks, work_url), blocks, file_batch
        ):
            matches = np.flatnonzero(lcp >= window)
            is_repeated = np.zeros(len(block.text), bool)
            is_repeated[suffix_array[matches]] = is_repeated[
                suffix_array[matches - 1]
            ] = True
            starts, ends = find_true_runs(is_repeated)
            piece_indices = np.searchsorted(block.bounds, starts) - 1
            doc_ids, piece_starts = np.array(
                [(piece.doc_id, piece.start) for piece in block_pieces]
            )[piece_indices].T
            yield doc_ids, piece_starts + starts - block.bounds[
                piece_indices
            ] - 1, ends - starts + window - 1


def _trim_pieces(pieces: list[_Piece], window: int) -> list[_Piece]:
    """Trim one anchor's pieces to the range that could contain a repeated window, dropping pieces that have none.

    Equal windows have their anchor at the same offset, so a repeated window never covers left or right context,
    read outwards from the anchor, that is unique to one piece.
    """
    anchor_bytes = _anchor_bytes(window)
    step = max((window - anchor_bytes) // _FLANK_STEPS, 1)
    left_bounds = _common_prefix_bounds(
        [piece.data[: piece.lead][::-1] for piece in pieces], step
    )
    right_bounds = _common_prefix_bounds(
        [piece.data[piece.lead + anchor_bytes :] for piece in pieces], step
    )
    return [
        _Piece(
            anchor,
            doc_id,
            start + lead - left,
            left,
            data[lead - left : lead + anchor_bytes + right],
        )
        for (anchor, doc_id, start, lead, data), left, right in zip(
            pieces, left_bounds, right_bounds
        )
        if left + anchor_bytes + right >= window
    ]


def _common_prefix_bounds(contexts: list[bytes], step: int) -> list[int]:
    """Return an upper bound on each context's longest common prefix with any other. The error is less than ``step``."""
    upper_bounds, candidates, length = (
        [len(context) for context in contexts],
        range(len(contexts)),
        step,
    )
    while candidates := [i for i in candidates if upper_bounds[i] >= length]:
        counts = Counter(contexts[i][:length] for i in candidates)
        for i in candidates:
            if counts[contexts[i][:length]] == 1:
                upper_bounds[i] = length - 1
        length += step
    return upper_bounds


def _batch_lists(lists: Iterable[list], min_size: int) -> Iterator[list]:
    """Concatenate consecutive lists into batches of at least ``min_size`` items. The last batch may be smaller."""
    batch = []
    for items in lists:
        batch += items
        if len(batch) >= min_size:
            yield batch
            batch = []
    if batch:
        yield batch


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    """Merge each text's sorted spans where they overlap or are adjacent, and remove them from the text."""
    for batch in slice_batches(batches, _OUTPUT_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        removed_spans, kept_bytes = [], []
        for text_start, text_end, spans in zip(offsets, offsets[1:], batch["spans"]):
            content, starts, ends = data[text_start:text_end].tobytes(), [], []
            if spans.is_valid:
                span_starts, lengths = (
                    field.to_numpy() for field in spans.values.flatten()
                )
                max_ends = np.maximum.accumulate(span_starts + lengths)
                gaps = span_starts[1:] > max_ends[:-1]
                starts, ends = (
                    span_starts[np.append(True, gaps)].tolist(),
                    max_ends[np.append(gaps, True)].tolist(),
                )
            removed_spans.append(list(zip(starts, ends)))
            kept_bytes.append(
                b"".join(
                    content[a:b] for a, b in zip([0, *ends], [*starts, len(content)])
                )
            )
        yield batch["doc_id"], np.diff(offsets), removed_spans, kept_bytes
