"""Vectorized word splitting and 64-bit hashing for batches of texts."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

# The SplitMix64 finaliser multipliers and odd increment. The increment is also the polynomial hash base.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_CACHED_POWERS = 1 << 19
_SPANS_PER_CHUNK = 1 << 15
# Cased characters exist only in the first two Unicode planes.
_CASED_CODE_POINT_LIMIT = 0x20000


@dataclass(frozen=True)
class Words:
    """Word spans and hashes for a batch of texts, in order. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that lies within a single text."""
        end_text_ids = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)


class Characters:
    """A batch of texts as one code point array. A newline is appended to each text so that words never span texts."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace: space and the control characters from tab to carriage return."""
        return (self.codes == 0x20) | self.is_between("\t", "\r")

    def is_alphanumeric(self) -> np.ndarray:
        """Return a mask of Unicode letters and digits."""
        return _build_alphanumeric_table().take(self.codes)

    def is_between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the characters from ``first`` to ``last``, inclusive."""
        return self.codes - np.uint32(ord(first)) <= ord(last) - ord(first)

    def is_any(self, characters: str) -> np.ndarray:
        """Return a mask of the positions that match any of ``characters``."""
        return np.logical_or.reduce(
            [self.codes == ord(character) for character in characters]
        )

    def lower_case(self) -> np.ndarray:
        """Return the code points lowercased with a one-to-one Unicode mapping."""
        return _build_lowercase_table().take(self.codes)

    def words(self, mask: np.ndarray, codes: np.ndarray | None = None) -> Words:
        """Extract a word for each maximal true run in ``mask``, hashing ``codes`` instead of the text if given."""
        return self.words_at(*find_true_runs(mask), codes)

    def words_at(
        self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None
    ) -> Words:
        """Extract the words at the given start and end offsets, which must be in ascending order."""
        hashes = hash_spans(self.codes if codes is None else codes, starts, ends)
        return Words(starts, ends, hashes, np.searchsorted(starts, self.bounds))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` by segment. The segments must cover the whole array, and empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the contents of each span of ``values`` using polynomial prefix hashes. Spans must be in ascending order."""
    hashes = (ends - starts).astype(np.uint64)
    for chunk_start in range(0, len(starts), _SPANS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _SPANS_PER_CHUNK)
        base_offset = starts[chunk_start]
        sums, inverses = _compute_prefix_hashes(values[base_offset : ends[chunk][-1]])
        local_starts = starts[chunk] - base_offset
        hashes[chunk] += (
            sums.take(ends[chunk] - base_offset) - sums.take(local_starts)
        ) * inverses.take(local_starts)
    return mix64(hashes)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values, producing the same hashes as :func:`hash_spans`."""
    hashes = np.empty(max(len(values) - width + 1, 0), np.uint64)
    for chunk_start in range(0, len(hashes), _SPANS_PER_CHUNK):
        chunk = hashes[chunk_start : chunk_start + _SPANS_PER_CHUNK]
        sums, inverses = _compute_prefix_hashes(
            values[chunk_start : chunk_start + len(chunk) + width - 1]
        )
        chunk[:] = mix64(
            (sums[width:] - sums[: len(chunk)]) * inverses[: len(chunk)]
            + np.uint64(width)
        )
    return hashes


def _compute_prefix_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive prefix sums of ``values[i] * base ** (i + 1)`` and powers of the base's modular inverse."""
    count = len(values) + 1
    powers, inverses = (
        _get_cached_powers() if count <= _CACHED_POWERS else _compute_powers(count)
    )
    sums = np.zeros(count, np.uint64)
    np.multiply(values, powers[1:count], out=sums[1:])
    return np.cumsum(sums, out=sums), inverses


def _compute_powers(count: int) -> np.ndarray:
    factors = np.repeat(
        np.array([[GOLDEN_RATIO_64], [pow(GOLDEN_RATIO_64, -1, 1 << 64)]], np.uint64),
        count,
        axis=1,
    )
    factors[:, 0] = 1
    return np.cumprod(factors, axis=1, out=factors)


@cache
def _get_cached_powers() -> np.ndarray:
    return _compute_powers(_CACHED_POWERS)


@cache
def _build_alphanumeric_table() -> np.ndarray:
    return np.char.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


@cache
def _build_lowercase_table() -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(
        np.char.istitle(codes[:_CASED_CODE_POINT_LIMIT].view("U1"))
    )
    codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return codes
