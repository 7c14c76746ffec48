"""Canonical text templates: replace numbers, names and units with typed placeholders, storing the values separately."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from viewledger.llm.words import (
    Characters,
    Words,
    lengths_to_offsets,
    is_run_start,
    mix64,
    sum_segments,
    hash_windows,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, currency, etc. Each also matches with a plural "s" suffix.
_UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter millilitre liter litre
    gallon pint quart cup ms second sec minute min hour hr day week month year cent dollar euro yen rupee usd eur gbp
    percent degree celsius fahrenheit mph kph watt kw kwh volt joule calorie acre hectare kb mb gb
"""
# Common English sentence starters, which are not classified as names even when capitalized.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does during each every find for from given he her
    his how i if in is it its many my no not of on or our she since so some suppose that the their then there these
    they this those to was we were what when where which while who why will with you your
"""
_TABLE_SLOTS = 1 << 16


@dataclass(frozen=True)
class TermView:
    """A batch of texts as a flat sequence of ``terms``, where term ``i`` spans words ``places[i]:places[i + 1]``.

    In a ``canonical`` view, every term that is not a plain word is replaced by a placeholder.
    """

    terms: Words
    kinds: np.ndarray
    places: np.ndarray
    canonical: bool

    def keys(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` terms."""
        hashes = self.terms.hashes
        if self.canonical:
            hashes = np.where(
                self.kinds == WORD, hashes, mix64(np.arange(4)).take(self.kinds)
            )
        return hash_windows(hashes, width)

    def is_telling(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the windows that are informative enough to use as join keys.

        A canonical window must be at least one third plain words, since a run of placeholders is not distinctive. A
        literal window must contain a number, name or unit, since it would otherwise duplicate a canonical window.
        """
        plain_word_counts = (
            self.kinds[starts[:, None] + np.arange(width)] == WORD
        ).sum(axis=1)
        return (
            3 * plain_word_counts >= width
            if self.canonical
            else plain_word_counts < width
        )

    def slots(self, starts: np.ndarray, width: int) -> pa.ListArray:
        """Return the hashed placeholder values in each window, in order."""
        term_indices = starts[:, None] + np.arange(width)
        is_placeholder = (self.kinds[term_indices] != WORD) & self.canonical
        values = self.terms.hashes[term_indices[is_placeholder]].view(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_placeholder.sum(axis=1)), values
        )


class Templates:
    """A batch of texts tokenized ignoring case and punctuation, in two ``views``: canonical and literal.

    A number is a number word or a token starting with a digit. A unit is a word in ``_UNITS``. A name is any other
    word whose first character is uppercase and whose second is not, excluding common sentence starters. A multi-word
    value such as "Mary Jane", "twenty-five" or "3 million" maps to one placeholder, so it matches a value of any length.
    """

    def __init__(self, texts: Sequence[str]):
        characters = Characters(texts)
        is_digit = characters.is_between("0", "9")
        is_word_char = characters.is_alphanumeric()
        is_word_char[1:-1] |= (
            characters.is_any(".,:/")[1:-1] & is_digit[:-2] & is_digit[2:]
        )
        lowered = characters.lower_case()
        words = characters.words(is_word_char, lowered)

        is_upper = lowered != characters.codes
        self.kinds = kinds = (
            is_upper[words.starts] & ~is_upper[words.starts + 1]
        ) * np.int8(NAME)
        vocab_hashes, vocab_kinds, prefilter = _build_word_lookup()
        candidates = np.flatnonzero(prefilter.take(words.hashes.astype(np.uint16)))
        vocab_indices = np.searchsorted(vocab_hashes[:-1], words.hashes[candidates])
        in_vocab = vocab_hashes[vocab_indices] == words.hashes[candidates]
        kinds[candidates[in_vocab]] = vocab_kinds[vocab_indices[in_vocab]]
        kinds[is_digit[words.starts]] = NUMBER

        is_adjacent = (words.starts[1:] == words.ends[:-1] + 1) & characters.is_any(
            " -"
        )[words.ends[:-1]]
        is_continuation = (
            ((kinds == NAME) | (kinds == NUMBER))
            & ~is_digit[words.starts]
            & ~is_run_start(kinds)
        )
        is_continuation[1:] &= is_adjacent
        self.views = _build_canonical_view(words, kinds, is_continuation), TermView(
            words, kinds, np.arange(len(kinds) + 1), canonical=False
        )


def _build_canonical_view(
    words: Words, kinds: np.ndarray, is_continuation: np.ndarray
) -> TermView:
    """Build the canonical view, merging each word flagged in ``is_continuation`` into the preceding term."""
    term_starts = np.flatnonzero(~is_continuation)
    offsets = np.append(term_starts, len(kinds))
    hashes = sum_segments(words.hashes, offsets, np.uint64)
    terms = Words(
        words.starts[term_starts],
        words.ends[offsets[1:] - 1],
        hashes,
        np.searchsorted(term_starts, words.bounds),
    )
    return TermView(terms, kinds[term_starts], offsets, canonical=True)


@cache
def _build_word_lookup() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary hashes, their kinds, and a prefilter table indexed by the low 16 bits of a hash."""
    units = [unit + suffix for unit in _UNITS.split() for suffix in ("", "s")]
    kind_by_word = dict.fromkeys(units, UNIT) | dict.fromkeys(
        _NUMBER_WORDS.split(), NUMBER
    )
    kind_by_word |= dict.fromkeys(_SENTENCE_STARTERS.split(), WORD)
    characters = Characters(list(kind_by_word))
    hashes = characters.words(characters.is_alphanumeric()).hashes
    order = np.argsort(hashes)
    prefilter = np.zeros(_TABLE_SLOTS, bool)
    prefilter[hashes.astype(np.uint16)] = True
    return (
        hashes[order],
        np.array(list(kind_by_word.values()), np.int8)[order],
        prefilter,
    )
