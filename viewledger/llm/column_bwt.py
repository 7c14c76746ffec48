"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Each iteration extends every string's latest suffix by one symbol to the left and inserts the new suffixes, as in
Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing Datasets" (2012).
The BWT and LCP values are stored in a file that each iteration reads sequentially while writing the next,
so only one block of them is in memory at a time. Suffixes are never compared directly.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from viewledger.llm.words import lengths_to_offsets

# Sentinel prepended to each string. This byte never occurs in valid UTF-8.
_START_SYMBOL = 0xFF


class Block:
    """Strings whose suffixes are sorted together. ``text`` concatenates them, each prefixed with a start symbol.

    Each sorted suffix has a packed *cell*: the preceding (BWT) symbol in the low byte, and the LCP length with the
    previous suffix in the upper bits. The array ends with one padding cell. Strings are left-aligned and columns
    are inserted from last to first, so short strings become active late, which keeps the cell array small.
    """

    def __init__(self, strings: Sequence[bytes], max_lcp: int):
        self.text = np.frombuffer(
            bytes([_START_SYMBOL]).join([b"", *strings]), np.uint8
        )
        self.lengths = np.array([len(string) for string in strings])
        self.bounds = lengths_to_offsets(self.lengths + 1)
        self.cell_type = np.min_scalar_type((max_lcp + 1) << 8)
        self._longest_prefix = max_lcp
        self._strings = self.suffixes = len(strings)
        # For each active string, in ascending rank order: the rank of its latest suffix and the string's start offset.
        self._ranks = self._origins = np.empty(0, np.int64)

    def empty_suffixes(self) -> np.ndarray:
        """Return the initial cells: one empty suffix per string, in input order."""
        return np.full(self._strings + 1, _START_SYMBOL, self.cell_type)

    def insert_column(self, column: int, cells: np.ndarray) -> np.ndarray:
        """Insert the suffixes that start at ``column``."""
        new_string_ids = np.flatnonzero(self.lengths == column + 1)
        cells[new_string_ids] = self.text[self.bounds[new_string_ids + 1] - 1]
        ranks = np.concatenate([new_string_ids, self._ranks])
        start_offsets = np.concatenate([self.bounds[new_string_ids] + 1, self._origins])
        if not len(ranks):
            return cells

        new_ranks, neighbours = _last_to_first(cells, ranks)
        # A new suffix's LCP with a neighbour is 1 (the shared first symbol) plus the minimum between their old ranks.
        min_lcp = np.minimum.reduceat(cells, neighbours.ravel() + 1) >> 8
        lcp_bits = np.minimum(min_lcp + 1, self._longest_prefix) << 8

        new_ranks += self._strings
        self.suffixes += len(new_ranks)
        is_existing = np.ones(self.suffixes + 1, bool)
        new_cells = np.empty(self.suffixes + 1, self.cell_type)
        is_existing[new_ranks] = False
        new_cells[is_existing] = cells
        new_cells[new_ranks + 1] = (
            lcp_bits[1::3] * (neighbours[:, 2] != ranks)
            | new_cells[new_ranks + 1] & 0xFF
        )
        new_cells[new_ranks] = (
            lcp_bits[::3] * (neighbours[:, 0] != ranks)
            | self.text[start_offsets + column - 1]
        )
        order = np.argsort(new_ranks)
        self._ranks, self._origins = new_ranks[order], start_offsets[order]
        return new_cells

    def suffix_array(self, cells: np.ndarray) -> np.ndarray:
        """Recover each suffix's offset in ``text`` from the final BWT, traversing strings backwards by LF mapping."""
        symbols = cells[:-1].astype(np.uint8)
        lf_mapping = np.empty(len(symbols), np.int64)
        lf_mapping[np.argsort(symbols, kind="stable")] = (
            np.arange(len(symbols)) + self._strings
        )
        starts = np.empty(len(symbols), np.int64)
        ranks = np.arange(self._strings)
        cursors = self.bounds[1:]
        while len(ranks):
            starts[ranks] = cursors
            is_active = symbols[ranks] != _START_SYMBOL
            ranks = lf_mapping[ranks[is_active]]
            cursors = cursors[is_active] - 1
        return starts


def sort_suffixes(
    blocks: Sequence[Block], work_url: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's suffix array and LCP array (the prefix length shared with the previous suffix).

    Intermediate files are written to a temporary directory under ``work_url``, which is deleted afterwards.
    """
    fs, base_dir = FileSystem.from_uri(work_url)
    temp_dir = f"{base_dir}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        num_columns = max(block.lengths.max() for block in blocks)
        with fs.open_output_stream(f"{temp_dir}/{num_columns}") as target:
            for block in blocks:
                target.write(block.empty_suffixes())
        for column in reversed(range(num_columns)):
            with fs.open_input_stream(f"{temp_dir}/{column + 1}") as source:
                with fs.open_output_stream(f"{temp_dir}/{column}") as target:
                    for block in blocks:
                        target.write(
                            block.insert_column(column, _read_cells(source, block))
                        )
            fs.delete_file(f"{temp_dir}/{column + 1}")
        with fs.open_input_stream(f"{temp_dir}/0") as source:
            for block in blocks:
                cells = _read_cells(source, block)
                yield block.suffix_array(cells), cells[:-1] >> 8
    finally:
        fs.delete_dir(temp_dir)


def _last_to_first(
    cells: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the LF mapping: rank the suffixes at ``ranks`` among non-empty suffixes after prepending their symbols.

    Suffixes with the same BWT symbol keep their relative order, so sorting by (symbol, rank) gives the new ranks.
    Also returns a (previous, current, next) triple of the nearest old ranks with the same symbol. A missing
    neighbour defaults to the current rank.
    """
    key_type, rank_bits = (np.uint32, 24) if len(cells) <= 1 << 24 else (np.uint64, 56)
    keys = cells.astype(key_type)
    keys <<= rank_bits
    keys |= _arange(1 << len(keys).bit_length(), key_type)[: len(keys)]
    query_keys = keys[ranks, None]
    keys.sort()
    positions = np.searchsorted(keys, query_keys)
    adjacent_keys = keys.take(positions + (-1, 0, 1), mode="clip")
    same_symbol_keys = np.where(
        (adjacent_keys ^ query_keys) >> rank_bits == 0, adjacent_keys, query_keys
    )
    return positions.ravel(), (same_symbol_keys & ((1 << rank_bits) - 1)).astype(
        np.int64
    )


@cache
def _arange(count: int, kind: type) -> np.ndarray:
    return np.arange(count, dtype=kind)


def _read_cells(source: pa.NativeFile, block: Block) -> np.ndarray:
    buffer = source.read((block.suffixes + 1) * block.cell_type.itemsize)
    return np.frombuffer(buffer, block.cell_type, block.suffixes + 1).copy()
