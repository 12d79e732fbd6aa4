"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many strings.

The strings are right-aligned and processed column by column. Each iteration takes one more symbol
from every string and inserts the resulting suffix among the sorted shorter ones (Bauer, Cox and
Rosone, 2013). Its LCP with its new neighbours is derived from the previous iteration (Cox et al.,
2016), so suffixes are never compared directly.

The sorted list is stored in a file with one entry per suffix: the preceding symbol in the low byte
and the LCP with the previous suffix in the higher bytes. Each iteration reads that file once,
sequentially, while writing the next one, and keeps only one chunk in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from cashcycle.llm.blocks import flatten_to_bytes, lengths_to_offsets

CHUNK_ENTRIES = 1 << 16

# Symbols are byte + 1, reserving 0 as the start-of-string sentinel. UTF-8 never uses byte 255.
_N_SYMBOLS = 256


@dataclass(frozen=True)
class SortedSuffixes:
    """The BWT (``transform``) and LCP array (``common``) of a collection of strings.

    Empty suffixes sort first, and ties between equal suffixes are broken by string index.
    """

    transform: np.ndarray
    common: np.ndarray
    n_strings: int

    @classmethod
    def build(
        cls,
        strings: pa.Array,
        storage: fs.FileSystem,
        chunk_entries: int = CHUNK_ENTRIES,
    ) -> SortedSuffixes:
        """Sort the suffixes of UTF-8 fragments, using a temporary directory in ``storage``."""
        data, offsets = flatten_to_bytes(strings)
        lengths, ends = np.diff(offsets), offsets[1:]
        symbols = np.append(data + np.uint8(1), np.uint8(0))
        max_length = lengths.max(initial=0)
        entry_type = np.min_scalar_type(max(max_length, 1) << 8)
        ranks = string_ids = np.arange(len(strings))
        update = _RankUpdate(ranks, ranks, np.zeros_like(ranks))
        # Suffix counts by first symbol, including the suffixes that the next iteration inserts.
        counts = np.zeros(_N_SYMBOLS, np.int64)
        counts[0] = len(strings)

        with _temporary_directory(storage) as folder:
            entry_file = _EntryFile(folder, entry_type, chunk_entries)
            for length in range(max_length + 1):
                column = symbols[ends[string_ids] - length - 1] * (
                    lengths[string_ids] > length
                )
                counts[1:] += np.bincount(column, minlength=_N_SYMBOLS)[1:]
                update = _extend_suffixes(
                    entry_file.rewrite(update, column), lengths_to_offsets(counts)[:-1]
                )
                string_ids = string_ids[np.argsort(column, kind="stable")][
                    np.sum(column == 0) :
                ]
            entries = entry_file.read()
        return cls(entries.astype(np.uint8), entries >> 8, len(strings))

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Recover the suffix array, as string indices and suffix lengths, via the LF mapping."""
        lf_mapping, string_ids, lengths = np.zeros((3, len(self.transform)), np.int32)
        lf_mapping[np.argsort(self.transform, kind="stable")] = np.arange(
            len(lf_mapping)
        )
        ranks = np.arange(self.n_strings)
        active_ids, length = ranks, 0
        while len(ranks):
            string_ids[ranks], lengths[ranks] = active_ids, length
            can_extend = self.transform[ranks] != 0
            ranks = lf_mapping[ranks[can_extend]]
            active_ids = active_ids[can_extend]
            length = length + 1
        return string_ids, lengths


@dataclass(frozen=True)
class _RankUpdate:
    """Ascending ranks of the inserted suffixes and of those with a new LCP after an iteration."""

    inserted: np.ndarray
    updated: np.ndarray
    common: np.ndarray


class _EntryFile:
    """A file-backed list of suffix entries that is only read and written sequentially."""

    def __init__(self, folder: fs.FileSystem, entry_type: np.dtype, chunk_entries: int):
        self._folder = folder
        self._type = entry_type
        self._chunk_entries = chunk_entries
        self._version = self._size = 0
        folder.open_output_stream("0").close()

    def rewrite(
        self, update: _RankUpdate, column: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply ``update``, yielding each written chunk with a mask of its new entries."""
        old_path, new_path, self._version = (
            str(self._version),
            str(self._version + 1),
            self._version + 1,
        )
        self._size += len(column)
        folder = self._folder
        with folder.open_input_stream(old_path) as source, folder.open_output_stream(
            new_path
        ) as sink:
            for start in range(0, self._size, self._chunk_entries):
                bounds = [start, min(start + self._chunk_entries, self._size)]
                inserted = slice(*np.searchsorted(update.inserted, bounds))
                updated = slice(*np.searchsorted(update.updated, bounds))
                chunk = np.empty(bounds[1] - start, self._type)
                is_new, positions = (
                    np.zeros(len(chunk), bool),
                    update.inserted[inserted] - start,
                )
                is_new[positions], chunk[positions] = True, column[inserted]
                existing_bytes = source.read(
                    (len(chunk) - len(positions)) * self._type.itemsize
                )
                chunk[~is_new] = np.frombuffer(existing_bytes, self._type)
                positions = update.updated[updated] - start
                chunk[positions] = update.common[updated] << 8 | chunk[positions] & 0xFF
                sink.write(chunk.data)
                yield chunk, is_new
        folder.delete_file(old_path)

    def read(self) -> np.ndarray:
        with self._folder.open_input_stream(str(self._version)) as source:
            return np.frombuffer(source.read(), self._type)


def _extend_suffixes(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]], next_rank: np.ndarray
) -> _RankUpdate:
    """Extend each new suffix by its preceding symbol, computing ranks and LCPs in one scan.

    Suffixes extended by the same symbol keep their order, starting at that symbol's ``next_rank``.
    The LCP of two suffixes that become adjacent is one plus the current minimum LCP between them.
    """
    results = [[np.zeros(0, dtype) for dtype in (np.uint8, np.int64, np.int64, bool)]]
    # Minimum LCP since each symbol's last occurrence, or -1 if it has not occurred yet.
    running_min_lcp = np.full(_N_SYMBOLS, -1)
    for chunk, is_new in chunks:
        symbols = chunk.astype(np.uint8)
        rmq = _RangeMinimumQuery(chunk)
        order = np.argsort(symbols, kind="stable")
        bucket_starts = np.searchsorted(
            symbols, np.arange(_N_SYMBOLS, dtype=np.uint8), sorter=order
        )
        counts = np.diff(bucket_starts, append=len(chunk))
        present_symbols = np.flatnonzero(counts)

        is_extended = is_new.take(order)
        is_affected = is_extended | np.roll(is_extended, 1)
        is_affected[bucket_starts[present_symbols]] = True
        is_affected[: bucket_starts[1]] = False
        affected = np.flatnonzero(is_affected)
        positions = order[affected]
        affected_symbols = symbols[positions].astype(np.intp)
        bucket_offsets = affected - bucket_starts[affected_symbols]
        bucket_heads = np.flatnonzero(bucket_offsets == 0)
        range_starts = order[affected - 1] + 1
        range_starts[bucket_heads] = 0
        min_lcp = rmq.between(range_starts, positions)
        min_lcp[bucket_heads] = np.minimum(
            min_lcp[bucket_heads], running_min_lcp[affected_symbols[bucket_heads]]
        )
        ranks = next_rank[affected_symbols] + bucket_offsets
        results.append(
            [
                affected_symbols.astype(np.uint8),
                ranks,
                min_lcp + 1,
                is_extended[affected],
            ]
        )

        next_rank = next_rank + counts
        running_min_lcp = np.minimum(running_min_lcp, chunk.min() >> 8)
        last_positions = order[(bucket_starts + counts)[present_symbols] - 1]
        running_min_lcp[present_symbols] = rmq.between(last_positions + 1, len(chunk))
    first_symbols, ranks, lcp, is_inserted = map(np.concatenate, zip(*results))
    rank_order = np.argsort(first_symbols, kind="stable")
    return _RankUpdate(
        ranks[rank_order[is_inserted[rank_order]]], ranks[rank_order], lcp[rank_order]
    )


class _RangeMinimumQuery:
    """Sparse table for the minimum LCP in any range of a chunk, padded with a max-value entry."""

    def __init__(self, chunk: np.ndarray):
        self._width = len(chunk) + 1
        self._table = table = np.empty(
            (self._width.bit_length(), self._width), chunk.dtype
        )
        table[0, :-1], table[0, -1] = chunk, np.iinfo(chunk.dtype).max
        for level in range(1, len(table)):
            half, prev_row = 1 << level - 1, table[level - 1]
            np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])

    def between(self, first: np.ndarray, last: np.ndarray | int) -> np.ndarray:
        # Read floor(log2(range length)) from the float64 exponent bits.
        levels = ((last - first + 1.0).view(np.int64) >> 52) - 1023
        row_offsets = levels * self._width
        minima = self._table.take(row_offsets + first), self._table.take(
            row_offsets + last + 1 - (1 << levels)
        )
        return (np.minimum(*minima) >> 8).astype(np.int64)


@contextmanager
def _temporary_directory(storage: fs.FileSystem) -> Iterator[fs.FileSystem]:
    name = uuid.uuid4().hex
    storage.create_dir(name)
    try:
        yield fs.SubTreeFileSystem(name, storage)
    finally:
        storage.delete_dir(name)
