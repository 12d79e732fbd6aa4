"""Run-length grammars built by recompression, with longest common extension (LCE) queries.

Recompression (Jeż, 2016) alternates two steps until each text is a single symbol. Block
compression replaces every maximal run of a symbol. Pair compression partitions the symbols into
left and right sets and replaces every adjacent left-right pair. Both steps are local, so equal
substrings are parsed identically except near their boundaries, and an LCE query only needs to skip
a logarithmic number of whole symbols (I, 2017).

Compression is vectorised across all texts in a block, and queries are vectorised as well.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Each cursor needs a stack as deep as the grammar, so batch the queries to bound memory use.
_CURSORS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Grammar:
    """A run-length grammar: each symbol's children and length in words, and each text's root.

    A symbol with identical children repeats that child to fill its length. A symbol of length 1 is
    a terminal (a word). ``height`` is the maximum nesting depth. An empty text has root -1.
    """

    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    roots: np.ndarray
    height: int

    @classmethod
    def of(cls, word_ids: np.ndarray, text_ids: np.ndarray, n_texts: int) -> Grammar:
        """Build a grammar from zero-based word IDs, stored contiguously by ``text_ids``."""
        symbols = word_ids.astype(np.int64)
        roots = np.full(n_texts, -1)
        rules = _RuleTable(n_words=symbols.max(initial=0) + 1, at_most=len(symbols))
        # The random partition affects the shape of the grammar, but never query results.
        rng = np.random.default_rng(0)
        while len(symbols):
            symbols, text_ids = _compress_blocks(symbols, text_ids, rules)
            is_left = rng.integers(2, size=rules.count, dtype=bool)
            symbols, text_ids = _compress_pairs(symbols, text_ids, rules, is_left)
            is_boundary = np.diff(text_ids, prepend=-1, append=-1) != 0
            is_root = is_boundary[:-1] & is_boundary[1:]
            roots[text_ids[is_root]] = symbols[is_root]
            symbols = symbols[~is_root]
            text_ids = text_ids[~is_root]
        return cls(
            rules.left, rules.right, rules.length, roots, int(rules.height.max())
        )

    def mirrored(self) -> Grammar:
        """Return the grammar of the reversed texts."""
        return replace(self, left=self.right, right=self.left)

    def common_extension(
        self, text_ids: np.ndarray, first_pos: np.ndarray, second_pos: np.ndarray
    ) -> np.ndarray:
        """Return the LCE length in words for each position pair, bounded by the end of its text."""
        matched = np.zeros(len(text_ids), np.int64)
        for start in range(0, len(text_ids), _CURSORS_PER_BATCH):
            batch = slice(start, start + _CURSORS_PER_BATCH)
            cursors = [
                _Cursors(self, text_ids[batch], pos[batch])
                for pos in (first_pos, second_pos)
            ]
            matched[batch] = self._compare(*cursors)
        return matched

    def _compare(self, a: _Cursors, b: _Cursors) -> np.ndarray:
        matched = np.zeros(len(a.depth), np.int64)
        rows = np.arange(len(a.depth))
        while len(rows := rows[(a.depth[rows] > 0) & (b.depth[rows] > 0)]):
            (symbols_a, repeats_a), (symbols_b, repeats_b) = a.top(rows), b.top(rows)
            len_a = self.length[symbols_a]
            len_b = self.length[symbols_b]
            equal = symbols_a == symbols_b
            common_repeats = np.minimum(repeats_a, repeats_b)[equal]
            matched[rows[equal]] += common_repeats * len_a[equal]
            a.drop(rows[equal], common_repeats)
            b.drop(rows[equal], common_repeats)

            needs_expansion = ~equal & (np.maximum(len_a, len_b) > 1)
            a.unfold(rows[needs_expansion & (len_a >= len_b)])
            b.unfold(rows[needs_expansion & (len_b >= len_a)])
            rows = rows[equal | needs_expansion]
        return matched


class _RuleTable:
    """A preallocated table of production rules. Each rule shortens a text, bounding their count."""

    def __init__(self, n_words: int, at_most: int):
        self.count = n_words
        self.left, self.right, self.height = np.zeros((3, n_words + at_most), np.int32)
        self.length = np.ones(n_words + at_most, np.int32)

    def for_blocks(self, symbols: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        symbols, repeats, inverse = _distinct_pairs(symbols, repeats)
        return self._add(symbols, symbols, self.length[symbols] * repeats)[inverse]

    def for_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right, inverse = _distinct_pairs(left, right)
        return self._add(left, right, self.length[left] + self.length[right])[inverse]

    def _add(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        new_ids = self.count + np.arange(len(left))
        self.left[new_ids], self.right[new_ids], self.length[new_ids] = (
            left,
            right,
            length,
        )
        self.height[new_ids] = np.maximum(self.height[left], self.height[right]) + 1
        self.count += len(new_ids)
        return new_ids


class _Cursors:
    """A batch of cursors, each storing its remaining text as a stack of (symbol, repeat count)."""

    def __init__(self, grammar: Grammar, text_ids: np.ndarray, positions: np.ndarray):
        self._grammar = grammar
        self._symbols, self._repeats = np.empty(
            (2, grammar.height + 1, len(text_ids)), np.int32
        )
        self.depth = np.zeros(len(text_ids), np.int64)
        rows = np.arange(len(text_ids))
        self._push(rows, grammar.roots[text_ids], 1)
        to_skip = positions.astype(np.int64)
        while len(rows := rows[to_skip[rows] > 0]):
            symbols, repeats = self.top(rows)
            skipped_repeats = np.minimum(
                to_skip[rows] // grammar.length[symbols], repeats
            )
            to_skip[rows] -= skipped_repeats * grammar.length[symbols]
            self.drop(rows, skipped_repeats)
            self.unfold(rows[(skipped_repeats < repeats) & (to_skip[rows] > 0)])

    def top(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top symbol of each stack and its repeat count."""
        indices = self.depth[rows] - 1, rows
        return self._symbols[indices], self._repeats[indices]

    def drop(self, rows: np.ndarray, repeats: np.ndarray | int) -> None:
        """Consume ``repeats`` occurrences of the top symbol."""
        indices = self.depth[rows] - 1, rows
        self._repeats[indices] = remaining = self._repeats[indices] - repeats
        self.depth[rows] -= remaining == 0

    def unfold(self, rows: np.ndarray) -> None:
        """Expand one occurrence of the top symbol into its children."""
        grammar, (symbols, _) = self._grammar, self.top(rows)
        left = grammar.left[symbols]
        right = grammar.right[symbols]
        is_pair = left != right
        self.drop(rows, 1)
        self._push(rows[is_pair], right[is_pair], 1)
        repeats = np.where(is_pair, 1, grammar.length[symbols] // grammar.length[left])
        self._push(rows, left, repeats)

    def _push(
        self, rows: np.ndarray, symbols: np.ndarray, repeats: np.ndarray | int
    ) -> None:
        indices = self.depth[rows], rows
        self._symbols[indices], self._repeats[indices] = symbols, repeats
        self.depth[rows] += 1


def _compress_blocks(
    symbols: np.ndarray, text_ids: np.ndarray, rules: _RuleTable
) -> tuple[np.ndarray, np.ndarray]:
    is_boundary = (symbols[1:] != symbols[:-1]) | (text_ids[1:] != text_ids[:-1])
    starts = np.flatnonzero(np.concatenate([[True], is_boundary]))
    repeats = np.diff(starts, append=len(symbols))
    symbols = symbols[starts]
    blocks = np.flatnonzero(repeats > 1)
    symbols[blocks] = rules.for_blocks(symbols[blocks], repeats[blocks])
    return symbols, text_ids[starts]


def _compress_pairs(
    symbols: np.ndarray, text_ids: np.ndarray, rules: _RuleTable, is_left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    left_mask = is_left[symbols]
    pairs = np.flatnonzero(
        left_mask[:-1] & ~left_mask[1:] & (text_ids[:-1] == text_ids[1:])
    )
    symbols[pairs] = rules.for_pairs(symbols[pairs], symbols[pairs + 1])
    return np.delete(symbols, pairs + 1), np.delete(text_ids, pairs + 1)


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deduplicate pairs, returning their first elements, second elements and inverse indices."""
    distinct, inverse = np.unique(first << 32 | second, return_inverse=True)
    return distinct >> 32, distinct & 0xFFFFFFFF, inverse
