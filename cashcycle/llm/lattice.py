"""Sum over all segmentations of words into vocabulary pieces, in vectorised batches.

Long words, such as sentences in scripts without spaces, are first split at positions that no piece
spans, which preserves every segmentation. Chunks that are still too long to batch are processed
individually, one piece at a time.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cashcycle.llm.blocks import expand_run_lengths, flatten_to_bytes

# Maximum word length in bytes for batched processing. Does not affect results.
BATCHED_BYTES = 96
_CELLS_PER_BATCH = 1 << 15
_END_SENTINEL = 256


class Edges(NamedTuple):
    """Lattice edges from byte ``start`` to ``end``, as word indices and their piece IDs."""

    start: int
    end: int
    words: np.ndarray
    pieces: np.ndarray


class Lattice(NamedTuple):
    """The segmentation lattice for a batch of words, with edges sorted by start offset."""

    lengths: np.ndarray
    edges: list[Edges]

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log probability of every word prefix, summed over its segmentations."""
        shape = (
            self.lengths.max() + 1,
            len(self.lengths),
            *log_probabilities.shape[1:],
        )
        log_alpha = np.full(shape, -np.inf)
        log_alpha[0] = 0
        for start, end, words, pieces in self.edges:
            incoming = log_alpha[start].take(words, 0) + log_probabilities.take(
                pieces, 0
            )
            log_alpha[end, words] = np.logaddexp(
                log_alpha[end].take(words, 0), incoming
            )
        return log_alpha

    def at_word_ends(self) -> tuple[np.ndarray, np.ndarray]:
        return self.lengths, np.arange(len(self.lengths))


class Vocabulary:
    """A trie of byte-level pieces. All single bytes are included, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        pieces = list(
            dict.fromkeys([*filter(None, pieces), *(bytes([b]) for b in range(256))])
        )
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 9 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        # Transition n leads to node n + 1.
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(self.size)

    def log_likelihoods(
        self, words: pa.Array, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute (n_words, n_models) log likelihoods from (n_pieces, n_models) log probs."""
        totals = np.zeros((len(words), log_probabilities.shape[1]))
        data, short_chunks, long_chunks = self._parts(words)
        for word_ids, lattice in self._lattices(
            data, short_chunks, log_probabilities.shape[1]
        ):
            np.add.at(
                totals,
                word_ids,
                lattice.forward(log_probabilities)[lattice.at_word_ends()],
            )
        for word_id, start, length in zip(*long_chunks):
            edges = self._pieces_of(data[start : start + length])
            totals[word_id] += _forward_pass(length, *edges, log_probabilities)[-1]
        return totals

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, weighting each word by ``counts``."""
        expected, (data, short_chunks, long_chunks) = np.zeros(self.size), self._parts(
            words
        )
        for word_ids, lattice in self._lattices(data, short_chunks, n_models=2):
            log_alpha = lattice.forward(log_probabilities)
            ends = lattice.at_word_ends()
            # Initialise the backward pass with count / probability to get expected counts directly.
            log_beta = np.full_like(log_alpha, -np.inf)
            log_beta[ends] = np.log(counts[word_ids]) - log_alpha[ends]
            for start, end, matches, pieces in reversed(lattice.edges):
                outgoing = log_beta[end].take(matches) + log_probabilities.take(pieces)
                log_beta[start, matches] = np.logaddexp(
                    log_beta[start].take(matches), outgoing
                )
                np.add.at(
                    expected, pieces, np.exp(log_alpha[start].take(matches) + outgoing)
                )
        for word_id, start, length in zip(*long_chunks):
            starts, ends, pieces = self._pieces_of(data[start : start + length])
            log_fwd = _forward_pass(length, starts, ends, pieces, log_probabilities)
            log_bwd = _forward_pass(
                length, length - ends, length - starts, pieces, log_probabilities
            )[::-1]
            log_posteriors = (
                log_fwd[starts]
                + log_probabilities[pieces]
                + log_bwd[ends]
                - log_fwd[-1]
            )
            np.add.at(expected, pieces, counts[word_id] * np.exp(log_posteriors))
        return expected

    def _parts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word bytes and (word index, start, length) for short and long chunks."""
        data, offsets = flatten_to_bytes(words)
        long_words = np.flatnonzero(np.diff(offsets) > BATCHED_BYTES)
        starts, ends, _ = self._pieces_within(
            data, offsets[long_words], offsets[long_words + 1]
        )
        max_ends = np.zeros(ends.max(initial=0), np.int64)
        np.maximum.at(max_ends, starts, ends)
        splits = (
            np.flatnonzero(
                np.maximum.accumulate(max_ends) == np.arange(1, len(max_ends) + 1)
            )
            + 1
        )
        boundaries = np.union1d(offsets, splits)
        word_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        chunks = np.array([word_ids, boundaries[:-1], np.diff(boundaries)])
        is_long = chunks[2] > BATCHED_BYTES
        return data, chunks[:, ~is_long], chunks[:, is_long]

    def _pieces_of(self, word: np.ndarray) -> np.ndarray:
        return self._pieces_within(word, np.array([0]), np.array([len(word)]))

    def _pieces_within(
        self, data: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        """Return the start, end and ID of every piece within the given spans of ``data``."""
        spans, offsets = expand_run_lengths(span_ends - span_starts)
        starts = span_starts[spans] + offsets
        span_ends = span_ends[spans]
        nodes = np.zeros_like(offsets)
        matches, length = [np.zeros((3, 0), np.int32)], 0
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 9 | data[starts + length]) + 1
            length += 1
            pieces = self._piece_at[nodes]
            matches.append(
                np.array([starts, starts + length, pieces], np.int32)[:, pieces >= 0]
            )
            active = (nodes > 0) & (starts + length < span_ends)
            starts = starts[active]
            span_ends = span_ends[active]
            nodes = nodes[active]
        return np.concatenate(matches, axis=1)

    def _lattices(
        self, data: np.ndarray, chunks: np.ndarray, n_models: int
    ) -> Iterator[tuple[np.ndarray, Lattice]]:
        """Batch chunks by length and yield each batch's source word indices and lattice."""
        word_ids, starts, lengths = chunks
        by_length = np.argsort(lengths, kind="stable")
        batch_size = max(_CELLS_PER_BATCH // n_models, 64)
        for batch_start in range(0, len(word_ids), batch_size):
            batch = by_length[batch_start : batch_start + batch_size]
            position = np.arange(lengths[batch].max() + 1)[:, None]
            byte_matrix = data.take(starts[batch] + position, mode="clip").astype(
                np.int64
            )
            byte_matrix[position >= lengths[batch]] = _END_SENTINEL
            yield word_ids[batch], Lattice(
                lengths[batch], list(self._edges(byte_matrix))
            )

    def _edges(self, byte_matrix: np.ndarray) -> Iterator[Edges]:
        """Traverse the trie from each start offset, vectorised across words (one per column)."""
        for start in range(len(byte_matrix) - 1):
            words = np.flatnonzero(byte_matrix[start] != _END_SENTINEL)
            nodes, end = np.zeros(len(words), np.int64), start
            while len(words):
                nodes = (
                    self._steps.get_indexer(nodes << 9 | byte_matrix[end].take(words))
                    + 1
                )
                active = np.flatnonzero(nodes)
                words = words.take(active)
                nodes = nodes.take(active)
                end = end + 1
                pieces = self._piece_at.take(nodes)
                if len(matches := np.flatnonzero(pieces >= 0)):
                    yield Edges(start, end, words.take(matches), pieces.take(matches))


def _forward_pass(
    length: int,
    starts: np.ndarray,
    ends: np.ndarray,
    pieces: np.ndarray,
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Run the forward algorithm on one word and return the log probability of each prefix."""
    log_alpha = np.full((length + 1, *log_probabilities.shape[1:]), -np.inf)
    log_alpha[0], order = 0, starts.argsort()
    for start, end, piece in zip(starts[order], ends[order], pieces[order]):
        log_alpha[end] = np.logaddexp(
            log_alpha[end], log_alpha[start] + log_probabilities[piece]
        )
    return log_alpha
