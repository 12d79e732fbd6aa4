"""Per-task index of binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into m 16-bit segments, each with its own hash table. A code within distance
``m * r + j`` of a query differs from it by at most ``r`` bits in one of the first ``j + 1``
segments, or by fewer than ``r`` in another. Probing the tables in turn at increasing radii
therefore extends the covered distance by one per step. A query terminates once its k-th smallest
verified distance is covered.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np

from cashcycle.llm.blocks import expand_run_lengths, lengths_to_offsets

SEGMENT_BITS = 16
# Batch size that limits the number of probes or candidates held in memory.
_STEP_SIZE = 1 << 19
_NOT_FOUND = np.iinfo(np.int64).max


class MultiIndex:
    """Exact k-nearest-neighbour index by Hamming distance, with ties broken by smallest id."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        """Build the index from ``codes``, which has one row of 16-bit segments per id."""
        row_idx = _first_k_per_code(ids, codes, k)
        # Rows are sorted by id, so the row index serves as the tie-breaker.
        self._ids = ids[row_idx]
        self._codes = codes[row_idx]
        self._k = k
        self._rows = [np.argsort(segment, kind="stable") for segment in self._codes.T]
        self._offsets = [
            lengths_to_offsets(np.bincount(segment, minlength=1 << SEGMENT_BITS))
            for segment in self._codes.T
        ]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query indices, ids, distances) for the k nearest codes of each query."""
        n_segments = self._codes.shape[1]
        masks = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
        popcounts = np.bitwise_count(masks)
        # Each hit is packed into an int64: distance in the high 32 bits, row index in the low 32.
        top_k = np.full((len(queries), self._k), _NOT_FOUND)
        kth = min(self._k, len(self._ids)) - 1
        active_idx = np.arange(len(queries))
        for radius, segment in product(range(SEGMENT_BITS + 1), range(n_segments)):
            for query_idx, rows in self._probe(
                queries, active_idx, segment, masks[popcounts == radius]
            ):
                segment_dists = np.bitwise_count(queries[query_idx] ^ self._codes[rows])
                hits = segment_dists.sum(1, dtype=np.int64) << 32 | rows
                # To avoid duplicates, accept a code only in its closest segment, which finds it first.
                is_better = (segment_dists.argmin(1) == segment) & (
                    hits < top_k[query_idx, -1]
                )
                _merge_top_k(top_k, query_idx[is_better], hits[is_better])
            covered_dist = n_segments * radius + segment
            active_idx = active_idx[top_k[active_idx, kth] >> 32 > covered_dist]
            if not len(active_idx):
                break
        query_idx, _ = hit_idx = np.nonzero(top_k != _NOT_FOUND)
        return query_idx, self._ids[top_k[hit_idx] & 0xFFFFFFFF], top_k[hit_idx] >> 32

    def _probe(
        self,
        queries: np.ndarray,
        active_idx: np.ndarray,
        segment: int,
        masks: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, row indices) whose segments XOR to one of ``masks``."""
        offsets = self._offsets[segment]
        batch_size = _STEP_SIZE // len(masks)
        for start in range(0, len(active_idx), batch_size):
            query_idx = active_idx[start : start + batch_size]
            keys = (queries[query_idx, segment, None] ^ masks).ravel().astype(np.int64)
            bucket_sizes = offsets[keys + 1] - offsets[keys]
            non_empty = np.flatnonzero(bucket_sizes)
            batch_ids = np.cumsum(bucket_sizes[non_empty]) // _STEP_SIZE
            for probes in np.split(non_empty, np.flatnonzero(np.diff(batch_ids)) + 1):
                probe_idx, bucket_pos = expand_run_lengths(bucket_sizes[probes])
                rows = self._rows[segment][
                    offsets[keys[probes]][probe_idx] + bucket_pos
                ]
                yield query_idx[probes[probe_idx] // len(masks)], rows


def _first_k_per_code(ids: np.ndarray, codes: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of the k smallest ids per distinct code, sorted by id.

    No other row can be among a query's k nearest neighbours.
    """
    order = np.lexsort((ids, *codes.T))
    exceeds_k = np.zeros(len(ids), bool)
    exceeds_k[k:] = (codes[order[k:]] == codes[order[:-k]]).all(1)
    row_idx = order[~exceeds_k]
    return row_idx[np.argsort(ids[row_idx], kind="stable")]


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, hits: np.ndarray) -> None:
    """Merge ``hits`` into each query's sorted row of ``top_k``, in place."""
    k = top_k.shape[1]
    updated_idx, counts = np.unique(query_idx, return_counts=True)
    candidates = np.concatenate([top_k[updated_idx].ravel(), hits])
    order = np.lexsort(
        (candidates, np.concatenate([np.repeat(updated_idx, k), query_idx]))
    )
    top_k[updated_idx] = candidates[order][
        lengths_to_offsets(counts + k)[:-1, None] + np.arange(k)
    ]
