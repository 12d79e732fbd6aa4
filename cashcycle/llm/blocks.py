"""Utilities for processing text in size-bounded Arrow blocks with dictionary-encoded words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Processing a block uses about 20x its size in intermediate arrays.
BLOCK_BYTES = 2 << 20
MEMO_BYTES = 16 << 20

BlockFunction = Callable[[pa.Array], pa.Array]


def to_arrow_text(text: Column | str) -> Column:
    """Sanitize text for Arrow: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, emitting each once its ``text`` column reaches ``BLOCK_BYTES``.

    Texts are never split, and block boundaries are independent of the input batch size.
    """
    buffered, remaining_bytes = [], BLOCK_BYTES
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], BLOCK_BYTES
                _release_free_memory()
    if buffered:
        yield pa.concat_batches(buffered)
    _release_free_memory()


def map_texts(
    text: Column | str, start: Callable[[], BlockFunction], data_type: str
) -> Column:
    """Compute one value per text with an Arrow UDF.

    Each task calls the ``start`` factory once and applies the returned function to every block.
    """

    def process_blocks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = start()
        for block in iter_text_blocks(
            pa.record_batch({"text": chunk}) for chunk in chunks
        ):
            yield block_fn(block["text"])

    return arrow_udf(process_blocks, data_type)(to_arrow_text(text))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(counts)[run_indices],
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a block, in reading order.

    For each word, ``owners`` holds the index of its text and ``codes`` its index in ``distinct``.
    """

    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    n_texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, token_lists: pa.Array) -> "Words":
        """Build from one token list per text, dropping empty tokens."""
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
        )
        return cls(
            text_indices[non_empty],
            encoded.indices.to_numpy(),
            encoded.dictionary,
            len(token_lists),
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, or sum their per-word ``values`` if given."""
        return np.bincount(self.owners, values, self.n_texts)


class WordCache:
    """Cache a computed value per word, evicting the least used half above ``MEMO_BYTES``."""

    def __init__(self, compute: BlockFunction):
        self._compute = compute
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int32)

    def values_of(self, distinct_words: pa.Array) -> pa.Array:
        words = self._words
        values = self._values
        hit_counts = self._uses
        if words.nbytes + values.nbytes > MEMO_BYTES:
            retained = np.argsort(-hit_counts, kind="stable")[: len(hit_counts) // 2]
            words = words.take(retained)
            values = values.take(retained)
            hit_counts = hit_counts[retained] // 2

        # Hash the block's words and probe with the cached ones to keep the hash table small.
        distinct_words = distinct_words.cast(pa.binary())
        block_indices = pc.index_in(words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(block_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[block_indices[hits]] = hits
        hit_counts[hits] += 1

        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(words) + np.arange(len(misses))
        self._values = pa.concat_arrays([values, self._compute(misses)])
        self._words, self._uses = pa.concat_arrays([words, misses]), np.pad(
            hit_counts, (0, len(misses))
        )
        return self._values.take(cache_indices)


def _release_free_memory() -> None:
    """Release unused memory, which the Arrow and C allocators each retain and cannot share."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
