"""Split texts into short overlapping fragments so that identical windows can be grouped by key.

A *window* is a fixed number of consecutive bytes. Each window has an *anchor*, a substring selected
from its content alone, and adjacent windows usually share the same one (mod-sampling; Groot
Koerkamp and Pibiri, 2024). Consecutive windows that share an anchor form a *fragment*. Every window
belongs to exactly one fragment, and identical windows belong to fragments with identical anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, sort_array

from cashcycle.llm.blocks import flatten_to_bytes, iter_text_blocks

_SEED_BYTES = 7
_SHORTEST_WINDOW, _LONGEST_WINDOW = 16, 10_000
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Fragmenter:
    """Split texts into fragments using a sliding window of ``window`` bytes.

    A fragment is identified by its *location*, a packed integer that is stored in the ``place``
    column and decoded by :func:`unpack_locations`.
    """

    window: int

    def __post_init__(self):
        if not _SHORTEST_WINDOW <= self.window <= _LONGEST_WINDOW:
            raise ValueError(
                f"A window has {_SHORTEST_WINDOW} to {_LONGEST_WINDOW} bytes."
            )

    @property
    def most_windows(self) -> int:
        """The maximum number of windows per fragment."""
        return (self.window - _SEED_BYTES + 1) // 2

    @property
    def anchor_bytes(self) -> int:
        return self.window - self.most_windows + 1

    def suspects(self, documents: DataFrame) -> DataFrame:
        """Return the locations (``places``) of fragments with a repeated anchor, per ``doc_id``.

        Only these candidates can contain a duplicate window. Anchor hashes are shuffled instead of
        text, and a hash collision only adds a false positive.
        """
        schema = "anchor long, is_repeated boolean, doc_id long, place long"
        anchors = documents.mapInArrow(self._list_anchors, schema)
        is_repeated = col("is_repeated") | (
            count("*").over(Window.partitionBy("anchor")) > 1
        )
        return (
            anchors.withColumn("is_repeated", is_repeated)
            .filter("is_repeated")
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(sort_array(collect_list("place")).alias("places"))
        )

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, packed location and anchor hash of every fragment in a block."""
        data, offsets = flatten_to_bytes(texts)
        padded = np.append(data, np.zeros(self.window + 8, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        anchors = np.full(len(data), -1, np.int32)
        for start in range(0, len(data), _WINDOWS_PER_BATCH):
            n_windows = min(_WINDOWS_PER_BATCH, len(data) - start)
            anchors[start:][:n_windows] = start + self._pick(
                uint64_view[start:], n_windows
            )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            anchors[max(start, end - self.window + 1) : end] = -1

        boundaries = np.flatnonzero(
            np.diff(anchors, prepend=np.int32(-1), append=np.int32(-1))
        )
        has_windows = anchors[boundaries[:-1]] >= 0
        starts = boundaries[:-1][has_windows]
        lengths = np.diff(boundaries)[has_windows] + self.window - 1
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        anchors = anchors[starts]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, self.anchor_bytes - 8, 8), self.anchor_bytes - 8]:
            hashes = (
                hashes ^ hashes >> 29 ^ uint64_view[anchors + offset]
            ) * _HASH_MULTIPLIER
        locations = (
            (starts - offsets[text_indices]) << 32 | lengths << 16 | (anchors - starts)
        )
        return text_indices, locations, hashes.view(np.int64)

    def _pick(self, uint64_view: np.ndarray, n_windows: int) -> np.ndarray:
        """Select anchor offsets for the first ``n_windows`` windows by minimizer position."""
        n_seeds = self.window - _SEED_BYTES + 1
        seeds = uint64_view[: n_windows + n_seeds - 1] & np.uint64(
            (1 << 8 * _SEED_BYTES) - 1
        )
        positions = np.arange(len(seeds), dtype=np.uint32)
        minimizers = seeds * _HASH_MULTIPLIER >> 32 << 32 | positions
        span = 1
        while step := min(span, n_seeds - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        starts = positions[:n_windows]
        return starts + (minimizers.astype(np.uint32) - starts) % np.uint32(
            self.most_windows
        )

    def _list_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per fragment, emitting each anchor hash once per block.

        Later occurrences of an anchor in the same block use their ``doc_id`` as the shuffle key.
        """
        for block in iter_text_blocks(batches):
            text_indices, locations, anchors = self.cut(block["text"])
            doc_ids = block["doc_id"].to_numpy()[text_indices]
            _, first_indices, inverse, counts = np.unique(anchors, True, True, True)
            shuffle_keys = doc_ids.copy()
            shuffle_keys[first_indices] = anchors[first_indices]
            columns = [shuffle_keys, counts[inverse] > 1, doc_ids, locations]
            yield pa.record_batch(columns, ["anchor", "is_repeated", "doc_id", "place"])


def unpack_locations(locations: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each fragment's start and end in its text, and its anchor's offset from that start."""
    packed = locations.to_numpy()
    return packed >> 32, (packed >> 32) + (packed >> 16 & 0xFFFF), packed & 0xFFFF
