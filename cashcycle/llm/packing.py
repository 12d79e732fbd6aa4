"""Pack tokenized documents into training sequences without changing their order.

Sequence boundaries are chosen by dynamic programming, minimizing total padding plus a penalty for
every split inside a document or a sentence. Padding is linear in sequence length, so the best
previous split is a sliding-window minimum, which a monotonic queue provides in constant time.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from cashcycle.llm.blocks import (
    split_at_offsets,
    expand_run_lengths,
    to_arrow_text,
    iter_text_blocks,
)
from cashcycle.llm.corpus import read_corpus, with_spark_defaults, get_vocabulary_path
from cashcycle.llm.tokens import BlockTokenizer

PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT"
)
_ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Packing:
    """Sequence length and split penalties, with penalties measured in padding tokens.

    A split between documents is free, and one between sentences costs ``sentence_penalty``. A
    sentence longer than ``long_sentence`` tokens may also be split at each multiple of that length,
    at a cost of ``mid_sentence_penalty``. Otherwise a run-on text would not fit in any sequence.
    """

    window: int = 1024
    separator_id: int = 0
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 96
    long_sentence: int = 64


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path | None = None,
    packing: Packing = Packing(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    A document is its token ids followed by the separator, ``doc_tokens`` in total. A piece is the
    ``length`` ids beginning at ``start``, stored in ``ids`` as little-endian uint32 values, and is
    located at ``offset`` in sequence ``sequence_id``.

    No shuffle is performed. Ordering the pieces by ``sequence_id`` and ``offset`` reproduces the
    input order, so sort the input first if you need a specific curriculum or if it comes from a
    shuffle. Splits are optimal within each block of about 2 MB of text. Each block, like each
    partition, starts a new sequence.

    A null or empty text produces only the separator, and a long text spans multiple sequences.
    Duplicate rows are each packed, and a null ``doc_id`` is passed through. Ties in cost go to the
    later split. Other columns are ignored, and empty input produces no pieces.
    """
    path = Path(tokenizer_file or get_vocabulary_path("byte_bpe_50k.json"))
    # Python workers reuse a broadcast value across tasks, which preserves the tokenizer's word cache.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"file": path.read_bytes()}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache = tokenizer_broadcast.value
        next_id = None
        if "tokenizer" not in worker_cache:
            worker_cache["tokenizer"] = BlockTokenizer(worker_cache["file"].decode())
        for block in iter_text_blocks(batches):
            first_id = next_id or _first_sequence_id(block)
            pieces = _pack_block(block, worker_cache["tokenizer"], packing, first_id)
            next_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        to_arrow_text("text").alias("text"),
        monotonically_increasing_id().alias("row_id"),
    )
    return texts.mapInArrow(pack_partition, PIECE_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, window: int = Packing.window
) -> DataFrame:
    """Return each sequence's ``ids``, zero-padded to the window, and the ``lengths`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, window * _ID_TYPE.itemsize, lit(b"\0")).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def find_min_cost_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost split points among ``positions``, including the first and last.

    Positions must be ascending, and consecutive positions must be at most ``window`` apart.
    """
    predecessors = [0] * len(positions)
    # Splits within the window as (cumulative cost + position, position, index), ascending in all three.
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + window + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _first_sequence_id(first_block: pa.RecordBatch) -> int:
    """Return the start of a partition's sequence id range, which increases with its first row id.

    Spark stores the partition id in the upper 31 bits of a row id. The exception is a local
    in-memory table, whose rows are numbered consecutively in the lower 33 bits.
    """
    return sum(divmod(first_block["row_id"][0].as_py(), 1 << 33)) << 32


def _find_candidate_splits(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, packing: Packing
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end, and their penalties."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = packing.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(packing.long_sentence, packing.window)
    sentence_indices, steps = expand_run_lengths((np.diff(boundaries) - 1) // stride)
    penalties[boundaries[sentence_indices] + (steps + 1) * stride] = (
        packing.mid_sentence_penalty
    )
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pack_block(
    block: pa.RecordBatch,
    tokenizer: BlockTokenizer,
    packing: Packing,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids, doc_offsets = tokenizer.encode(block["text"])
    ids = np.insert(ids.astype(_ID_TYPE), doc_offsets[1:], packing.separator_id)
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    candidates = _find_candidate_splits(
        doc_offsets, tokenizer.sentence_ends(ids), packing
    )
    splits = np.array(find_min_cost_splits(*candidates, packing.window))

    boundaries = np.union1d(doc_offsets, splits)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "ids": split_at_offsets(ids, boundaries * _ID_TYPE.itemsize).cast(
                pa.binary()
            ),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
        }
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so loaders can verify each piece, and move ``ids`` to the end."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        *[checksum if name == "ids" else name for name in pieces.columns], "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 1,024-token sequences."""
    return with_checksums(
        pack_documents(with_spark_defaults(read_corpus(spark, data_dir)))
    ).drop("ids")
