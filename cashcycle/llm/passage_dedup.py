"""Remove passages that already occur in an earlier document, using suffix arrays.

A byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs in a document with
a smaller id. Suffixes that start with the same window are adjacent in a suffix array. Building one
array for the whole corpus would take as many rounds as the longest text has bytes, so the corpus is
sorted in independent shards of short fragments, with all occurrences of a window in the same shard:

1. Fragments whose anchor occurs only once are skipped, since they cannot contain duplicates.
2. Identical fragments are deduplicated to the earliest document's copy. The rest are full duplicates.
3. Each shard's suffixes are sorted to find the span of each fragment that occurs in an earlier
   document.
4. The matched spans are removed from each text.

An anchor that occurs in more than ``crowd_limit`` distinct fragments is a hot key that would
overload a shard. The windows of those fragments are instead distributed individually across all
tasks, with the same result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    reduce,
    sequence,
    sha2,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from cashcycle.llm.blocks import flatten_to_bytes, to_arrow_text, iter_text_blocks
from cashcycle.llm.bwt import SortedSuffixes
from cashcycle.llm.corpus import read_corpus, with_spark_defaults, unwrap_rows, wrapped
from cashcycle.llm.fragments import Fragmenter, unpack_locations
from cashcycle.operators.joins import salted_lookup_join
from cashcycle.runtime import materialize, create_scratch_dir
from cashcycle.sources.filesystem import Location

MIN_BYTES = 50
HOT_KEY_THRESHOLD = 2_000

_SHARD_BYTES = 2 << 20
_MATCHES_SCHEMA = "doc_id long, fragment binary, start int, end int"
_DEDUP_RESULT_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"
# Must match the seed used by Spark's ``xxhash64``.
_HASH_SEED = 42


def find_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    crowd_limit: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add ``spans``, the UTF-8 byte ranges found in an earlier document, and ``kept``, the remainder.

    Spans are maximal and sorted, and ``end`` is exclusive. They are computed on the original input,
    not on the deduplicated text, and never cross document boundaries. With ``whole_characters``, a
    partially covered character is kept.

    A null text is treated as empty. Texts of any length are searched in full, and a text shorter
    than ``min_bytes`` is always kept. Passages repeated only within one id are kept, so duplicate
    rows and other rows that share an id are not deduplicated against each other. A null id sorts
    first. Existing columns with either name are overwritten, and empty input produces an empty result.
    """
    fragmenter = Fragmenter(min_bytes)
    texts = documents.select(
        _non_null_doc_id().alias("doc_id"), to_arrow_text("text").alias("text")
    )
    candidates = materialize(fragmenter.suspects(texts))
    fragments = materialize(
        texts.join(candidates, "doc_id")
        .mapInArrow(
            _remove_duplicate_spans, "doc_id long, fragment binary, anchor_at long"
        )
        .groupBy("fragment", "anchor_at")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    # A 64-bit hash is enough to distinguish a fragment from the few others in the same document.
    match_col = struct(xxhash64("fragment").alias("hash"), "start", "end").alias(
        "finding"
    )
    matches_by_doc = materialize(
        _compare(fragments, fragmenter, crowd_limit)
        .select("doc_id", match_col)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("finding").alias("findings"))
    )

    def deduplicate_batch(
        texts: pa.Array, locations: pa.Array, matches: pa.Array
    ) -> pa.Array:
        return _deduplicate_texts(texts, locations, matches, whole_characters)

    dedup_col = arrow_udf(deduplicate_batch, _DEDUP_RESULT_SCHEMA)(
        to_arrow_text("row.text"), "places", "findings"
    )
    with_candidates = wrapped(documents, doc_id=_non_null_doc_id()).join(
        candidates, "doc_id", "left"
    )
    deduplicated = with_candidates.join(matches_by_doc, "doc_id", "left").select(
        "row", dedup_col.alias("cut")
    )
    return unwrap_rows(deduplicated, spans=col("cut.spans"), kept=col("cut.kept"))


def drop_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove repeated passages from each text, keeping all rows. A null text stays null."""
    wrapped_docs = wrapped(documents, doc_id=col("doc_id"), text=col("text"))
    deduplicated = find_repeated_passages(
        wrapped_docs, min_bytes, whole_characters=True
    )
    return unwrap_rows(
        deduplicated, text=when(isnotnull("text"), col("kept").cast("string"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate an earlier one, with a digest of the rest."""
    deduplicated = find_repeated_passages(
        with_spark_defaults(read_corpus(spark, data_dir)).select("doc_id", "text")
    )
    zero = lit(0).cast("long")
    n_removed = reduce(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        (octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus without passages of 50 bytes or more that occur in an earlier document."""
    return drop_repeated_passages(with_spark_defaults(read_corpus(spark, data_dir)))


def _non_null_doc_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(-(2**63)))


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        data, offsets = flatten_to_bytes(block["text"])
        row_indices = np.repeat(np.arange(len(block)), block["places"].value_lengths())
        starts, ends, anchors = unpack_locations(block["places"].flatten())
        # Rows that share an id receive each other's locations, which may be out of bounds for their text.
        in_bounds = ends <= np.diff(offsets)[row_indices]
        bounds = [
            (offsets[row_indices] + boundary)[in_bounds].tolist()
            for boundary in (starts, ends)
        ]
        content = data.tobytes()
        fragments = pa.array(
            [content[start:end] for start, end in zip(*bounds)], pa.binary()
        )
        columns = [
            block["doc_id"].take(row_indices[in_bounds]),
            fragments,
            anchors[in_bounds],
        ]
        yield pa.record_batch(columns, ["doc_id", "fragment", "anchor_at"])


def _compare(
    fragments: DataFrame, fragmenter: Fragmenter, crowd_limit: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of each distinct fragment's match with earlier documents.

    A fragment's windows all overlap, so the match is a single span. Both are 0 if there is no match.
    """
    spark = fragments.sparkSession
    anchor = substring(
        "fragment", col("anchor_at").cast("int") + 1, fragmenter.anchor_bytes
    )
    keyed_fragments = fragments.select(
        xxhash64(anchor).alias("anchor"), "doc_id", "fragment"
    )
    hot_keys = materialize(
        keyed_fragments.groupBy("anchor").count().filter(col("count") > crowd_limit)
    )
    with_counts = salted_lookup_join(
        keyed_fragments, hot_keys, ["anchor"], ["fragment"]
    )
    storage = Location(spark, create_scratch_dir(spark)).for_tasks()
    shard_matches = (
        with_counts.filter(isnull("count"))
        .drop("count")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_compare_shards, fragmenter.window, storage), _MATCHES_SCHEMA
        )
    )
    return shard_matches.union(
        _compare_windows(with_counts.dropna(subset="count"), fragmenter.window)
    )


def _compare_shards(
    window: int, storage: FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        # A fragment with a unique anchor cannot share a window with another fragment.
        anchor_changes = np.pad(
            np.diff(shard["anchor"].to_numpy()) != 0, 1, constant_values=True
        )
        shares_anchor = ~(anchor_changes[:-1] & anchor_changes[1:])
        spans = np.zeros((2, len(shard)), np.int32)
        spans[:, shares_anchor] = _find_repeated_spans(
            shard.filter(shares_anchor), window, storage
        )
        columns = [shard["doc_id"], shard["fragment"], *spans]
        yield pa.record_batch(columns, ["doc_id", "fragment", "start", "end"])


def _find_repeated_spans(
    shard: pa.RecordBatch, window: int, storage: FileSystem
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fragment's duplicate span. For a shared window, the smallest id is the original."""
    suffixes = SortedSuffixes.build(shard["fragment"], storage)
    row_indices, suffix_lengths = suffixes.locate()
    doc_ids = shard["doc_id"].to_numpy()[row_indices]
    is_range_start = suffixes.common < window
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_range_start))
    is_duplicate = doc_ids > min_doc_ids[np.cumsum(is_range_start) - 1]

    sizes = np.diff(flatten_to_bytes(shard["fragment"])[1])
    row_indices = row_indices[is_duplicate]
    offsets = sizes[row_indices] - suffix_lengths[is_duplicate]
    ends = np.zeros_like(sizes)
    np.maximum.at(ends, row_indices, offsets + window)
    starts = ends.copy()
    np.minimum.at(starts, row_indices, offsets)
    return starts, ends


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch fragments sorted by anchor into shards, never splitting an anchor across shards."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors = buffer["anchor"].to_numpy()
        n_complete = int(np.searchsorted(anchors, anchors[-1]))
        if n_complete and buffer.nbytes >= _SHARD_BYTES:
            yield buffer[:n_complete]
            buffer = buffer[n_complete:]
    if buffer is not None:
        yield buffer


def _compare_windows(fragments: DataFrame, window: int) -> DataFrame:
    offsets = explode(sequence(lit(0), octet_length("fragment") - window)).alias(
        "offset"
    )
    windows = fragments.select("doc_id", "fragment", offsets).withColumn(
        "window", substring("fragment", col("offset") + 1, window)
    )
    min_doc_ids = windows.groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    # The join key includes the id, so a frequent window does not cause skew.
    duplicates = windows.join(min_doc_ids, ["window", "doc_id"], "left_anti")
    return (
        duplicates.unionByName(fragments, allowMissingColumns=True)
        .groupBy("doc_id", "fragment")
        .agg(zeroifnull(F.min("offset")), zeroifnull(F.max("offset") + window))
    )


def _deduplicate_texts(
    texts: pa.Array, locations: pa.Array, matches: pa.Array, whole_characters: bool
) -> pa.Array:
    all_spans, deduplicated_texts = [], []
    for text, row_locations, row_matches in zip(
        texts.cast(pa.binary()).to_pylist(), locations, matches
    ):
        spans = (
            _resolve_duplicate_spans(text, row_locations.values, row_matches.values)
            if row_locations.is_valid
            else []
        )
        if whole_characters:
            spans = [_align_to_char_boundaries(text, *span) for span in spans]
        boundaries = [0, *[boundary for span in spans for boundary in span], len(text)]
        all_spans.append(spans)
        deduplicated_texts.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    columns = [
        pa.array(all_spans, spans_type),
        pa.array(deduplicated_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])


def _resolve_duplicate_spans(
    text: bytes, locations: pa.Array, matches: pa.Array | None
) -> list[tuple[int, int]]:
    """Convert fragment matches into sorted, merged spans of the text.

    A candidate with no entry in ``matches`` was dropped as a full duplicate of an earlier
    document's fragment.
    """
    span_by_hash = {}
    if matches is not None:
        hashes, starts, ends = (column.to_numpy() for column in matches.flatten())
        entries = zip(
            hashes.view(np.uint64).tolist(), zip(starts.tolist(), ends.tolist())
        )
        # Keep the longest span: a fragment never matches more under another row's anchor than its own.
        span_by_hash = dict(
            sorted(entries, key=lambda entry: entry[1][1] - entry[1][0])
        )
    duplicate_spans = []
    starts, ends, _ = unpack_locations(locations)
    for start, end in zip(starts.tolist(), ends.tolist()):
        match_start, match_end = span_by_hash.get(
            xxh64_intdigest(text[start:end], _HASH_SEED), (0, end - start)
        )
        if match_end and end <= len(text):
            duplicate_spans.append((start + match_start, start + match_end))
    merged_spans = []
    for start, end in sorted(duplicate_spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(end, merged_spans[-1][1])
        else:
            merged_spans.append((start, end))
    return merged_spans


def _align_to_char_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    def is_continuation_byte(offset: int) -> bool:
        return offset < len(text) and text[offset] & 0xC0 == 0x80

    while is_continuation_byte(start):
        start += 1
    while is_continuation_byte(end):
        end -= 1
    return start, end
