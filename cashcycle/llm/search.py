"""Exact top-k search of binary codes by Hamming distance.

Codes are hash-partitioned by id into shards of bounded size. Each shard is shuffled and indexed
once, queries are run against its multi-index in blocks, and the per-shard results are merged.
Shards are replicated only when there are fewer shards than cores, with the queries split across the
replicas. Partitioning by id avoids skew, even if a third of all rows share the same code.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    rpad,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from cashcycle.llm.blocks import flatten_to_bytes
from cashcycle.llm.corpus import read_corpus
from cashcycle.llm.multi_index import MultiIndex
from cashcycle.operators.ranking import top_per_group
from cashcycle.runtime import materialize

# Larger shards are cheaper to search: a smaller k-th distance means a smaller search radius.
SHARD_ROWS = 2_000_000
BLOCK_ROWS = 50_000
# For each code length, a task reads the codes first and then the queries.
_SORT_COLUMNS = ["task", "n_bytes", "is_query"]


def binary_quantize(vector: Column | str) -> Column:
    """Quantise a vector to one bit per component (1 if positive), zero-padded to whole bytes.

    Null and NaN components map to 0. A null or empty vector returns null.
    """
    bits = transform(vector, lambda x: when((x > 0) & ~isnan(x), "1").otherwise("0"))
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_bytes = transform(octets, lambda x: lpad(conv(rpad(x, 8, "0"), 2, 16), 2, "0"))
    return when(size(vector) > 0, unhex(array_join(hex_bytes, "")))


def find_nearest_neighbours(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the k nearest codes for each query.

    Returns ``query_id``, ``neighbour_id``, ``distance`` and ``rank``. Both inputs need an integer
    ``id`` and a binary ``code``; other columns are ignored. Ties are broken by ascending id. Only
    codes of equal length are compared, so a query may have fewer than k neighbours, or none if
    ``codes`` is empty. Rows with a null id or a null or empty code are dropped, and the rest are
    deduplicated. ``codes`` is scanned twice, so persist it if it is expensive to compute.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(batches, k + exclude_self, block_rows)

    candidates = _partition_by_shard(
        _select_valid_codes(queries).distinct(), _select_valid_codes(codes), shard_rows
    ).mapInArrow(
        search_partition, "query_id BIGINT, neighbour_id BIGINT, distance BIGINT"
    )
    if exclude_self:
        candidates = candidates.filter(col("query_id") != col("neighbour_id"))
    return top_per_group(candidates, ["query_id"], ["distance", "neighbour_id"], k)


def _select_valid_codes(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter(col("id").isNotNull() & (length("code") > 0))
    return valid_rows.select(
        col("id").cast("long").alias("id"), col("code").alias("code")
    )


def _partition_by_shard(
    queries: DataFrame, codes: DataFrame, shard_rows: int
) -> DataFrame:
    """Build one sorted partition per shard replica, holding its codes and assigned queries."""
    n_shards = max(math.ceil(codes.count() / shard_rows), 1)
    n_replicas = math.ceil(
        codes.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    n_tasks = n_shards * n_replicas
    id_hash = xxhash64("id")
    first_replica = pmod(id_hash, lit(n_shards)) * n_replicas
    code_tasks = sequence(first_replica, first_replica + n_replicas - 1)
    query_tasks = sequence(
        pmod(id_hash, lit(n_replicas)), lit(n_tasks - 1), lit(n_replicas)
    )

    def assign_tasks(rows: DataFrame, tasks: Column, is_query: bool) -> DataFrame:
        metadata = {"n_bytes": length("code"), "is_query": lit(is_query)}
        return rows.withColumns(metadata).withColumn(
            "task", explode(tasks.cast("array<int>"))
        )

    combined = assign_tasks(codes, code_tasks, False).unionByName(
        assign_tasks(queries, query_tasks, True)
    )
    return combined.repartitionById(n_tasks, "task").sortWithinPartitions(
        *_SORT_COLUMNS
    )


def _search_shard(
    batches: Iterable[pa.RecordBatch], k: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    indexed_shard, index = None, None
    for (*shard, is_query), runs in groupby(_runs(batches), _get_sort_key):
        if not is_query:
            codes = pa.concat_tables(_deduplicate_codes(pa.table(run)) for run in runs)
            indexed_shard = shard
            index = MultiIndex(*_segment_codes(_deduplicate_codes(codes)), k)
        elif shard == indexed_shard:
            for run in runs:
                for start in range(0, run.num_rows, block_rows):
                    query_ids, queries = _segment_codes(
                        pa.table(run.slice(start, block_rows))
                    )
                    query_indices, ids, distances = index.search(queries)
                    yield pa.record_batch(
                        {
                            "query_id": query_ids[query_indices],
                            "neighbour_id": ids,
                            "distance": distances,
                        }
                    )


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into runs of consecutive rows with the same sort key."""
    for batch in batches:
        keys = np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in _SORT_COLUMNS]
        )
        starts = np.flatnonzero(np.diff(keys, prepend=-1).any(0))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch[start:end]


def _get_sort_key(run: pa.RecordBatch) -> list[int]:
    return [run[name][0].as_py() for name in _SORT_COLUMNS]


def _deduplicate_codes(rows: pa.Table) -> pa.Table:
    return rows.group_by(["id", "code"], use_threads=False).aggregate([])


def _segment_codes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row ids and their codes split into 16-bit segments."""
    octets = flatten_to_bytes(rows["code"].combine_chunks())[0].reshape(
        rows.num_rows, -1
    )
    padded = np.pad(octets, ((0, 0), (0, octets.shape[1] % 2)))
    return rows["id"].to_numpy(), padded.view(np.uint16)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by sign-bit Hamming distance."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), binary_quantize("embedding").alias("code")
    )
    codes = materialize(codes)
    return find_nearest_neighbours(codes.filter(col("id") % 20 == 0), codes)
