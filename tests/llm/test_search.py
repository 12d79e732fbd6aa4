"""Test nearest-neighbour search over binary codes against brute-force search."""

import math
import random

import numpy as np
import pytest

from cashcycle.llm import search
from cashcycle.llm.multi_index import MultiIndex
from cashcycle.llm.search import (
    find_nearest_neighbours,
    nearest_embeddings,
    binary_quantize,
)
from cashcycle.sql import load_sql
from tests.support import assert_same_records, make_df, records, fetch_sql_records

CODE_SCHEMA = "id long, code binary, shard int, distance int"


def brute_force_search(queries, codes, k, skip_own_id):
    neighbours = []
    for query_id, query in set(queries):
        distances = [
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), code_id)
            for code_id, code in set(codes)
            if len(code) == len(query) and not (skip_own_id and code_id == query_id)
        ]
        neighbours += [
            (query_id, i, d, rank)
            for rank, (d, i) in enumerate(sorted(distances)[:k], 1)
        ]
    return sorted(neighbours)


def test_nearest_embeddings_matches_reference_sql(spark, medium_dir):
    expected = fetch_sql_records(medium_dir, load_sql("nearest_embeddings"))
    assert_same_records(records(nearest_embeddings(spark, medium_dir)), expected)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_sharded_search_matches_brute_force(spark, skip_own_id):
    rng = random.Random(5)
    values = [rng.randbytes(length) for length in (1, 3, 8, 32) for _ in range(200)]
    values += [b"hot code"] * 400 + [b"lonely", b"\0" * 2_000, b"\1" * 2_000]
    rng.shuffle(values)
    codes = list(enumerate(values, -50))
    queries = [row for row in codes if row[0] % 7 == 0 or len(row[1]) in (6, 2_000)]
    edge_cases = [(None, b"hot code"), (9_000, None), (9_001, b""), *queries[:20]]
    input_dfs = make_df(spark, CODE_SCHEMA, queries + edge_cases), make_df(
        spark, CODE_SCHEMA, codes + edge_cases
    )
    actual = find_nearest_neighbours(
        *input_dfs, 5, skip_own_id, shard_rows=500, block_rows=100
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_search(
        queries, codes, 5, skip_own_id
    )


def test_codes_are_shuffled_and_indexed_once_regardless_of_block_count(
    spark, monkeypatch
):
    rng = random.Random(2)
    n_shards = spark.sparkContext.defaultParallelism
    codes = [(code_id, rng.randbytes(2)) for code_id in range(20 * n_shards)]
    codes_df = make_df(spark, "id long, code binary", codes)
    sharded_df = search._partition_by_shard(
        codes_df.filter("id < 20"), codes_df, shard_rows=20
    )
    assert sharded_df.filter("NOT is_query").count() == len(codes)

    index_builds = []
    monkeypatch.setattr(
        search,
        "MultiIndex",
        lambda *args: index_builds.append(args) or MultiIndex(*args),
    )
    batches = sharded_df.toArrow().to_batches(max_chunksize=7)
    result_batches = list(search._search_shard(batches, k=1, block_rows=2))
    assert len(index_builds) == n_shards and len(result_batches) >= 10 * n_shards


def test_search_stops_once_radius_reaches_kth_distance(monkeypatch):
    codes = np.random.default_rng(1).integers(0, 1 << 16, (20_000, 4), np.uint16)
    codes[1] = codes[0] ^ np.array([1, 1, 1, 0], np.uint16)
    index = MultiIndex(np.arange(len(codes)), codes, k=2)
    probe_calls = []
    original_probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: probe_calls.append(args) or original_probe(*args)
    )
    _, ids, distances = index.search(codes[:1])
    assert (ids.tolist(), distances.tolist(), len(probe_calls)) == ([0, 1], [0, 3], 4)


def test_empty_inputs_return_no_neighbours(spark):
    empty_df = make_df(spark, CODE_SCHEMA, [])
    single_row_df = make_df(spark, CODE_SCHEMA, [(1, b"a")])
    assert (
        find_nearest_neighbours(single_row_df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, single_row_df).isEmpty()
    )


def test_binary_quantize_sets_one_bit_per_positive_component(spark):
    vectors = [[1.0, -1.0, 0.0, None, math.nan, math.inf, 2.0, -3.0, 0.5], [], None]
    vectors_df = make_df(
        spark, "vector array<float>", [(vector,) for vector in vectors]
    )
    actual = [row[0] for row in vectors_df.select(binary_quantize("vector")).collect()]
    assert actual == [bytes([0b10000110, 0b10000000]), None, None]
