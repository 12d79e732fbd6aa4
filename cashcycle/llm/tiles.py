"""Exact Jaccard similarity edges within families of similar sets, such as filled-in form templates.

All pairs in a family are close to the similarity threshold, so neither hashing nor rare-shingle
filtering can prune the candidates. Instead, each family is partitioned into blocks of bounded size,
and a task computes the intersection sizes for a pair of blocks (a tile) by matrix multiplication.
Each set is shuffled once per block of its family, and each tile emits at most one edge per set.
Candidate pairs are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cashcycle.llm.blocks import expand_run_lengths, lengths_to_offsets
from cashcycle.operators.joins import salted_lookup_join

BLOCK_SHINGLES = 1 << 20
# Minimum weight of a set within a block, which also bounds the number of rows per tile.
_MIN_WEIGHT = 512
# Maximum number of incidence matrix cells, or individually counted matches, in memory per batch.
_STEP_SIZE = 1 << 21
# Approximate per-cell speedup of matrix multiplication over counting matches individually.
_MATMUL_SPEEDUP = 256


def find_family_edges(members: DataFrame, min_percent: int) -> DataFrame:
    """Return enough ``(left_component, right_component)`` edges to connect all matching sets.

    ``members`` holds each ``node`` with its ``family``, current ``component`` and distinct
    ``shingles``, and is scanned several times. Two sets in a family match if their Jaccard
    similarity is at least ``min_percent`` percent.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, min_percent)

    tiles = tiled(members).groupBy("family", "left_block", "right_block")
    return tiles.applyInArrow(
        find_edges, "left_component BIGINT, right_component BIGINT"
    )


def tiled(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile of its block, flagging which sides it is on.

    The last blocks are reserved for a family's largest component and are never paired together.
    """
    weight = F.sum(greatest(size("shingles"), lit(_MIN_WEIGHT))).alias("weight")
    layouts = (
        members.groupBy("family", "component")
        .agg(weight)
        .groupBy("family")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("largest"),
            ceil(F.max("weight") / BLOCK_SHINGLES).alias("n_inner"),
            ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias("n_outer"),
        )
        .filter(col("n_outer") > 0)
    )
    is_inner = col("component") == col("largest")
    node_hash = xxhash64("node")
    n_inner, n_outer, block, partner = map(
        col, ["n_inner", "n_outer", "block", "partner"]
    )
    block_id = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    n_partners = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        salted_lookup_join(members, layouts, ["family"], ["node"], "inner")
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            "family",
            least(block, partner).alias("left_block"),
            greatest(block, partner).alias("right_block"),
            (block <= partner).alias("is_left"),
            (block >= partner).alias("is_right"),
            col("component").cast("long"),
            "shingles",
        )
    )


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the matrix of shared shingle counts for every pair of left and right sets.

    Frequent shingles are counted by multiplying incidence matrices, and rare ones individually.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    shape = len(left), len(right)
    rows = [
        expand_run_lengths(side.value_lengths().to_numpy())[0] for side in (left, right)
    ]
    codes = np.split(encoded.indices.to_numpy(), [len(rows[0])])
    n_left, n_right = (
        np.bincount(side_codes, minlength=len(encoded.dictionary))
        for side_codes in codes
    )
    is_frequent = n_left * n_right * _MATMUL_SPEEDUP > len(left) * len(right)
    intersection_sizes = np.zeros(shape, np.int64)

    columns = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    n_columns = is_frequent.sum()
    batch_size = max(_STEP_SIZE // max(*shape, 1), 1)
    for batch_start in range(0, n_columns, batch_size):
        width = min(batch_size, n_columns - batch_start)
        left_matrix, right_matrix = (
            _build_incidence_matrix(
                side_rows, columns[side_codes] - batch_start, (height, width)
            )
            for side_rows, side_codes, height in zip(rows, codes, shape)
        )
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int32)

    postings = rows[1][np.argsort(codes[1])]
    starts = lengths_to_offsets(n_right)[codes[0]]
    n_matches = np.where(is_frequent, 0, n_right)[codes[0]]
    matched = np.flatnonzero(n_matches)
    batch_ids = np.cumsum(n_matches[matched]) // _STEP_SIZE
    for batch in np.split(matched, np.flatnonzero(np.diff(batch_ids)) + 1):
        run_ids, run_offsets = expand_run_lengths(n_matches[batch])
        cells = (
            rows[0][batch][run_ids] * len(right)
            + postings[starts[batch][run_ids] + run_offsets]
        )
        np.add.at(intersection_sizes.reshape(-1), cells, 1)
    return intersection_sizes


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a 0/1 matrix, skipping out-of-range columns. Counts this small are exact in float32."""
    matrix = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def _find_tile_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    components, local_ids = np.unique(tile["component"].to_numpy(), return_inverse=True)
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    intersection_sizes = overlaps(sets.take(left), sets.take(right))
    union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
    left_matches, right_matches = np.nonzero(
        100 * intersection_sizes >= min_percent * union_sizes
    )
    roots = _find_component_roots(
        len(components), local_ids[left[left_matches]], local_ids[right[right_matches]]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    endpoints = [components[non_roots], components[roots[non_roots]]]
    return pa.table(endpoints, ["left_component", "right_component"])


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
