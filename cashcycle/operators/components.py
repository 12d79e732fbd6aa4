"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node merges into the neighbour with the lowest hash. This halves a chain's length
on average, so the number of iterations is logarithmic, and the edge table only ever shrinks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from cashcycle.operators.joins import salted_lookup_join
from cashcycle.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` in an undirected edge list (``left``, ``right``).

    Each component is identified by an arbitrary one of its nodes. ``edges`` is scanned several
    times, so materialize it if it is expensive to compute.
    """
    merges = [_find_merge_targets(edges, seed=0)]
    while not (edges := materialize(_contract_edges(edges, merges[-1]))).isEmpty():
        merges.append(_find_merge_targets(edges, seed=len(merges)))

    # Propagate component ids back from the last (smallest) merge table to the first.
    components = merges.pop()
    while merges:
        later_merges = components.toDF("component", "merged_into")
        components = salted_lookup_join(
            merges.pop(), later_merges, ["component"], ["node"]
        ).select("node", coalesce("merged_into", "component").alias("component"))
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    left_hash, right_hash = (xxhash64(lit(seed), side) for side in ("left", "right"))
    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        when(left_hash <= right_hash, col("left"))
        .otherwise(col("right"))
        .alias("target"),
        least(left_hash, right_hash).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        F.min(struct("priority", "target"))["target"].alias("component")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel edges with their merged nodes, dropping self-loops and duplicates."""
    sides, relabelled_df = ("left", "right"), edges
    for side in sides:
        relabelled_df = salted_lookup_join(
            relabelled_df,
            merges.toDF(side, f"new_{side}"),
            [side],
            sides,
            keys_from=edges,
        )
    return (
        relabelled_df.filter(col("new_left") != col("new_right"))
        .select(
            least("new_left", "new_right").alias("left"),
            greatest("new_left", "new_right").alias("right"),
        )
        .distinct()
    )
