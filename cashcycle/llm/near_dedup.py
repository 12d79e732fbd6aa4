"""Near-duplicate clustering using MinHash LSH with tensored banding.

Standard banding computes separate min-hashes for each hash table. Here each document gets 24 small
groups of min-hashes, called half-bands, and every pair of half-bands is the key of one table (Andoni
and Indyk, 2006; Sundaram et al., 2013). As a result, 96 min-hashes serve 276 tables that would
otherwise need 2,208. Two sets share no bucket with probability 6e-5 at a Jaccard similarity of 0.8,
and 6e-7 at 0.85.

Every edge is verified against the full shingle sets. No edge within a bucket is missed, even though
the bucket's pairs are never enumerated:

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket member is compared with the bucket's hub, its most representative member. This
   connects duplicate clusters of any size in linear time.
3. Buckets that still span several components hold documents that share boilerplate or are only
   partly similar. An exact prefix filter (Xiao et al., 2008) finds the few remaining candidate
   pairs among their members, and those are verified too.
4. When even the rarest shingles occur in many components, as in templated forms, the filter would
   produce too many candidates. Those documents are grouped into families by shared bucket, and each
   family is compared in :mod:`tiles`, which returns only verified edges.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    least,
    log,
    max_by,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cashcycle.llm.bloom import BloomFilter
from cashcycle.llm.corpus import read_corpus, with_spark_defaults
from cashcycle.llm.shingles import shingle_set, sketch
from cashcycle.llm.tiles import find_family_edges
from cashcycle.operators.components import connected_components
from cashcycle.operators.joins import lookup_join, salted_lookup_join
from cashcycle.operators.reshaping import union_all
from cashcycle.runtime import materialize

# Maximum candidates per node from one prefix shingle. Above this, tiled comparison finds the same edges.
_MAX_PARTNERS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and the LSH parameters used to generate candidates."""

    shingle_words: int = 5
    min_percent: int = 80
    n_halves: int = 24
    hashes_per_half: int = 4

    def is_reached(self, intersection: Column, union: Column) -> Column:
        return 100 * intersection.cast("long") >= self.min_percent * union.cast("long")

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two sets share fewer than two half-bands and are never compared."""
        p_match = jaccard**self.hashes_per_half
        n = self.n_halves
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A
    text that is null or has no words matches nothing. Neither does a row with a null ``doc_id``,
    which is kept with a null component. Duplicate rows get the same result. Rows with the same id
    but different texts each get a result, and their components may merge through that id. Texts are
    never truncated. Other columns are ignored, and empty input produces an empty result.
    """
    shingle_words = similarity.shingle_words
    sketch_col = sketch(
        "text", shingle_words, similarity.n_halves, similarity.hashes_per_half
    )
    sketches = materialize(
        documents.select("doc_id", sketch_col.alias("s")).select("doc_id", "s.*")
    )
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    nodes = materialize(
        sketches.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), first("halves").alias("halves"))
    )
    star_edges = materialize(_build_star_edges(nodes))
    sets = materialize(
        _compute_candidate_shingles(star_edges, documents, shingle_words)
    )
    min_ids = _with_component_min_id(_cluster_candidates(star_edges, sets, similarity))

    component_lookup = nodes.join(min_ids, "node", "left").select(
        "fingerprint", coalesce("first", "node").alias("first")
    )
    component = when(is_eligible, col("first")).otherwise(col("doc_id"))
    return salted_lookup_join(
        sketches, component_lookup, ["fingerprint"], ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged.

    An id identifies one document, so all of its rows are dropped if any of them is not kept. Only
    rows that match a Bloom filter of the dropped ids are shuffled.
    """
    clustered = find_near_duplicates(documents, similarity)
    dropped_ids = materialize(clustered.filter(~col("kept")).select("doc_id"))
    candidates, unmatched = BloomFilter.of_keys(dropped_ids, "doc_id").split(
        documents, "doc_id"
    )
    return unmatched.unionByName(candidates.join(dropped_ids, "doc_id", "left_anti"))


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return the distinct edges from each node (``left``) to the hubs of its buckets (``right``).

    The hub is the member with the most frequent half-bands. Among edited copies it is the closest
    to the original, so it matches the most copies and is the hub of nearly all their buckets.
    """
    # A bucket key can only collide if both its half-bands do, so most nodes never generate a key.
    halves = nodes.select("node", explode("halves").alias("half"))
    shared_counts = halves.groupBy("half").count().filter(col("count") > 1)
    tie_break = shiftrightunsigned(xxhash64("node"), 32)
    hub_score = shiftleft(F.sum(floor(100 * log("count"))), 32) + tie_break
    shared_halves = materialize(
        salted_lookup_join(halves, shared_counts, ["half"], ["node"], "inner")
        .groupBy("node")
        .agg(
            sort_array(collect_list("half")).alias("halves"), hub_score.alias("typical")
        )
        .filter(F.size("halves") > 1)
    )
    earlier_half = explode(F.slice("halves", 1, col("pos"))).alias("earlier")
    bucket_keys = (
        shared_halves.select("*", posexplode("halves").alias("pos", "half"))
        .select("node", "typical", "half", earlier_half)
        .select("node", "typical", xxhash64("earlier", "half").alias("bucket"))
    )
    hub = max_by("node", "typical").alias("hub")
    size = count("*").alias("size")
    hubs = bucket_keys.groupBy("bucket").agg(hub, size).filter(col("size") > 1)
    # Force a sort-merge join: Spark underestimates both sides from the half-bands and might broadcast them.
    return (
        salted_lookup_join(
            bucket_keys, hubs.hint("merge"), ["bucket"], ["node"], "inner"
        )
        .filter(col("node") != col("hub"))
        .select(col("node").alias("left"), col("hub").alias("right"))
        .distinct()
    )


def _compute_candidate_shingles(
    star_edges: DataFrame, documents: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` for each ``node`` that shares a bucket, avoiding a shuffle of other texts."""
    candidate_nodes = _explode_pair_nodes(star_edges)
    texts = documents.select(col("doc_id").alias("node"), "text")
    candidate_texts, _ = BloomFilter.of_keys(candidate_nodes, "node").split(
        texts, "node"
    )
    distinct_texts = candidate_texts.join(candidate_nodes.distinct(), "node").distinct()
    return distinct_texts.select(
        "node", shingle_set("text", shingle_words).alias("shingles")
    )


def _cluster_candidates(
    star_edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a ``component`` to every ``node`` that shares a bucket."""
    singletons = sets.select("node", col("node").alias("component")).distinct()
    components = _merge_components(singletons, _confirmed(star_edges, sets, similarity))

    # Nodes in the same bucket share a hub, so buckets with the same hub can be processed together.
    members = materialize(star_edges.toDF("node", "hub").join(components, "node"))
    unresolved = (
        _filter_cross_component_keys(members, "hub")
        .select("node", "component")
        .distinct()
    )
    prefixes = materialize(
        _select_prefix_shingles(sets.join(materialize(unresolved), "node"), similarity)
    )
    candidate_prefixes = materialize(_prune_prefixes(prefixes, similarity))
    pairs = materialize(
        _generate_candidate_pairs(
            candidate_prefixes.filter(~col("is_crowded")), similarity
        )
    )
    hot_key_nodes = candidate_prefixes.filter("is_crowded").select(
        "a.node", "a.component"
    )
    edge_dfs = []
    if not pairs.isEmpty():
        candidate_sets, _ = BloomFilter.of_keys(
            _explode_pair_nodes(pairs), "node"
        ).split(sets, "node")
        edge_dfs.append(
            _confirmed(pairs, candidate_sets, similarity).drop("left", "right")
        )
    if not hot_key_nodes.isEmpty():
        families = materialize(
            _group_by_shared_bucket(materialize(hot_key_nodes.distinct()), members)
        )
        candidate_sets, _ = BloomFilter.of_keys(families, "node").split(sets, "node")
        family_sets = materialize(candidate_sets.join(families, "node"))
        edge_dfs.append(find_family_edges(family_sets, similarity.min_percent))
    return (
        _merge_components(components, union_all(edge_dfs).distinct())
        if edge_dfs
        else components
    )


def _group_by_shared_bucket(hot_key_nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Assign a ``family`` to each hot-key node. Nodes that share a bucket get the same family."""
    hubs = (
        members.join(hot_key_nodes, "node", "left_semi")
        .select("component", "hub")
        .distinct()
    )
    families = connected_components(materialize(hubs.toDF("left", "right")))
    return salted_lookup_join(
        hot_key_nodes, families.toDF("component", "family"), ["component"], ["node"]
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``left``, ``right``) pairs whose full shingle sets meet the similarity threshold."""
    sides, joined = ("left", "right"), pairs
    for side in sides:
        side_sets = sets.toDF(side, f"{side}_set")
        joined = salted_lookup_join(
            joined, side_sets, [side], sides, "inner", keys_from=pairs
        )
    intersection = F.size(array_intersect("left_set", "right_set"))
    union = F.size("left_set") + F.size("right_set") - intersection
    return joined.filter(similarity.is_reached(intersection, union)).select(
        pairs.columns
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated node assignments."""
    merge_mapping = connected_components(materialize(edges.toDF("left", "right")))
    remapped = salted_lookup_join(
        components, merge_mapping.toDF("component", "merged"), ["component"], ["node"]
    )
    return materialize(
        remapped.select("node", coalesce("merged", "component").alias("component"))
    )


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one component, and add the key's ``frequency``."""
    spans_components = (F.min("component") != F.max("component")).alias("spans")
    shared_keys = (
        rows.groupBy(key)
        .agg(count("*").alias("frequency"), spans_components)
        .filter("spans")
    )
    return salted_lookup_join(rows, shared_keys.drop("spans"), [key], ["node"], "inner")


def _select_prefix_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``shingle`` that could be the rarest a node shares with a match in another component.

    With a set sorted by ascending frequency, none of the shingles ``before`` that one are shared. A
    match allows only a fifth of the set to be unshared, so boilerplate, which sorts last, rarely
    qualifies. Shingles that occur in no other component sort first.
    """
    sized_sets = sets.withColumn("size", F.size("shingles"))
    node_cols = ["node", "component", "size"]
    occurrences = sized_sets.select(*node_cols, explode("shingles").alias("shingle"))
    sorted_shingles = sort_array(collect_list(struct("frequency", "shingle")))[
        "shingle"
    ]
    min_overlap = ceil(col("size").cast("long") * similarity.min_percent / 100)
    prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
    n_unshared = (col("size") - F.size("shared")).alias("n_own")
    return (
        _filter_cross_component_keys(occurrences, "shingle")
        .groupBy(*node_cols)
        .agg(sorted_shingles.alias("shared"))
        .filter(F.size("shared") >= min_overlap)
        .select(*node_cols, n_unshared, prefix.alias("prefix"))
        .select(*node_cols, "n_own", posexplode("prefix").alias("pos", "shingle"))
        .withColumn("before", col("n_own") + col("pos"))
        .drop("n_own", "pos")
    )


def _prune_prefixes(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the prefix shingles whose node, ``a``, can still reach the similarity threshold.

    Each row has the shingle's ``largest`` component, and ``is_crowded`` if many nodes are outside it.
    """
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(count("*").alias("n"), F.min("before").alias("before"))
        .groupBy("shingle")
        .agg(
            F.max(struct("n", "component"))["component"].alias("largest"),
            F.min("before").alias("least_before"),
            (F.sum("n") - F.max("n") > _MAX_PARTNERS).alias("is_crowded"),
        )
    )
    n_remaining = (col("size") - col("before")).alias("rest")
    node = struct("node", "component", "size", n_remaining)
    return (
        salted_lookup_join(prefixes, shingle_stats, ["shingle"], ["node"])
        .filter(similarity.is_reached(n_remaining, col("size") + col("least_before")))
        .select("shingle", "largest", "is_crowded", node.alias("a"))
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and can still reach the threshold."""
    a = col("a")
    b = col("b")
    largest = col("largest")
    # The largest component is on only one side of the join, so its members are never paired together.
    outside_largest = prefixes.filter(a["component"] != largest).select(
        "shingle", a.alias("b")
    )
    max_overlap = least(a["rest"], b["rest"])
    return (
        lookup_join(prefixes, outside_largest, ["shingle"], "inner")
        .filter((a["component"] == largest) | (a["component"] < b["component"]))
        .filter(similarity.is_reached(max_overlap, a["size"] + b["size"] - max_overlap))
        .select(a["node"], b["node"], a["component"], b["component"])
        .toDF("left", "right", "left_component", "right_component")
        .distinct()
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("left", "right")).alias("node"))


def _with_component_min_id(components: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node id in its component as ``first``."""
    min_ids = components.groupBy("component").agg(F.min("node").alias("first"))
    return salted_lookup_join(components, min_ids, ["component"], ["node"]).select(
        "node", "first"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        with_spark_defaults(read_corpus(spark, data_dir)),
        SimilarityConfig(shingle_words=2),
    )
