"""Two-pass exact deduplication using a Bloom filter.

The first pass builds a filter of text hashes that may be duplicated. The second shuffles only the
candidate rows and compares them by SHA-256; all other rows are unique and skip the shuffle.

Texts are compared byte for byte, with null treated as an empty string. Among duplicates, the row
with the largest ``doc_id`` is kept. Null ids sort lowest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, sha2, struct, unhex

from cashcycle.llm.bloom import MAX_WORDS, BloomFilter
from cashcycle.llm.corpus import read_corpus, unwrap_rows, wrapped
from cashcycle.operators.joins import last_per_key, salted_lookup_join
from cashcycle.runtime import materialize


def find_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are read once and never shuffled. Identical rows are each counted and returned. Other
    columns are ignored, and empty input produces an empty result.
    """
    hashed = materialize(documents.select("doc_id", _text_digest().alias("digest")))
    duplicate_filter = BloomFilter.of_repeated_keys(hashed, "digest", max_filter_words)
    candidates, unique = duplicate_filter.split(hashed, "digest")
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = salted_lookup_join(candidates, groups, ["digest"], ["doc_id"])
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return grouped.unionByName(singletons).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Keep one row per distinct text, preserving all columns.

    Identical rows are also deduplicated. Each task deduplicates locally before the shuffle, so
    groups of any size are safe. Empty input produces an empty result.
    """
    duplicate_filter = BloomFilter.of_repeated_keys(
        documents, _text_or_empty(), max_filter_words
    )
    candidates, unique = duplicate_filter.split(documents, _text_or_empty())
    deduplicated = last_per_key(
        wrapped(candidates, digest=_text_digest()), ["digest"], struct("row.doc_id")
    )
    return unique.union(unwrap_rows(deduplicated))


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _text_digest() -> Column:
    return unhex(sha2(_text_or_empty(), 256))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and the id of the document kept in its group."""
    return find_exact_duplicates(read_corpus(spark, data_dir))
