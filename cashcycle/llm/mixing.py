"""Mix sources to target weights by upsampling or downsampling their documents.

A source's sampling rate is its share of the word budget divided by its total word count. Each
document is emitted ``floor(rate)`` times, plus once more with probability equal to the rate's
fractional part. The random draw is a hash of the seed and ``doc_id``, so results are deterministic
regardless of partitioning.

Null text counts as zero words, and a null source is treated as a regular source. Rows with the same
id, including null, get the same draw but are counted and emitted separately. Empty input produces
empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from cashcycle.llm.corpus import read_corpus, unwrap_rows, wrapped
from cashcycle.operators.joins import salted_lookup_join
from cashcycle.operators.ranking import nulls_last, with_rank
from cashcycle.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def compute_source_sizes(documents: DataFrame, size: Column) -> DataFrame:
    """Compute ``source_size`` per ``source``.

    Partial aggregation reduces a skewed source to one row per task.
    """
    return materialize(
        documents.groupBy("source").agg(F.sum(size).alias("source_size"))
    )


def with_cyclic_weights(
    sources: DataFrame, weights: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_idx]
    ranked = with_rank(sources, [], nulls_last("source"))
    return ranked.select("source", "source_size", weight.alias("weight"))


def compute_sampling_rates(
    sources: DataFrame, budget: float = 1.5, max_rate: float = 2.0
) -> DataFrame:
    """Add ``target`` and ``rate`` to a table of ``source``, ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated across sources by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is iteratively redistributed to uncapped
    sources. If all sources are capped, the remaining budget is unused. A source with no words or no
    weight gets rate 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    sources = materialize(sources.select("source", "source_size", weight))
    cap = float(max_rate) * col("source_size")
    target = least(cap, _words_per_weight(sources, budget, cap) * col("weight"))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def _words_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Compute words per unit of weight by water-filling until no more sources reach their cap."""
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = words_per_weight * col("weight") > cap
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum(
                budget * col("source_size") - when(is_capped, cap).otherwise(0)
            ).alias("words"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if totals.n_full == n_capped or not totals.weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, totals.words / totals.weight)
        n_capped = totals.n_full


def with_copy_counts(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Add each document's number of ``copies``, and its source's ``source_size`` and ``target``.

    Existing columns with these names are overwritten. Sources missing from ``rates`` get zero
    copies. Documents are not shuffled if ``rates`` is small enough to broadcast; otherwise skewed
    sources are salted.
    """
    draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(1 << 53)
    keyed = wrapped(documents, source=col("source"), draw=draw)
    rates = rates.select("source", "source_size", "target", "rate")
    rate = coalesce("rate", lit(0.0))
    return unwrap_rows(
        salted_lookup_join(keyed, rates, ["source"], ["draw"]),
        source_size=col("source_size"),
        target=col("target"),
        copies=floor(rate) + (col("draw") < rate - floor(rate)).cast("long"),
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at their source's rate, leaving their columns unchanged.

    Each partition is sorted by copy number so that copies of a document do not end up next to each
    other in the same training sequence.
    """
    keyed = wrapped(documents, doc_id=col("doc_id"), source=col("source"))
    sampled = with_copy_counts(keyed, rates, seed).filter(col("copies") > 0)
    copies = sampled.select("row", explode(sequence(lit(1), "copies")).alias("copy"))
    return unwrap_rows(copies.sortWithinPartitions("copy", "row.doc_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, weighted 3, 1, 2."""
    documents = read_corpus(spark, data_dir)
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    rates = compute_sampling_rates(
        with_cyclic_weights(compute_source_sizes(doc_sizes, col("size")))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed = with_copy_counts(doc_sizes, rates)
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
