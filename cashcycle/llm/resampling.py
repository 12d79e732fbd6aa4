"""Select documents that resemble a target dataset using importance resampling.

Both datasets are modelled as bags of hashed word n-grams (Xie et al., 2023). A document's weight is
its log-likelihood ratio between the target model and the source corpus model. Adding Gumbel noise
and taking the top scores samples without replacement, weighted by the likelihood ratio. Log values
are stored as fixed-point integers (thousandths), so sums do not depend on evaluation order.

The corpus is scanned twice, to count features and to compute weights. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from cashcycle.llm.blocks import (
    Words,
    split_at_offsets,
    flatten_to_bytes,
    to_arrow_text,
    map_texts,
    iter_text_blocks,
)
from cashcycle.llm.checksums import compute_crc32
from cashcycle.llm.corpus import read_corpus, with_spark_defaults
from cashcycle.operators.joins import lookup_join
from cashcycle.operators.ranking import with_rank
from cashcycle.runtime import run_concurrently, materialize

SAMPLE_FRACTION = Fraction(1, 10)
MIN_WORDS = 20
SEED = 2024

_SCALE = 1000
_WEIGHT_FIELDS = ("n_words", "n_features", "weight")

# Byte lookup table for tokenisation: lowercases A-Z and maps non-alphanumeric ASCII to a space.
_WORD_BYTES = np.array(
    [ord(chr(code).lower() if chr(code).isalnum() else " ") for code in range(128)]
    + list(range(128, 256)),
    np.uint8,
)


@dataclass(frozen=True)
class HashedNgrams:
    """A feature hasher that buckets space-joined n-grams of 1 to ``max_words`` words by CRC-32.

    Words consist of ASCII letters (lowercased), digits and any non-ASCII characters.
    """

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or self.n_buckets < 1:
            raise ValueError("Features need at least one word and one bucket.")

    def count(self, documents: DataFrame) -> list[int]:
        """Count the features in each bucket across all documents. Null texts have no features."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for block in iter_text_blocks(batches):
                for _, buckets in self.of_words(_split_words(block["text"])):
                    counts += np.bincount(buckets, minlength=self.n_buckets)
            non_empty = np.flatnonzero(counts)
            yield pa.record_batch({"bucket": non_empty, "n": counts[non_empty]})

        texts = documents.select(to_arrow_text("text").alias("text"))
        partial_counts = texts.mapInArrow(count_partition, "bucket long, n long")
        totals = dict(partial_counts.groupBy("bucket").sum("n").collect())
        return [totals.get(bucket, 0) for bucket in range(self.n_buckets)]

    def of_words(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and buckets of a block's n-grams, once per n-gram length."""
        text_indices = words.owners
        codes = words.codes
        ngrams = words.distinct
        yield text_indices, self._buckets(ngrams)[codes]
        for offset in range(1, self.max_words):
            pairs = codes[:-1].astype(np.int64) << 32 | words.codes[offset:]
            pairs, codes = np.unique(pairs, return_inverse=True)
            parts = ngrams.take(pairs >> 32), words.distinct.take(
                pairs.astype(np.uint32)
            )
            ngrams = pc.binary_join_element_wise(*parts, pa.scalar(" ", ngrams.type))
            in_same_text = text_indices[:-offset] == text_indices[offset:]
            yield text_indices[offset:][in_same_text], self._buckets(ngrams)[
                codes[in_same_text]
            ]

    def _buckets(self, ngrams: pa.Array) -> np.ndarray:
        return compute_crc32(ngrams) % self.n_buckets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target to corpus probability, with add-one smoothing."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        target: DataFrame,
        features: HashedNgrams = HashedNgrams(),
    ) -> ImportanceModel:
        """Fit on the full ``text`` of every row in both DataFrames, including duplicate rows.

        A DataFrame with no words gets a uniform distribution over the buckets.
        """
        count_jobs = [partial(features.count, df) for df in (documents, target)]
        corpus_counts, target_counts = run_concurrently(
            documents.sparkSession, *count_jobs
        )
        corpus_size, target_size = (
            sum(c) + len(c) for c in (corpus_counts, target_counts)
        )
        ratios = [
            (target_count + 1.0) * corpus_size / ((corpus_count + 1.0) * target_size)
            for corpus_count, target_count in zip(corpus_counts, target_counts)
        ]
        return cls(
            features,
            np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios]),
        )

    def weigh(self, text: Column | str) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight``, all 0 for null text."""
        schema = ", ".join(f"{name} long" for name in _WEIGHT_FIELDS)
        return map_texts(text, lambda: self._weigh_block, schema)

    def _weigh_block(self, texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        sums = np.zeros((len(_WEIGHT_FIELDS), len(texts)))
        sums[0] = words.per_text()
        for text_indices, buckets in self.features.of_words(words):
            sums[1] += np.bincount(text_indices, minlength=len(texts))
            sums[2] += np.bincount(text_indices, self.gains[buckets], len(texts))
        return pa.StructArray.from_arrays(list(sums.astype(np.int64)), _WEIGHT_FIELDS)


def resample_documents(
    documents: DataFrame,
    model: ImportanceModel,
    fraction: Fraction = SAMPLE_FRACTION,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, noisy ``score`` and ``rank``.

    Among rows with at least ``min_words`` words, the top ``fraction`` by score (rounded down) is
    sampled and ranked from 1. All other rows, including null and empty texts, have a null rank.
    Long texts are not truncated. The noise depends only on the seed and the id, with a null id
    treated as an empty string. Ties are broken by ascending id, nulls first, and duplicate rows are
    ranked separately. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share to draw must lie between 0 and 1, not {fraction}.")
    weighted = documents.select("doc_id", model.weigh("text").alias("sums"))
    score = col("sums.weight") + _gumbel_noise(seed)
    scored = materialize(weighted.select("doc_id", "sums.*", score.alias("score")))
    is_eligible = col("n_words") >= min_words
    n_eligible = scored.filter(is_eligible).count()
    ranked = with_rank(
        scored.filter(is_eligible), [], [-col("score"), "doc_id"], n_rows=n_eligible
    )
    rank = when(col("rank") <= math.floor(fraction * n_eligible), col("rank"))
    return ranked.unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    ).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resample(
    documents: DataFrame,
    target: DataFrame,
    fraction: Fraction = SAMPLE_FRACTION,
    features: HashedNgrams = HashedNgrams(),
    seed: int = SEED,
) -> DataFrame:
    """Return the full rows sampled by :func:`resample_documents`.

    Rows that share a ``doc_id`` are kept or dropped together.
    """
    model = ImportanceModel.fit(documents, target, features)
    sampled = resample_documents(documents, model, fraction, seed=seed).dropna(
        subset="rank"
    )
    return lookup_join(documents, sampled.select("doc_id"), ["doc_id"], "left_semi")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights with the benchmark as the target, and rank the sampled 10%."""
    documents = with_spark_defaults(read_corpus(spark, data_dir))
    target = read_corpus(documents.sparkSession, data_dir, "benchmark")
    return resample_documents(documents, ImportanceModel.fit(documents, target))


def _split_words(texts: pa.Array) -> Words:
    data, offsets = flatten_to_bytes(texts)
    return Words.split(
        split_at_offsets(_WORD_BYTES[data], offsets).view(pa.large_string())
    )


def _gumbel_noise(seed: int) -> Column:
    key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    bits = conv(substring(sha2(key, 256), 1, 8), 16, 10).cast("double")
    return floor(-_SCALE * ln(-ln((bits + 0.5) / 2**32)))
