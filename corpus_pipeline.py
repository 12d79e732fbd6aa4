"""Turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's documents, and the input folder. All but
the last preserve their input columns, regardless of column names. Every stage processes long texts
without truncation and returns an empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cashcycle.llm.corpus import read_corpus, with_spark_defaults
from cashcycle.llm.exact_dedup import drop_exact_duplicates
from cashcycle.llm.language import fit_language_model, filter_by_language
from cashcycle.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    compute_source_sizes,
    with_cyclic_weights,
    word_count,
)
from cashcycle.llm.near_dedup import drop_near_duplicates
from cashcycle.llm.packing import pack_documents, with_checksums
from cashcycle.runtime import materialize

logger = logging.getLogger(__name__)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus's labelled languages.

    This drops null texts, texts without letters, and ties. Rows with a null ``lang`` are excluded
    from training, and duplicate rows are kept or dropped together. A corpus with no labelled text
    is treated as a single language.
    """
    docs = with_spark_defaults(docs)
    model = fit_language_model(docs)
    if not model.languages:
        logger.warning(
            "No text has a language tag, so only texts without a letter are dropped."
        )
        model = fit_language_model(docs.withColumn("lang", lit("untagged")))
    return filter_by_language(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% five-word shingle similarity).

    Texts without words never match, and rows that share an ID are kept or dropped together.
    """
    return drop_near_duplicates(with_spark_defaults(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its share of 150% of the remaining word count.

    A null source sorts last, null text counts as zero words, and duplicate rows are sampled
    identically.
    """
    sources = with_cyclic_weights(compute_source_sizes(docs, word_count("text")))
    return mix_sources(docs, compute_sampling_rates(sources))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with IDs and checksums.

    Null or empty text yields only the end token, and duplicate rows are packed separately.
    """
    return with_checksums(pack_documents(with_spark_defaults(docs)))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
