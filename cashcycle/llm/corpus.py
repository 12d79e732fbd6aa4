"""Corpus table schemas, readers and helpers shared by the operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from cashcycle.session import with_default_settings

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "files": "doc_id BIGINT, path STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

# These settings only affect memory and disk usage, not results.
SPARK_DEFAULTS = {
    # Spark keeps several off-heap copies of each batch sent to Python, and texts can be long.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    # Delete a step's shuffle files once its table is written instead of waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def with_spark_defaults(df: DataFrame) -> DataFrame:
    """Return ``df`` with ``SPARK_DEFAULTS`` for unset options, without modifying its session."""
    return with_default_settings(df, SPARK_DEFAULTS)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_vocabulary_path(filename: str) -> Path:
    """Return the path of a public tokenizer's file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass the path of {filename}, or set TOKENIZER_DIR to its folder."
        )
    return Path(os.environ["TOKENIZER_DIR"]) / filename


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign a zero-based fold by hashing the id, so assignments are stable as the corpus grows."""
    return crc32(col(id_col).cast("string")) % n_folds


def wrapped(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so helper ``columns`` can be added without name clashes."""
    helper_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias("row"), *helper_cols)


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct from :func:`wrapped`, adding or replacing ``columns``."""
    row = col("row")
    original_cols = {
        name.lower(): row[name].alias(name) for name in df.schema["row"].dataType.names
    }
    new_cols = {name: column.alias(name) for name, column in columns.items()}
    return df.select(*(original_cols | new_cols).values())
