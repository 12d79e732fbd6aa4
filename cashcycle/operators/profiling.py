"""Column profiling: completeness and value frequency statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    get,
    isnull,
    least,
    lit,
    octet_length,
    posexplode,
    sha2,
    when,
    xxhash64,
)

from cashcycle.operators.joins import lookup_join

_DIGEST_LENGTH = 64

# Gives a sketch with 2,048 slots and a maximum count error of 3.5 / 2048 of the row count.
_TRACKED_VALUES = 1_000


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``data_type``, ``n_rows``, ``n_filled``, ``top_share`` and ``is_constant`` per column.

    ``top_share`` is the exact share of the most frequent value, with null counted as a value. A
    column is constant if it has exactly one distinct value and no nulls.
    """
    value = col("value")
    # Replace long strings with their SHA-256 digest to reduce shuffle size.
    value_key = when(octet_length(value) >= _DIGEST_LENGTH, sha2(value, 256)).otherwise(
        value
    )
    value_counts = (
        _cells(df, columns).groupBy("position", value_key.alias("value")).count()
    )
    profile = value_counts.groupBy("position").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(value.isNotNull(), col("count"))).alias("n_filled"),
        (F.max("count") / F.sum("count")).alias("top_share"),
        ((count("*") == 1) & (count(value) == 1)).alias("is_constant"),
    )
    return _complete_profile(df, columns, profile).fillna({"is_constant": False})


def approximate_column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate :func:`column_profile`, with ``approx_top_share`` accurate to within 0.005.

    Each task shuffles one small frequent-items sketch per column instead of all distinct values.
    """
    top_k = call_function("approx_top_k", col("digest"), lit(1), lit(_TRACKED_VALUES))
    profile = (
        _cells(df, columns)
        .withColumn("digest", xxhash64("value", isnull("value")))
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_filled"),
            _top_share(top_k).alias("approx_top_share"),
        )
    )
    return _complete_profile(df, columns, profile)


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Drop columns that have the same non-null value in every row."""
    constant_columns = (
        column_profile(df, df.columns).filter("is_constant").select("column_name")
    )
    return df.drop(*[row.column_name for row in constant_columns.collect()])


def _top_share(top_k: Column) -> Column:
    # The sketch returns no items when even the highest count is within its error bound.
    top_count = coalesce(get(top_k, 0)["count"], lit(1))
    return least(top_count / count("*"), lit(1.0))


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = array(*[df[column].cast("string") for column in columns])
    return df.select(posexplode(values).alias("position", "value"))


def _complete_profile(
    df: DataFrame, columns: Sequence[str], profile: DataFrame
) -> DataFrame:
    """Replace positions with column names and types. Counts default to 0 for empty input."""
    types = dict(df.dtypes)
    type_map = create_map(
        *[lit(text) for name in columns for text in (name, types[name])]
    )
    metadata = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(type_map).alias("position", "column_name", "data_type")
    )
    return (
        lookup_join(metadata, profile, ["position"])
        .drop("position")
        .fillna(0, ["n_rows", "n_filled"])
    )
