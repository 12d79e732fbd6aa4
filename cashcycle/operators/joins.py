"""Skew-tolerant joins and per-key deduplication."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cashcycle.runtime import materialize
from cashcycle.session import fits_broadcast, get_shuffle_partitions

_HOT_KEY_SHARE = 0.01
_HOT_SAMPLE_SHARE = 0.01
_SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits skewed
    partitions. It can only split them when both sides come directly from a shuffle. The null-safe
    comparison forces that shuffle, even for a table that was just aggregated by the same keys.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join`, salting hot keys to distribute them across all tasks.

    Spark splits a skewed partition only if it is very large and no extra shuffle is needed. Here,
    keys with over 1% of the rows are salted with a hash of ``salt_cols``, and their ``lookup_df``
    rows are replicated for each salt. Detecting hot keys takes an extra scan of the join keys,
    which is skipped if either side is small enough to broadcast. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with the same keys as ``keys_from`` for that scan.
    """
    if fits_broadcast(lookup_df) or fits_broadcast(df):
        return lookup_join(df, lookup_df, on, how)
    key_hash = xxhash64(*on)
    source_df = df if keys_from is None else keys_from
    sample_df = source_df.select(key_hash.alias("key")).sample(
        _HOT_SAMPLE_SHARE, seed=0
    )
    is_hot = key_hash.isin(sample_df.freqItems(["key"], _HOT_KEY_SHARE).first()[0])
    n_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salt = when(is_hot, pmod(F.hash(*salt_cols), lit(n_salts))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    df = df.withColumn("_salt", salt)
    lookup_df = lookup_df.withColumn("_salt", all_salts)
    return lookup_join(df, lookup_df, [*on, "_salt"], how).drop("_salt")


def apply_per_distinct_value(
    df: DataFrame,
    column: str,
    transform: Callable[[DataFrame], DataFrame],
    values_from: DataFrame | None = None,
) -> DataFrame:
    """Apply an expensive ``transform`` that adds columns derived only from ``column``.

    For a large input, the transform runs on the distinct values and the results are broadcast. If
    they are too large to broadcast, it runs on every row instead, so ``df`` is never shuffled. If
    ``df`` is expensive to compute, pass a cheaper DataFrame with all its values as ``values_from``.
    """
    source_df = df if values_from is None else values_from
    per_row_df = transform(df)
    if fits_broadcast(source_df):
        return per_row_df
    lookup_df = materialize(transform(source_df.select(column).distinct()))
    if not fits_broadcast(lookup_df):
        return per_row_df
    base_df = df.drop(*lookup_df.drop(column).columns)
    return lookup_join(base_df, broadcast(lookup_df), [column]).select(
        *per_row_df.columns
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the full row with the lowest ``order_by`` for each key, plus optional aggregates.

    Uses an aggregation rather than a window, so hot keys are reduced before the shuffle.
    """
    return _pick_per_key(df, keys, min_by, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the row with the highest ``order_by``."""
    return _pick_per_key(df, keys, max_by, order_by, aggregates)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order_by: Column | str,
    aggregates: Sequence[Column],
) -> DataFrame:
    value_struct = struct(*[column for column in df.columns if column not in keys])
    deduped_df = df.groupBy(*keys).agg(
        agg_func(value_struct, order_by).alias("_picked"), *aggregates
    )
    return deduped_df.select(
        *["_picked.*" if name == "_picked" else name for name in deduped_df.columns]
    )
