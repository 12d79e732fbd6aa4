"""Union, combine and unpivot DataFrames without joins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, array, inline, lit, struct


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge the columns of DataFrames that each have one row per key. Matching is null-safe."""
    unioned = union_all(dfs)
    value_columns = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[any_value(name, True).alias(name) for name in value_columns]
    )


def stack(
    df: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    cases: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot each input row into one row per case, in a single pass.

    Each output row has the ``id_columns``, the case name in ``label_column`` and the case's columns.
    """
    records = [{label_column: lit(case), **columns} for case, columns in cases.items()]
    return df.select(*id_columns, inline(_to_struct_array(records)))


def aggregate_to_rows(
    df: DataFrame, records: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per record, even if ``df`` is empty."""
    return df.agg(_to_struct_array(records).alias("records")).select(inline("records"))


def _to_struct_array(records: Sequence[Mapping[str, Column]]) -> Column:
    return array(
        *[
            struct(*[value.alias(name) for name, value in record.items()])
            for record in records
        ]
    )
