"""Nest rows that share most of their values, such as an order's invoices, into a single row.

A *packed* row stores the shared values as top-level columns and the remaining values in
``MEMBERS``, an array of structs. Joins and expressions then run once per packed row instead of
once per member.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, floor, inline, sort_array, struct

MEMBERS, PART = "_members", "_part"

_POSITIONS_PER_PACK = 64


def pack(
    df: DataFrame, keys: Sequence[str], position_column: str, columns: Sequence[str]
) -> DataFrame:
    """Collect ``columns`` into a sorted array of structs, grouped by ``keys`` and ``PART``.

    ``position_column`` is the row number within each key. It is bucketed into ``PART`` so that a
    large group is split across several packed rows.
    """
    bucket = floor(col(position_column) / _POSITIONS_PER_PACK).alias(PART)
    members = sort_array(collect_list(struct(*columns)))
    return df.groupBy(*keys, bucket).agg(members.alias(MEMBERS))


def is_packed(df: DataFrame) -> bool:
    """Return whether the DataFrame is packed, i.e. has a ``MEMBERS`` column."""
    return MEMBERS in df.columns


def unpack(df: DataFrame) -> DataFrame:
    """Explode packed rows into one row per member. Unpacked input is returned unchanged."""
    return df.select("*", inline(MEMBERS)).drop(MEMBERS, PART) if is_packed(df) else df
