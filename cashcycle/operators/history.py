"""Running totals and point-in-time lookups of their values strictly before a given date.

Aggregating all earlier rows with the same key is quadratic as a join and skewed as a row-level
window. These operators pre-aggregate to one row per key and day, so a window partition is bounded
by the number of calendar days, however many rows a key has. Key matching is null-safe, and an empty
key list treats the whole table as one group.

The inputs are *increments*: DataFrames with the key columns, a ``day`` and numeric columns holding
each row's contribution to the total of the same name. Increments with a null day are ignored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    last,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cashcycle.operators.joins import lookup_join, salted_lookup_join
from cashcycle.operators.reshaping import union_all
from cashcycle.session import fits_broadcast

DAY = "day"
_WANTED = "_wanted"


def first_seen_increments(
    events: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Return increments whose running total is the exact cumulative count of distinct ids."""
    first_seen_df = events.groupBy(*keys, id_col).agg(F.min(DAY).alias(DAY))
    return first_seen_df.select(
        *keys, DAY, col(id_col).isNotNull().cast("int").alias(output_col)
    )


def running_totals(increments: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return inclusive running totals per key and day, with the daily sums in ``day_<name>``."""
    daily_df, value_cols = _daily_sums([_union_dated_increments(increments)], keys)
    window = _cumulative_window(keys, Window.currentRow)
    return daily_df.select(
        *keys,
        DAY,
        *[col(name).alias(f"day_{name}") for name in value_cols],
        *[F.sum(name).over(window).alias(name) for name in value_cols],
    )


@dataclass(frozen=True)
class HistorySpec:
    """Increments to sum per key, and statistics to derive with :func:`total` and :func:`mean`."""

    keys: Sequence[str]
    increments: Sequence[DataFrame]
    statistics: Mapping[str, Column]


def with_history(df: DataFrame, date_col: str, *specs: HistorySpec) -> DataFrame:
    """Add each spec's statistics, computed from increments strictly before each row's date."""
    enriched_df = dated_df = df.withColumn(DAY, col(date_col))
    salt_cols = _salt_columns(df)
    for spec in specs:
        keys = spec.keys
        # Add the lookup dates to the timeline. A null date sorts first, so it has no history.
        lookup_dates = dated_df.select(*keys, DAY, lit(1).alias(_WANTED))
        daily_df, value_cols = _daily_sums(
            [_union_dated_increments(spec.increments), lookup_dates], keys
        )
        prior_window = _cumulative_window(keys, -1)
        totals = [
            F.sum(name).over(prior_window).alias(name)
            for name in value_cols
            if name != _WANTED
        ]
        statistics = [value.alias(name) for name, value in spec.statistics.items()]
        states = daily_df.select(*keys, DAY, _WANTED, *totals).filter(col(_WANTED) > 0)
        states = states.select(*keys, DAY, *statistics)
        if not keys:
            # Safe to broadcast: there is at most one state per calendar day.
            enriched_df = lookup_join(enriched_df, broadcast(states), [DAY])
        elif fits_broadcast(df):
            enriched_df = lookup_join(enriched_df, states, [*keys, DAY])
        else:
            enriched_df = salted_lookup_join(
                enriched_df, states, [*keys, DAY], salt_cols, keys_from=dated_df
            )
    return enriched_df.drop(DAY)


def total(name: str) -> Column:
    """Return a running total for :class:`HistorySpec` statistics; 0 without earlier increments."""
    return zeroifnull(name)


def mean(sum_col: str, count_col: str) -> Column:
    """Divide two running totals; null if the denominator is 0 or has no earlier increments."""
    return try_divide(total(sum_col).cast("double"), count_col)


def asof_join(
    df: DataFrame, date_col: str, states: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the latest state strictly before its date. Unmatched rows get nulls.

    ``states`` must have at most one row per key and ``day``.
    """
    state = struct(*[name for name in states.columns if name not in (*keys, DAY)])
    dated_df = df.withColumn(DAY, col(date_col))
    timeline = union_all(
        [
            states.select(*keys, DAY, state.alias("_state"), lit(False).alias(_WANTED)),
            dated_df.select(*keys, DAY, lit(True).alias(_WANTED)).distinct(),
        ]
    ).filter(col(DAY).isNotNull())
    # Sort lookup rows before state rows within a day to exclude same-day matches.
    window = Window.partitionBy(*keys).orderBy(DAY, desc(_WANTED))
    latest_df = timeline.withColumn(
        "_state", last("_state", ignorenulls=True).over(window)
    )
    joined_df = salted_lookup_join(
        dated_df, latest_df.filter(_WANTED), [*keys, DAY], _salt_columns(df)
    )
    return joined_df.select(*df.columns, "_state.*")


def squared_days(days: Column) -> Column:
    """Square a day count, returning a decimal so that sums are exact."""
    return (days.cast("long") * days).cast("decimal(18,0)")


def sample_stddev(count: Column, total_days: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation of integers from exact sums; null if ``count`` < 2."""
    count = count.cast("decimal(19,0)")
    total_days = total_days.cast("decimal(19,0)")
    numerator = (count * sum_of_squares - total_days * total_days).cast("double")
    return when(count > 1, sqrt(numerator / (count * (count - 1)).cast("double")))


def _salt_columns(df: DataFrame) -> list[str]:
    """Return the non-nested columns, which are hashed to salt skewed (key, day) pairs."""
    return [name for name, data_type in df.dtypes if "<" not in data_type]


def _union_dated_increments(increments: Sequence[DataFrame]) -> DataFrame:
    return union_all(increments).filter(col(DAY).isNotNull())


def _daily_sums(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    union_df = union_all(dfs)
    value_cols = [name for name in union_df.columns if name not in (*keys, DAY)]
    return (
        union_df.groupBy(*keys, DAY).agg(
            *[F.sum(name).alias(name) for name in value_cols]
        ),
        value_cols,
    )


def _cumulative_window(keys: Sequence[str], frame_end: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
