"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task's memory. That is safe for
integer day counts, which have bounded cardinality, and for tables known to be small. Larger tables
use a distributed sort instead. For ungrouped medians, only the values near the middle are sorted.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    get,
    lit,
    nanvl,
    posexplode,
    sequence,
    when,
)

from cashcycle.operators.ranking import with_rank
from cashcycle.operators.reshaping import combine_by_key
from cashcycle.runtime import materialize
from cashcycle.session import with_wide_table_settings

IN_MEMORY_ROWS = 500_000

# At this sample size, these quantiles bracket the median with very high probability.
_BRACKET = [0.48, 0.52]
_BRACKET_ERROR = 0.002
_SAMPLE_ROWS = 20_000
# Spark sorts NaN after every number.
_UNBOUNDED_BRACKET = [-math.inf, math.nan]
_WEIGHT = "_weight"


def aggregate_with_medians(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    aggregates: Sequence[Column] = (),
    in_memory_rows: int = IN_MEMORY_ROWS,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute ``n_rows``, the ``aggregates`` and the exact median of each measure per group.

    Medians ignore nulls and average the two middle values for an even count. Passing the input's
    row count as ``n_rows`` saves one scan.
    """
    aggregates = [F.count("*").alias("n_rows"), *aggregates]
    if (rows.count() if n_rows is None else n_rows) <= in_memory_rows:
        aggregates += [F.median(value).alias(name) for name, value in measures.items()]
        return rows.groupBy(*keys).agg(*aggregates)
    aggregated_df = rows.groupBy(*keys).agg(*aggregates)
    return combine_by_key([aggregated_df, _sorted_medians(rows, keys, measures)], keys)


def table_medians(
    rows: DataFrame,
    columns: Sequence[str],
    n_rows: int | None = None,
    weight: Column | None = None,
) -> dict[str, float | None]:
    """Return each column's exact median over the whole table, or None if it has no values.

    ``weight`` is an optional frequency weight and must be a small positive integer. When it is set,
    ``n_rows`` is the weighted row count.
    """
    weight_cols = [] if weight is None else [weight.alias(_WEIGHT)]
    expanded_df = _expand_by_weight(rows.select("*", *weight_cols))
    n_rows = expanded_df.count() if n_rows is None else n_rows
    if columns and n_rows > IN_MEMORY_ROWS:
        numeric_cols = [col(column).cast("double").alias(column) for column in columns]
        return _bracketed_medians(
            with_wide_table_settings(rows.select(*numeric_cols, *weight_cols)), n_rows
        )
    measures = {column: col(column) for column in columns}
    single_group_df = expanded_df.withColumn("_all", lit(0))
    result = aggregate_with_medians(
        single_group_df, ["_all"], measures, n_rows=n_rows
    ).first()
    return {column: result[column] if result else None for column in columns}


def is_middle_value(
    count: Column, running_count: Column, total_count: Column
) -> Column:
    """Return whether a value in a sorted frequency table is one of the two middle values."""
    return (running_count * 2 >= total_count) & (
        (running_count - count) * 2 <= total_count
    )


def _expand_by_weight(rows: DataFrame) -> DataFrame:
    """Replicate each row according to its weight, if there is a weight column."""
    if _WEIGHT not in rows.columns:
        return rows
    return rows.withColumn(_WEIGHT, explode(sequence(lit(1), _WEIGHT))).drop(_WEIGHT)


def _row_weight(rows: DataFrame) -> Column:
    return col(_WEIGHT) if _WEIGHT in rows.columns else lit(1)


def _bracketed_medians(numeric_df: DataFrame, n_rows: int) -> dict[str, float | None]:
    """Compute medians by counting the values outside a bracket and sorting only those inside it.

    The brackets are estimated from a sample. This affects performance but never the result: if the
    counts show that a bracket misses the median, the whole column is sorted.
    """
    n_unweighted_rows = numeric_df.count() if _WEIGHT in numeric_df.columns else n_rows
    sample_df = _expand_by_weight(
        numeric_df.sample(min(_SAMPLE_ROWS / n_unweighted_rows, 1.0), seed=0)
    )
    # approxQuantile ignores NaN, whereas the median treats it as the largest value.
    sample_df = sample_df.select(
        *[nanvl(name, lit(math.inf)).alias(name) for name in sample_df.columns]
    )
    quantiles = sample_df.approxQuantile(sample_df.columns, _BRACKET, _BRACKET_ERROR)
    brackets = {
        name: bounds or _UNBOUNDED_BRACKET
        for name, bounds in zip(sample_df.columns, quantiles)
    }
    bracket_counts = _count_by_bracket(numeric_df, brackets)
    medians = dict.fromkeys(brackets)
    bracketed_cols = {}
    offsets = []
    totals = []
    max_bracket_size = 0
    for name, (n_below, n_between, n_above, n_values) in zip(brackets, bracket_counts):
        low, high = brackets[name]
        if 2 * max(n_below, n_above) >= n_values:
            (low, high), n_below, n_between, n_above = (
                _UNBOUNDED_BRACKET,
                0,
                n_values,
                0,
            )
        if low == high:
            medians[name] = low
        elif n_values:
            bracketed_cols[name] = when(col(name).between(low, high), col(name))
            offsets.append(n_below)
            totals.append(n_values)
            max_bracket_size = max(max_bracket_size, n_between)
    if not bracketed_cols:
        return medians
    counts_df = _count_values(numeric_df, [], bracketed_cols)
    if max_bracket_size <= IN_MEMORY_ROWS:
        window = Window.partitionBy("_measure").orderBy("_value")
        counts_df = counts_df.withColumn("running_count", F.sum("count").over(window))
    else:
        counts_df = _rank_values(counts_df, [])
    running_count = col("running_count") + get(lit(offsets), "_measure")
    is_middle = is_middle_value(
        col("count"), running_count, get(lit(totals), "_measure")
    )
    medians_df = counts_df.filter(is_middle).groupBy("_measure").avg("_value")
    return medians | {
        list(bracketed_cols)[index]: median for index, median in medians_df.collect()
    }


def _count_by_bracket(
    numeric_df: DataFrame, brackets: Mapping[str, Sequence[float]]
) -> list[Sequence[int]]:
    """Count each column's values below, strictly between and above its bounds, and in total.

    The values are counted in long format, since hundreds of aggregates are too many for codegen.
    """
    value = col("_value")
    weight = _row_weight(numeric_df)
    low, high = [
        get(lit(list(bounds)), "_measure") for bounds in zip(*brackets.values())
    ]
    conditions = [
        value < low,
        (value > low) & (value < high),
        value > high,
        value.isNotNull(),
    ]
    long_df = numeric_df.select(
        "*", posexplode(array(*brackets)).alias("_measure", "_value")
    )
    counts = [F.sum(when(condition, weight).otherwise(0)) for condition in conditions]
    return [
        row[1:] for row in sorted(long_df.groupBy("_measure").agg(*counts).collect())
    ]


def _count_values(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Return the ``count`` of each distinct non-null ``_value`` per group and ``_measure``."""
    values = array(*[value.cast("double") for value in measures.values()])
    weight = _row_weight(rows).alias(_WEIGHT)
    return (
        rows.select(*keys, weight, posexplode(values).alias("_measure", "_value"))
        .filter(col("_value").isNotNull())
        .groupBy(*keys, "_measure", "_value")
        .agg(F.sum(_WEIGHT).alias("count"))
    )


def _rank_values(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_df = materialize(counts_df, wide=True)
    return with_rank(
        counts_df, [*keys, "_measure"], ["_value"], {"count": col("count")}
    )


def _sorted_medians(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    middle_df = _rank_values(_count_values(rows, keys, measures), keys).filter(
        is_middle_value(col("count"), col("running_count"), col("total_count"))
    )
    return middle_df.groupBy(*keys).agg(
        *[
            avg(when(col("_measure") == index, col("_value"))).alias(name)
            for index, name in enumerate(measures)
        ]
    )
