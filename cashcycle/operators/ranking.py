"""Skew-resistant ranks and running sums for groups of any size, up to the whole table.

A plain window processes each group in a single task. This module samples the sort keys to
range-partition large groups into slices. Each slice is ranked independently and then offset by the
totals of the preceding slices. Rows are shuffled once, and a row's slice depends only on its
values, so task retries are deterministic. Sampling affects load balance, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cashcycle.operators.joins import lookup_join

MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 8
_MIN_ROWS_TO_SLICE = 1_000
_SLICE = "_slice"


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``rank`` and ``group_size``, plus ``running_<name>`` and ``total_<name>`` for each sum.

    ``order_by`` sorts ascending with nulls first and must be unique within a group. Summed values
    must not be null. ``rows`` is scanned several times, so materialize it if it is expensive;
    passing its count as ``n_rows`` saves one scan.
    """
    sums = dict(sums or {})
    boundaries = _sample_slice_boundaries(
        rows, keys, order_by, rows.count() if n_rows is None else n_rows
    )
    if boundaries is None:
        return rows.withColumns(_window_columns(keys, order_by, sums))

    ranked_slices = boundaries.assign(rows).withColumns(
        _window_columns([*keys, _SLICE], order_by, sums)
    )
    measures = {("rank", "group_size"): lit(1)}
    measures |= {
        (f"running_{name}", f"total_{name}"): value for name, value in sums.items()
    }
    offsets = _slice_offsets_and_totals(
        boundaries.assign(rows.filter(boundaries.applies)), keys, measures
    )
    adjusted = {}
    for running, total in measures:
        adjusted[running] = col(running) + coalesce(col(f"_carried.{running}"), lit(0))
        adjusted[total] = coalesce(col(f"_carried.{total}"), col(total))
    # Safe to broadcast: at most two rows per boundary, and the sample limit caps the boundaries.
    joined = lookup_join(ranked_slices, broadcast(offsets), [*keys, _SLICE])
    return joined.withColumns(adjusted).drop(_SLICE, "_carried")


def nulls_last(column: str) -> list[Column]:
    """Return sort keys for :func:`with_rank` that order the column with nulls last."""
    return [col(column).isNull(), col(column)]


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``rank``.

    For limits up to 1,000, Spark applies the group limit within each task before the shuffle, so
    no single task receives an entire large group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def _window_columns(
    keys: Sequence[str], order_by: Sequence[Column | str], sums: Mapping[str, Column]
) -> dict[str, Column]:
    running_window, full_window = _window_frames(keys, order_by)
    columns = {
        "rank": row_number().over(running_window).cast("long"),
        "group_size": F.count("*").over(full_window),
    }
    for name, value in sums.items():
        columns[f"running_{name}"] = F.sum(value).over(running_window)
        columns[f"total_{name}"] = F.sum(value).over(full_window)
    return columns


def _window_frames(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return the running and full-group windows, ordered identically so they share one sort."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def _slice_offsets_and_totals(
    sliced: DataFrame, keys: Sequence[str], measures: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Compute each slice's offsets (sums over the preceding slices) and its group's totals."""
    slices = sliced.groupBy(*keys, _SLICE)
    slice_totals = slices.agg(
        *[F.sum(value).alias(total) for (_, total), value in measures.items()]
    )
    running_window, full_window = _window_frames(keys, [_SLICE])
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    fields = []
    for running, total in measures:
        fields += [
            F.sum(total).over(preceding_window).alias(running),
            F.sum(total).over(full_window).alias(total),
        ]
    return slice_totals.select(*keys, _SLICE, struct(*fields).alias("_carried"))


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range boundaries that split large groups into slices.

    ``ascending`` is a sorted array of ``count`` sort keys. ``applies`` selects the groups to split.
    """

    applies: Column
    sort_key: Column
    ascending: Column
    count: int

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the slice index: the number of boundaries <= the sort key, null for unsplit groups.

        The binary search uses one projection per step so that Spark can compile it. The optimizer
        inlines the steps into one expression when it traces a join key. Each step references the
        previous one only twice, which keeps that expression linear in the number of boundaries.
        """
        slice_index = col(_SLICE)
        sort_key = col("_sort_key")
        rows = rows.withColumns(
            {_SLICE: when(self.applies, 0), "_sort_key": self.sort_key}
        )
        for power in reversed(range(self.count.bit_length())):
            in_upper_half = (
                get(self.ascending, slice_index + (2**power - 1)) <= sort_key
            )
            rows = rows.withColumn(
                _SLICE, slice_index + when(in_upper_half, 2**power).otherwise(0)
            )
        return rows.drop("_sort_key")


def _slice_count(n_rows: int) -> int:
    """Return the slice count. Count and slice size both scale with ``sqrt(n_rows)``."""
    return min(math.isqrt(n_rows) // 4, MAX_SLICES)


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n_rows: int
) -> _SliceBoundaries | None:
    """Sample evenly spaced boundaries for groups larger than a slice; None if there are none."""
    if n_rows <= _MIN_ROWS_TO_SLICE:
        return None
    n_samples = _slice_count(n_rows) * _SAMPLES_PER_SLICE
    key_parts = [
        col(part) if isinstance(part, str) else part for part in (*keys, *order_by)
    ]
    sort_key = struct(
        *[part.alias(f"part_{index}") for index, part in enumerate(key_parts)]
    )
    group_hash = xxhash64(lit(0), *keys)

    candidates = rows.select(sort_key.alias("sort_key"), group_hash.alias("group"))
    sample = candidates.sample(n_samples / n_rows, seed=0).limit(2 * n_samples)
    sorted_sample = col("in_order")

    def is_boundary(candidate: Column, index: Column) -> Column:
        previous_candidate = get(sorted_sample, index - _SAMPLES_PER_SLICE)
        return (index % _SAMPLES_PER_SLICE == 0) & (
            previous_candidate["group"] == candidate["group"]
        )

    result = (
        sample.agg(
            sort_array(collect_list(struct("sort_key", "group"))).alias("in_order")
        )
        .select(F.filter(sorted_sample, is_boundary).alias("cuts"))
        .select(
            size("cuts").alias("n_cuts"),
            to_json("cuts.sort_key").alias("sort_keys"),
            array_distinct("cuts.group").alias("groups"),
        )
        .first()
    )
    if result.n_cuts == 0:
        return None
    boundary_keys = from_json(
        lit(result.sort_keys), ArrayType(candidates.schema["sort_key"].dataType)
    )
    return _SliceBoundaries(
        group_hash.isin(result.groups), sort_key, boundary_keys, result.n_cuts
    )
