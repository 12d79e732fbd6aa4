"""Frequency and out-of-fold target encoding of high-cardinality categories for tree models.

Each category is encoded as its relative frequency in the training data and its mean of each
*target*, a numeric value derived from the label. For class labels, the targets are learned as the
column's :class:`ClassAxes`. Means are smoothed towards the global mean, more strongly for rare
categories. Training rows use out-of-fold means to prevent target leakage.

The number of clients and accounts grows with the data, so encodings are stored in a table and
applied with joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from cashcycle.models.class_axes import ClassAxes, class_sketch
from cashcycle.operators.code_tables import CodeTable
from cashcycle.runtime import materialize

N_FOLDS = 5
# Weight of the global mean prior, as a pseudo-count of rows per category.
_SMOOTHING_ROWS = 3


def assign_fold(group_col: str) -> Column:
    """Assign folds by group, so that correlated rows (e.g. from one order) share a fold."""
    return pmod(xxhash64(group_col), lit(N_FOLDS)).cast("int")


@dataclass(frozen=True)
class CategoryEncoding:
    """Per-category frequency, target means and coordinates on ``n_axes`` class axes.

    ``table`` stores one such array per held-out fold, followed by one computed from all folds.
    """

    table: CodeTable
    overall_means: list[float]
    n_axes: list[int]

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        group_col: str,
        n_rows: int,
        targets: Sequence[Column],
        overall_means: list[float],
        class_label: str | None = None,
    ) -> CategoryEncoding:
        """Fit the encodings for all columns in a single pass over the training data."""
        class_label = class_label if columns else None
        fold_stats = _aggregate_fold_statistics(
            train_df, columns, group_col, targets, class_label
        )
        n_axes = [0] * len(columns)
        if class_label:
            fold_stats = materialize(fold_stats, wide=True)
            axes = ClassAxes.fit(fold_stats, len(columns))
            n_axes = [len(column_weights) for column_weights in axes.weights]
            fold_stats = fold_stats.filter(col("position") < len(columns)).withColumns(
                {
                    "sums": concat(
                        "sums", axes.project(col("position"), col("sketch"))
                    ),
                    "counts": concat(
                        "counts", array_repeat(get("sketch", 0), max(n_axes))
                    ),
                }
            )
        encodings = (
            fold_stats.groupBy("position", "category")
            .agg(
                (F.sum("n_rows") / n_rows).alias("share"),
                collect_list(struct("fold", "sums", "counts")).alias("folds"),
            )
            .select(
                "position",
                "category",
                _out_of_fold_encodings(overall_means).alias("code"),
            )
        )
        return cls(CodeTable.store(encodings, columns), overall_means, n_axes)

    @property
    def columns(self) -> list[str]:
        return self.table.columns

    def apply(
        self,
        df: DataFrame,
        id_cols: Sequence[str],
        fold: Column | None = None,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Add a ``<column>_code`` array for each categorical column.

        For training rows, pass a ``fold`` derived from ``id_cols``. Unseen categories get frequency
        0 and the global means. See :meth:`CodeTable.attach` for ``n_partitions``.
        """
        held_out_fold = N_FOLDS if fold is None else fold
        encoded_df = self.table.attach(
            df, id_cols, lambda codes: get(codes, held_out_fold), n_partitions
        )
        default_sql = _double_array_sql(
            [0.0, *self.overall_means, *[0.0] * max(self.n_axes, default=0)]
        )
        codes = [
            f"coalesce(`{name}_code`, {default_sql}) AS `{name}_code`"
            for name in self.columns
        ]
        return encoded_df.selectExpr(*[f"`{name}`" for name in df.columns], *codes)


def _aggregate_fold_statistics(
    train_df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    targets: Sequence[Column],
    class_label: str | None,
) -> DataFrame:
    """Aggregate row counts, target sums and counts, and sketches by column, category and fold."""
    sketch = class_sketch(class_label) if class_label else []
    target_cols = {
        f"y{index}": target.cast("double") for index, target in enumerate(targets)
    }
    sketch_cols = {f"s{index}": element for index, element in enumerate(sketch)}
    categories = array(*columns, *filter(None, [class_label])).cast("array<string>")
    projection = {
        "fold": assign_fold(group_col),
        "categories": categories,
        **target_cols,
        **sketch_cols,
    }

    def agg_array(template: str, names: Sequence[str], data_type: str) -> Column:
        return expr(
            f"array({', '.join(map(template.format, names))})::array<{data_type}>"
        )

    return (
        train_df.select(*[column.alias(name) for name, column in projection.items()])
        .select("*", posexplode("categories").alias("position", "category"))
        .groupBy("position", "category", "fold")
        .agg(
            count("*").alias("n_rows"),
            agg_array("zeroifnull(sum({}))", target_cols, "double").alias("sums"),
            agg_array("count({})", target_cols, "long").alias("counts"),
            agg_array("zeroifnull(sum({}))", sketch_cols, "long").alias("sketch"),
        )
    )


def _out_of_fold_encodings(overall_means: Sequence[float]) -> Column:
    def out_of_fold_sum(field: str) -> str:
        return f"reduce(folds, 0D, (sum, own) -> sum + if(own.fold = left_out, 0, own.{field}[i]))"

    # Scale the prior so the all-folds encoding is smoothed as much as those used in training.
    prior_weight = (
        f"{_SMOOTHING_ROWS} * if(left_out = {N_FOLDS}, {N_FOLDS / (N_FOLDS - 1)}D, 1D)"
    )
    prior_mean = f"coalesce(get({_double_array_sql(overall_means)}, i), 0D)"
    sums = out_of_fold_sum("sums")
    counts = out_of_fold_sum("counts")
    mean = f"({sums} + {prior_weight} * {prior_mean}) / ({counts} + {prior_weight})"
    # Round to single precision to mask differences caused by summation order.
    means = f"transform(folds[0].sums, (unused, i) -> double(float({mean})))"
    return expr(
        f"transform(sequence(0, {N_FOLDS}), left_out -> concat(array(share), {means}))"
    )


def _double_array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})::array<double>"
