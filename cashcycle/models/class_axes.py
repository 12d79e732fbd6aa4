"""Low-dimensional embeddings of each category's class distribution.

The category-by-class contingency table of each categorical column is factorised, as in
correspondence analysis. Its leading axes are the class combinations along which the categories
differ most, and each category is encoded by its coordinates on them. No class names are needed.

Each class is hashed to a fixed random vector, its *sketch*, so only a small square matrix per
column is collected, regardless of cardinality. The factorisation is exact for up to
``SKETCH_SIZE + 1`` classes. Beyond that it is randomised, but classes remain distinct.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    reduce,
    transform,
    zip_with,
)

SKETCH_SIZE = 16
# Axes after the first are kept if the categories explain at least this fraction of their variance.
MIN_EXPLAINED_VARIANCE = 0.02

# Sketch elements are integers below this bound, so their sums are exact in any order.
_LEVELS = 256
# Classes with fewer rows than this have little influence on the axes.
_RARE_ROWS = 3


def class_sketch(label: str) -> list[Column]:
    """Return a row count of 1 followed by the class's hashed vector; all null for a null label."""
    elements = [
        f"pmod(xxhash64(`{label}`, {index}), {_LEVELS})" for index in range(SKETCH_SIZE)
    ]
    return [
        expr(f"if(`{label}` IS NULL, NULL, {element})") for element in ("1L", *elements)
    ]


@dataclass(frozen=True)
class ClassAxes:
    """Weights that project summed sketches onto the axes of each categorical column."""

    weights: list[list[list[float]]]

    @classmethod
    def fit(cls, fold_stats: DataFrame, n_columns: int) -> ClassAxes:
        """Fit the axes from the ``sketch`` sums per ``position``, ``category`` and fold.

        ``fold_stats`` must include the class label as an extra column at position ``n_columns``.
        """
        *column_products, class_products = _cross_fold_outer_products(
            fold_stats, n_columns + 1
        )
        mean = class_products[0, 1:] / max(class_products[0, 0], 1)
        damping = _RARE_ROWS * SKETCH_SIZE * _LEVELS**2 / 12
        variances, directions = np.linalg.eigh(_centre_products(class_products))
        whitening = directions / np.sqrt(np.maximum(variances, 0) + damping)
        weights = []
        for products in column_products:
            explained_variance, rotation = np.linalg.eigh(
                whitening.T @ _centre_products(products) @ whitening
            )
            n_axes = max(1, np.sum(explained_variance >= MIN_EXPLAINED_VARIANCE))
            axes = (whitening @ rotation).T[::-1][:n_axes]
            axes *= np.sign(axes.sum(axis=1, keepdims=True))
            weights.append(np.column_stack([-axes @ mean, axes]).tolist())
        return cls(weights)

    def project(self, position: Column, sketch: Column) -> Column:
        """Project a summed sketch onto each axis of a column, centred on the global mean."""
        weights = from_json(
            lit(json.dumps(self.weights)), "array<array<array<double>>>"
        )

        def dot_product(axis: Column) -> Column:
            terms = zip_with(axis, sketch, lambda weight, element: weight * element)
            return reduce(terms, lit(0.0), lambda total, term: total + term)

        return transform(get(weights, position), dot_product)


def _cross_fold_outer_products(fold_stats: DataFrame, n_positions: int) -> np.ndarray:
    """For each column, sum the sketch outer products over row pairs within each category.

    Only rows from different folds are paired, so a rare category seen in a single order contributes
    nothing, and only patterns that generalise across orders affect the axes. The pairwise sum is
    computed as the outer product of the category total minus that of each fold.
    """
    indices = range(SKETCH_SIZE + 1)
    total = expr(f"array({', '.join(f'sum(sketch[{index}])' for index in indices)})")
    weighted_vectors_sql = """inline(array_append(
        transform(folds, own -> named_struct('weight', -1 / total[0], 'vector', own)),
        named_struct('weight', 1 / total[0], 'vector', total)))"""
    matrix_row_sql = ", ".join(
        f"sum(weight * element * vector[{index}])" for index in indices
    )
    matrix_rows = (
        fold_stats.groupBy("position", "category")
        .agg(total.alias("total"), collect_list("sketch").alias("folds"))
        .filter("size(folds) > 1 AND total[0] > 0")
        .selectExpr("position", weighted_vectors_sql)
        .select("*", posexplode("vector").alias("place", "element"))
        .groupBy("position", "place")
        .agg(expr(f"array({matrix_row_sql})"))
    )
    products = np.zeros((n_positions, len(indices), len(indices)))
    for position, index, values in matrix_rows.collect():
        products[position, index] = values
    return products


def _centre_products(products: np.ndarray) -> np.ndarray:
    sums = products[0, 1:]
    return products[1:, 1:] - np.outer(sums, sums) / max(products[0, 0], 1)
