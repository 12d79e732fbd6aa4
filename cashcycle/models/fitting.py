"""Fit regressors and classifiers on encoded features and generate predictions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, get, monotonically_increasing_id

from cashcycle.functions.arrays import index_of, string_array_literal
from cashcycle.models.learners import (
    Boosting,
    Forest,
    Learner,
    ModelSize,
    SingleTree,
    settled,
)
from cashcycle.models.targets import TargetTransform
from cashcycle.models.vectors import VALIDATION_COLUMN, feature_vector_name
from cashcycle.runtime import (
    run_concurrently,
    run_concurrently_by_name,
    enable_checkpoints,
    materialize,
    reserved_cache,
    scheduler_pool,
    scratch_scope,
)
from cashcycle.session import with_default_settings

# Minimum number of rows required for early stopping or calibration.
MIN_VALIDATION_ROWS = 100

# A learner caches each row as a few objects, plus one integer per feature and per forest tree.
_OBJECT_BYTES, _INTEGER_BYTES = 128, 4

# Row count at which sorting saves more forest training time than it costs.
_WORTH_SORTING = 400_000
# Tree whose leaves provide the sort key. It is fitted on a sample and never used for predictions.
GUIDE_TREE = SingleTree(depth=10, min_leaf=10)
_GUIDE_ROWS = 60_000


class FittedModel(Protocol):
    """A fitted model."""

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction for each encoded row as ``output_col``."""


class ModelSpec(Protocol):
    """Specification of a model to fit."""

    def fit(self, train_df: DataFrame, size: ModelSize) -> FittedModel | None:
        """Fit on one or more encoded, labelled rows; return None if no model can be fitted."""

    def guide(self) -> RegressionSpec | ClassificationSpec | None:
        """Return a single-tree spec approximating this spec's forests, or None if it has none."""


@dataclass(frozen=True)
class RegressionSpec:
    """A regression learner and its target transform.

    The transform is fitted on the training data unless ``has_constants`` marks it as fitted.
    """

    learner: Learner
    target: TargetTransform
    has_constants: bool = False

    def fit(self, train_df: DataFrame, size: ModelSize) -> Regressor | None:
        target = self.target if self.has_constants else self.target.fitted(train_df)
        if target is None:
            return None
        features_col = feature_vector_name(target.label)
        labelled_df = train_df.select(
            features_col, VALIDATION_COLUMN, target.forward().alias("label")
        )
        estimator = self.learner.regressor(size).setFeaturesCol(features_col)
        model = _fit(self.learner, estimator, labelled_df.dropna(subset="label"), size)
        return Regressor(model, target)

    @property
    def label(self) -> str:
        return self.target.label

    def guide(self) -> RegressionSpec | None:
        return (
            replace(self, learner=GUIDE_TREE)
            if isinstance(self.learner, Forest)
            else None
        )

    def settled(self, fitted: Regressor) -> RegressionSpec:
        """Return a spec for refitting without a validation set, at the size ``fitted`` reached."""
        return replace(self, learner=settled(self.learner, fitted.model))


@dataclass(frozen=True)
class Regressor:
    """A fitted :class:`RegressionSpec` that predicts on the label's original scale."""

    model: Model
    target: TargetTransform

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        prediction = self.target.inverse(col("prediction"))
        return (
            self.model.transform(rows)
            .withColumn(output_col, prediction)
            .drop("prediction")
        )


@dataclass(frozen=True)
class ClassificationSpec:
    """A classifier spec for the string column ``label``. ``balanced`` weights classes equally.

    A single multiclass model is fitted, with one counter per class in each node. Splits minimise
    entropy, which divides a large set of classes evenly instead of isolating one class at a time.
    """

    learner: Learner
    label: str
    balanced: bool = True

    def fit(self, train_df: DataFrame, size: ModelSize) -> Classifier | None:
        counts = count_classes(train_df, self.label)
        if not counts:
            return None
        params = {"featuresCol": feature_vector_name(self.label), "impurity": "entropy"}
        model = fit_classifier(
            self.learner, size, train_df, self.label, counts, self.balanced, params
        )
        return Classifier(
            model.setProbabilityCol("").setRawPredictionCol(""), list(counts)
        )

    def guide(self) -> ClassificationSpec | None:
        return (
            replace(self, learner=GUIDE_TREE)
            if isinstance(self.learner, Forest)
            else None
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted :class:`ClassificationSpec` that only predicts ``classes`` seen in training."""

    model: Model
    classes: list[str]

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        class_name = get(
            string_array_literal(self.classes), col("prediction").cast("int")
        )
        return (
            self.model.transform(rows)
            .withColumn(output_col, class_name)
            .drop("prediction")
        )


def count_classes(rows: DataFrame, label: str) -> dict[str, int]:
    """Return the row count per class, sorted by class."""
    return dict(sorted(rows.dropna(subset=label).groupBy(label).count().collect()))


def fit_classifier(
    learner: Learner,
    size: ModelSize,
    rows: DataFrame,
    label: str,
    counts: Mapping[str, int],
    balanced: bool,
    params: Mapping[str, str],
) -> Model:
    """Fit a classifier whose class indices follow the key order of ``counts``."""
    mean_count = sum(counts.values()) / len(counts)
    weights = ", ".join(
        f"{mean_count / count if balanced else 1.0}D" for count in counts.values()
    )
    class_index = index_of(string_array_literal(counts), col(label))
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(counts))}}
    labelled_df = rows.dropna(subset=label).select(
        params["featuresCol"],
        VALIDATION_COLUMN,
        class_index.cast("double").alias("label", metadata=metadata),
        get(expr(f"array({weights})"), class_index).alias("weight"),
    )
    estimator = learner.classifier(size).setParams(weightCol="weight", **params)
    # Copy to drop the training summary, which references the session and cannot be sent to tasks.
    return _fit(learner, estimator, labelled_df, size).copy()


def can_validate(train_df: DataFrame) -> bool:
    """Return whether both the validation and training splits have enough rows."""
    split_sizes = train_df.agg(
        count_if(VALIDATION_COLUMN), count_if(~col(VALIDATION_COLUMN))
    ).first()
    return min(split_sizes) >= MIN_VALIDATION_ROWS


def fit_all(
    specs: Mapping[str, ModelSpec], train_df: DataFrame, size: ModelSize
) -> dict[str, FittedModel]:
    """Fit the specs concurrently, omitting those with no usable training rows.

    Each fit is a sequence of short stages, so concurrent fits share a cluster well. However, each
    caches its own copy of the data and scans it once per tree level, so fits are queued when their
    caches would evict each other. For large tables, forests with the same label share a copy
    sorted by :func:`sort_partitions_by_leaf`.
    """
    spark = train_df.sparkSession
    n_rows = train_df.count()
    specs = _fit_target_transforms(specs, train_df)
    groups: dict[str | None, list[str]] = {}
    for name, spec in specs.items():
        guide = spec.guide() if n_rows >= _WORTH_SORTING else None
        groups.setdefault(guide and guide.label, []).append(name)

    def fit_group(label: str | None, names: list[str]) -> dict[str, FittedModel | None]:
        with scratch_scope():
            guide = specs[names[0]].guide()
            group_df = (
                sort_partitions_by_leaf(train_df, n_rows, guide, size)
                if label
                else train_df
            )
            fit_tasks = {
                name: partial(specs[name].fit, group_df, size) for name in names
            }
            return run_concurrently_by_name(spark, fit_tasks)

    results = run_concurrently(
        spark, *[partial(fit_group, *group) for group in groups.items()]
    )
    fitted = {name: model for models in results for name, model in models.items()}
    return {name: fitted[name] for name in specs if fitted[name] is not None}


def sort_partitions_by_leaf(
    train_df: DataFrame,
    n_rows: int,
    guide: RegressionSpec | ClassificationSpec,
    size: ModelSize,
) -> DataFrame:
    """Sort the rows within each partition by their leaf in the ``guide`` tree.

    Forest training adds each row to the histograms of its node in every tree. At deeper levels
    these far exceed the CPU cache, so unsorted rows cause cache misses. Rows from the same leaf
    reach the same few nodes. Row order also determines which random draws each row receives.
    """
    unused_cols = [
        name for name in train_df.columns if name.startswith(feature_vector_name(""))
    ]
    unused_cols.remove(feature_vector_name(guide.label))
    df = train_df.drop(*unused_cols)
    n_partitions = train_df.rdd.getNumPartitions()
    sample_df = materialize(df.sample(min(_GUIDE_ROWS / n_rows, 1.0), seed=0))
    target = (
        guide.target.forward()
        if isinstance(guide, RegressionSpec)
        else col(guide.label)
    )
    if sample_df.filter(target.isNotNull()).isEmpty():
        return train_df
    leaf_df = (
        guide.fit(sample_df.coalesce(2), size).model.setLeafCol("_leaf").transform(df)
    )
    indexed_df = leaf_df.select(
        *df.columns, "_leaf", monotonically_increasing_id().alias("_at")
    )
    sorted_df = indexed_df.sortWithinPartitions("_leaf", "_at").select(*df.columns)
    sorted_df = with_default_settings(
        sorted_df, {"spark.sql.files.minPartitionNum": str(n_partitions)}
    )
    return materialize(sorted_df).coalesce(n_partitions)


def score_all(models: Mapping[str, FittedModel], rows: DataFrame) -> DataFrame:
    """Add a prediction column named after each model, all in a single pass."""
    for name, model in models.items():
        rows = model.score(rows, name)
    return rows


def _fit_target_transforms(
    specs: Mapping[str, ModelSpec], train_df: DataFrame
) -> dict[str, ModelSpec]:
    """Fit each distinct target transform once, dropping specs whose transform cannot be fitted."""
    targets = {
        name: spec.target
        for name, spec in specs.items()
        if isinstance(spec, RegressionSpec)
    }
    fit_tasks = {
        target: partial(target.fitted, train_df) for target in targets.values()
    }
    fitted = run_concurrently_by_name(train_df.sparkSession, fit_tasks)
    resolved_specs = dict(specs)
    for name, target in targets.items():
        if fitted[target] is None:
            del resolved_specs[name]
        else:
            resolved_specs[name] = replace(
                specs[name], target=fitted[target], has_constants=True
            )
    return resolved_specs


def _fit(
    learner: Learner, estimator: Estimator, labelled_df: DataFrame, size: ModelSize
) -> Model:
    with reserved_cache(
        labelled_df.sparkSession, _estimate_cache_bytes(learner, estimator, labelled_df)
    ):
        if isinstance(learner, Boosting):
            return _fit_boosted_trees(learner, estimator, labelled_df, size)
        return estimator.fit(labelled_df)


def _estimate_cache_bytes(
    learner: Learner, estimator: Estimator, labelled_df: DataFrame
) -> int:
    first_row = labelled_df.select(estimator.getFeaturesCol()).first()
    n_features = len(first_row[0]) if first_row else 0
    n_trees = estimator.getNumTrees() if isinstance(learner, Forest) else 1
    n_node_ids = n_trees if estimator.getCacheNodeIds() else 0
    return labelled_df.count() * (
        _OBJECT_BYTES + _INTEGER_BYTES * (n_features + n_trees + n_node_ids)
    )


def _fit_boosted_trees(
    learner: Boosting, estimator: Estimator, labelled_df: DataFrame, size: ModelSize
) -> Model:
    if (early_stopping := learner.stopping(size, VALIDATION_COLUMN)) and can_validate(
        labelled_df
    ):
        estimator.setParams(**early_stopping)
    enable_checkpoints(labelled_df.sparkSession)
    # Use a separate pool so that each short boosting job does not queue behind long forest jobs.
    with scheduler_pool(labelled_df.sparkSession, "boosting"):
        return estimator.fit(labelled_df)
