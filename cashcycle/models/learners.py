"""Hyperparameters for the tree learners, and the Spark estimators built from them.

Each level of a forest, or of a boosted tree, takes one pass over the training data.
"""

from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

SEED = 42

# Multiplier on the maximum number of boosting rounds when early stopping is enabled.
_ROUNDS_ALLOWANCE = 3
# Forests declared at least this deep cache node ids to avoid traversing from the root at each level.
_NODE_ID_CACHE_THRESHOLD = 10


@dataclass(frozen=True)
class ModelSize:
    """Size overrides for all learners in a job. The defaults leave each learner unchanged.

    ``scale`` multiplies the number of forest trees and boosting rounds. Scaling up reduces the
    learning rate proportionally. ``extra_depth`` is added to the depth of each forest.

    ``min_gain`` enables early stopping: boosting holds out a validation set and stops after the
    last round that reduces the validation loss by at least this fraction.
    """

    scale: float = 1.0
    extra_depth: int = 0
    min_gain: float | None = None

    def times(self, count: int) -> int:
        return max(round(self.scale * count), 1)


DECLARED = ModelSize()
ADAPTIVE = ModelSize(min_gain=0.005)
LARGE = ModelSize(scale=10)
FULL = ModelSize(scale=10, extra_depth=4)
MODEL_SIZES = {"declared": DECLARED, "adaptive": ADAPTIVE, "large": LARGE, "full": FULL}


@dataclass(frozen=True)
class Forest:
    """A random forest. ``feature_share`` is the fraction of features per split, or ``sqrt``."""

    trees: int
    feature_share: float | str
    min_leaf: int
    depth: int = 8

    def regressor(self, size: ModelSize) -> Estimator:
        return RandomForestRegressor(**self._settings(size))

    def classifier(self, size: ModelSize) -> Estimator:
        return RandomForestClassifier(**self._settings(size))

    def _settings(self, size: ModelSize) -> dict[str, Any]:
        return {
            **_tree_settings(self.depth + size.extra_depth, self.min_leaf),
            "numTrees": size.times(self.trees),
            "featureSubsetStrategy": str(self.feature_share),
            "cacheNodeIds": self.depth >= _NODE_ID_CACHE_THRESHOLD,
        }


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees, with ``row_share`` as the subsampling rate per tree.

    If set, ``fixed_rounds`` fixes the number of rounds regardless of model size.
    """

    iterations: int
    rate: float
    depth: int
    min_leaf: int
    row_share: float = 1.0
    fixed_rounds: int | None = None

    def stopping(self, size: ModelSize, validation_col: str) -> dict[str, Any]:
        """Return the early stopping params, or an empty dict if early stopping is disabled."""
        if size.min_gain is None or self.fixed_rounds:
            return {}
        return {
            "validationIndicatorCol": validation_col,
            "validationTol": size.min_gain,
            "maxIter": _ROUNDS_ALLOWANCE * size.times(self.iterations),
        }

    def regressor(self, size: ModelSize) -> Estimator:
        return GBTRegressor(**self._settings(size))

    def classifier(self, size: ModelSize) -> Estimator:
        return GBTClassifier(**self._settings(size))

    def _settings(self, size: ModelSize) -> dict[str, Any]:
        return {
            **_tree_settings(self.depth, self.min_leaf),
            "maxIter": self.fixed_rounds or size.times(self.iterations),
            # Spark's gradient is twice the residual.
            "stepSize": self.rate / max(size.scale, 1) / 2,
            "subsamplingRate": self.row_share,
        }


@dataclass(frozen=True)
class SingleTree:
    """A single decision tree, unaffected by model size."""

    depth: int
    min_leaf: int

    def regressor(self, size: ModelSize) -> Estimator:
        return DecisionTreeRegressor(**_tree_settings(self.depth, self.min_leaf))

    def classifier(self, size: ModelSize) -> Estimator:
        return DecisionTreeClassifier(**_tree_settings(self.depth, self.min_leaf))


Learner = Forest | Boosting | SingleTree


def settled(learner: Learner, model: Model) -> Learner:
    """Return a learner for refitting on all rows, fixing boosting rounds to those of ``model``."""
    if isinstance(learner, Boosting):
        return replace(learner, fixed_rounds=model.getNumTrees)
    return learner


def _tree_settings(depth: int, min_leaf: int) -> dict[str, Any]:
    return {"maxDepth": depth, "minInstancesPerNode": min_leaf, "seed": SEED}
