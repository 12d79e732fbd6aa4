"""Invertible transforms for regression targets.

Delays and amounts are long-tailed, so most models train on a log scale and their predictions are
inverse-transformed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    lit,
    log1p,
    signum,
    try_divide,
    when,
)

from cashcycle.operators.medians import table_medians


@dataclass(frozen=True)
class TargetTransform:
    """Identity transform of the ``label`` column."""

    label: str

    def fitted(self, train_df: DataFrame) -> TargetTransform | None:
        """Return the transform fitted to the training data, or None if it cannot be fitted."""
        return self

    def forward(self) -> Column:
        """Return the transformed target. Rows where it is null are excluded from training."""
        return self._value()

    def inverse(self, prediction: Column) -> Column:
        """Convert a prediction back to the label's original scale."""
        return prediction

    def _value(self) -> Column:
        return col(self.label).cast("double")


@dataclass(frozen=True)
class NonNegativeTransform(TargetTransform):
    """Identity transform that clips negative predictions to 0."""

    def inverse(self, prediction: Column) -> Column:
        return _clip_at_zero(prediction)


@dataclass(frozen=True)
class LogTransform(TargetTransform):
    """``ln(1 + y)`` for a non-negative label."""

    def forward(self) -> Column:
        return log1p(_clip_at_zero(self._value()))

    def inverse(self, prediction: Column) -> Column:
        return _clip_at_zero(expm1(prediction))


@dataclass(frozen=True)
class ShiftedLogTransform(TargetTransform):
    """``ln(1 + y + shift)``, where ``shift`` offsets a negative minimum training label to 0."""

    shift: float = 0

    def fitted(self, train_df: DataFrame) -> ShiftedLogTransform:
        min_label = train_df.agg(F.min(self.label)).first()[0]
        return replace(self, shift=max(0, -(min_label or 0)))

    def forward(self) -> Column:
        return log1p(_clip_at_zero(self._value() + self.shift))

    def inverse(self, prediction: Column) -> Column:
        return expm1(prediction) - self.shift


@dataclass(frozen=True)
class SignedLogTransform(TargetTransform):
    """``sign(y) * ln(1 + |y|)``."""

    def forward(self) -> Column:
        return signum(self._value()) * log1p(F.abs(self._value()))

    def inverse(self, prediction: Column) -> Column:
        return signum(prediction) * expm1(F.abs(prediction))


@dataclass(frozen=True)
class LogRatioTransform(TargetTransform):
    """``ln(1 + y / size)``. At prediction time, null sizes are imputed with the training median."""

    size: str
    median_size: float | None = None

    def fitted(self, train_df: DataFrame) -> LogRatioTransform | None:
        median = table_medians(train_df, [self.size])[self.size]
        return None if median is None else replace(self, median_size=median)

    def forward(self) -> Column:
        return log1p(try_divide(self._value(), self.size))

    def inverse(self, prediction: Column) -> Column:
        return _clip_at_zero(expm1(prediction)) * self.scale()

    def scale(self) -> Column:
        """Return the multiplier that converts a predicted ratio to the label's original scale."""
        return coalesce(self.size, lit(self.median_size))


def _clip_at_zero(value: Column) -> Column:
    return when(value < 0, 0.0).otherwise(value)
