"""Mixture-of-experts blending: weight expert predictions by gate probabilities."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, transform, when

from cashcycle.functions.bins import DELAY_REGIME, DELAY_SPEED, OFFSET_REGIME, Bins

# A temperature below 1 sharpens the probabilities towards the most likely regime.
TEMPERATURES = (1.0, 0.8, 0.6, 0.5)

# Epsilons for clipping probabilities away from 0 and, for a binary gate, away from 1.
_BINARY_MARGIN = 1e-6
_MULTICLASS_MARGIN = 1e-8


def temperature_column(temperature: float) -> Column:
    """Return the temperature as an exact decimal literal that is safe to use in a key."""
    return lit(temperature).cast("decimal(2,1)")


def sharpen(
    probabilities: Sequence[Column], temperature: Column | float
) -> list[Column]:
    """Raise positive probabilities to the power 1 / temperature and normalise them to sum to 1."""
    if not isinstance(temperature, Column) and temperature <= 0:
        raise ValueError(f"A temperature must be above 0, not {temperature}.")
    powers = [F.pow(probability, 1 / temperature) for probability in probabilities]
    total = reduce(add, powers)
    return [power / total for power in powers]


@dataclass(frozen=True)
class ExpertBlend:
    """Score columns and blending logic for a mixture of experts.

    Each regime has an ``expert_<regime>`` column. ``gate_columns`` hold the probability of each
    regime; a binary gate has a single column, for the first regime.
    """

    name: str
    regimes: Bins
    gate_columns: tuple[str, ...]

    @property
    def expert_columns(self) -> list[str]:
        return [f"expert_{regime}" for regime in self.regimes.labels]

    def model_name(self, temperature: float) -> str:
        return f"{self.name}_{temperature}"

    def weights(self, temperature: Column | float) -> list[Column]:
        """Return the temperature-scaled weight of each expert."""
        if len(self.gate_columns) == 1:
            return binary_weights(col(self.gate_columns[0]), temperature)
        probabilities = [
            _clip(column, _MULTICLASS_MARGIN, 1.0) for column in self.gate_columns
        ]
        return sharpen(probabilities, temperature)

    def prediction(self, temperature: Column | float) -> Column:
        """Return the experts' weighted mean, clipped to their range to guard against rounding."""
        experts = self.expert_columns
        terms = [
            weight * col(name)
            for weight, name in zip(self.weights(temperature), experts)
        ]
        return _clip(reduce(add, terms), least(*experts), greatest(*experts))

    def likeliest_regime(self) -> Column:
        """Return the most likely regime of a multiclass gate, breaking ties alphabetically."""
        max_prob = greatest(*self.gate_columns)
        gates = sorted(zip(self.regimes.labels, self.gate_columns, strict=True))
        return coalesce(
            *[when(col(gate) == max_prob, regime) for regime, gate in gates]
        )

    def with_candidates(self, scores_df: DataFrame) -> DataFrame:
        """Add ``blends_<name>``, an array with one prediction per temperature."""
        blends = transform(lit(list(TEMPERATURES)), lambda t: self.prediction(t))
        return scores_df.withColumn(f"blends_{self.name}", blends)

    def candidates(self) -> dict[str, Column]:
        """Return the predictions added by :meth:`with_candidates`, keyed by model name."""
        blends = col(f"blends_{self.name}")
        return {
            self.model_name(t): blends[index] for index, t in enumerate(TEMPERATURES)
        }


def binary_weights(probability: Column, temperature: float) -> list[Column]:
    """Return temperature-scaled weights for a probability and its complement."""
    probability = _clip(probability, _BINARY_MARGIN, 1 - _BINARY_MARGIN)
    return sharpen([probability, 1 - probability], temperature)


def _clip(value: Column | str, low: Column | float, high: Column | float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


TWO_STAGE_BLEND = ExpertBlend("two_stage", DELAY_SPEED, ("gate_fast",))
THREE_REGIME_BLEND = ExpertBlend(
    "three_regime", DELAY_REGIME, ("p_fast", "p_medium", "p_long")
)
OFFSET_BLEND = ExpertBlend("blend", OFFSET_REGIME, ("p_early", "p_standard", "p_late"))
