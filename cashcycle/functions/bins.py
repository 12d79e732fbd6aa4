"""Labelled bins for delays, date offsets, amounts and invoice positions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class Bins:
    """Contiguous, right-inclusive bins. The last bin has no upper bound."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            self.edges
        ):
            raise ValueError("Bins need ascending edges and one more label than edges.")

    def label(self, column: str) -> Column:
        """Return the label of the bin containing the value, or null for null input."""
        value = col(column)
        label_expr = when(value > self.edges[-1], self.labels[-1])
        for edge, label in zip(self.edges, self.labels):
            label_expr = label_expr.when(value <= edge, label)
        return label_expr


FAST_DAYS = 7
MEDIUM_DAYS = 45

# Days from invoice to payment.
DELAY_SPEED = Bins((FAST_DAYS,), ("fast", "regular"))
DELAY_REGIME = Bins((FAST_DAYS, MEDIUM_DAYS), ("fast", "medium", "long"))
DELAY_BUCKET = Bins(
    (0, 7, 15, 30, 45, 60, 90, 120),
    (
        "same_day",
        "1_7_days",
        "8_15_days",
        "16_30_days",
        "31_45_days",
        "46_60_days",
        "61_90_days",
        "91_120_days",
        "gt_120_days",
    ),
)

# Days from order to invoice, with separate bins for the models and the error reports.
OFFSET_REGIME = Bins((120, 360), ("early_le_120", "standard_121_360", "late_gt_360"))
OFFSET_REPORT_REGIME = Bins(
    (0, 120, 360), ("pre_reference", "early_1_120", "standard_121_360", "late_361_plus")
)

# Absolute invoice amounts.
AMOUNT_REGIME = Bins(
    (10_000, 50_000, 150_000),
    ("small_le_10k", "medium_10k_50k", "large_50k_150k", "very_large_150k_plus"),
)

# Days allowed by the payment terms.
TERMS_BUCKET = Bins(
    (0, 15, 30, 60, 90),
    (
        "immediate",
        "001_015_days",
        "016_030_days",
        "031_060_days",
        "061_090_days",
        "gt_090_days",
    ),
)

# Position of an invoice within its order.
SEQUENCE_BUCKET = Bins((1, 2, 4, 8), ("1", "2", "3-4", "5-8", "9+"))
