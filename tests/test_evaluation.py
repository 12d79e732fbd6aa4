"""Test the evaluation of saved forecasts on holdout sets small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import col
from cashcycle.plans.evaluation.selection import ACTUAL_DAYS, compare_candidates
from tests.support import make_df

SCORE_SCHEMA = (
    f"sales_order_id string, invoice_num string, client_number string, {ACTUAL_DAYS} int, "
    "pred_trees_log double, pred_no_history double, invoice_date date"
)
# The pred_trees_log errors are 3, -4, 0 and -5, so the sum of squared errors is 50.
SCORE_ROWS = [
    ("1", "a", "x", 2, 5.0, 2.0, date(2024, 1, 1)),
    ("1", "b", None, 7, 3.0, 7.0, date(2024, 1, 2)),
    ("1", "c", "x", 30, 30.0, 32.0, date(2024, 1, 3)),
    ("1", "d", "y", 100, 95.0, 100.0, date(2024, 1, 4)),
]


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def approx_rows(*rows):
    return [pytest.approx(row) for row in sorted(rows, key=str)]


def test_lowest_rmse_candidate_is_ineligible_if_typical_error_is_too_high(spark):
    schema = (
        f"{ACTUAL_DAYS} int, guess double, single double, smooth double, sharp double"
    )
    holdout_df = make_df(
        spark, schema, [(0, 0, 1, 2.5, 2), (0, 0, 1, 2.5, 2), (0, 0, 10, 2.5, 5)]
    )
    models_by_kind = {
        "baseline": ["guess"],
        "single": ["single"],
        "mixture": ["smooth", "sharp"],
    }
    candidates = {
        kind: {name: col(name) for name in names}
        for kind, names in models_by_kind.items()
    }
    comparison_df = compare_candidates(holdout_df, candidates)
    assert collect_sorted_rows(
        comparison_df, "model", "is_eligible", "is_selected"
    ) == [
        ("guess", False, False),
        ("sharp", True, True),
        ("single", True, False),
        ("smooth", False, False),
    ]
