"""Order value and lifecycle features.

Each feature builder uses only the columns passed to it, which prevents ERP-derived features from
leaking into the CRM-only models.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, isnull, lit, nullif

from cashcycle.functions.dates import calendar_features
from cashcycle.functions.money import log_magnitude, ratio
from cashcycle.sources.book import read_orders
from cashcycle.sources.schemas import ORDER_ID

ORDER_VALUES = [
    "net_value",
    "amount",
    "amount_converted",
    "expected_revenue",
    "expected_revenue_converted",
]

# Ratios between order values, as (numerator, denominator).
VALUE_RATIOS = {
    "revenue_to_amount": ("expected_revenue", "amount"),
    "revenue_to_converted": ("expected_revenue_converted", "amount_converted"),
    "net_to_amount": ("net_value", "amount"),
    "net_to_converted": ("net_value", "amount_converted"),
    "amount_to_net": ("amount", "net_value"),
}

# Columns used as the order size, in priority order.
CRM_SIZE = (
    "amount",
    "amount_converted",
    "expected_revenue_converted",
    "expected_revenue",
)
CRM_ERP_SIZE = ("net_value", *CRM_SIZE)

# Order date columns by milestone name, and the durations between milestones as (start, end).
MILESTONES = {
    "created": "created_date",
    "close": "close_date",
    "so": "so_date",
    "delivery": "req_deliv_date",
    "bid": "bid_submission_date",
    "bid_expiry": "bid_validity",
}
DURATIONS = [
    ("created", "close"),
    ("created", "so"),
    ("close", "so"),
    ("so", "delivery"),
    ("close", "delivery"),
    ("created", "delivery"),
    ("bid", "bid_expiry"),
]


def value_features(available_columns: Collection[str]) -> dict[str, Column]:
    """Build log magnitudes, missing flags and ratios for the available order value columns."""
    features = {}
    for column in ORDER_VALUES:
        if column in available_columns:
            features |= {
                f"{column}_log": log_magnitude(column),
                f"{column}_missing": isnull(column),
            }
    for name, operands in VALUE_RATIOS.items():
        if set(operands) <= set(available_columns):
            features[name] = ratio(*operands)
    return features


def order_size(size_columns: Sequence[str]) -> Column:
    """Return the first non-null column's absolute value. Zero yields null, not the next value."""
    return nullif(F.abs(coalesce(*size_columns)), lit(0.0))


def lifecycle_features(available_columns: Collection[str]) -> dict[str, Column]:
    """Build durations in days, calendar features and missing flags for the available dates."""
    date_columns = {
        name: column
        for name, column in MILESTONES.items()
        if column in available_columns
    }
    features = {
        f"{start}_to_{end}": datediff(date_columns[end], date_columns[start])
        for start, end in DURATIONS
        if start in date_columns and end in date_columns
    }
    for name, column in date_columns.items():
        features |= calendar_features(
            column, name, ("month", "quarter", "weekday", "epoch_day")
        )
        period_ends = calendar_features(column, name, ("month_end", "quarter_end"))
        features |= {flag: expr.eqNullSafe(True) for flag, expr in period_ends.items()}
        features[f"{name}_missing"] = isnull(column)
    return features


def order_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's log magnitudes, missing flags, value ratios and size per feature set."""
    orders = read_orders(spark, data_dir)
    features = value_features(orders.columns) | {
        "reference_crm_only": order_size(CRM_SIZE),
        "reference_crm_erp": order_size(CRM_ERP_SIZE),
    }
    return orders.withColumns(features).select(ORDER_ID, *features)


def order_lifecycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the durations between each order's milestone dates and their calendar features."""
    orders = read_orders(spark, data_dir)
    features = lifecycle_features(orders.columns)
    return orders.withColumns(features).select(ORDER_ID, *features)
