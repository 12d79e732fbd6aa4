"""Column roles and feature selection: exclude unusable, leaky and redundant columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashcycle.plans.features.order_history import HISTORY_PREFIX
from cashcycle.plans.features.orders import MILESTONES

# Record identifiers, which a model could only memorise.
IDENTIFIERS = (
    "sales_order_id",
    "invoice_num",
    "wbs_element",
    "sap_so_num",
    "sfdc_quote_num",
    "opportunity_id",
    "account_id",
    "reference_no",
    "contract_number",
    "customer_po_num",
    "ifa_number",
    "master_opportunity",
)

FREE_TEXT = (
    "opportunity_name",
    "description",
    "sales_comments",
    "project",
    "incoterms",
    "incoterm_clean",
    "incoterm_location_raw",
)

# Columns derived from an invoice's own clearing date that lack "clearing" in their name.
_PAYMENT_OUTCOMES = (
    "delay_days",
    "days_late",
    "is_late",
    "regime",
    "split",
    "was_forecast",
)

# Date parts that can be derived from a milestone's epoch day, month and day of month.
_DATE_PARTS = ("year", "month", "month_sin", "month_cos", "day_sin", "day_cos")

# Maps each feature to those it makes redundant. Trees split on thresholds, so they gain nothing
# from log transforms, coarser bins or indicators over a fixed set of categories. Indicators over
# open-ended values, such as payment codes and invoice types, do help with rare and unseen ones.
_REDUNDANT_FEATURES = {
    "type_clean": ("invoice_type",),
    "is_purchase": ("direction",),
    "amount": (
        "amount_log",
        "amount_sign",
        "is_credit",
        "company_signed",
        "company_abs",
    ),
    "net_value": ("net_value_log",),
    "amount_converted": ("amount_converted_log",),
    "expected_revenue": ("expected_revenue_log",),
    "expected_revenue_converted": ("expected_revenue_converted_log",),
    "stage1_amount": ("stage1_amount_log",),
    "stage1_count": ("count_log",),
    "invoice_sequence": ("sequence_log", "sequence_bucket", "is_first"),
    "n_same_number": ("is_duplicate_number",),
    "effective_days": ("terms_days", "is_short"),
    "terms_of_payment": ("terms_category", "terms_code_clean"),
    "incoterm_code": (
        "incoterm_group",
        "incoterm_is_standard",
        "incoterm_seller_pays_transport",
        "incoterm_seller_delivers",
        "incoterm_seller_pays_duties",
    ),
    "incoterm_region": ("incoterm_is_domestic", "incoterm_has_location"),
    "invoice_day": ("invoice_month_start",),
    **{
        f"{date}_month": (f"{date}_quarter", f"{date}_quarter_end")
        for date in ("invoice", *MILESTONES)
    },
    **{
        f"{milestone}_epoch_day": tuple(f"{date}_{part}" for part in _DATE_PARTS)
        for milestone, date in MILESTONES.items()
    },
}

FEATURE = "feature"


def leaks_clearing_date(column: str) -> bool:
    """Return whether the column leaks the invoice's own clearing date. History features do not."""
    if column.startswith(HISTORY_PREFIX):
        return False
    return "clearing" in column or column in _PAYMENT_OUTCOMES


def column_roles(df: DataFrame) -> dict[str, str]:
    """Map each column to ``identifier``, ``free_text``, ``outcome``, ``date`` or ``feature``.

    Models use dates only through their derived calendar features.
    """

    def get_role(column: str, data_type: str) -> str:
        if column in IDENTIFIERS:
            return "identifier"
        if column in FREE_TEXT:
            return "free_text"
        if leaks_clearing_date(column):
            return "outcome"
        return "date" if data_type == "date" else FEATURE

    return {column: get_role(column, data_type) for column, data_type in df.dtypes}


def feature_columns(df: DataFrame) -> list[str]:
    """Return the columns that can be used as model features."""
    return [column for column, role in column_roles(df).items() if role == FEATURE]


def drop_redundant_features(features: Sequence[str]) -> list[str]:
    """Drop features that are redundant for tree models, to reduce training cost."""
    redundant = {
        name for feature in features for name in _REDUNDANT_FEATURES.get(feature, ())
    }
    return [name for name in features if name not in redundant]
