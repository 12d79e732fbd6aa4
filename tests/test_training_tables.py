"""Tests for labels, splits and features on an order book small enough to verify by hand."""

import math
from datetime import date
from decimal import Decimal

import pytest

from cashcycle.plans.features.orders import (
    order_lifecycle_features,
    order_value_features,
)
from cashcycle.plans.features.positions import invoice_position_in_order
from cashcycle.plans.training.schedule_labels import (
    invoice_training_table,
    order_temporal_split,
)
from tests.support import write_tables

ORDERS = [
    {
        "sales_order_id": "A",
        "terms_of_payment": " contado",
        "created_date": date(2024, 2, 29),
        "so_date": date(2024, 3, 31),
        "net_value": -200.0,
        "amount": 0.0,
        "amount_converted": 50.0,
    },
    {"sales_order_id": "B", "created_date": date(2024, 5, 1), "amount": 40.0},
    {"sales_order_id": "C"},
]
INVOICES = [
    ("A", "9", "Final Invoice", date(2024, 3, 1), Decimal(-50)),
    ("A", "10", "nan", date(2024, 3, 1), Decimal(150)),
    ("A", "1", "po_invoice", None, Decimal(0)),
    ("B", "9", "po_invoice", date(2024, 5, 11), Decimal(10)),
    ("no order", "2", "final_invoice", date(2024, 1, 1), Decimal(0)),
]


@pytest.fixture
def result_of(spark, tmp_path):
    counts = [("A", "s", 9, 2.5), ("B", "s", 9, 0.5), ("C", "s", 0, 2.51)]
    data_dir = write_tables(
        tmp_path, sales_orders=ORDERS, invoices=INVOICES, count_holdout=counts
    )
    return lambda query, *columns: sorted(
        query(spark, data_dir).select(*columns).collect()
    )


def test_invoice_sequence_is_ordered_by_date_then_number_as_string(result_of):
    columns = ("invoice_sequence", "invoice_num", "amount_share", "is_duplicate_number")
    assert result_of(invoice_position_in_order, "sales_order_id", *columns) == [
        ("A", 1, "10", 0.75, False),
        ("A", 2, "9", 0.25, True),
        ("A", 3, "1", 0, False),
        ("B", 1, "9", 1, True),
        ("no order", 1, "2", None, False),
    ]


def test_each_feature_set_splits_by_one_date_column_without_fallback(result_of):
    columns = ("feature_set", "sales_order_id", "reference_date", "split", "n_invoices")
    assert result_of(order_temporal_split, *columns) == [
        ("crm_erp", "A", date(2024, 3, 31), "test", 3),
        ("crm_erp", "B", None, "train", 1),
        ("crm_erp", "C", None, "train", 0),
        ("crm_only", "A", date(2024, 2, 29), "train", 3),
        ("crm_only", "B", date(2024, 5, 1), "test", 1),
        ("crm_only", "C", None, "train", 0),
    ]


def test_invoices_inherit_order_split_reference_date_and_value(result_of):
    key_columns = ("feature_set", "sales_order_id", "invoice_sequence")
    label_columns = ("split", "days_to_invoice", "amount_ratio", "is_trainable")
    assert result_of(invoice_training_table, *key_columns, *label_columns) == [
        ("crm_erp", "A", 1, "test", -30, 0.75, False),
        ("crm_erp", "A", 2, "test", -30, 0.25, True),
        ("crm_erp", "A", 3, "test", None, 0, False),
        ("crm_erp", "B", 1, "train", None, 0.25, False),
        ("crm_only", "A", 1, "train", 1, None, False),
        ("crm_only", "A", 2, "train", 1, None, True),
        ("crm_only", "A", 3, "train", None, None, False),
        ("crm_only", "B", 1, "test", 10, 0.25, True),
    ]


def test_order_value_and_lifecycle_features(result_of):
    value_columns = (
        "net_value_log",
        "net_to_amount",
        "net_to_converted",
        "expected_revenue_missing",
    )
    first_row = result_of(order_value_features, "sales_order_id", *value_columns)[0]
    assert first_row == ("A", pytest.approx(math.log(201)), None, -4, True)
    lifecycle_columns = (
        "created_to_so",
        "so_weekday",
        "so_quarter_end",
        "created_month_end",
        "so_missing",
    )
    assert result_of(
        order_lifecycle_features, "sales_order_id", *lifecycle_columns
    ) == [
        ("A", 31, 6, True, True, False),
        ("B", None, None, False, False, True),
        ("C", None, None, False, False, True),
    ]
