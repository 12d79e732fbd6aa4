"""Test the outputs of the cleaning and order book jobs. The malformed lines are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from cashcycle.plans.book.upsert import run_book_upsert
from cashcycle.plans.cleaning.coverage import coverage_summary
from cashcycle.plans.cleaning.crm_columns import run_crm_pruning
from cashcycle.plans.cleaning.datasets import run_cleaning
from cashcycle.plans.cleaning.date_quality import date_quality_rates
from cashcycle.plans.cleaning.headers import run_empty_order_removal
from cashcycle.sources.book import read_invoices
from cashcycle.sources.schemas import SCHEMAS
from tests.support import assert_same_records, records, write_tables

LINES = [
    (
        "paid",
        "s",
        1,
        "sales",
        "final_invoice",
        "1",
        "01.02.2024",
        "1,000.00",
        "09.02.2024",
    ),
    ("paid", "s", 2, "sales", None, "1", "02.02.2024", "0.50-", None),
    ("paid", "s", 3, "sales", None, "1", "01.02.2024", "1O.00", None),
    ("open", "p", 1, "purchase", None, "2", "01.02.2024", "5.00", "31.01.2024"),
    ("open", "p", 2, "purchase", None, "", "01.02.2024", "5.00", None),
]


@pytest.fixture
def raw_dir(tmp_path):
    crm_defaults = {"account_name": "Same", "stage": "Won", "winner": "Us"}
    return write_tables(
        tmp_path / "raw",
        order_headers=[("paid", "7", "0101.2024"), ("open",), ("empty",)],
        invoice_lines=LINES * 2,
        opportunities=[
            crm_defaults | {"row_no": 1, "sap_so_num": "paid", "amount": "12,5 EUR"},
            crm_defaults | {"row_no": 2, "sap_so_num": "paid", "amount": "99"},
            crm_defaults
            | {"row_no": 3, "sap_so_num": "empty", "amount": "7", "stage": "Lost"},
        ],
        invoices=[("open", "2", "po_invoice", None, Decimal(4), date(2024, 3, 1))],
    )


def test_cleaning_prunes_quarantines_warns_and_reports(
    spark, raw_dir, output_dir, caplog
):
    output = run_cleaning(spark, raw_dir, output_dir)

    orders_df = output.read("sales_orders")
    assert {"account_name", "created_date"} <= set(orders_df.columns)
    assert not {"stage", "winner"} & set(orders_df.columns)
    assert sorted(
        (row.variant, row.sales_order_id, row.amount) for row in orders_df.collect()
    ) == [
        ("clearing", "paid", 12.5),
        ("complete", "paid", 12.5),
        ("full", "open", None),
        ("full", "paid", 12.5),
    ]
    reasons = sorted(row.reason for row in output.read("rejected_lines").collect())
    assert reasons == ["no_document_number", "unreadable_amount"]
    assert "1 invoices have lines that disagree" in caplog.text

    report = output.read_report()
    assert report["headers"]["n_removed"] == 1
    assert report["lines"] == {
        "n_accepted": 3,
        "n_rejected": 2,
        "n_invoices": 2,
        "n_date_conflicts": 1,
    }
    assert report["variants"]["complete"]["invoice_share"] == 0.5


def test_removes_empty_orders_and_their_crm_rows(spark, raw_dir, output_dir):
    output = run_empty_order_removal(spark, raw_dir, output_dir)
    assert output.read_report() == {
        "n_orders": 3,
        "n_removed": 1,
        "removed_share": 1 / 3,
    }
    for name in ("order_headers", "opportunities"):
        assert output.read(name).columns == SCHEMAS[name].names
        assert output.read(name).count() == 2


def test_removed_share_is_null_for_empty_input(spark, empty_dir, output_dir):
    report = run_empty_order_removal(spark, empty_dir, output_dir).read_report()
    assert report == {"n_orders": 0, "n_removed": 0, "removed_share": None}


def test_crm_pruning_writes_drop_list_and_retained_columns(spark, raw_dir, output_dir):
    output = run_crm_pruning(spark, raw_dir, output_dir)
    retained_columns = output.read("opportunities").columns
    assert retained_columns == ["row_no", "stage", "amount", "sap_so_num"]
    dropped_columns = output.read_report("drop_list")["dropped_columns"]
    assert sorted(dropped_columns + retained_columns) == sorted(
        SCHEMAS["opportunities"].names
    )


def test_upsert_preserves_clearing_dates_and_is_idempotent(spark, raw_dir, output_dir):
    upserted_df = run_book_upsert(spark, raw_dir, output_dir).read("invoices")
    updated_row = upserted_df.filter("action = 'updated'").first()
    assert (updated_row.amount, updated_row.clearing_date) == (5, date(2024, 3, 1))

    rerun_output = run_book_upsert(spark, raw_dir, output_dir)
    assert {row.action for row in rerun_output.read("invoices").collect()} == {
        "unchanged"
    }
    assert rerun_output.read("rejected_lines").count() == 2
    assert_same_records(
        records(read_invoices(spark, output_dir)), records(upserted_df.drop("action"))
    )


def test_counts_order_coverage_and_date_quality_issues(spark, tmp_path):
    headers = [("paid", None, "01.01.2024"), ("open", None, "31.12.9999"), ("empty",)]
    input_dir = write_tables(tmp_path, order_headers=headers, invoice_lines=LINES * 2)
    stage_counts = (
        coverage_summary(spark, input_dir).select("stage", "n_orders").collect()
    )
    assert dict(stage_counts) == {
        "read": 3,
        "with_lines": 2,
        "full": 2,
        "clearing": 1,
        "complete": 1,
    }
    issues = date_quality_rates(spark, input_dir).filter("n_affected > 0").collect()
    assert sorted(row[:4] for row in issues) == [
        ("header", "no_delivery_date", 3, 3),
        ("header", "no_order_date", 3, 2),
        ("purchase", "early_clearing", 1, 1),
        ("purchase", "either", 1, 1),
        ("purchase", "no_clearing", 1, 1),
        ("sales", "either", 1, 1),
        ("sales", "no_clearing", 1, 1),
    ]
