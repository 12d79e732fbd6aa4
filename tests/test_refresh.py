"""Tests for the end-to-end refresh pipeline and its restart behaviour."""

import pytest

from cashcycle.plans import refresh
from cashcycle.sources.schemas import INVOICE_KEY
from cashcycle.sources.snapshots import (
    MissingInputError,
    list_committed_snapshots,
    publish,
)
from cashcycle.sql import load_sql
from tests.support import (
    TINY_MODEL_SIZE,
    assert_schema_and_unique_key,
    fetch_sql_records,
    write_tables,
)


def count_runs_per_stage(spark, output_dir):
    return [
        len(list_committed_snapshots(spark, f"{output_dir}/{stage}"))
        for stage in refresh.STAGES
    ]


def test_failed_run_resumes_and_preserves_all_invoices(
    spark, awkward_dir, output_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "run_clearing_forecast", lambda *_, **__: 1 / 0)
        refresh.run_refresh(spark, awkward_dir, output_dir, size=TINY_MODEL_SIZE)
    assert count_runs_per_stage(spark, output_dir) == [1, 1, 0]
    output = refresh.run_refresh(spark, awkward_dir, output_dir, size=TINY_MODEL_SIZE)
    invoices = output.read("invoices").collect()
    assert count_runs_per_stage(spark, output_dir) == [1, 1, 1]

    cleaned_by_key = {
        (row["sales_order_id"], row["invoice_num"]): row
        for row in fetch_sql_records(awkward_dir, load_sql("clean_dataset_build"))
    }
    assert sorted(row[:2] for row in invoices) == sorted(cleaned_by_key)
    for row in invoices:
        cleaned_row = cleaned_by_key[row[:2]]
        assert (row.amount, row.invoice_date) == (
            cleaned_row["amount"],
            cleaned_row["invoice_date"],
        )
        assert row.was_forecast == bool(
            row.invoice_date and not cleaned_row["clearing_date"]
        )
        assert row.was_forecast or row.clearing_date == cleaned_row["clearing_date"]


def test_stage_reruns_when_input_changes(spark, tmp_path, output_dir, monkeypatch):
    def stub_job(spark, input_dir, output_dir, **settings):
        with publish(spark, output_dir) as output:
            output.write_all(
                dict.fromkeys(["sales_orders", "invoices"], spark.range(1))
            )
        return output

    for job in ("run_cleaning", "run_feature_build", "run_clearing_forecast"):
        monkeypatch.setattr(refresh, job, stub_job)
    raw_dir = write_tables(
        tmp_path, order_headers=[], invoice_lines=[], opportunities=[]
    )

    def refresh_and_count_runs(**options):
        refresh.run_refresh(spark, raw_dir, output_dir, **options)
        return count_runs_per_stage(spark, output_dir)

    assert refresh_and_count_runs() == refresh_and_count_runs() == [1, 1, 1]
    assert refresh_and_count_runs(stage="features") == [1, 2, 1]
    assert refresh_and_count_runs() == [1, 2, 2]
    write_tables(tmp_path, order_headers=[("new",)])
    assert refresh_and_count_runs() == [2, 3, 3]


def test_stage_raises_on_missing_input(spark, small_dir, output_dir):
    with pytest.raises(MissingInputError, match="sales_orders in .*features"):
        refresh.run_refresh(spark, small_dir, output_dir, stage="forecast")


def test_refresh_query_populates_clearing_date_for_all_dated_invoices(spark, small_dir):
    schema = """sales_order_id string, invoice_num string, invoice_type string, invoice_date date,
        amount decimal(18,2), due_date date, company_signed decimal(18,2), clearing_date date,
        was_forecast boolean"""
    invoices = assert_schema_and_unique_key(
        refresh.order_to_cash_refresh(spark, small_dir), schema, INVOICE_KEY
    )
    assert invoices.was_forecast.any()
    assert invoices.clearing_date[invoices.invoice_date.notna()].notna().all()
