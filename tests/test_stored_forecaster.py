"""Tests for schedule model types, persistence and cross-fitting on synthetic billing patterns."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pandas
import pytest
from cashcycle.plans.forecast.stored_forecaster import (
    ScheduleForecaster,
    run_schedule_scoring,
    stored_schedule_scoring,
)
from cashcycle.sources.book import read_order_book
from cashcycle.sources.snapshots import MissingInputError, publish
from cashcycle.sources.tables import SchemaMismatchError
from cashcycle.sql import load_sql
from tests.support import (
    TINY_MODEL_SIZE,
    assert_same_records,
    assert_schema_and_unique_key,
    mae,
    records,
    fetch_sql_records,
    read_stored_rows,
    write_tables,
)

FORECAST_SCHEMA = """sales_order_id string, invoice_sequence int, predicted_count int,
    predicted_type string, predicted_date date, predicted_amount decimal(18,2)"""
FORECAST_KEY = ["sales_order_id", "invoice_sequence"]


def write_order_book(data_dir, n_orders, billing_patterns, overrides=None):
    """Write one order per day, cycling through each client's (count, type, offset, amount) pattern."""
    orders, invoices = [], []
    for n in range(n_orders):
        client = n % len(billing_patterns)
        order_date = date(2000, 1, 1) + timedelta(n)
        orders.append(
            {
                "sales_order_id": str(n),
                "so_date": order_date,
                "created_date": order_date,
            }
        )
        orders[-1] |= {"client_number": f"c{client}", "product_type": f"p{n % 7}"}
        count, invoice_type, offset_days, amount = (overrides or {}).get(
            n, billing_patterns[client]
        )
        invoice_fields = (
            invoice_type,
            order_date + timedelta(offset_days),
            Decimal(amount),
        )
        invoices += [
            (str(n), str(invoice_num), *invoice_fields) for invoice_num in range(count)
        ]
    return write_tables(data_dir, sales_orders=orders, invoices=invoices)


def test_holdout_predictions_match_client_billing_patterns(spark, tmp_path):
    rand = Random(3).randrange
    billing_patterns = [
        (rand(4), f"kind_{rand(8)}", rand(-20, 300), rand(9_000)) for _ in range(150)
    ]
    data_dir = write_order_book(tmp_path, 3_750, billing_patterns)
    scored = assert_schema_and_unique_key(
        stored_schedule_scoring(spark, data_dir), FORECAST_SCHEMA, FORECAST_KEY
    )
    assert set(scored.sales_order_id) == {str(n) for n in range(3_000, 3_750)}
    for (_, count), order_rows in scored.groupby(["sales_order_id", "predicted_count"]):
        assert sorted(order_rows.invoice_sequence) == (list(range(1, count + 1)) or [0])
    unbilled = scored[scored.predicted_count == 0]
    assert len(unbilled) and unbilled.iloc[:, 3:].isna().all(axis=None)

    labelled = pandas.DataFrame(
        fetch_sql_records(data_dir, load_sql("invoice_training_table"))
    )
    joined = scored.merge(labelled[labelled.feature_set == "crm_erp"])
    assert (joined.predicted_type == joined.invoice_type).mean() >= 0.95
    days_since_start = (joined.predicted_date - date(2000, 1, 1)).map(
        lambda delta: delta.days
    )
    predictions = {
        "days_to_invoice": days_since_start - joined.sales_order_id.astype(int),
        "amount_abs": joined.predicted_amount.astype(float),
    }
    for label, predicted in predictions.items():
        actual = joined[label].astype(float)
        assert mae(predicted, actual) < 0.5 * mae(actual.median(), actual)


def test_saved_forecaster_matches_in_memory_predictions(
    spark, awkward_dir, tmp_path, output_dir, monkeypatch
):
    forecaster = ScheduleForecaster.fit(
        read_order_book(spark, awkward_dir), size=TINY_MODEL_SIZE
    )
    model_dir = str(tmp_path / "model")
    with publish(spark, model_dir) as output:
        forecaster.save(output.location)

    orders = read_stored_rows(awkward_dir, "sales_orders")
    cloned_order = orders[0] | {
        "sales_order_id": "twin",
        "opportunity_name": "new",
        "wbs_element": "new",
    }
    unseen_order = {
        "sales_order_id": "unseen",
        "client_number": "new",
        "product_type": "new",
    }
    scoring_dir = write_tables(
        tmp_path / "later", sales_orders=[*orders, cloned_order, unseen_order]
    )
    scoring_df = spark.read.parquet(f"{scoring_dir}/sales_orders.parquet")
    monkeypatch.delattr(ScheduleForecaster, "fit")
    output = run_schedule_scoring(spark, scoring_dir, output_dir, model_dir)
    scored = records(output.read("predicted_invoices"))
    assert_same_records(scored, records(forecaster.predict(scoring_df)))

    def get_schedule(order):
        return sorted(
            [*row.values()][1:]
            for row in scored
            if row[FORECAST_KEY[0]] == order[FORECAST_KEY[0]]
        )

    assert get_schedule(cloned_order) == get_schedule(orders[0]) and get_schedule(
        unseen_order
    )
    scoring_df.drop("client_number").write.parquet(
        str(tmp_path / "narrow" / "sales_orders.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="client_number is missing"):
        run_schedule_scoring(spark, str(tmp_path / "narrow"), output_dir, model_dir)


def test_missing_forecaster_raises_and_empty_input_yields_no_predictions(
    spark, empty_dir, output_dir
):
    with pytest.raises(MissingInputError, match="no schedule forecaster"):
        run_schedule_scoring(spark, empty_dir, output_dir, empty_dir)
    assert assert_schema_and_unique_key(
        stored_schedule_scoring(spark, empty_dir), FORECAST_SCHEMA, FORECAST_KEY
    ).empty
