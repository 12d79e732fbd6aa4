"""Test features against hand-computed values and approximations against their error bounds."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import struct

from cashcycle.plans.book.estimates import (
    QUANTILES,
    approx_delay_quantiles,
    approx_running_distinct,
)
from cashcycle.plans.cleaning.crm_columns import approx_dominant_columns
from cashcycle.plans.features.cash import with_cash_semantics
from cashcycle.plans.features.cyclic_dates import (
    rebuild_dates,
    with_cyclic_dates,
    with_rebuilt_dates,
)
from cashcycle.plans.features.incoterms import with_incoterms
from cashcycle.plans.features.invoice_history import (
    daily_client_states,
    invoice_histories,
)
from cashcycle.plans.features.order_history import (
    with_point_in_time_payments,
    with_order_history,
)
from cashcycle.plans.features.terms import payment_due_dates, with_payment_terms
from cashcycle.sources.book import OrderBook, read_order_book
from cashcycle.sql import load_sql
from tests.support import (
    make_df,
    get_physical_plan,
    records,
    fetch_sql_records,
    write_tables,
)


def test_parses_payment_term_codes(spark):
    expected = {
        "3E60": ("3E", None, 60, "031_060_days"),
        "3205": ("32", None, 5, "001_015_days"),
        "32 6": ("32", None, 6, "001_015_days"),
        "313": ("31", None, 3, "001_015_days"),
        "32-C": ("32", "C", None, "unknown"),
        "do60": ("DO", None, 60, "031_060_days"),
        "0000": ("00", None, 0, "immediate"),
        "Z400": ("Z", None, None, "unknown"),
        "nan": (None, None, None, "unknown"),
    }
    orders_df = make_df(
        spark, "terms_of_payment string", [(code,) for code in expected]
    )
    columns = ["terms_family", "terms_suffix_letter", "terms_days", "terms_bucket"]
    actual_df = with_payment_terms(orders_df).select(
        "terms_of_payment", struct(*columns)
    )
    assert dict(actual_df.collect()) == expected


def test_parses_incoterms(spark):
    expected = {
        "DAP España": ("DAP", "SPAIN", True),
        "DDP Destino": ("DDP", "DESTINATION", False),
        "xx cif, Valencia": ("CIF", "VALENCIA", True),
        "ＣＩＦ Straße": ("CIF", "STRASSE", False),
        "FCAMADRID": ("FCA", "FCAMADRID", False),
        "ZZZ Paris": (None, "PARIS", False),
        "EXW": ("EXW", None, None),
    }
    orders_df = make_df(spark, "incoterms string", [(text,) for text in expected])
    features = struct(
        "incoterm_code", "incoterm_location_normalized", "incoterm_is_domestic"
    )
    assert (
        dict(with_incoterms(orders_df).select("incoterms", features).collect())
        == expected
    )
    domestic_df = with_incoterms(orders_df, home_places=["PARIS"]).filter(
        "incoterm_is_domestic"
    )
    assert [row.incoterms for row in domestic_df.collect()] == ["ZZZ Paris"]


def test_with_rebuilt_dates_uses_parts_with_text_fallback(spark):
    date_rows = [(date(2024, 2, 29),), (date(1900, 1, 1),), (None,)]
    parts_df = with_cyclic_dates(make_df(spark, "due date", date_rows), ["due"]).drop(
        "due"
    )
    assert with_rebuilt_dates(parts_df, ["due"]).select("due").collect() == date_rows

    schema = "due string, due_day int, due_month int, due_year int"
    invalid_parts_df = make_df(
        spark, schema, [("05/03/2024", 31, 2, 2024), ("05/03/2024", 1, 1, 9999)]
    )
    assert {
        row.due for row in with_rebuilt_dates(invalid_parts_df, ["due"]).collect()
    } == {date(2024, 3, 5)}


@pytest.fixture
def one_client(spark):
    order_dates = {
        "A": date(2024, 1, 10),
        "B": date(2024, 2, 1),
        "C": date(2024, 2, 2),
        "D": None,
    }
    invoices = [
        ("A", "1", None, date(2024, 1, 10), Decimal(100), date(2024, 1, 20)),
        ("A", "2", None, date(2024, 1, 10), Decimal(300), None),
        ("B", "3", None, date(2024, 2, 1), Decimal(200), date(2024, 3, 2)),
        ("B", "4", None, None, Decimal(999), None),
    ]
    orders = [
        (order_id, "client", order_date) for order_id, order_date in order_dates.items()
    ]
    return OrderBook(
        make_df(spark, "sales_orders", orders), make_df(spark, "invoices", invoices)
    )


def test_history_excludes_same_day_and_undated_invoices(one_client):
    metrics = [
        "n_rows",
        "n_orders",
        "amount_mean",
        "delay_count",
        "delay_mean",
        "cleared_mean",
    ]
    features = struct(*[f"hist_client_{metric}" for metric in metrics])
    assert dict(
        with_order_history(one_client).select("sales_order_id", features).collect()
    ) == {
        "A": (0, 0, None, 0, None, None),
        "B": (2, 1, 200, 1, 10, 1 / 2),
        "C": (3, 2, 200, 2, 20, 2 / 3),
        "D": (0, 0, None, 0, None, None),
    }


def test_point_in_time_history_excludes_future_payments(one_client):
    order = (
        with_point_in_time_payments(one_client).filter("sales_order_id = 'C'").first()
    )
    assert (order.n_prior, order.n_paid) == (3, 1)
    assert (order.delay_mean, order.unpaid_abs_amount) == (10, 500)


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_dir):
    delays_sql = f"""SELECT terms_key, list(delay ORDER BY delay) AS delays
        FROM ({load_sql("invoice_facts")}) WHERE delay >= 0 GROUP BY terms_key"""
    exact = {
        row["terms_key"]: row["delays"]
        for row in fetch_sql_records(medium_dir, delays_sql)
    }
    estimates = records(approx_delay_quantiles(spark, medium_dir))
    assert len(estimates) == len(exact)
    for estimate in estimates:
        sorted_delays = exact[estimate["terms_key"]]
        n = len(sorted_delays)
        assert estimate["n_invoices"] == n
        for name, quantile in QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert estimate[name] in sorted_delays[max(min_rank, 1) - 1 : max_rank]


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    running_counts_sql = f"""WITH facts AS (
            SELECT *, date_trunc('month', invoice_date)::DATE AS m
            FROM ({load_sql("invoice_facts")})
        )
        SELECT k.terms_key, k.m, count(*) AS n_rows,
            count(DISTINCT sales_order_id) AS approx_orders,
            count(DISTINCT invoice_num) AS approx_invoices
        FROM (SELECT DISTINCT terms_key, m FROM facts) k
        JOIN facts f ON f.terms_key = k.terms_key AND f.m <= k.m
        GROUP BY ALL"""
    exact = {
        (row["terms_key"], row["m"]): row
        for row in fetch_sql_records(medium_dir, running_counts_sql)
    }
    estimates = records(approx_running_distinct(spark, medium_dir))
    assert len(estimates) == len(exact)
    for estimate in estimates:
        expected = exact[estimate["terms_key"], estimate["invoice_month"]]
        assert estimate["n_rows"] == expected["n_rows"]
        for name in ("approx_orders", "approx_invoices"):
            assert estimate[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_approx_top_shares_are_within_one_percentage_point(spark, medium_dir):
    profile = fetch_sql_records(medium_dir, load_sql("crm_column_profile"))
    estimates = records(approx_dominant_columns(spark, medium_dir))
    assert {
        row["column_name"]: row["approx_top_share"] for row in estimates
    } == pytest.approx(
        {row["column_name"]: row["top_share"] for row in profile}, abs=0.01
    )


def test_invoice_is_late_only_if_paid_after_due_date(spark, tmp_path):
    invoice_date = date(2024, 1, 31)
    due_date = date(2024, 3, 1)
    clearing_dates = {"a": due_date, "b": date(2024, 3, 2), "c": None}
    invoices = [
        ("1", number, None, invoice_date, Decimal(1), day)
        for number, day in clearing_dates.items()
    ]
    invoices.append(("no order", "d", None, invoice_date, Decimal(1), due_date))
    order = ("1", "7", date(2024, 2, 1), None, "4E30")
    input_dir = write_tables(tmp_path, sales_orders=[order], invoices=invoices)
    columns = ["invoice_num", "due_date", "is_late", "so_to_invoice"]
    assert sorted(payment_due_dates(spark, input_dir).select(columns).collect()) == [
        ("a", due_date, False, -1),
        ("b", due_date, True, -1),
        ("c", due_date, None, -1),
        ("d", None, None, None),
    ]


def test_purchase_invoice_amounts_are_negated(spark):
    cases = [
        ("po_invoice", 100, -100),
        ("PO invoice", -40, 40),
        ("final_invoice", -25, -25),
    ]
    cases += [("cancelled_downpayment_invoice", 5, None), (None, 5, None)]
    invoices_df = make_df(spark, "invoice_type string, amount int, expected int", cases)
    for row in with_cash_semantics(invoices_df).collect():
        assert row.company_signed == row.expected


def test_history_means_preserve_precision_for_large_amounts(spark):
    amounts = [
        Decimal("1000000000000000.01"),
        Decimal("-1000000000000000.00"),
        Decimal(1),
    ]
    invoices = [
        ("1", str(month), "final_invoice", date(2024, month, 1), amount)
        for month, amount in enumerate(amounts, 1)
    ]
    order = {"sales_order_id": "1", "so_date": date(2024, 2, 9), "amount": 1e200}
    book = OrderBook(
        make_df(spark, "sales_orders", [order]), make_df(spark, "invoices", invoices)
    )
    actual = with_order_history(book).first()
    assert actual.hist_client_amount_mean == actual.hist_terms_cash_mean == 0.005
    assert (
        actual.hist_client_order_amount_mean,
        actual.hist_client_order_amount_count,
    ) == (1e200, 2)


@pytest.mark.parametrize("history", [daily_client_states, invoice_histories])
def test_history_scans_invoices_and_orders_once(
    spark, small_dir, written_plans, history
):
    plans = get_physical_plan(history(read_order_book(spark, small_dir))) + "".join(
        written_plans
    )
    assert plans.count("sales_orders.parquet") == plans.count("invoices.parquet") == 1


def test_rebuild_dates_uses_parts_with_text_fallback(spark, tmp_path):
    headers = [
        ("a", None, "21.03.25", None, None, None, "x31.02.20241"),
        ("b", None, "2103 2025"),
    ]
    crm_row = dict(
        row_no=1, created_date="5/3/2024", close_date="45000", bid_validity="5/3/2024"
    )
    input_dir = write_tables(tmp_path, order_headers=headers, opportunities=[crm_row])
    assert sorted(map(tuple, rebuild_dates(spark, input_dir).collect())) == [
        ("1", "bid_submission_date", None, None, None, None, "none"),
        ("1", "bid_validity", None, None, None, date(2024, 3, 5), "text"),
        ("1", "close_date", None, None, None, date(2023, 3, 15), "text"),
        ("1", "created_date", 5, 3, 2024, date(2024, 3, 5), "parts"),
        ("a", "req_deliv_date", 31, 2, 2024, None, "none"),
        ("a", "so_date", 21, 3, 25, date(2025, 3, 21), "text"),
        ("b", "req_deliv_date", None, None, None, None, "none"),
        ("b", "so_date", 21, 3, 2025, date(2025, 3, 21), "parts"),
    ]
