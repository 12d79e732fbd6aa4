"""Test column functions on individual values. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, element_at, when

from cashcycle.functions import bins, dates, money
from cashcycle.functions.blending import THREE_REGIME_BLEND, TWO_STAGE_BLEND, sharpen
from cashcycle.functions.csv_text import csv_fields
from cashcycle.functions.documents import PURCHASE_DOCUMENT_PHRASES, document_type
from cashcycle.functions.pipe_tables import PipeTable, column_names
from cashcycle.functions.schedules import rounded_count
from cashcycle.functions.text import without_accents
from cashcycle.session import temporary_setting
from tests.support import evaluate_column_function, make_df

MARCH_21 = date(2025, 3, 21)
MARCH_5 = date(2024, 3, 5)

TEXT_CASES = {
    dates.repair_date: {
        "21.03.2025": MARCH_21,
        "x21.03.2025 1": MARCH_21,
        "2103 2025": MARCH_21,
        "21.03.25": MARCH_21,
        "21.03.2025\n": MARCH_21,
        "99.99.2025 21.03.2025": None,
        "2103": None,
        "31.02.2024": None,
        "31.12.9999": None,
        "٢١.٠٣.٢٠٢٥": None,
        None: None,
    },
    dates.parse_mixed_date: {
        "2024-03-05": MARCH_5,
        "05/03/2024": MARCH_5,
        "5.3.24 12:00": MARCH_5,
        "45000": date(2023, 3, 15),
        "45000.99": date(2023, 3, 15),
        "03/25/2024": None,
        "19999": None,
        "80000": None,
        None: None,
    },
    money.ledger_amount: {
        "1,234.50-": Decimal("-1234.50"),
        " 7 ": Decimal(7),
        "": Decimal(0),
        None: Decimal(0),
        "1.234": None,
        "1O0": None,
    },
    money.accounting_amount: {
        "(1,234.56)": -1234.56,
        "12,5 EUR": 12.5,
        "1.234,56": 1.23456,
        "nan": None,
        "3E60": None,
    },
    money.ocr_amount: {"1,234_56 EUR": 1234.56, "12,5": 125.0, "5 eur": None},
    money.net_value: {
        "1234.56 EUR": 1234.56,
        "1234_56 EUR": 56.0,
        "1,2_5": 12.5,
        "99 USD": None,
    },
    money.net_value_retired: {
        "1234_56 EUR": 1234.56,
        "1234 56 EUR": 1234.56,
        "12": None,
    },
    without_accents: {
        "ESPAÑA": "ESPANA",
        "Ñ": "N",
        "ﬁ Ｄ ²": "fi D 2",
        "Ø": "Ø",
        None: None,
    },
    document_type: {
        "Cancel. Partial Inv.": "cancelled_partial_invoice",
        "partial invoice of the FINAL INVOICE": "final_invoice",
        "final  invoice": "unknown",
    },
    csv_fields: {
        "a,,b,": ["a", "", "b", ""],
        '"1,5","say ""hi""",""': ["1,5", 'say "hi"', ""],
        'back\\,"slash\\"': ["back\\", "slash\\"],
        'in"side,quo"tes': ['in"side', 'quo"tes'],
    },
    column_names: {
        "|Doc.no. |On| On |%|ON|#|": ["doc_no", "on", "on_2", "", "on_3", "_2"]
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions_return_expected_values(spark, function):
    assert (
        evaluate_column_function(spark, function, TEXT_CASES[function])
        == TEXT_CASES[function]
    )


def test_parse_mixed_date_supports_month_first_format(spark):
    cases = {"3/5/24": MARCH_5, "2024-03-05": MARCH_5, "21/03/2025": None}
    actual = evaluate_column_function(
        spark, lambda text: dates.parse_mixed_date(text, month_first=True), cases
    )
    assert actual == cases


def test_document_type_matches_purchase_phrases(spark):
    cases = {
        "Credit Memo 4": "credit_memo",
        "Subsequent debit": "subsequent_debit",
        "": "unknown",
    }
    actual = evaluate_column_function(
        spark, lambda text: document_type(text, PURCHASE_DOCUMENT_PHRASES), cases
    )
    assert actual == cases


def test_bin_upper_bounds_are_inclusive(spark):
    cases = {0: "fast", 7: "fast", 8: "medium", 45: "medium", 46: "long", None: None}
    assert (
        evaluate_column_function(
            spark, lambda _: bins.DELAY_REGIME.label("value"), cases, "int"
        )
        == cases
    )


def test_bins_reject_mismatched_label_count():
    with pytest.raises(ValueError):
        bins.Bins((1, 2), ("low", "high"))


def test_counts_round_half_to_even_and_clamp_to_schedule_bounds(spark):
    cases = {0.5: 0, 2.5: 2, 3.5: 4, 11.0: 8, -2.0: 0, 1e300: 8, None: None}
    assert evaluate_column_function(spark, rounded_count, cases, "double") == cases


def test_whole_cent_amounts_sum_exactly(spark):
    amounts_df = make_df(spark, "value double", [(0.1,), (0.2,), (-0.3,)])
    assert amounts_df.agg(
        *map(F.sum, money.split_money_residual(col("value")))
    ).first() == (0, 0)


def test_utc_date_ignores_session_time_zone(spark):
    late_evening_df = make_df(
        spark, "at timestamp", [(datetime(2026, 1, 1, 23, 30, tzinfo=UTC),)]
    )
    with temporary_setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        assert late_evening_df.select(dates.utc_date("at")).first()[0] == date(
            2026, 1, 1
        )


def test_temperature_sharpens_gate_probabilities(spark):
    schema = "gate_fast double, p_fast double, p_medium double, p_long double"
    gates_df = make_df(spark, schema, [(0.8, 0.5, 0.25, 0.25)])
    assert gates_df.select(*TWO_STAGE_BLEND.weights(0.5)).first() == pytest.approx(
        (16 / 17, 1 / 17)
    )
    assert gates_df.select(*THREE_REGIME_BLEND.weights(0.5)).first() == pytest.approx(
        (2 / 3, 1 / 6, 1 / 6)
    )
    with pytest.raises(ValueError):
        sharpen([col("p_fast")], 0)


def test_pipe_table_uses_most_recent_header(spark):
    text = (
        "|early|1|\r\n|Id|Value|\r\n|a|1|\r\nnoise\r\n  |Value|Id|\r\n|2|b|\r\n|short|"
    )

    def parse_table(column):
        return PipeTable(("Id",)).read(
            column,
            ["id", "value"],
            lambda line: when(
                line.fits_header,
                concat(line.line_no, line.under("id"), line.under("value")),
            ),
        )

    cases = {text: ["3a1", "6b2"], "|Id|": [], "no table": [], None: []}
    assert evaluate_column_function(spark, parse_table, cases) == cases


def test_long_inputs_are_parsed_without_truncation(spark):
    report = "|Id|\n" + "|x|\n" * 200_000 + "|last|"
    actual = evaluate_column_function(
        spark,
        lambda text: element_at(
            PipeTable(("Id",)).read(text, [], lambda line: line.cell(0)), -1
        ),
        [report],
    )
    assert actual[report] == "last"
    csv_line = '"' + 'a,""' * 100_000 + '",end'
    assert evaluate_column_function(spark, csv_fields, [csv_line])[csv_line] == [
        'a,"' * 100_000,
        "end",
    ]
