"""Tests for ingest job outputs and restart behaviour. All captures are synthetic test data."""

from datetime import date
from pathlib import Path

import pytest

from cashcycle.plans.cleaning.datasets import run_cleaning
from cashcycle.plans.ingest import erp_load
from cashcycle.plans.ingest.crm_import import run_crm_import
from cashcycle.plans.ingest.erp_load import run_erp_load
from cashcycle.plans.ingest.folder_load import run_folder_load
from cashcycle.plans.ingest.lines import build_purchase_lines
from cashcycle.plans.ingest.reports import (
    extract_clearing_dates,
    extract_invoice_receipts,
    extract_line_fields,
    extract_purchase_orders,
    run_report_extract,
)
from cashcycle.plans.ingest.screens import find_pending_orders
from cashcycle.plans.ingest.tree_manifest import run_tree_manifest
from cashcycle.sources.book import read_order_book
from cashcycle.sources.crm_labels import CRM_LABELS
from cashcycle.sources.snapshots import MissingInputError
from cashcycle.sources.tables import read_table
from tests.support import make_df, records, write_tables

BILLING_REPORT = (
    "|Doc.no.|Ref. value|On|\n|900001|5.00|01.02.2024|\n|900001|7.00|01.02.2024|"
)
PURCHASE_HISTORY = """Purchase order history
|Sh. Text|MvT|Material Document|Document Date|Amount   |Trans./event type|
|-----------------------------------------------------------------------|
|GR      |101|1000001          |02.01.2024   |1,500.00 |1                |
|IR-L    |   |2000001          |05.01.2024   |1,500.00 |2                |
|IR-L    |   |2000001          |05.01.2024   |  200.00-|2                |
|IR-L    |   |2000002          |06.01.2024   |    1.00 |2                |
|*Tr./Ev. Invoice receipt| | | |1,301.00| |"""


def make_screen(capture_id, order_id, **overrides):
    defaults = {
        "client_number": "7",
        "so_date": "01.01.2024",
        "net_value": "1, 234.50 EUR",
    }
    key = {"capture_id": capture_id, "sales_order_id": order_id, "order_found": True}
    return key | defaults | overrides


def report(report_id, order_id, kind, text, key="900001"):
    columns = (
        "report_id",
        "sales_order_id",
        "report_kind",
        "lookup_key",
        "report_text",
    )
    return dict(zip(columns, (report_id, order_id, kind, key, text)))


def captures(input_dir, *extra_screens):
    order_ids = ("new", "old", "bad", "no screen")
    return write_tables(
        input_dir,
        order_screens=[
            make_screen(1, "new"),
            make_screen(2, "old"),
            make_screen(3, "gone", order_found=False),
            make_screen(4, "bad", client_number=" "),
            *extra_screens,
        ],
        document_flow=[
            (order_id, 1, "Final Invoice 900001 01.02.2024") for order_id in order_ids
        ],
        erp_reports=[
            *[
                report(i, order_id, "billing", BILLING_REPORT)
                for i, order_id in enumerate(order_ids)
            ],
            report(7, "new", "customer_items", "|Clearing|\n|09.02.2024|"),
            report(8, "new", "billing", "No items found", key="900002"),
        ],
        order_headers=[("old",)],
        sales_orders=[],
    )


def load_status(output):
    return {row[0]: tuple(row[1:]) for row in output.read("load_status").collect()}


def collect_sorted_column(df, column):
    return sorted(row[column] for row in records(df))


def test_erp_load_is_restartable_idempotent_and_incremental(
    spark, tmp_path, output_dir, monkeypatch
):
    first_input = captures(tmp_path / "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erp_load, "_load_status", lambda *_: 1 / 0)
        run_erp_load(spark, first_input, output_dir)
    with pytest.raises(MissingInputError):
        read_table(spark, output_dir, "sales_lines")

    expected = {
        "new": ("accepted", 1, 2, 0, 2),
        "old": ("already_loaded", 0, 0, 0, 0),
        "gone": ("missing", 0, 0, 0, 0),
        "bad": ("no_client", 0, 0, 0, 0),
    }
    for _ in range(2):
        output = run_erp_load(spark, first_input, output_dir)
        assert load_status(output) == expected
        assert collect_sorted_column(output.read("rejected_headers"), "reason") == [
            "no_client"
        ]
        assert collect_sorted_column(
            read_table(spark, output_dir, "sales_lines"), "amount"
        ) == ["5.00", "7.00"]
        assert collect_sorted_column(
            read_table(spark, output_dir, "rejected_reports"), "reason"
        ) == ["no_header"]

    second_input = captures(
        tmp_path / "second", make_screen(5, "bad"), make_screen(6, "gone")
    )
    output = run_erp_load(spark, second_input, output_dir)
    assert load_status(output) == expected | {"bad": ("accepted", 1, 2, 0, 0)}
    headers_df = read_table(spark, output_dir, "order_headers")
    assert collect_sorted_column(headers_df, "net_value") == ["1234.50 EUR"] * 2
    assert collect_sorted_column(
        read_table(spark, output_dir, "missing_orders"), "sales_order_id"
    ) == ["gone"]


def test_exports_without_a_header_are_quarantined_once(spark, tmp_path, output_dir):
    no_header_report = report(1, "1", "po_history", "|Material Document|\n|IR|")
    no_text_report = report(2, "1", "po_history", None)
    input_dir = write_tables(
        tmp_path, erp_reports=[no_header_report, no_header_report, no_text_report]
    )
    output = run_report_extract(spark, input_dir, output_dir, "po_history")
    assert collect_sorted_column(output.read("rejected_reports"), "reason") == [
        "no_header",
        "no_text",
    ]
    assert output.read("lines").isEmpty()


@pytest.mark.parametrize(
    ("centre", "paid"), [(None, "02.01.2024"), ("B", "03.01.2024")]
)
def test_vendor_clearing_date_requires_profit_centre(spark, centre, paid):
    ledger = (
        "|St|Profit Ctr|Clearing|\n|x| |01.01.2024|\n|x|A|02.01.2024|\n|x|B|03.01.2024|"
    )
    reports_df = make_df(spark, "erp_reports", [report(1, "1", "vendor_items", ledger)])
    assert collect_sorted_column(
        extract_clearing_dates(reports_df, centre), "clearing_date"
    ) == [paid]


def test_minimum_id_filters_only_smaller_numeric_ids(spark):
    requested_df = make_df(spark, "sap_so_num string", [("0099",), ("100",), ("K5",)])
    screens_df = make_df(spark, "order_screens", [])
    loaded_df = make_df(spark, "order_headers", [])
    pending_df = find_pending_orders(
        requested_df, screens_df, loaded_df, minimum_id=100
    )
    assert collect_sorted_column(pending_df, "sales_order_id") == ["100", "K5"]


def test_folder_load_ingests_directory_tree_from_disk(spark, tmp_path, output_dir):
    files = {
        "so-0 7+ñ/so_info.csv": ",client_number\r\n0,007\r\n",
        "so-0 7+ñ/sales_invoices/1-raw.csv": 'doc_no,ref_value,curr\n9,"1,5",EUR\n\n9,"cut\n9\n',
        "so-K2/purchase_orders/4/1-raw.csv": ",Unnamed: 0,mvt,amount,item\n0,0,101,3.00,1",
        "so-K2/sales_invoices/2-raw.csv": "",
        "so-K2/sales_invoices/3-raw.csv": "doc_no,on\r\n\r\n",
        "so-K2/notes.txt": "note",
    }
    for name, text in files.items():
        path = tmp_path / "the tree" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    output = run_folder_load(spark, str(tmp_path / "the tree"), output_dir)

    lines = output.read("invoice_lines").collect()
    assert {
        line.sales_order_id: (line.side, line.amount, line.other_fields)
        for line in lines
    } == {
        "0 7+ñ": ("sales", "1,5", {"curr": "EUR"}),
        "K2": ("purchase", "3.00", {"item": "1"}),
    }
    assert collect_sorted_column(output.read("order_headers"), "client_number") == [
        "007"
    ]
    rejected_df = output.read("rejected_lines").select("line_no", "reason")
    assert dict(rejected_df.collect()) == {3: "open_quote", 4: "wrong_field_count"}
    assert dict(output.read("skipped_files").collect()) == {
        "so-K2/sales_invoices/2-raw.csv": "empty",
        "so-K2/sales_invoices/3-raw.csv": "empty",
        "so-K2/notes.txt": "ignored",
    }


def test_crm_import_preserves_all_values(spark, tmp_path, output_dir):
    text = 'Descripción,Reference No.,Odd.Label\r\n" año € ""x"" \\\nend ",007,NA\r\n"",nan,\r\n'
    (tmp_path / "report.csv").write_bytes(text.encode("cp1252"))
    output = run_crm_import(spark, str(tmp_path / "report.csv"), output_dir)
    opportunities_df = output.read("opportunities")
    assert opportunities_df.columns == [
        "description",
        "reference_no",
        "Odd.Label",
        "row_no",
    ]
    assert opportunities_df.orderBy("row_no").collect() == [
        (' año € "x" \\\nend ', "007", "NA", 1),
        (None, "nan", None, 2),
    ]
    files = Path(output.path_of("opportunities")).glob("*.csv")
    assert "año €" in "".join(path.read_text(encoding="utf-8") for path in files)
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_crm_import_raises_on_missing_report(spark, tmp_path, output_dir):
    with pytest.raises(MissingInputError, match="no CRM report"):
        run_crm_import(spark, str(tmp_path / "report.csv"), output_dir)


def test_cleaning_job_consumes_ingest_outputs(spark, tmp_path, output_dir):
    erp_dir = str(tmp_path / "erp")
    crm_dir = str(tmp_path / "crm")
    values = {"sap_so_num": "new", "account_name": "Señal"}
    row = [values.get(column, "") for column in CRM_LABELS.values()]
    (tmp_path / "report.csv").write_text(
        f"{','.join(CRM_LABELS)}\n{','.join(row)}\n", "cp1252"
    )
    run_crm_import(spark, str(tmp_path / "report.csv"), crm_dir)
    for _ in range(2):
        run_erp_load(spark, captures(tmp_path / "captures"), erp_dir)

    run_cleaning(spark, [erp_dir, crm_dir], output_dir)
    orders_df, invoices_df = read_order_book(spark, output_dir)
    assert orders_df.select("net_value", "account_name").collect() == [
        (1234.5, "Señal")
    ]
    assert invoices_df.collect() == [
        ("new", "900001", "final_invoice", date(2024, 2, 1), 12, date(2024, 2, 9))
    ]


def test_receipts_use_first_reference_read_for_their_document(spark):
    reads = [
        ("12000001", "other"),
        ("2000001", " "),
        ("Doc 2000001", " R-1 "),
        ("2000001", "R-2"),
    ]
    rows = [
        report(1, "1", "po_history", PURCHASE_HISTORY, "450001")
        | {"receipt_reads": reads},
        report(2, "1", "po_items", "Order 450001\n|450001|\n|450001|", "450001")
        | {"supplier_text": "No. 12, supplier 7000123"},
        report(3, "1", "vendor_items", "|Clearing|Profit Ctr|\n|09.02.2024|P1|", "R-1"),
    ]
    reports_df = make_df(spark, "erp_reports", rows * 2)
    receipts_df = extract_invoice_receipts(reports_df).select(
        "line_no", "amount", "n_receipts"
    )
    assert sorted(receipts_df.collect()) == [
        (5, "1,500.00", 3),
        (6, "200.00-", 3),
        (7, "1.00", 3),
    ]
    assert extract_purchase_orders(reports_df).first()[-2:] == (2, "7000123")

    schema = "sales_order_id string, doc_number string, route string"
    lines_df = build_purchase_lines(
        reports_df, make_df(spark, schema, [("1", "450001", "purchasing")])
    )
    actual = lines_df.select(
        "line_no", "reference", "supplier_num", "clearing_date"
    ).collect()
    assert sorted(actual) == [
        (line_no, "R-1", "7000123", "09.02.2024") for line_no in (5, 6)
    ]


def test_line_tables_preserve_all_export_fields(spark, tmp_path, output_dir):
    text = "|Doc.no.|On|On|On 2|%|\n|900001|01.02.2024| Ñ 007 ||x|\n|Qty|Doc.no.|\n|3|900001|"
    first_fields = [
        ("doc_no", "900001"),
        ("on", "01.02.2024"),
        ("on_2", "Ñ 007"),
        ("on_2", None),
    ]
    first_fields = [*first_fields, ("", "x")]
    second_fields = [("qty", "3"), ("doc_no", "900001")]
    input_dir = write_tables(
        captures(tmp_path), erp_reports=[report(1, "new", "billing", text)] * 2
    )
    fields_df = extract_line_fields(read_table(spark, input_dir, "erp_reports"))
    assert [
        row[-2:] for row in sorted(fields_df.collect())
    ] == first_fields + second_fields

    output = run_erp_load(spark, input_dir, output_dir)
    sales_lines = sorted(output.read("sales_lines").collect())
    invoice_lines = sorted(output.read("invoice_lines").collect())
    assert [row.report_fields for row in sales_lines] == [first_fields, second_fields]
    assert [row.other_fields for row in invoice_lines] == [
        {"on_2": "Ñ 007", "": "x"},
        {"qty": "3"},
    ]
    assert "report_fields" in output.read("purchase_lines").columns


def test_hidden_files_are_listed_and_loaded(spark, tmp_path, output_dir, written_plans):
    files = {
        "so-1/sales_invoices/_8-raw.csv": ("doc_no\n8\n", "loaded"),
        "so-1/sales_invoices/.7 %41+-raw.csv": ("doc_no\n7\n7,é\n", "partial"),
        "so-1/purchase_orders/_4/.x/1-raw.csv": ("material_document\n4", "loaded"),
        "so-1/so_info.csv": ('client_number\n"cut', "rejected"),
        "so-2/_old/so_info.csv": ("client_number\n9\n", "ignored"),
        "so-3/sales_invoices/9-raw.csv": ("", "empty"),
        "so-4/purchase_orders/scan.gz": ("not packed", "ignored"),
        "_notes.txt": ("", "ignored"),
    }
    root_dir = tmp_path / "a 100% tree"
    for name, (text, _) in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_text(text)
    loaded_df = run_folder_load(spark, str(root_dir), output_dir).read("invoice_lines")
    assert sorted(row.doc_no for row in loaded_df.collect()) == ["4", "7", "8"]
    plans = "".join(written_plans)
    assert plans.count("MapInArrow read_files") == 1 and "LocalTableScan" not in plans

    output = run_tree_manifest(spark, str(root_dir), str(tmp_path / "manifest"))
    manifest = output.read("manifest").collect()
    assert {row.file_path: (row.n_bytes, row.status) for row in manifest} == {
        name: (len(text.encode()), status) for name, (text, status) in files.items()
    }
    is_empty_by_order = {row.sales_order_id: row.order_is_empty for row in manifest}
    assert is_empty_by_order == {
        "1": False,
        "2": True,
        "3": False,
        "4": False,
        None: None,
    }
    report = output.read_report()
    assert (report["n_empty_orders"], report["empty_share"]) == (1, 0.25)
    assert (
        sum(stats["n_lines"] for stats in report["files"].values()) == loaded_df.count()
    )
