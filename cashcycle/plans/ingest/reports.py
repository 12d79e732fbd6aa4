"""Parse the five kinds of ERP list exports into invoice lines, receipts, payments and suppliers.

Each export is parsed within its own row before any shuffle, so only the required cells are sent
over the network. Exports that were delivered twice are deduplicated afterwards.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from cashcycle.functions.arrays import evaluate_once
from cashcycle.functions.dates import DOTTED_DATE
from cashcycle.functions.pipe_tables import PipeTable, TableLine, column_names
from cashcycle.functions.text import extract_document_number, null_if_empty, trimmed
from cashcycle.runtime import create_scratch_dir
from cashcycle.sources.schemas import ORDER_ID
from cashcycle.sources.snapshots import Snapshot, publish
from cashcycle.sources.tables import read_table

BILLING = "billing"
PO_ITEMS = "po_items"
PO_HISTORY = "po_history"
CUSTOMER_ITEMS = "customer_items"
VENDOR_ITEMS = "vendor_items"

# Column labels that identify the header row for each report kind.
TABLES = {
    BILLING: PipeTable(("Doc.no.",)),
    PO_HISTORY: PipeTable(("Material Document", "Trans./event type")),
    CUSTOMER_ITEMS: PipeTable(("Clearing",)),
    VENDOR_ITEMS: PipeTable(("Clearing", "Profit Ctr")),
}

# Report kinds that contain invoice lines. A ledger without a table is just an empty result.
LINE_KINDS = (BILLING, PO_HISTORY)

# Maps source labels to output column names for each of these report kinds.
NAMED_COLUMNS = {
    BILLING: {"doc_no": "doc_no", "ref_value": "amount", "on": "doc_date"},
    PO_HISTORY: {
        label: label for label in ("material_document", "document_date", "amount")
    },
}
FIELDS_COLUMN = "report_fields"


def filter_by_kind(reports: DataFrame, *kinds: str) -> DataFrame:
    """Filter reports to the given kinds."""
    return reports.filter(col("report_kind").isin(*kinds))


def billing_lines(with_fields: bool = False) -> Column:
    """Return a billing export as an array of (``line_no``, ``doc_no``, ``amount``, ``doc_date``).

    Cell values remain raw strings. ``with_fields`` adds all named cells as ``report_fields``.
    """
    columns = NAMED_COLUMNS[BILLING]
    return TABLES[BILLING].read(
        col("report_text"),
        list(columns),
        lambda line: when(line.fits_header, _line_struct(line, columns, with_fields)),
    )


def invoice_receipts(with_fields: bool = False) -> Column:
    """Return a purchase history's invoice receipts, excluding goods receipts and subtotals."""
    columns = NAMED_COLUMNS[PO_HISTORY]

    def parse_receipt(line: TableLine) -> Column:
        is_invoice = upper(line.cell(0)).startswith("IR")
        return when(
            line.fits_header & is_invoice, _line_struct(line, columns, with_fields)
        )

    return TABLES[PO_HISTORY].read(col("report_text"), list(columns), parse_receipt)


def first_clearing_date(kind: str, profit_centre: str | None = None) -> Column:
    """Return the first payment date in a customer or vendor ledger as text, ignoring subtotals.

    Vendor items must match ``profit_centre`` if given, or otherwise have a non-empty profit centre.
    """

    def parse_clearing_date(line: TableLine) -> Column:
        is_valid = line.under("Clearing").rlike(rf"^{DOTTED_DATE}\z") & ~line.cell(
            0
        ).startswith("*")
        if kind == VENDOR_ITEMS:
            centre = line.under("Profit Ctr")
            is_valid &= ~line.cell(1).startswith("*")
            is_valid &= centre == profit_centre if profit_centre else centre != ""
        return when(is_valid, line.under("Clearing"))

    ledger = TABLES[kind]
    return get(
        ledger.read(col("report_text"), ledger.markers, parse_clearing_date, trimmed), 0
    )


def extract_billing_lines(reports: DataFrame) -> DataFrame:
    """Return one row per line of each billing export."""
    lines = inline(billing_lines())
    return (
        filter_by_kind(reports, BILLING)
        .select("report_id", ORDER_ID, "lookup_key", lines)
        .distinct()
    )


def extract_invoice_receipts(reports: DataFrame) -> DataFrame:
    """Return one row per purchase history invoice receipt, with the export's ``n_receipts``."""

    def with_receipt_count(receipts: Column) -> Column:
        count = size(receipts).cast("long")
        return transform(
            receipts, lambda receipt: receipt.withField("n_receipts", count)
        )

    receipts = inline(evaluate_once(invoice_receipts(), with_receipt_count))
    po_number = col("lookup_key").alias("po_number")
    histories = filter_by_kind(reports, PO_HISTORY)
    return histories.select(
        "report_id", ORDER_ID, po_number, "item_no", receipts
    ).distinct()


def extract_line_fields(reports: DataFrame) -> DataFrame:
    """Explode billing lines and invoice receipts into one row per cell, regardless of layout."""
    parsers = {BILLING: billing_lines, PO_HISTORY: invoice_receipts}

    def parse_lines(kind: str) -> Column:
        mapped_columns = NAMED_COLUMNS[kind].values()
        return transform(
            parsers[kind](with_fields=True),
            lambda line: line.dropFields(*mapped_columns),
        )

    id_columns = ["report_id", "report_kind", ORDER_ID]
    lines = filter_by_kind(reports, *LINE_KINDS).select(
        *id_columns, inline(_value_by_kind(LINE_KINDS, parse_lines))
    )
    cells = lines.distinct().select(
        "*", posexplode(FIELDS_COLUMN).alias("position", "field")
    )
    position = (col("position") + 1).alias("column_position")
    return cells.select(
        "report_id", "line_no", position, "report_kind", ORDER_ID, "field.*"
    )


def extract_clearing_dates(
    reports: DataFrame, profit_centre: str | None = None
) -> DataFrame:
    """Return one row per ledger export with its ``clearing_date``, or null if it has none."""
    kinds = (CUSTOMER_ITEMS, VENDOR_ITEMS)
    clearing_date = _value_by_kind(
        kinds, lambda kind: first_clearing_date(kind, profit_centre)
    )
    output_columns = [
        "report_id",
        "report_kind",
        ORDER_ID,
        "lookup_key",
        clearing_date.alias("clearing_date"),
    ]
    return filter_by_kind(reports, *kinds).select(*output_columns).distinct()


def extract_purchase_orders(reports: DataFrame) -> DataFrame:
    """Item count and supplier per purchase order list.

    The order's number stands once in the title of the list and once per item.
    """
    text_without_number = replace("report_text", "lookup_key")
    removed_bytes = octet_length("report_text") - octet_length(text_without_number)
    n_occurrences = try_divide(removed_bytes, octet_length("lookup_key")).cast("int")
    return (
        filter_by_kind(reports, PO_ITEMS)
        .select(
            "report_id",
            ORDER_ID,
            col("lookup_key").alias("po_number"),
            greatest(n_occurrences - 1, lit(0)).alias("n_items"),
            extract_document_number("supplier_text").alias("supplier_num"),
        )
        .distinct()
    )


def count_header_columns(reports: DataFrame) -> DataFrame:
    """Count exports by kind, column position and column name, using each export's last header."""
    header = _value_by_kind(
        LINE_KINDS, lambda kind: TABLES[kind].last_header(col("report_text"))
    )
    layouts = (
        filter_by_kind(reports, *LINE_KINDS)
        .groupBy("report_kind", header.alias("header"))
        .agg(count_distinct("report_id").alias("n_reports"))
    )
    names = posexplode(column_names(col("header"))).alias("position", "column_name")
    return (
        layouts.select("report_kind", "n_reports", names)
        .groupBy(
            "report_kind", (col("position") + 1).alias("column_position"), "column_name"
        )
        .agg(F.sum("n_reports").alias("n_reports"))
    )


def find_unparseable_reports(reports: DataFrame) -> DataFrame:
    """Return billing and purchase history exports that cannot be parsed, with the ``reason``."""
    text = col("report_text")
    return (
        filter_by_kind(reports, *LINE_KINDS)
        .filter(~_value_by_kind(LINE_KINDS, lambda kind: TABLES[kind].has_header(text)))
        .select("report_id", "report_kind", ORDER_ID, "lookup_key", "item_no", text)
        .distinct()
        .withColumn("reason", when(text.isNull(), "no_text").otherwise("no_header"))
    )


def run_report_extract(
    spark: SparkSession, input_dir: str, output_dir: str, kind: str
) -> Snapshot:
    """Publish ``lines`` and ``rejected_reports`` for billing or purchase history exports."""
    extract = {BILLING: extract_billing_lines, PO_HISTORY: extract_invoice_receipts}[
        kind
    ]
    reports = filter_by_kind(read_table(spark, input_dir, "erp_reports"), kind)
    tables = {
        "lines": extract(reports),
        "rejected_reports": find_unparseable_reports(reports),
    }
    with publish(spark, output_dir) as output:
        output.write_all(tables)
    return output


def billing_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales invoice lines from all billing exports."""
    lines = run_report_extract(
        spark, data_dir, create_scratch_dir(spark), BILLING
    ).read("lines")
    return lines.select(
        "report_id", "line_no", ORDER_ID, "lookup_key", "doc_no", "amount", "doc_date"
    )


def po_history_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice receipts from all purchase history exports."""
    lines = run_report_extract(
        spark, data_dir, create_scratch_dir(spark), PO_HISTORY
    ).read("lines")
    return lines.select(
        "report_id",
        "line_no",
        ORDER_ID,
        "po_number",
        "item_no",
        "material_document",
        "document_date",
        "amount",
        "n_receipts",
    )


def report_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fields of the billing and purchase history exports, with unique column names."""
    return extract_line_fields(read_table(spark, data_dir, "erp_reports"))


def clearing_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment date from each customer and vendor ledger export."""
    return extract_clearing_dates(read_table(spark, data_dir, "erp_reports"))


def purchase_order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item count and supplier of each exported purchase order."""
    return extract_purchase_orders(read_table(spark, data_dir, "erp_reports"))


def report_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the column layouts of the billing and purchase history exports."""
    return count_header_columns(read_table(spark, data_dir, "erp_reports"))


def _line_struct(line: TableLine, columns: dict[str, str], with_fields: bool) -> Column:
    values = [
        null_if_empty(line.under(label)).alias(name) for label, name in columns.items()
    ]
    if with_fields:
        values.append(line.fields().alias(FIELDS_COLUMN))
    return struct(line.line_no.alias("line_no"), *values)


def _value_by_kind(
    kinds: tuple[str, ...], build_expr: Callable[[str], Column]
) -> Column:
    return coalesce(
        *[when(col("report_kind") == kind, build_expr(kind)) for kind in kinds]
    )
