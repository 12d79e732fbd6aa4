"""Build sales and purchase invoice lines from an order's documents and list exports.

A list may have been exported several times. Only the latest export is used, even if it cannot be
parsed. Lines stay nested in arrays through as many joins as possible before being exploded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    format_string,
    get,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from cashcycle.functions.arrays import evaluate_once, index_of
from cashcycle.functions.text import extract_document_number, is_blank, trimmed
from cashcycle.operators.joins import last_per_key, salted_lookup_join
from cashcycle.operators.reshaping import union_all
from cashcycle.plans.ingest import reports as exports
from cashcycle.plans.ingest.document_flow import (
    DOCUMENT_KEY,
    PURCHASING_ROUTE,
    SALES_ROUTE,
    extract_documents,
)
from cashcycle.runtime import materialize
from cashcycle.sources.schemas import ORDER_ID, SCHEMAS
from cashcycle.sources.tables import read_tables


def build_sales_lines(
    reports: DataFrame, documents: DataFrame, with_fields: bool = False
) -> DataFrame:
    """Return the billing lines of each sales document, with its type and payment date."""
    billing_exports = _latest_export_values(
        reports, exports.BILLING, lines=exports.billing_lines(with_fields)
    )
    payments = _payment_dates(reports, exports.CUSTOMER_ITEMS)
    invoices = documents.filter(col("route") == SALES_ROUTE).select(
        *DOCUMENT_KEY, "doc_type"
    )
    output_columns = [
        "line_no",
        "doc_type",
        "doc_no",
        "amount",
        "doc_date",
        "clearing_date",
    ]
    return (
        billing_exports.join(invoices, DOCUMENT_KEY)
        .join(payments, DOCUMENT_KEY, "left")
        .select(*DOCUMENT_KEY, "doc_type", "clearing_date", inline("lines"))
        .select(*DOCUMENT_KEY, *output_columns, *[exports.FIELDS_COLUMN] * with_fields)
    )


def build_purchase_lines(
    reports: DataFrame, documents: DataFrame, with_fields: bool = False
) -> DataFrame:
    """Return invoice receipts that have a vendor reference, with supplier and payment date."""
    suppliers = _latest_export_values(
        reports, exports.PO_ITEMS, supplier_num=extract_document_number("supplier_text")
    )
    purchase_orders = (
        documents.filter(col("route") == PURCHASING_ROUTE)
        .join(suppliers, DOCUMENT_KEY, "left")
        .select(*DOCUMENT_KEY, "supplier_num")
    )
    referenced_receipts = _receipts_with_vendor_reference(
        exports.invoice_receipts(with_fields)
    )
    items = materialize(
        _latest_export_values(
            reports, exports.PO_HISTORY, "item_no", receipts=referenced_receipts
        )
    )
    receipts = salted_lookup_join(
        items, purchase_orders, DOCUMENT_KEY, ["item_no"], "inner"
    ).select(
        "report_id",
        ORDER_ID,
        col("doc_number").alias("po_number"),
        "item_no",
        "supplier_num",
        inline("receipts"),
    )
    payments = _payment_dates(reports, exports.VENDOR_ITEMS)
    payments = payments.withColumnRenamed("doc_number", "reference")
    join_keys = [ORDER_ID, "reference"]
    references = items.select(ORDER_ID, inline("receipts"))
    purchase_lines = salted_lookup_join(
        receipts, payments, join_keys, ["report_id", "line_no"], keys_from=references
    )
    return purchase_lines.select(
        "report_id",
        "line_no",
        ORDER_ID,
        "po_number",
        "item_no",
        "material_document",
        "document_date",
        "amount",
        "reference",
        "supplier_num",
        "clearing_date",
        *[exports.FIELDS_COLUMN] * with_fields,
    )


def as_invoice_lines(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union sales and purchase lines into the cleaning job's input schema.

    File names follow the order folder layout. Unmapped cells go into the ``other_fields`` map.
    """
    sales_file = format_string("sales_invoices/%s-raw.csv", "doc_number")
    purchase_file = format_string(
        "purchase_orders/%s/%s-raw.csv", "po_number", "item_no"
    )
    sales = sales.withColumn("other_fields", _other_fields(exports.BILLING))
    purchases = purchases.withColumn("other_fields", _other_fields(exports.PO_HISTORY))
    purchases = purchases.withColumnsRenamed(
        {"material_document": "doc_no", "document_date": "doc_date"}
    )
    lines = union_all(
        [
            sales.withColumns({"file_name": sales_file, "side": lit("sales")}),
            purchases.withColumns(
                {"file_name": purchase_file, "side": lit("purchase")}
            ),
        ]
    )
    return lines.to(
        StructType([*SCHEMAS["invoice_lines"], lines.schema["other_fields"]])
    )


def sales_lines_with_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales invoice lines with their document type and invoice payment date."""
    reports, captions = read_tables(spark, data_dir, "erp_reports", "document_flow")
    return build_sales_lines(reports, extract_documents(captions))


def purchase_lines_with_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase invoice lines with their vendor reference, supplier and payment date."""
    reports, captions = read_tables(spark, data_dir, "erp_reports", "document_flow")
    return build_purchase_lines(reports, extract_documents(captions))


def _latest_export_values(
    reports: DataFrame, kind: str, *extra_keys: str, **value_columns: Column
) -> DataFrame:
    """Select ``value_columns`` from the latest ``kind`` export per document and ``extra_keys``."""
    extracted = exports.filter_by_kind(reports, kind).select(
        ORDER_ID,
        col("lookup_key").alias("doc_number"),
        *extra_keys,
        "report_id",
        *[value.alias(name) for name, value in value_columns.items()],
    )
    return last_per_key(extracted, [*DOCUMENT_KEY, *extra_keys], "report_id")


def _payment_dates(reports: DataFrame, kind: str) -> DataFrame:
    return _latest_export_values(
        reports, kind, clearing_date=exports.first_clearing_date(kind)
    ).drop("report_id")


def _other_fields(kind: str) -> Column:
    """Build a map of the unmapped cells, keeping the first if names collide after numbering."""
    names = col(exports.FIELDS_COLUMN)["column_name"]

    def is_extra_field(field: Column, position: Column) -> Column:
        name = field["column_name"]
        return ~name.isin(*exports.NAMED_COLUMNS[kind]) & (
            index_of(names, name) == position
        )

    return map_from_entries(F.filter(exports.FIELDS_COLUMN, is_extra_field))


def _receipts_with_vendor_reference(receipts: Column) -> Column:
    """Add its document's first vendor reference to each receipt, dropping unmatched receipts."""
    references = transform(
        F.filter("receipt_reads", lambda reading: ~is_blank(reading["reference"])),
        lambda reading: struct(
            extract_document_number(reading["material_text"]).alias("document"),
            trimmed(reading["reference"]).alias("reference"),
        ),
    )

    def with_reference(receipt: Column, lookup: Column) -> Column:
        position = array_position(
            lookup["document"], receipt["material_document"]
        ).cast("int")
        return receipt.withField("reference", get(lookup, position - 1)["reference"])

    enriched_receipts = evaluate_once(
        references,
        lambda lookup: transform(
            receipts, lambda receipt: with_reference(receipt, lookup)
        ),
    )
    return F.filter(enriched_receipts, lambda receipt: receipt["reference"].isNotNull())
