"""Input table schemas and join keys."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cashcycle.sources.crm_labels import CRM_LABELS

ORDER_ID = "sales_order_id"
INVOICE_KEY = [ORDER_ID, "invoice_num"]
LINE_KEY = [ORDER_ID, "file_name", "line_no"]
SLOT_KEY = [ORDER_ID, "invoice_sequence"]
FEATURE_SET = "feature_set"

HEADER_FIELDS = [
    "client_number",
    "so_date",
    "incoterms",
    "terms_of_payment",
    "wbs_element",
    "req_deliv_date",
    "net_value",
]

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schema of the invoices predicted by a schedule forecast.
SCHEDULE = schema_of(
    sales_order_id=TEXT,
    invoice_sequence=INT,
    predicted_type=TEXT,
    predicted_date=DATE,
    predicted_amount=MONEY,
)

SCHEMAS = {
    "order_screens": schema_of(
        capture_id=LONG,
        sales_order_id=TEXT,
        captured_at=TIMESTAMP,
        order_found=BooleanType(),
        **dict.fromkeys(HEADER_FIELDS, TEXT),
    ),
    "document_flow": schema_of(sales_order_id=TEXT, line_no=INT, caption=TEXT),
    "erp_reports": schema_of(
        report_id=LONG,
        report_kind=TEXT,
        sales_order_id=TEXT,
        lookup_key=TEXT,
        item_no=INT,
        supplier_text=TEXT,
        receipt_reads=ArrayType(schema_of(material_text=TEXT, reference=TEXT)),
        captured_at=TIMESTAMP,
        report_text=TEXT,
    ),
    "order_files": schema_of(file_path=TEXT, modified_at=TIMESTAMP, file_text=TEXT),
    "order_headers": schema_of(
        sales_order_id=TEXT, **dict.fromkeys(HEADER_FIELDS, TEXT)
    ),
    "invoice_lines": schema_of(
        sales_order_id=TEXT,
        file_name=TEXT,
        line_no=INT,
        side=TEXT,
        doc_type=TEXT,
        doc_no=TEXT,
        doc_date=TEXT,
        amount=TEXT,
        clearing_date=TEXT,
        supplier_num=TEXT,
        reference=TEXT,
        captured_at=TIMESTAMP,
    ),
    "opportunities": schema_of(row_no=LONG, **dict.fromkeys(CRM_LABELS.values(), TEXT)),
    "sales_orders": schema_of(
        sales_order_id=TEXT,
        client_number=TEXT,
        so_date=DATE,
        incoterms=TEXT,
        terms_of_payment=TEXT,
        wbs_element=TEXT,
        req_deliv_date=DATE,
        net_value=DOUBLE,
        opportunity_name=TEXT,
        account_name=TEXT,
        customer_country=TEXT,
        market_segment=TEXT,
        product_type=TEXT,
        sales_channel=TEXT,
        project_execution_type=TEXT,
        opportunity_owner=TEXT,
        created_date=DATE,
        close_date=DATE,
        amount=DOUBLE,
        amount_converted=DOUBLE,
        expected_revenue=DOUBLE,
        expected_revenue_converted=DOUBLE,
    ),
    "invoices": schema_of(
        sales_order_id=TEXT,
        invoice_num=TEXT,
        invoice_type=TEXT,
        invoice_date=DATE,
        amount=MONEY,
        clearing_date=DATE,
    ),
    "clearing_holdout": schema_of(
        sales_order_id=TEXT,
        invoice_num=TEXT,
        invoice_type=TEXT,
        invoice_date=DATE,
        client_number=TEXT,
        account_name=TEXT,
        terms_of_payment=TEXT,
        actual_days_to_clear=INT,
        pred_baseline=DOUBLE,
        pred_trees_raw=DOUBLE,
        pred_trees_log=DOUBLE,
        pred_boosting_log=DOUBLE,
        pred_no_history=DOUBLE,
        gate_fast=DOUBLE,
        p_fast=DOUBLE,
        p_medium=DOUBLE,
        p_long=DOUBLE,
        expert_fast=DOUBLE,
        expert_regular=DOUBLE,
        expert_medium=DOUBLE,
        expert_long=DOUBLE,
    ),
    "count_holdout": schema_of(
        sales_order_id=TEXT,
        feature_set=TEXT,
        target_invoice_count=LONG,
        predicted_invoice_count_raw=DOUBLE,
    ),
    "schedule_holdout": schema_of(
        sales_order_id=TEXT,
        feature_set=TEXT,
        invoice_sequence=INT,
        invoice_num=TEXT,
        invoice_type=TEXT,
        invoice_date=DATE,
        target_days_to_invoice=INT,
        target_amount_abs=DOUBLE,
        predicted_invoice_type=TEXT,
        predicted_days_to_invoice=DOUBLE,
        predicted_amount_abs=DOUBLE,
    ),
    "saved_schedule": SCHEDULE,
}
