"""Stream ERP captures to track order statuses and payments of billed invoices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, size, struct, when
from pyspark.sql.streaming import StreamingQuery

from cashcycle.plans.ingest import reports as exports
from cashcycle.plans.ingest.document_flow import DOCUMENT_KEY
from cashcycle.plans.ingest.screens import screen_status
from cashcycle.runtime import create_scratch_dir
from cashcycle.sources.schemas import ORDER_ID
from cashcycle.sources.tables import stream_table
from cashcycle.streaming.tables import AVAILABLE_NOW, TriggerConfig, UpsertTable


def order_status_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for :func:`start_order_intake`."""
    return UpsertTable(spark, f"{output_dir}/order_status", [ORDER_ID])


def start_order_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each order's status from its highest ``capture_id``, regardless of arrival order."""
    screens = stream_table(spark, input_dir, "order_screens", pace.files_per_batch)
    capture = struct("capture_id", "captured_at", screen_status().alias("status"))
    statuses = (
        screens.select(ORDER_ID, "capture_id", capture.alias("reading"))
        .dropDuplicates(["capture_id"])
        .groupBy(ORDER_ID)
        .agg(F.max("reading").alias("latest"), count("*").alias("n_captures"))
        .select(ORDER_ID, "latest.*", "n_captures")
    )
    return order_status_table(spark, output_dir).follow(statuses, pace)


def clearing_match_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for :func:`start_clearing_match`."""
    return UpsertTable(spark, f"{output_dir}/clearing_matches", DOCUMENT_KEY)


def start_clearing_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Match each invoice's latest billing export to its latest customer ledger export.

    A single aggregation tracks the latest export of each kind. Unlike a stream-stream join, it
    keeps one small state row per invoice, accepts either kind first, and ignores duplicates.
    """

    def struct_for_kind(kind: str, name: str, value: Column) -> Column:
        payload = struct("report_id", value.alias(name))
        return when(col("report_kind") == kind, payload)

    reports = stream_table(spark, input_dir, "erp_reports", pace.files_per_batch)
    billing = exports.BILLING
    ledger = exports.CUSTOMER_ITEMS
    parsed_reports = exports.filter_by_kind(reports, billing, ledger).select(
        ORDER_ID,
        col("lookup_key").alias("doc_number"),
        struct_for_kind(
            billing, "n_lines", size(exports.billing_lines()).cast("long")
        ).alias("billed"),
        struct_for_kind(
            ledger, "clearing_date", exports.first_clearing_date(ledger)
        ).alias("paid"),
    )
    matches = (
        parsed_reports.groupBy(*DOCUMENT_KEY)
        .agg(F.max("billed").alias("billed"), F.max("paid").alias("paid"))
        .filter(isnotnull("billed"))
        .select(
            *DOCUMENT_KEY,
            col("billed.report_id").alias("billing_report_id"),
            "billed.n_lines",
            col("paid.report_id").alias("clearing_report_id"),
            "paid.clearing_date",
        )
    )
    return clearing_match_table(spark, output_dir).follow(matches, pace)


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available header captures and return each order's load status."""
    output_dir = create_scratch_dir(spark)
    start_order_intake(spark, data_dir, output_dir).awaitTermination()
    return order_status_table(spark, output_dir).read()


def stream_clearing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available exports and return each billed invoice with its payment lookup."""
    output_dir = create_scratch_dir(spark)
    start_clearing_match(spark, data_dir, output_dir).awaitTermination()
    return clearing_match_table(spark, output_dir).read()
