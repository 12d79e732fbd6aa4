"""Merge raw sales and purchase lines into invoices.

Both shuffles, deduplicating lines and grouping by invoice, use map-side partial aggregation, so
neither heavily duplicated lines nor very large invoices cause skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from cashcycle.functions.dates import repair_date
from cashcycle.functions.documents import PURCHASE_INVOICE
from cashcycle.functions.money import ledger_amount
from cashcycle.runtime import create_scratch_dir
from cashcycle.sources.schemas import INVOICE_KEY, LINE_KEY, MONEY
from cashcycle.sources.snapshots import Snapshot, publish
from cashcycle.sources.tables import read_table

_LINE_COLUMNS = [
    *LINE_KEY,
    "side",
    "doc_type",
    "doc_no",
    "doc_date",
    "amount",
    "clearing_date",
]


def with_repaired_dates(lines: DataFrame) -> DataFrame:
    """Parse both date columns and set ``is_early`` if ``clearing_date`` precedes ``doc_date``."""
    parsed = lines.withColumns(
        {name: repair_date(name) for name in ("doc_date", "clearing_date")}
    )
    is_early = (col("clearing_date") < col("doc_date")).eqNullSafe(True)
    return parsed.withColumn("is_early", is_early)


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and aggregate them to one row per order and invoice number.

    Pass the result to :func:`merged_invoices` or :func:`date_conflicts`. Supports streaming input.
    """
    keyed_lines = lines.filter(col("doc_no") != "").select(*_LINE_COLUMNS)
    # Duplicates are identical in every column. In streaming, deduplicating by key keeps less state;
    # in batch, hashing whole rows is faster than sorting them by key.
    deduplicated = (
        keyed_lines.dropDuplicates(LINE_KEY)
        if lines.isStreaming
        else keyed_lines.distinct()
    )
    typed_lines = with_repaired_dates(deduplicated).select(
        *LINE_KEY,
        col("doc_no").alias("invoice_num"),
        when(col("side") == "purchase", PURCHASE_INVOICE)
        .otherwise(col("doc_type"))
        .alias("invoice_type"),
        col("doc_date").alias("invoice_date"),
        ledger_amount(col("amount")).alias("amount"),
        when(~col("is_early"), col("clearing_date")).alias("clearing_date"),
    )
    return typed_lines.groupBy(*INVOICE_KEY).agg(
        _first_non_null("invoice_type"),
        _first_non_null("invoice_date"),
        F.sum("amount").cast(MONEY).alias("amount"),
        _first_non_null("clearing_date"),
        count("amount").alias("n_accepted"),
        count("*").alias("n_lines"),
        F.min("invoice_date").alias("min_invoice_date"),
        F.max("invoice_date").alias("max_invoice_date"),
        F.min("clearing_date").alias("min_clearing_date"),
        F.max("clearing_date").alias("max_clearing_date"),
    )


def merged_invoices(summary: DataFrame) -> DataFrame:
    """Return the invoices built from lines with a parseable amount.

    The amount is the exact sum. Type and dates take the first non-null value in file and line order.
    """
    return summary.filter(col("n_accepted") > 0).select(
        *INVOICE_KEY,
        "invoice_type",
        "invoice_date",
        "amount",
        "clearing_date",
        col("n_accepted").alias("n_lines"),
    )


def date_conflicts(summary: DataFrame) -> DataFrame:
    """Return invoices whose lines have more than one distinct invoice date or clearing date."""
    range_columns = [
        "min_invoice_date",
        "max_invoice_date",
        "min_clearing_date",
        "max_clearing_date",
    ]
    min_invoice_date, max_invoice_date, min_clearing_date, max_clearing_date = map(
        col, range_columns
    )
    has_conflict = (min_invoice_date != max_invoice_date) | (
        min_clearing_date != max_clearing_date
    )
    return summary.filter(has_conflict).select(*INVOICE_KEY, "n_lines", *range_columns)


def unusable_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct lines excluded from merged invoices, with the rejection ``reason``."""
    reason = when(coalesce("doc_no", lit("")) == "", "no_document_number").when(
        ledger_amount(col("amount")).isNull(), "unreadable_amount"
    )
    with_reason = lines.select(*_LINE_COLUMNS, reason.alias("reason"))
    return with_reason.filter(col("reason").isNotNull()).distinct()


def run_line_merge(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Publish the merged ``invoices`` and the ``rejected_lines``."""
    lines = read_table(spark, input_dir, "invoice_lines")
    invoices = merged_invoices(summarize_lines(lines))
    with publish(spark, output_dir) as output:
        output.write_all(
            {"invoices": invoices, "rejected_lines": unusable_lines(lines)}
        )
    return output


def merge_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged invoices with exact totals and repaired dates.

    Clearing dates earlier than their line's document date are ignored.
    """
    return run_line_merge(spark, data_dir, create_scratch_dir(spark)).read("invoices")


def invoice_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose lines have conflicting dates, with the min and max of each date."""
    return date_conflicts(summarize_lines(read_table(spark, data_dir, "invoice_lines")))


def rejected_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a missing document number or unparseable amount, for manual correction."""
    return unusable_lines(read_table(spark, data_dir, "invoice_lines"))


def _first_non_null(column: str) -> Column:
    is_valid = col(column).isNotNull() & col("amount").isNotNull()
    return min_by(column, when(is_valid, struct("file_name", "line_no"))).alias(column)
