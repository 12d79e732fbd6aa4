"""Stream raw invoice lines, merge them into invoices, and monitor clearing date coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from cashcycle.functions.dates import utc_date
from cashcycle.functions.text import is_blank
from cashcycle.plans.cleaning.invoices import (
    merged_invoices,
    summarize_lines,
    unusable_lines,
)
from cashcycle.runtime import create_scratch_dir
from cashcycle.sources.schemas import INVOICE_KEY, LINE_KEY
from cashcycle.sources.tables import stream_table
from cashcycle.streaming.tables import AVAILABLE_NOW, TriggerConfig, UpsertTable

_COVERAGE_KEY = ["capture_day", "side"]


def invoice_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for :func:`start_invoice_merge`."""
    return UpsertTable(spark, f"{output_dir}/invoices", INVOICE_KEY)


def start_invoice_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert merged invoices using the same aggregation as the batch job."""
    lines = stream_table(spark, input_dir, "invoice_lines", pace.files_per_batch)
    return invoice_table(spark, output_dir).follow(
        merged_invoices(summarize_lines(lines)), pace
    )


def rejected_line_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for :func:`start_line_quarantine`."""
    return UpsertTable(spark, f"{output_dir}/rejected_lines", LINE_KEY)


def start_line_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Quarantine unmergeable lines with a rejection reason. The upsert deduplicates them."""
    lines = stream_table(spark, input_dir, "invoice_lines", pace.files_per_batch)
    return rejected_line_table(spark, output_dir).follow(lines, pace, unusable_lines)


def coverage_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for :func:`start_clearing_coverage`."""
    return UpsertTable(spark, f"{output_dir}/clearing_coverage", _COVERAGE_KEY)


def start_clearing_coverage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count lines without a clearing date by side and UTC capture day, including late data."""
    lines = stream_table(
        spark, input_dir, "invoice_lines", pace.files_per_batch
    ).select(
        *LINE_KEY,
        "side",
        utc_date("captured_at").alias("capture_day"),
        is_blank("clearing_date").alias("no_clearing"),
    )
    coverage = (
        lines.dropDuplicates(LINE_KEY)
        .groupBy(*_COVERAGE_KEY)
        .agg(
            count("*").alias("n_lines"), count_if("no_clearing").alias("n_no_clearing")
        )
        .withColumn("no_clearing_share", col("n_no_clearing") / col("n_lines"))
    )
    return coverage_table(spark, output_dir).follow(coverage, pace)


def stream_invoice_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available lines, quarantine invalid ones, and return the merged invoices."""
    output_dir = create_scratch_dir(spark)
    start_fns = (start_invoice_merge, start_line_quarantine)
    for query in [start_fn(spark, data_dir, output_dir) for start_fn in start_fns]:
        query.awaitTermination()
    return invoice_table(spark, output_dir).read()


def stream_clearing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines and return the share without a clearing date by capture day and side."""
    output_dir = create_scratch_dir(spark)
    start_clearing_coverage(spark, data_dir, output_dir).awaitTermination()
    return coverage_table(spark, output_dir).read()
