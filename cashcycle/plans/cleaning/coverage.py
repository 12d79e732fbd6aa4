"""Measure how much raw data each cleaning stage retains, without running the full job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from cashcycle.operators.reshaping import aggregate_to_rows
from cashcycle.plans.cleaning.headers import find_empty_orders
from cashcycle.plans.cleaning.invoices import merged_invoices, summarize_lines
from cashcycle.sources.schemas import ORDER_ID
from cashcycle.sources.tables import read_tables


def count_remaining_by_stage(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the orders and invoices remaining at each ``stage``, with their share of the total."""
    invoices_by_order = merged_invoices(summarize_lines(lines)).groupBy(ORDER_ID)
    counts = invoices_by_order.agg(
        count("*").alias("n_all"), count("clearing_date").alias("n_cleared")
    )
    empty_orders = find_empty_orders(headers, lines).withColumn("is_empty", lit(True))
    orders = headers.join(empty_orders, ORDER_ID, "left").join(counts, ORDER_ID, "left")

    n_all = col("n_all")
    n_cleared = col("n_cleared")
    stages = {
        "read": (lit(True), n_all),
        "with_lines": (isnull("is_empty"), n_all),
        "full": (n_all > 0, n_all),
        "clearing": (n_cleared > 0, n_cleared),
        "complete": (n_cleared == n_all, n_all),
    }
    stage_metrics = []
    for stage, (is_retained, invoice_count) in stages.items():
        n_orders = count_if(is_retained)
        n_invoices = zeroifnull(F.sum(when(is_retained, invoice_count)))
        stage_metrics.append(
            {
                "stage": lit(stage),
                "n_orders": n_orders,
                "order_share": try_divide(n_orders, count("*")),
                "n_invoices": n_invoices,
                "invoice_share": try_divide(n_invoices, F.sum(n_all)),
            }
        )
    return aggregate_to_rows(orders, stage_metrics)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and invoice counts remaining after each cleaning stage."""
    return count_remaining_by_stage(
        *read_tables(spark, data_dir, "order_headers", "invoice_lines")
    )
