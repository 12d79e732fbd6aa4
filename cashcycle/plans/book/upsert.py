"""Upsert newly cleaned invoices into the stored invoice book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from cashcycle.plans.cleaning.invoices import (
    merged_invoices,
    summarize_lines,
    unusable_lines,
)
from cashcycle.runtime import create_scratch_dir
from cashcycle.sources.book import read_invoices
from cashcycle.sources.schemas import INVOICE_KEY
from cashcycle.sources.snapshots import Snapshot, get_latest_snapshot, publish
from cashcycle.sources.tables import read_table

_VALUE_COLUMNS = ["invoice_type", "invoice_date", "amount", "clearing_date"]


def upsert_invoices(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` and record the ``action`` taken on each invoice.

    Only non-null values overwrite existing ones, so re-ingesting an order never erases a known
    payment. The upsert is idempotent and never deletes rows.
    """
    old, new = (
        df.select(*INVOICE_KEY, struct(*_VALUE_COLUMNS).alias(side))
        for side, df in (("old", existing), ("new", updates))
    )
    values = [
        coalesce(f"new.{name}", f"old.{name}").alias(name) for name in _VALUE_COLUMNS
    ]
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(struct(*values) == col("old"), "unchanged")
        .otherwise("updated")
    )
    return old.join(new, INVOICE_KEY, "full").select(
        *INVOICE_KEY, *values, action.alias("action")
    )


def run_book_upsert(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Merge the input ``invoice_lines`` and upsert them into the invoice book in ``output_dir``.

    The first run initializes the book from the input ``invoices``. The previous snapshot stays
    readable until the new one is complete.
    """
    has_snapshot = get_latest_snapshot(spark, output_dir) is not None
    existing = read_invoices(spark, output_dir if has_snapshot else input_dir)
    lines = read_table(spark, input_dir, "invoice_lines")
    merged = upsert_invoices(existing, merged_invoices(summarize_lines(lines)))
    with publish(spark, output_dir) as output:
        output.write_all({"invoices": merged, "rejected_lines": unusable_lines(lines)})
    return output


def invoice_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice book after upserting the merged invoice lines."""
    return run_book_upsert(spark, data_dir, create_scratch_dir(spark)).read("invoices")
