"""Build a manifest of every file in the order folders, with its type and load status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    when,
)

from cashcycle.operators.joins import salted_lookup_join
from cashcycle.operators.metrics import share_of_rows
from cashcycle.plans.ingest.folder_load import (
    classify_files,
    count_lines,
    read_order_files,
)
from cashcycle.runtime import run_concurrently, create_scratch_dir
from cashcycle.sources.schemas import ORDER_ID
from cashcycle.sources.snapshots import Snapshot, publish, to_report_section

_SIZE_COLUMNS = ("n_bytes", "n_lines", "n_rejected")


def build_manifest(files: DataFrame) -> DataFrame:
    """Return each file's order, ``kind``, size, accepted and rejected line counts, and ``status``.

    An order is empty if its two invoice folders contain no files, readable or not. The order ID
    and ``order_is_empty`` are null for files outside any order folder.
    """
    classified_files = classify_files(files).select(
        "file_path",
        ORDER_ID,
        "file_name",
        coalesce("side", lit("other")).alias("kind"),
        octet_length("file_text").cast("long").alias("n_bytes"),
    )
    is_invoice_file = col("file_name").rlike("^(sales_invoices|purchase_orders)/")
    orders = classified_files.groupBy(ORDER_ID).agg(
        (~bool_or(is_invoice_file)).alias("order_is_empty")
    )
    file_stats = classified_files.join(count_lines(files), "file_path", "left").fillna(
        0, _SIZE_COLUMNS
    )
    n_lines = col("n_lines")
    n_rejected = col("n_rejected")
    status = (
        when(col("kind") == "other", "ignored")
        .when(n_lines + n_rejected == 0, "empty")
        .when(n_lines == 0, "rejected")
        .when(n_rejected > 0, "partial")
        .otherwise("loaded")
    )
    return salted_lookup_join(file_stats, orders, [ORDER_ID], ["file_path"]).select(
        "file_path",
        ORDER_ID,
        "kind",
        *_SIZE_COLUMNS,
        status.alias("status"),
        "order_is_empty"
    )


def run_tree_manifest(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Publish the order file ``manifest`` and report empty orders and file totals by status.

    ``input_dir`` either contains an ``order_files`` table or is the root of the directory tree.
    """
    files = read_order_files(spark, input_dir)
    with publish(spark, output_dir) as output:
        manifest = output.write("manifest", build_manifest(files))
        orders = manifest.select(ORDER_ID, "order_is_empty").dropna().distinct()
        empty_order_stats = orders.agg(
            count("*").alias("n_orders"),
            count_if("order_is_empty").alias("n_empty_orders"),
            share_of_rows(col("order_is_empty")).alias("empty_share"),
        )
        totals = [
            count("*").alias("n_files"),
            *[F.sum(name).alias(name) for name in _SIZE_COLUMNS],
        ]
        order_summary, status_summary = run_concurrently(
            spark,
            empty_order_stats.first,
            lambda: to_report_section(
                manifest.groupBy("status").agg(*totals), by="status"
            ),
        )
        output.write_report({**order_summary.asDict(), "files": status_summary})
    return output


def order_tree_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order file's kind, size and load status, and whether its order is empty."""
    return run_tree_manifest(spark, data_dir, create_scratch_dir(spark)).read(
        "manifest"
    )
