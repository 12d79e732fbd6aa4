"""Incrementally load orders captured from the ERP screens, each exactly once.

Each run appends its settled orders in a single snapshot: those it loaded, with their headers and
lines, and those not found in the ERP. Writes are therefore atomic and reruns are idempotent.
Rejected headers are not marked as settled, so they can be retried with a better OCR reading. The
output can be passed directly to the cleaning job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from cashcycle.operators.joins import salted_lookup_join
from cashcycle.operators.reshaping import union_all
from cashcycle.plans.ingest.document_flow import extract_documents
from cashcycle.plans.ingest.lines import (
    as_invoice_lines,
    build_purchase_lines,
    build_sales_lines,
)
from cashcycle.plans.ingest.reports import find_unparseable_reports
from cashcycle.plans.ingest.screens import (
    ACCEPTED,
    NOT_FOUND,
    get_latest_readings,
    read_loaded_ids,
    clean_headers,
)
from cashcycle.runtime import materialize, create_scratch_dir
from cashcycle.sources.schemas import ORDER_ID
from cashcycle.sources.snapshots import (
    Snapshot,
    list_committed_snapshots,
    publish,
    read_increments,
)
from cashcycle.sources.tables import read_tables

ALREADY_LOADED = "already_loaded"
_COUNTS = ["n_documents", "n_sales_lines", "n_purchase_lines", "n_cleared_lines"]


def run_erp_load(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Load captured orders, skipping those already loaded or recorded as missing.

    Appends to ``order_headers``, ``documents``, ``sales_lines``, ``purchase_lines``, their union
    ``invoice_lines``, ``missing_orders``, ``rejected_reports`` and ``settled_orders``. Overwrites
    ``rejected_headers`` and ``load_status``, which cover all captured orders.
    Sales and purchase lines retain all exported cells in ``report_fields``.
    """
    screens, captions, reports = read_tables(
        spark, input_dir, "order_screens", "document_flow", "erp_reports"
    )
    prior_snapshots = list_committed_snapshots(spark, output_dir)
    settled_dfs = (
        [read_increments(prior_snapshots, "settled_orders")] if prior_snapshots else []
    )

    loaded_ids = read_loaded_ids(spark, input_dir)
    readings = materialize(_mark_loaded(get_latest_readings(screens), loaded_ids))
    pending = (
        readings.join(settled_dfs[0], ORDER_ID, "left_anti")
        if settled_dfs
        else readings
    )
    status = col("status")
    accepted = pending.filter(status == ACCEPTED)

    def filter_to_accepted_orders(df: DataFrame, source: DataFrame) -> DataFrame:
        accepted_ids = accepted.select(ORDER_ID)
        return salted_lookup_join(
            df, accepted_ids, [ORDER_ID], df.columns, "left_semi", keys_from=source
        )

    rejected = pending.filter(~status.isin(ACCEPTED, NOT_FOUND, ALREADY_LOADED))
    with publish(spark, output_dir) as output:
        extracted_tables = {
            "documents": filter_to_accepted_orders(
                extract_documents(captions), captions
            ),
            "order_headers": clean_headers(accepted).drop("status"),
            "missing_orders": pending.filter(status == NOT_FOUND).select(ORDER_ID),
            "rejected_reports": filter_to_accepted_orders(
                find_unparseable_reports(reports), reports
            ),
        }
        documents = output.append_all(extracted_tables)["documents"]
        line_tables = {
            "sales_lines": build_sales_lines(reports, documents, with_fields=True),
            "purchase_lines": build_purchase_lines(
                reports, documents, with_fields=True
            ),
        }
        sales, purchases = output.append_all(line_tables).values()
        newly_settled = pending.filter(status.isin(ACCEPTED, NOT_FOUND)).select(
            ORDER_ID, "status"
        )
        counts = _count_rows(documents, sales, purchases)
        summary_tables = {
            "invoice_lines": as_invoice_lines(sales, purchases),
            "settled_orders": newly_settled.join(counts, ORDER_ID, "left"),
        }
        settled_dfs.append(output.append_all(summary_tables)["settled_orders"])
        output.write_all(
            {
                "rejected_headers": rejected.withColumnRenamed("status", "reason"),
                "load_status": _load_status(readings, union_all(settled_dfs)),
            }
        )
    return output


def erp_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ERP load and return each captured order's status with document and line counts."""
    return run_erp_load(spark, data_dir, create_scratch_dir(spark)).read("load_status")


def _mark_loaded(readings: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    loaded_flags = loaded_ids.distinct().withColumn("mark", lit(ALREADY_LOADED))
    joined = readings.join(loaded_flags, ORDER_ID, "left")
    return joined.withColumn("status", coalesce("mark", "status")).drop("mark")


def _count_rows(
    documents: DataFrame, sales: DataFrame, purchases: DataFrame
) -> DataFrame:
    cleared_marker = col("clearing_date").alias("n_cleared_lines")
    combined = union_all(
        [
            documents.select(ORDER_ID, lit(1).alias("n_documents")),
            sales.select(ORDER_ID, lit(1).alias("n_sales_lines"), cleared_marker),
            purchases.select(
                ORDER_ID, lit(1).alias("n_purchase_lines"), cleared_marker
            ),
        ]
    )
    return combined.groupBy(ORDER_ID).agg(
        *[count(name).alias(name) for name in _COUNTS]
    )


def _load_status(readings: DataFrame, settled_orders: DataFrame) -> DataFrame:
    """Return each order's status and counts, frozen once settled unless it is already loaded."""
    current_status = readings.select(ORDER_ID, col("status").alias("reading"))
    not_already_loaded = col("reading") != ALREADY_LOADED
    return current_status.join(settled_orders, ORDER_ID, "left").select(
        ORDER_ID,
        coalesce(when(not_already_loaded, col("status")), "reading").alias("status"),
        *[
            coalesce(when(not_already_loaded, col(name)), lit(0)).alias(name)
            for name in _COUNTS
        ],
    )
