"""End-to-end cleaning job that builds the three datasets from headers, lines and the CRM report."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from cashcycle.plans.cleaning.crm_columns import drop_list, profile_crm_columns
from cashcycle.plans.cleaning.headers import (
    count_removed_orders,
    find_empty_orders,
    repair_headers,
    without_empty_orders,
)
from cashcycle.plans.cleaning.invoices import (
    date_conflicts,
    merged_invoices,
    summarize_lines,
    unusable_lines,
)
from cashcycle.plans.cleaning.opportunities import (
    attach_first_opportunity,
    with_typed_crm_columns,
)
from cashcycle.plans.cleaning.variants import (
    split_into_variants,
    variant_coverage,
    write_variants,
)
from cashcycle.runtime import run_concurrently, materialize, create_scratch_dir
from cashcycle.sources.book import VARIANT, OrderBook, join_orders
from cashcycle.sources.schemas import ORDER_ID, SCHEMAS
from cashcycle.sources.snapshots import (
    PendingSnapshot,
    Snapshot,
    publish,
    to_report_section,
)
from cashcycle.sources.tables import find_table_folder, read_validated

logger = logging.getLogger(__name__)

RAW_TABLES = ("order_headers", "invoice_lines", "opportunities")

# The join key to orders, plus the CRM columns that all downstream consumers depend on.
PROTECTED_COLUMNS = ("sap_so_num", "account_name", "created_date")


def run_cleaning(
    spark: SparkSession, input_dirs: str | Sequence[str], output_dir: str
) -> Snapshot:
    """Publish ``sales_orders`` and ``invoices`` for all variants, replacing the previous snapshot.

    Also writes ``rejected_lines``, ``date_conflicts`` and a report of counts per stage. The three
    input tables may come from different directories, such as the outputs of the ingest jobs.
    """
    headers, lines, opportunities = (
        read_validated(spark, find_table_folder(spark, input_dirs, name), name)
        for name in RAW_TABLES
    )
    with publish(spark, output_dir) as output:
        (orders, order_metrics), (invoices, line_metrics) = run_concurrently(
            spark,
            lambda: _clean_orders(headers, lines, opportunities),
            lambda: _clean_invoices(lines, output),
        )
        published = write_variants(
            output, split_into_variants(OrderBook(orders, invoices))
        )
        coverage = to_report_section(variant_coverage(published), by=VARIANT)
        output.write_report(
            {"headers": order_metrics, "lines": line_metrics, "variants": coverage}
        )
    return output


def clean_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published invoices of all variants, joined with the main order columns."""
    output = run_cleaning(spark, data_dir, create_scratch_dir(spark))
    invoices = output.read("invoices").select(VARIANT, *SCHEMAS["invoices"].names)
    order_columns = [
        "client_number",
        "so_date",
        "req_deliv_date",
        "net_value",
        "account_name",
        "created_date",
    ]
    return join_orders(
        invoices, output.read("sales_orders").select(VARIANT, ORDER_ID, *order_columns)
    )


def _clean_orders(
    headers: DataFrame, lines: DataFrame, opportunities: DataFrame
) -> tuple[DataFrame, dict]:
    empty_orders = materialize(find_empty_orders(headers, lines))
    filtered_headers, filtered_opportunities = without_empty_orders(
        headers, opportunities, empty_orders
    )
    removal_metrics, columns_to_drop = run_concurrently(
        empty_orders.sparkSession,
        lambda: count_removed_orders(headers, empty_orders),
        lambda: drop_list(
            profile_crm_columns(filtered_opportunities), PROTECTED_COLUMNS
        ),
    )
    orders = attach_first_opportunity(
        repair_headers(filtered_headers), opportunities.drop(*columns_to_drop)
    )
    typed_orders = with_typed_crm_columns(orders.drop("crm_row_no", "n_matches"))
    return typed_orders, {**removal_metrics, "dropped_crm_columns": columns_to_drop}


def _clean_invoices(
    lines: DataFrame, output: PendingSnapshot
) -> tuple[DataFrame, dict]:
    spark = lines.sparkSession
    summary, rejected = run_concurrently(
        spark,
        lambda: materialize(summarize_lines(lines)),
        lambda: output.write("rejected_lines", unusable_lines(lines)),
    )
    invoices = merged_invoices(summary)
    counts = invoices.agg(zeroifnull(F.sum("n_lines")), count("*"))
    (n_accepted, n_invoices), n_rejected, n_conflicts = run_concurrently(
        spark,
        counts.first,
        rejected.count,
        lambda: output.write("date_conflicts", date_conflicts(summary)).count(),
    )
    if n_conflicts:
        path = output.path_of("date_conflicts")
        logger.warning(
            "%d invoices have lines that disagree on a date; see %s", n_conflicts, path
        )
    metrics = {
        "n_accepted": n_accepted,
        "n_rejected": n_rejected,
        "n_invoices": n_invoices,
        "n_date_conflicts": n_conflicts,
    }
    return invoices.drop("n_lines"), metrics
