"""Parse order headers into typed columns and remove orders that have no invoice lines."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from cashcycle.functions.dates import repair_date
from cashcycle.functions.money import net_value, net_value_retired
from cashcycle.operators.joins import salted_lookup_join
from cashcycle.operators.reshaping import union_all
from cashcycle.runtime import create_scratch_dir
from cashcycle.sources.schemas import ORDER_ID
from cashcycle.sources.snapshots import Snapshot, publish
from cashcycle.sources.tables import read_table, read_tables


def repair_headers(headers: DataFrame) -> DataFrame:
    """Parse the order date, requested delivery date and net value from raw OCR text."""
    return headers.withColumns(
        {
            "so_date": repair_date("so_date"),
            "req_deliv_date": repair_date("req_deliv_date"),
            "net_value": net_value(col("net_value")),
        }
    )


def find_empty_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ids of orders with no invoice lines. Malformed lines still count as lines."""
    return headers.select(ORDER_ID).join(
        lines.select(ORDER_ID).distinct(), ORDER_ID, "left_anti"
    )


def without_empty_orders(
    headers: DataFrame, opportunities: DataFrame, empty_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove empty orders from headers and opportunities, keeping opportunities with no header."""
    empty_order_keys = empty_orders.toDF("sap_so_num")
    return (
        headers.join(empty_orders, ORDER_ID, "left_anti"),
        salted_lookup_join(
            opportunities, empty_order_keys, ["sap_so_num"], ["row_no"], "left_anti"
        ),
    )


def describe_removal(n_retained: int, n_removed: int) -> dict[str, float | None]:
    """Return the total order count and the count and share of empty orders removed."""
    n_orders = n_retained + n_removed
    share = n_removed / n_orders if n_orders else None
    return {"n_orders": n_orders, "n_removed": n_removed, "removed_share": share}


def count_removed_orders(
    headers: DataFrame, empty_orders: DataFrame
) -> dict[str, float | None]:
    """Compute :func:`describe_removal` metrics without writing headers or reading any columns."""
    flags = headers.select(lit(False).alias("is_removed")).union(
        empty_orders.select(lit(True))
    )
    n_rows, n_removed = flags.agg(count("*"), count_if("is_removed")).first()
    return describe_removal(n_rows - 2 * n_removed, n_removed)


def run_empty_order_removal(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Publish the remaining ``order_headers`` and ``opportunities``, and report removal metrics."""
    headers, lines, opportunities = read_tables(
        spark, input_dir, "order_headers", "invoice_lines", "opportunities"
    )
    # Observations count the orders during the write, avoiding a separate action.
    retained_obs = Observation()
    removed_obs = Observation()
    n_rows = count("*").alias("n_rows")
    with publish(spark, output_dir) as output:
        observed_empty_orders = find_empty_orders(headers, lines).observe(
            removed_obs, n_rows
        )
        empty_orders = output.write("removed_orders", observed_empty_orders)
        headers, opportunities = without_empty_orders(
            headers, opportunities, empty_orders
        )
        output.write_all(
            {
                "order_headers": headers.observe(retained_obs, n_rows),
                "opportunities": opportunities,
            }
        )
        output.write_report(
            describe_removal(retained_obs.get["n_rows"], removed_obs.get["n_rows"])
        )
    return output


def drop_empty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and CRM records that remain after removing orders with no lines."""
    output = run_empty_order_removal(spark, data_dir, create_scratch_dir(spark))
    record_dfs = [
        output.read("order_headers").select(lit("header"), ORDER_ID, ORDER_ID),
        output.read("opportunities").select(
            lit("crm"), col("row_no").cast("string"), "sap_so_num"
        ),
    ]
    return union_all(
        [df.toDF("record_kind", "record_id", ORDER_ID) for df in record_dfs]
    )


def order_header_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's repaired dates and its net value under the current and legacy rules."""
    headers = read_table(spark, data_dir, "order_headers")
    with_legacy_value = headers.withColumn(
        "net_value_retired", net_value_retired(col("net_value"))
    )
    return repair_headers(with_legacy_value).select(
        ORDER_ID, "so_date", "req_deliv_date", "net_value", "net_value_retired"
    )
