"""Incrementally update each client's payment history as invoices arrive.

The sink table is the only state. Each micro-batch is pre-aggregated by order, so a framework order
joins the order table as a single row, and is then added to the totals of the affected clients. The
batch's keys are materialized first so that Spark knows their size and, if they are small enough to
broadcast, avoids shuffling unrelated orders and clients.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cashcycle.functions.money import sum_money
from cashcycle.functions.text import or_missing
from cashcycle.operators.reshaping import union_all
from cashcycle.plans.features.invoice_history import (
    CLIENT_KEY,
    delay_increments,
    delay_statistics,
)
from cashcycle.runtime import materialize, create_scratch_dir
from cashcycle.sources.book import read_orders
from cashcycle.sources.schemas import ORDER_ID
from cashcycle.sources.tables import stream_table
from cashcycle.streaming.tables import AVAILABLE_NOW, TriggerConfig, UpsertTable


def update_client_histories(
    invoices: DataFrame, orders: DataFrame, history_table: UpsertTable
) -> DataFrame:
    """Return the updated history of each client with a dated invoice in ``invoices``."""
    increments = {
        **delay_increments(),
        "abs_amount": F.abs("amount"),
        "last_invoice_date": col("invoice_date"),
    }
    dated_invoices = invoices.dropna(subset="invoice_date").withColumns(increments)
    order_totals = materialize(
        dated_invoices.groupBy(ORDER_ID).agg(*_history_aggregates())
    )
    clients = orders.select(ORDER_ID, "client_number").join(
        order_totals, ORDER_ID, "left_semi"
    )
    batch_totals = materialize(
        order_totals.join(clients, ORDER_ID, "left")
        .groupBy(or_missing("client_number").alias(CLIENT_KEY))
        .agg(*_history_aggregates())
    )
    prior_totals = (
        [history_table.read(only=batch_totals)] if history_table.exists() else []
    )
    totals = (
        union_all([batch_totals, *prior_totals])
        .groupBy(CLIENT_KEY)
        .agg(*_history_aggregates())
    )
    return totals.withColumns(delay_statistics())


def client_history_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for :func:`start_client_history`."""
    return UpsertTable(spark, f"{output_dir}/client_history", [CLIENT_KEY])


def start_client_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update client histories from the ``invoices`` stream, reloading orders every micro-batch."""
    table = client_history_table(spark, output_dir)

    def compute_updates(batch: DataFrame) -> DataFrame:
        return update_client_histories(batch, read_orders(spark, input_dir), table)

    invoices = stream_table(spark, input_dir, "invoices", pace.files_per_batch)
    return table.follow(invoices, pace, compute_updates)


def stream_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available invoices and return each client's payment history."""
    output_dir = create_scratch_dir(spark)
    start_client_history(spark, data_dir, output_dir).awaitTermination()
    return (
        client_history_table(spark, output_dir)
        .read()
        .drop("delay_sum", "delay_squares")
    )


def _history_aggregates() -> list[Column]:
    """Return aggregate expressions that apply to both single invoices and partial totals."""
    return [
        F.sum("n_rows").alias("n_rows"),
        F.max("last_invoice_date").alias("last_invoice_date"),
        sum_money("abs_amount").alias("abs_amount"),
        F.sum("delay_count").alias("delay_count"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_squares").cast("decimal(28,0)").alias("delay_squares"),
    ]
