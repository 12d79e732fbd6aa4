"""Cumulative invoice statistics per client and point-in-time history features per invoice."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, try_divide

from cashcycle.functions.text import or_missing
from cashcycle.operators.history import (
    DAY,
    HistorySpec,
    asof_join,
    first_seen_increments,
    mean,
    running_totals,
    sample_stddev,
    squared_days,
    total,
    with_history,
)
from cashcycle.runtime import materialize
from cashcycle.sources.book import OrderBook, delay_days, read_order_book
from cashcycle.sources.schemas import INVOICE_KEY, MONEY_TOTAL, ORDER_ID

CLIENT_KEY = "client_key"
_CLIENT_TERMS_KEYS = ["client_number", "terms_of_payment"]


def delay_increments() -> dict[str, Column]:
    """Return the per-invoice increments for the running totals used by :func:`delay_statistics`."""
    return {
        "n_rows": lit(1),
        "delay_count": delay_days().isNotNull().cast("int"),
        "delay_sum": delay_days(),
        "delay_squares": squared_days(delay_days()),
    }


def delay_statistics() -> dict[str, Column]:
    """Return the payment delay's mean, standard deviation and non-null rate."""
    count, delay_sum, sum_of_squares = map(
        col, ("delay_count", "delay_sum", "delay_squares")
    )
    return {
        "delay_mean": try_divide(delay_sum, count),
        "delay_std": sample_stddev(count, delay_sum, sum_of_squares),
        "cleared_rate": try_divide(count, "n_rows"),
    }


def daily_client_states(book: OrderBook) -> DataFrame:
    """Compute daily and cumulative invoice statistics per client and ``day`` with an invoice."""
    invoices = _materialize_invoices(book, "client_number")
    events = invoices.withColumns(
        {
            CLIENT_KEY: or_missing("client_number"),
            DAY: col("invoice_date"),
            **delay_increments(),
        }
    )
    increments = [
        events.select(CLIENT_KEY, DAY, "amount", *delay_increments()),
        first_seen_increments(events, [CLIENT_KEY], ORDER_ID, "n_orders"),
        first_seen_increments(events, [CLIENT_KEY], "invoice_num", "n_invoices"),
    ]
    return running_totals(increments, [CLIENT_KEY]).select(
        CLIENT_KEY,
        DAY,
        col("day_n_rows").alias("day_rows"),
        col("day_amount").cast(MONEY_TOTAL),
        "n_rows",
        "n_orders",
        "n_invoices",
        "delay_count",
        *[expr.alias(name) for name, expr in delay_statistics().items()],
    )


def invoice_histories(book: OrderBook) -> DataFrame:
    """Compute history features for each invoice from strictly earlier invoices.

    ``pair_*`` features cover invoices whose orders have the same client and payment code;
    ``all_*`` features cover the whole order book.
    """
    invoices = _materialize_invoices(book, *_CLIENT_TERMS_KEYS)
    increment_columns = {**delay_increments(), "abs_amount": F.abs("amount")}
    del increment_columns["delay_squares"]

    def build_history_spec(prefix: str, df: DataFrame, keys: list[str]) -> HistorySpec:
        increments = df.withColumns({DAY: col("invoice_date"), **increment_columns})
        statistics = {
            f"{prefix}_n_rows": total("n_rows"),
            f"{prefix}_delay_count": total("delay_count"),
            f"{prefix}_delay_mean": mean("delay_sum", "delay_count"),
            f"{prefix}_abs_amount_mean": mean("abs_amount", "n_rows"),
        }
        return HistorySpec(
            keys, [increments.select(*keys, DAY, *increment_columns)], statistics
        )

    targets = invoices.select(*INVOICE_KEY, "invoice_date", *_CLIENT_TERMS_KEYS)
    specs = build_history_spec(
        "pair", invoices, _CLIENT_TERMS_KEYS
    ), build_history_spec("all", invoices, [])
    return with_history(targets, "invoice_date", *specs).drop(
        "invoice_date", *_CLIENT_TERMS_KEYS
    )


def client_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative counts, delay statistics and clearing rate per client and invoice date."""
    return daily_client_states(read_order_book(spark, data_dir)).withColumnRenamed(
        DAY, "invoice_date"
    )


def client_state_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order to its client's latest daily snapshot before the order date.

    ``days_since_invoice`` is the snapshot's age. Undated orders and a client's first order get
    nulls.
    """
    book = read_order_book(spark, data_dir)
    snapshots = daily_client_states(book).drop("day_rows", "day_amount")
    snapshots = snapshots.withColumn("last_invoice_date", col(DAY))
    orders = book.orders.select(
        ORDER_ID, or_missing("client_number").alias(CLIENT_KEY), "so_date"
    )
    joined = asof_join(orders, "so_date", snapshots, [CLIENT_KEY])
    return joined.withColumn(
        "days_since_invoice", datediff("so_date", "last_invoice_date")
    )


def invoice_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's history features, both global and by client and payment code."""
    return invoice_histories(read_order_book(spark, data_dir))


def _materialize_invoices(book: OrderBook, *order_columns: str) -> DataFrame:
    """Materialize the invoice-order join so that multiple aggregations can reuse it."""
    return materialize(book.invoices_with(*order_columns).drop("invoice_type"))
