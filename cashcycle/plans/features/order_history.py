"""Point-in-time client and payment code features as of each order's placement date."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    isnotnull,
    lit,
    when,
)

from cashcycle.functions.money import split_money_residual
from cashcycle.operators.history import (
    DAY,
    HistorySpec,
    first_seen_increments,
    mean,
    total,
    with_history,
)
from cashcycle.operators.reshaping import stack
from cashcycle.plans.features.cash import with_cash_semantics
from cashcycle.plans.features.terms import with_payment_terms
from cashcycle.runtime import materialize
from cashcycle.sources.book import (
    VARIANT,
    OrderBook,
    delay_days,
    join_orders,
    read_order_book,
    add_missing_columns,
)
from cashcycle.sources.schemas import INVOICE_KEY, MONEY_TOTAL, ORDER_ID, SCHEMAS

HISTORY_PREFIX = "hist_"

# Maps the grouping name used in feature names to the order columns to group by.
GROUPINGS = {"client": ("client_number",), "terms": ("terms_of_payment",)}

# An order's placement date is the first non-null value among these columns.
_PLACEMENT_DATES = (
    "so_date",
    "created_date",
    "close_date",
    "req_deliv_date",
    "bid_submission_date",
    "bid_validity",
)

# Running-total columns for each metric: its count, followed by the components of its sum.
_METRICS = {
    "delay": ("n_delay", "delay"),
    "lateness": ("n_lateness", "lateness"),
    "term": ("n_term", "term"),
    "lead": ("n_lead", "lead"),
    "amount": ("n_rows", "amount"),
    "abs_amount": ("n_rows", "abs_amount"),
    "cash": ("n_cash", "cash"),
    "abs_cash": ("n_cash", "abs_cash"),
    "order_amount": ("n_order_amount_rest", "order_amount", "order_amount_rest"),
    "order_revenue": ("n_order_revenue_rest", "order_revenue", "order_revenue_rest"),
    "cleared": ("n_rows", "n_delay"),
}


def with_order_history(
    book: OrderBook, groupings: Mapping[str, Sequence[str]] = GROUPINGS
) -> DataFrame:
    """Return the orders with 25 ``hist_<grouping>_`` statistics per grouping.

    The statistics cover invoices in the same group dated strictly before the order: the row count,
    distinct counts of orders and invoice numbers, and the count and mean of eleven metrics.
    Payments are included as of their invoice date; :func:`with_point_in_time_payments` avoids this
    look-ahead. If the order book has variants, each variant's history uses only its own invoices.
    """
    variant_keys = [VARIANT] if VARIANT in book.invoices.columns else []
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    events = materialize(_invoice_events(book, keys, variant_keys))
    specs = [
        _build_history_spec(
            events, [*variant_keys, *grouping], f"{HISTORY_PREFIX}{name}_"
        )
        for name, grouping in groupings.items()
    ]
    orders = book.orders.withColumn("_placed", _placement_date(book.orders))
    return with_history(orders, "_placed", *specs).drop("_placed")


def history_columns(df: DataFrame) -> list[str]:
    """Return the names of the history feature columns in ``df``."""
    return [name for name in df.columns if name.startswith(HISTORY_PREFIX)]


def with_point_in_time_payments(book: OrderBook) -> DataFrame:
    """Add client payment history to each order, using only payments made before it was placed."""
    invoices = book.invoices_with("client_number")
    abs_amount = F.abs("amount")
    clearing_date = col("clearing_date")
    issue_event = {
        DAY: col("invoice_date"),
        "issued": lit(1),
        "paid": lit(0),
        "delay": lit(0),
        "open_amount": abs_amount,
    }
    payment_event = {
        # A prepayment is not applied until its invoice has been issued.
        DAY: when(clearing_date.isNotNull(), greatest("invoice_date", clearing_date)),
        "issued": lit(0),
        "paid": lit(1),
        "delay": delay_days(),
        "open_amount": -abs_amount,
    }
    dated_invoices = invoices.filter(col("invoice_date").isNotNull())
    events = stack(
        dated_invoices,
        ["client_number"],
        "event",
        {"issue": issue_event, "payment": payment_event},
    )
    statistics = {
        "n_prior": total("issued"),
        "n_paid": total("paid"),
        "delay_mean": mean("delay", "paid"),
        "paid_rate": mean("paid", "issued"),
        "unpaid_abs_amount": total("open_amount").cast(MONEY_TOTAL),
    }
    orders = book.orders.withColumn("reference_date", _placement_date(book.orders))
    spec = HistorySpec(["client_number"], [events.drop("event")], statistics)
    return with_history(orders, "reference_date", spec)


def order_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's prior-invoice statistics: 25 by client and 25 by payment code."""
    orders = with_order_history(read_order_book(spark, data_dir))
    return orders.select(ORDER_ID, *history_columns(orders))


def strict_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's billing and payment statistics as of each order's placement date."""
    return with_point_in_time_payments(read_order_book(spark, data_dir)).select(
        ORDER_ID,
        "reference_date",
        "n_prior",
        "n_paid",
        "delay_mean",
        "paid_rate",
        "unpaid_abs_amount",
    )


def _placement_date(orders: DataFrame) -> Column:
    date_columns = [name for name in _PLACEMENT_DATES if name in orders.columns]
    return coalesce(*date_columns, lit(None).cast("date"))


def _invoice_events(
    book: OrderBook, keys: Sequence[str], variant_keys: Sequence[str]
) -> DataFrame:
    """Return one event per dated invoice, with its metrics and its order's grouping keys."""
    order_values = {}
    for name, column in {
        "order_amount": "amount",
        "order_revenue": "expected_revenue",
    }.items():
        order_values[name], order_values[f"{name}_rest"] = split_money_residual(
            col(column)
        )
    orders = with_payment_terms(
        add_missing_columns(book.orders, "sales_orders")
    ).select(
        *variant_keys,
        ORDER_ID,
        *keys,
        col("so_date").alias("ordered_on"),
        col("terms_days").alias("term"),
        *[expr.alias(name) for name, expr in order_values.items()],
    )
    invoices = add_missing_columns(book.invoices, "invoices")
    dated_invoices = invoices.select(*variant_keys, *SCHEMAS["invoices"].names).dropna(
        subset="invoice_date"
    )
    return join_orders(with_cash_semantics(dated_invoices), orders).select(
        *variant_keys,
        *INVOICE_KEY,
        *keys,
        col("invoice_date").alias(DAY),
        delay_days().alias("delay"),
        "term",
        datediff("invoice_date", "ordered_on").alias("lead"),
        "amount",
        col("company_signed").alias("cash"),
        *order_values,
    )


def _build_history_spec(
    events: DataFrame, keys: Sequence[str], prefix: str
) -> HistorySpec:
    order_values = ["order_amount", "order_revenue"]
    nullable_columns = [
        "delay",
        "lateness",
        "term",
        "lead",
        "cash",
        *[f"{v}_rest" for v in order_values],
    ]
    metric_increments = events.withColumn(
        "lateness", col("delay") - col("term")
    ).select(
        *keys,
        DAY,
        lit(1).alias("n_rows"),
        "amount",
        *order_values,
        *nullable_columns,
        *[isnotnull(name).cast("int").alias(f"n_{name}") for name in nullable_columns],
        *[F.abs(name).alias(f"abs_{name}") for name in ("amount", "cash")],
    )
    increments = [
        metric_increments,
        first_seen_increments(events, keys, ORDER_ID, "n_orders"),
        first_seen_increments(events, keys, "invoice_num", "n_invoices"),
    ]
    statistics = {name: total(name) for name in ("n_rows", "n_orders", "n_invoices")}
    for metric, (count_column, *sum_columns) in _METRICS.items():
        statistics[f"{metric}_count"] = total(count_column)
        statistics[f"{metric}_mean"] = reduce(
            add, [mean(name, count_column) for name in sum_columns]
        )
    return HistorySpec(
        keys, increments, {prefix + name: expr for name, expr in statistics.items()}
    )
