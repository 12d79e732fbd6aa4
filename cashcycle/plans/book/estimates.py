"""Sketch-based metrics per payment terms code, for when exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    xxhash64,
)

from cashcycle.functions.text import or_missing
from cashcycle.sources.book import OrderBook, delay_days, read_order_book
from cashcycle.sources.schemas import ORDER_ID

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Bounds a quantile's rank error at 1 / 2,000 of the group size.
_QUANTILE_ACCURACY = 2_000

# 2**13 registers give a standard error of about 1%.
_REGISTER_BITS = 13


def estimate_delay_quantiles(book: OrderBook) -> DataFrame:
    """Estimate median and tail delays per payment terms code, ignoring null or negative delays."""
    paid_invoices = _with_terms_key(book).filter(delay_days() >= 0)
    estimates = percentile_approx(
        delay_days(), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return paid_invoices.groupBy("terms_key").agg(
        count("*").alias("n_invoices"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def estimate_running_distinct(book: OrderBook) -> DataFrame:
    """Estimate cumulative distinct orders and invoice numbers per payment terms code and month.

    Builds one HyperLogLog sketch per month and unions the sketches over a running window.
    """
    distinct_columns = {"approx_orders": ORDER_ID, "approx_invoices": "invoice_num"}
    monthly_sketches = (
        _with_terms_key(book)
        .dropna(subset="invoice_date")
        .groupBy("terms_key", trunc("invoice_date", "month").alias("invoice_month"))
        .agg(
            count("*").alias("n_rows"),
            *[
                hll_sketch_agg(xxhash64(column), _REGISTER_BITS).alias(name)
                for name, column in distinct_columns.items()
            ],
        )
    )
    window = Window.partitionBy("terms_key").orderBy("invoice_month")
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name).over(window))
        for name in distinct_columns
    }
    return monthly_sketches.withColumns(
        {"n_rows": F.sum("n_rows").over(window), **estimates}
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 payment delay per payment terms code."""
    return estimate_delay_quantiles(read_order_book(spark, data_dir))


def approx_running_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated cumulative distinct orders and invoice numbers by terms code and month."""
    return estimate_running_distinct(read_order_book(spark, data_dir))


def _with_terms_key(book: OrderBook) -> DataFrame:
    invoices = book.invoices_with("terms_of_payment")
    return invoices.withColumn("terms_key", or_missing("terms_of_payment"))
