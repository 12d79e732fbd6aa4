"""Rank invoices within their order and flag duplicate invoice numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from cashcycle.functions.money import ratio
from cashcycle.operators.joins import salted_lookup_join
from cashcycle.operators.ranking import nulls_last, with_rank
from cashcycle.runtime import run_concurrently, materialize
from cashcycle.sources.book import read_invoices
from cashcycle.sources.schemas import INVOICE_KEY, ORDER_ID

POSITION_COLUMNS = [
    "invoice_sequence",
    "n_in_order",
    "sequence_fraction",
    "amount_share",
    "n_same_number",
    "is_duplicate_number",
]


def with_invoice_sequence(invoices: DataFrame) -> DataFrame:
    """Add ``invoice_sequence``, ``n_in_order``, ``sequence_fraction`` and ``amount_share``.

    Invoices are ranked from 1 by date (nulls last), then by invoice number. To handle skew, a
    framework order with a large share of all invoices is ranked across multiple tasks.
    """
    abs_amount = F.abs("amount")
    order_by = [*nulls_last("invoice_date"), "invoice_num"]
    return with_rank(invoices, [ORDER_ID], order_by, {"size": abs_amount}).select(
        *invoices.columns,
        col("rank").alias("invoice_sequence"),
        col("group_size").alias("n_in_order"),
        ratio("rank", "group_size").alias("sequence_fraction"),
        ratio(abs_amount, "total_size").alias("amount_share"),
    )


def with_invoice_positions(invoices: DataFrame) -> DataFrame:
    """Add all :data:`POSITION_COLUMNS`."""
    number_counts = invoices.groupBy("invoice_num").agg(
        count("*").alias("n_same_number")
    )
    # Duplicates are rare. Materializing them gives Spark their size, usually enabling a broadcast.
    duplicate_counts, sequenced = run_concurrently(
        invoices.sparkSession,
        lambda: materialize(number_counts.filter(col("n_same_number") > 1)),
        lambda: with_invoice_sequence(invoices),
    )
    joined = salted_lookup_join(
        sequenced, duplicate_counts, ["invoice_num"], [ORDER_ID], keys_from=invoices
    )
    return joined.withColumns(
        {
            "n_same_number": coalesce("n_same_number", lit(1)),
            "is_duplicate_number": isnotnull("n_same_number"),
        }
    )


def invoice_position_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's rank and amount share within its order, and its number's frequency."""
    invoices = with_invoice_positions(read_invoices(spark, data_dir))
    return invoices.select(*INVOICE_KEY, *POSITION_COLUMNS)
