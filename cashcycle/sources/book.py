"""The order book: typed orders and invoices used as input for features and forecasts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from cashcycle.operators.joins import salted_lookup_join
from cashcycle.sources.schemas import INVOICE_KEY, ORDER_ID, SCHEMAS
from cashcycle.sources.tables import read_table, read_validated

VARIANT = "variant"
FULL = "full"
VARIANTS = (FULL, "clearing", "complete")


class OrderBook(NamedTuple):
    """Orders and invoices. Either table may contain rows with no match in the other."""

    orders: DataFrame
    invoices: DataFrame

    def invoices_with(self, *order_columns: str) -> DataFrame:
        """Left join the given order columns onto the invoices; unmatched invoices get nulls."""
        return join_orders(self.invoices, self.orders.select(ORDER_ID, *order_columns))


def delay_days() -> Column:
    """Return days from invoice to clearing: null if either date is null, negative if prepaid."""
    return datediff("clearing_date", "invoice_date")


def join_orders(invoices: DataFrame, orders: DataFrame, how: str = "left") -> DataFrame:
    """Join all order columns onto the invoices, replacing invoice columns of the same name.

    The join is salted to avoid skew from framework orders with many invoices. The variant is
    part of the join key if both tables have it.
    """
    join_keys = [
        key
        for key in (VARIANT, ORDER_ID)
        if key in invoices.columns and key in orders.columns
    ]
    order_columns = [column for column in orders.columns if column not in join_keys]
    return salted_lookup_join(
        invoices.drop(*order_columns), orders, join_keys, ["invoice_num"], how
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders with all schema columns, keeping any extra columns."""
    return add_missing_columns(
        _filter_full_variant(read_table(spark, data_dir, "sales_orders")),
        "sales_orders",
    )


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoices with exactly the columns in their schema."""
    invoices = add_missing_columns(
        _filter_full_variant(read_table(spark, data_dir, "invoices")), "invoices"
    )
    return invoices.select(*SCHEMAS["invoices"].names)


def read_order_book(spark: SparkSession, data_dir: str) -> OrderBook:
    """Read orders and invoices, using the ``full`` variant of published datasets."""
    return OrderBook(read_orders(spark, data_dir), read_invoices(spark, data_dir))


def read_order_book_as_stored(spark: SparkSession, data_dir: str) -> OrderBook:
    """Read and validate orders and invoices without adding missing columns."""
    required_columns = [*INVOICE_KEY, "invoice_date", "amount", "clearing_date"]
    return OrderBook(
        _filter_full_variant(
            read_validated(spark, data_dir, "sales_orders", required=[ORDER_ID])
        ),
        _filter_full_variant(
            read_validated(spark, data_dir, "invoices", required=required_columns)
        ),
    )


def add_missing_columns(df: DataFrame, table: str) -> DataFrame:
    """Add any columns of the table's schema that are missing from ``df`` as typed nulls."""
    missing_fields = [field for field in SCHEMAS[table] if field.name not in df.columns]
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns) if null_columns else df


def _filter_full_variant(df: DataFrame) -> DataFrame:
    return (
        df.filter(col(VARIANT) == FULL).drop(VARIANT) if VARIANT in df.columns else df
    )
