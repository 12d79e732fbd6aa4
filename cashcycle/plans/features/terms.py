"""Parse payment codes and compute invoice due dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    isnotnull,
    lit,
    regexp_replace,
    translate,
    upper,
    when,
)

from cashcycle.functions.bins import TERMS_BUCKET
from cashcycle.functions.text import (
    WHITE_SPACE,
    first_match,
    trimmed,
    null_if_placeholder,
)
from cashcycle.sources.book import OrderBook, read_order_book, read_orders
from cashcycle.sources.schemas import INVOICE_KEY, ORDER_ID

MAX_TERMS_DAYS = 365
_SEPARATORS = " _/-"

TERMS_COLUMNS = [
    "terms_code_clean",
    "terms_code_compact",
    "terms_suffix_letter",
    "terms_family",
    "terms_days",
    "terms_bucket",
    "terms_is_interpretable",
    "terms_has_suffix_letter",
    "terms_is_numeric_code",
    "terms_has_alpha",
    "terms_has_e_marker",
]

# Durations in days between order and invoice dates, as (start, end).
DAY_SPANS = {
    "so_to_invoice": ("so_date", "invoice_date"),
    "so_to_clearing": ("so_date", "clearing_date"),
    "created_to_invoice": ("created_date", "invoice_date"),
    "created_to_clearing": ("created_date", "clearing_date"),
    "invoice_to_clearing": ("invoice_date", "clearing_date"),
}


def with_payment_terms(orders: DataFrame) -> DataFrame:
    """Add the :data:`TERMS_COLUMNS`, parsed from the raw ``terms_of_payment`` column.

    ``4E60`` is family ``4E`` with 60 days, ``4125`` is family ``41`` with 25 days, and ``32-C`` is
    family ``32`` with suffix ``C`` and null days.
    """
    clean_code = col("terms_code_clean")
    compact_code = col("terms_code_compact")
    normalized = regexp_replace(trimmed("terms_of_payment"), f"[{WHITE_SPACE}]+", " ")
    family = coalesce(
        first_match(compact_code, "^[0-9]{2}"),
        first_match(compact_code, r"^([0-9A-Z]+?)[0-9]{1,3}\z", 1),
        compact_code,
    )
    flags = {
        "terms_is_interpretable": isnotnull("terms_days"),
        "terms_has_suffix_letter": isnotnull("terms_suffix_letter"),
        "terms_is_numeric_code": compact_code.rlike(r"^[0-9]+\z").eqNullSafe(True),
        "terms_has_alpha": compact_code.rlike("[A-Z]").eqNullSafe(True),
        "terms_has_e_marker": compact_code.contains("E").eqNullSafe(True),
    }
    return (
        orders.withColumn("terms_code_clean", null_if_placeholder(upper(normalized)))
        .withColumn("terms_code_compact", translate(clean_code, _SEPARATORS, ""))
        .withColumns(
            {
                "terms_suffix_letter": first_match(clean_code, r"[A-Z]\z"),
                "terms_family": family,
                "terms_days": _parse_terms_days(clean_code, compact_code),
            }
        )
        .withColumn(
            "terms_bucket", coalesce(TERMS_BUCKET.label("terms_days"), lit("unknown"))
        )
        .withColumns(flags)
    )


def with_due_dates(invoices: DataFrame) -> DataFrame:
    """Add ``due_date``, ``days_late`` and ``is_late`` from ``terms_days``, propagating nulls."""
    due_date = date_add("invoice_date", "terms_days")
    days_late = datediff("clearing_date", due_date)
    return invoices.withColumns(
        {"due_date": due_date, "days_late": days_late, "is_late": days_late > 0}
    )


def invoices_with_terms(book: OrderBook, *order_columns: str) -> DataFrame:
    """Join invoices to their order's ``terms_days`` and ``order_columns``, and add due dates."""
    book_with_terms = OrderBook(with_payment_terms(book.orders), book.invoices)
    return with_due_dates(book_with_terms.invoices_with(*order_columns, "terms_days"))


def payment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's payment code into family, suffix, days to pay, bucket and flags."""
    parsed = with_payment_terms(read_orders(spark, data_dir)).select(
        ORDER_ID, *TERMS_COLUMNS
    )
    return parsed.withColumnsRenamed(
        {
            name: name.removeprefix("terms_")
            for name in TERMS_COLUMNS
            if name != "terms_days"
        }
    )


def payment_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's due date, lateness and the days between order, invoice and payment."""
    book = read_order_book(spark, data_dir)
    return invoices_with_terms(
        book, "terms_of_payment", "so_date", "created_date"
    ).select(
        *INVOICE_KEY,
        "terms_of_payment",
        "terms_days",
        "due_date",
        "days_late",
        "is_late",
        *[datediff(end, start).alias(name) for name, (start, end) in DAY_SPANS.items()],
    )


def _parse_terms_days(clean_code: Column, compact_code: Column) -> Column:
    """Parse days from the trailing digits after a separator, letter or numeric code's family."""
    digits = coalesce(
        first_match(clean_code, rf"[{_SEPARATORS}]([0-9]{{1,3}})\z", 1),
        first_match(compact_code, r"[A-Z]([0-9]{1,3})\z", 1),
        first_match(compact_code, r"^(?:[0-9]{2,}?)??([0-9]{1,2})\z", 1),
    )
    days = digits.cast("int")
    return when(days <= MAX_TERMS_DAYS, days)
