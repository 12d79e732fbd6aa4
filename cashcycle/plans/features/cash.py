"""Classify invoices by type and derive their cash flow direction and signed amount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cashcycle.functions.documents import (
    PURCHASE_INVOICE,
    SALES_INVOICE_TYPES,
    clean_invoice_type,
)
from cashcycle.sources.book import read_invoices

INFLOW, OUTFLOW = "inflow", "outflow"

TYPE_FLAGS = [
    "is_purchase",
    "is_sales",
    "is_final",
    "is_down_payment",
    "is_partial",
    "is_cancelled",
    "is_rectification",
]


def with_cash_semantics(
    invoices: DataFrame,
    sales_types: Sequence[str] = SALES_INVOICE_TYPES,
    purchase_types: Sequence[str] = (PURCHASE_INVOICE,),
) -> DataFrame:
    """Add ``type_clean``, the :data:`TYPE_FLAGS` and the cash flow direction and amounts.

    ``company_signed`` is the ledger amount for a sale and its negation for a purchase, so a credit
    note reverses the sign in both cases. Other types get a null ``direction`` and cash amount.
    """
    invoice_type = col("type_clean")
    amount = col("amount")
    is_sales = invoice_type.isin(*sales_types).eqNullSafe(True)
    is_purchase = invoice_type.isin(*purchase_types).eqNullSafe(True)
    is_rectification = invoice_type.contains("rectification") | invoice_type.contains(
        "recification"
    )
    signed_amount = when(is_sales, amount).when(is_purchase, -amount)
    return invoices.withColumn(
        "type_clean", clean_invoice_type(col("invoice_type"))
    ).withColumns(
        {
            "is_purchase": is_purchase,
            "is_sales": is_sales,
            "is_final": invoice_type == "final_invoice",
            "is_down_payment": invoice_type.contains("down_payment").eqNullSafe(True),
            "is_partial": invoice_type.contains("partial").eqNullSafe(True),
            "is_cancelled": invoice_type.contains("cancelled").eqNullSafe(True),
            "is_rectification": is_rectification.eqNullSafe(True),
            "amount_abs": F.abs(amount),
            "is_credit": amount < 0,
            "direction": when(is_sales, INFLOW).when(is_purchase, OUTFLOW),
            "company_signed": signed_amount,
            "company_abs": F.abs(signed_amount),
        }
    )


def invoice_cash_semantics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's type flags and signed cash flow amount."""
    invoices = with_cash_semantics(read_invoices(spark, data_dir))
    return invoices.drop("invoice_type", "invoice_date", "amount", "clearing_date")
