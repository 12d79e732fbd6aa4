"""Document and invoice types."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from cashcycle.functions.text import NULL_TOKENS, null_if_empty, snake_case, trimmed

# Maps caption phrases in an order's document list to document types, in priority order.
DOCUMENT_PHRASES = {
    "final invoice": "final_invoice",
    "partial invoice": "partial_invoice",
    "cancel. invoice": "cancelled_invoice",
    "cancel. partial inv.": "cancelled_partial_invoice",
    "purchase order": "purchase_order",
    "down payment invoice": "down_payment_invoice",
    "down p. inv. rect": "down_payment_invoice_recification",
    "cancel.downpmt inv": "cancelled_downpayment_invoice",
}

# The equivalent mapping for supplier document captions.
PURCHASE_DOCUMENT_PHRASES = {
    "invoice": "invoice",
    "credit memo": "credit_memo",
    "subsequent debit": "subsequent_debit",
    "subsequent credit": "subsequent_credit",
}

PURCHASE_INVOICE = "po_invoice"

# Invoice types that count as cash from clients. The "recification" typo matches the stored data.
SALES_INVOICE_TYPES = (
    "final_invoice",
    "partial_invoice",
    "down_payment_invoice",
    "down_payment_invoice_recification",
    "cancelled_invoice",
    "cancelled_partial_invoice",
)


def document_type(
    caption: Column, phrases: Mapping[str, str] = DOCUMENT_PHRASES
) -> Column:
    """Classify a caption by the first matching phrase (case-insensitive), or as ``unknown``."""
    text = lower(caption)
    matches = [
        when(text.contains(phrase), doc_type) for phrase, doc_type in phrases.items()
    ]
    return coalesce(*matches, lit("unknown"))


def clean_invoice_type(invoice_type: Column) -> Column:
    """Normalise an invoice type to snake case; return null for blanks and null placeholders."""
    text = lower(trimmed(invoice_type))
    has_value = ~text.isin(*[token.lower() for token in NULL_TOKENS])
    # Fast path: nearly all rows are already clean and skip the regex.
    is_clean = invoice_type.isin(PURCHASE_INVOICE, *SALES_INVOICE_TYPES)
    return when(is_clean, invoice_type).when(has_value, null_if_empty(snake_case(text)))
