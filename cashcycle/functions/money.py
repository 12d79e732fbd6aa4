"""Parse monetary amounts in the source systems' formats and compute exact totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    log1p,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from cashcycle.functions.text import first_match, null_if_empty, trimmed
from cashcycle.sources.schemas import MONEY, MONEY_TOTAL


def plain_number(text: Column) -> Column:
    """Parse an optionally signed decimal number; other text, like ``nan`` or ``3E60``, is null."""
    return first_match(text, r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z").cast("double")


def ledger_amount(text: Column) -> Column:
    """Parse a ledger amount as an exact decimal, where ``1,234.50-`` is negative.

    Returns 0 for blank text and null for unparseable text.
    """
    unsigned = coalesce(null_if_empty(trimmed(translate(text, "-,", ""))), lit("0"))
    magnitude = first_match(unsigned, r"^[0-9]{1,13}(?:\.[0-9]{1,2})?\z")
    return concat(when(text.contains("-"), "-").otherwise(""), magnitude).cast(MONEY)


def accounting_amount(text: Column) -> Column:
    """Parse an amount in accounting format, where parentheses indicate a negative value.

    A comma is the decimal separator unless the text contains a decimal point.
    """
    text = trimmed(text)
    stripped = replace(translate(text, "()€", ""), lit("EUR"))
    digits = when(text.contains("."), translate(stripped, ", ", "")).otherwise(
        translate(stripped, ", ", ".")
    )
    value = plain_number(digits)
    return when(text.startswith("(") & text.endswith(")"), -F.abs(value)).otherwise(
        value
    )


def ocr_amount(text: Column) -> Column:
    """Parse an OCR amount: ``,`` is a thousands separator and ``_`` a misread decimal point."""
    return plain_number(translate(trimmed(replace(text, lit("EUR"))), "_,", "."))


def net_value(text: Column) -> Column:
    """Parse an order's net value from the number just before ``EUR``, or else the whole text."""
    before_currency = regexp_extract(text, "(?<![0-9.])([0-9.]*+) *+EUR", 1)
    return when(text.contains("EUR"), plain_number(before_currency)).otherwise(
        ocr_amount(text)
    )


def net_value_retired(text: Column) -> Column:
    """Parse a net value using the legacy rule.

    If the number has no decimal point, its third-to-last character is replaced with one.
    """
    number = trimmed(translate(substring_index(text, "EUR", 1), "_", "."))
    with_decimal_point = regexp_replace(number, r"^([^.]*)[^.]([^.]{2})\z", "$1.$2")
    return when(text.contains("EUR"), plain_number(with_decimal_point))


def sum_money(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def split_money_residual(amount: Column) -> tuple[Column, Column]:
    """Split a floating-point amount into an exact decimal amount and a residual.

    Whole-cent amounts have no residual, so they sum exactly in any order. Fractions of a cent and
    amounts that overflow ``MONEY`` go into the residual, which keeps floating-point precision.
    """
    decimal_amount = amount.try_cast(MONEY)
    return decimal_amount, amount - zeroifnull(decimal_amount.cast("double"))


def log_magnitude(value: Column | str) -> Column:
    """Return ``ln(1 + |value|)``."""
    return log1p(F.abs(value))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    numerator, denominator = (
        (col(operand) if isinstance(operand, str) else operand).cast("double")
        for operand in (numerator, denominator)
    )
    return try_divide(numerator, denominator)
