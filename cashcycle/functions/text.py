"""Cleaning and normalisation of exported and OCR text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    when,
)

WHITE_SPACE = " \t\r\n"

# Placeholders that spreadsheets and earlier exports use for missing values.
NULL_TOKENS = ("", "NAN", "NAT", "NONE", "NULL")

# Sentinel used where null must act as a key or a separate category.
MISSING = "__MISSING__"


def trimmed(text: Column | str) -> Column:
    """Strip surrounding spaces, tabs and line breaks; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return coalesce(trimmed(text), lit("")) == ""


def null_if_placeholder(upper_text: Column) -> Column:
    """Replace missing-value placeholders with null. Expects upper-case input."""
    return when(~upper_text.isin(*NULL_TOKENS), upper_text)


def or_missing(text: Column | str) -> Column:
    """Replace null with the ``__MISSING__`` sentinel."""
    return coalesce(text, lit(MISSING))


def snake_case(text: Column | str) -> Column:
    """Convert text to snake case, e.g. ``Ref. value`` to ``ref_value``."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first regex match, or return null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def extract_document_number(text: Column | str) -> Column:
    """Extract the first run of six or more digits, the format of document and supplier numbers."""
    return first_match(text, "[0-9]{6,}")


def without_accents(text: Column) -> Column:
    """Strip accents by applying Unicode NFKD normalisation and removing combining marks.

    Spark has no built-in function for this, but bundles the ICU library. ASCII text skips the call.
    """
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, regexp_replace(decomposed, r"\p{M}", "")).otherwise(text)
