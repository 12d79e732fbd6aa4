"""Split dates into day, month and year with cyclical encodings, and rebuild dates from parts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from cashcycle.functions.dates import (
    cyclical_date_features,
    date_from_parts,
    normalize_ocr_date,
    rebuild_date,
    extract_date_parts,
)
from cashcycle.operators.reshaping import stack
from cashcycle.sources.book import read_order_book
from cashcycle.sources.schemas import INVOICE_KEY, ORDER_ID
from cashcycle.sources.tables import read_tables

ORDER_DATES = ["so_date", "req_deliv_date", "close_date", "created_date"]
INVOICE_DATES = ["invoice_date", "clearing_date"]

_HEADER_DATES = ["so_date", "req_deliv_date"]
_BID_DATES = ["bid_submission_date", "bid_validity"]
_CALENDAR_UNITS = ("day", "month", "year")


def cyclic_features(date_columns: Sequence[str]) -> dict[str, Column]:
    """Build ``<date>_day``, ``<date>_month_sin`` and related features for each date column."""
    return {
        f"{name}_{part}": expr
        for name in date_columns
        for part, expr in cyclical_date_features(name).items()
    }


def with_cyclic_dates(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Add the :func:`cyclic_features` for each of the ``date_columns`` present in ``df``."""
    return df.withColumns(
        cyclic_features([name for name in date_columns if name in df.columns])
    )


def with_rebuilt_dates(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Rebuild each date from its day, month and year, falling back to the raw column if present."""
    return df.withColumns(
        {
            name: rebuild_date(
                *[col(f"{name}_{unit}") for unit in _CALENDAR_UNITS],
                raw=col(name) if name in df.columns else lit(None),
            )
            for name in date_columns
        }
    )


def cyclic_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feature row per order or invoice date. Order rows have an empty invoice number."""
    orders, invoices = read_order_book(spark, data_dir)
    orders = orders.withColumn("invoice_num", lit(""))
    dates = orders.unpivot(INVOICE_KEY, ORDER_DATES, "date_field", "date").unionByName(
        invoices.unpivot(INVOICE_KEY, INVOICE_DATES, "date_field", "date")
    )
    encoded = dates.withColumns(cyclical_date_features("date")).drop("date")
    return encoded.withColumnsRenamed(
        {unit: f"date_{unit}" for unit in _CALENDAR_UNITS}
    )


def rebuild_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild header and opportunity dates from extracted parts, falling back to the raw string.

    ``origin`` records the source: ``parts``, ``text`` or ``none``. Parts are not extracted for bid
    dates.
    """
    headers, opportunities = read_tables(
        spark, data_dir, "order_headers", "opportunities"
    )
    header_dates = {name: {"date": normalize_ocr_date(name)} for name in _HEADER_DATES}
    crm_dates = {
        name: {"date": col(name)}
        for name in ["created_date", "close_date", *_BID_DATES]
    }
    opportunities = opportunities.withColumn("row_no", col("row_no").cast("string"))
    raw_dates = stack(headers, [ORDER_ID], "date_field", header_dates).union(
        stack(opportunities, ["row_no"], "date_field", crm_dates)
    )
    part_columns = [f"date_{unit}" for unit in _CALENDAR_UNITS]
    parts = extract_date_parts(when(~col("date_field").isin(_BID_DATES), col("date")))
    has_valid_parts = date_from_parts(*map(col, part_columns)).isNotNull()
    origin = (
        when(has_valid_parts, "parts").when(isnotnull("date"), "text").otherwise("none")
    )
    return with_rebuilt_dates(
        raw_dates.withColumns(dict(zip(part_columns, parts))), ["date"]
    ).select(
        col(ORDER_ID).alias("record_id"),
        "date_field",
        *part_columns,
        col("date").alias("rebuilt_date"),
        origin.alias("origin"),
    )
