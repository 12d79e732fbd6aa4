"""Parse CRM report dates and amounts, and join opportunities to orders."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, equal_null, isnull

from cashcycle.functions.dates import parse_mixed_date
from cashcycle.functions.money import accounting_amount, ocr_amount
from cashcycle.functions.text import is_blank
from cashcycle.operators.joins import first_per_key
from cashcycle.sources.schemas import ORDER_ID
from cashcycle.sources.tables import read_table, read_tables

CRM_DATES = ["created_date", "close_date", "bid_submission_date", "bid_validity"]
CRM_AMOUNTS = [
    "amount",
    "amount_converted",
    "expected_revenue",
    "expected_revenue_converted",
]


def with_typed_crm_columns(df: DataFrame) -> DataFrame:
    """Parse the CRM date and amount columns present in ``df``.

    Amounts are parsed in accounting format first, falling back to the OCR parser.
    """
    parsed_columns = {
        name: parse_mixed_date(name) for name in CRM_DATES if name in df.columns
    }
    for name in CRM_AMOUNTS:
        if name in df.columns:
            parsed_columns[name] = coalesce(
                accounting_amount(col(name)), ocr_amount(col(name))
            )
    return df.withColumns(parsed_columns)


def attach_first_opportunity(headers: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Left join each order header to its first matching opportunity and add ``n_matches``."""
    renamed = opportunities.withColumnsRenamed(
        {"sap_so_num": ORDER_ID, "row_no": "crm_row_no"}
    )
    deduplicated = first_per_key(
        renamed, [ORDER_ID], "crm_row_no", count("*").alias("n_matches")
    )
    return headers.join(deduplicated, ORDER_ID, "left").fillna({"n_matches": 0})


def crm_dates_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each opportunity's four dates and count the non-blank values that fail to parse."""
    parsed = read_table(spark, data_dir, "opportunities").select(
        "row_no",
        *[parse_mixed_date(name).alias(name) for name in CRM_DATES],
        reduce(add, [is_blank(name).cast("int") for name in CRM_DATES]).alias(
            "n_blank"
        ),
    )
    n_null = reduce(add, [isnull(name).cast("int") for name in CRM_DATES])
    return parsed.select(
        "row_no", *CRM_DATES, (n_null - col("n_blank")).alias("n_unreadable")
    )


def crm_amounts_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CRM amount with both the accounting and OCR parsers and flag mismatches."""
    opportunities = read_table(spark, data_dir, "opportunities")
    parsed = opportunities.unpivot("row_no", CRM_AMOUNTS, "field_name", "text").select(
        "row_no",
        "field_name",
        accounting_amount(col("text")).alias("accounting_value"),
        ocr_amount(col("text")).alias("ocr_value"),
    )
    return parsed.withColumn("disagree", ~equal_null("accounting_value", "ocr_value"))


def order_crm_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order header with the main columns of its first opportunity, unparsed."""
    headers, opportunities = read_tables(
        spark, data_dir, "order_headers", "opportunities"
    )
    crm_columns = [
        "account_name",
        "product_type",
        "amount",
        "expected_revenue",
        "created_date",
        "close_date",
    ]
    orders = attach_first_opportunity(
        headers, opportunities.select("row_no", "sap_so_num", *crm_columns)
    )
    return orders.select(
        ORDER_ID, "client_number", "n_matches", "crm_row_no", *crm_columns
    )
