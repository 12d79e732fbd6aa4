"""Validate OCR readings of order header screens and find the orders that still need fetching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    regexp_replace,
    replace,
    struct,
    substring,
    when,
)

from cashcycle.functions.text import is_blank, null_if_empty, trimmed
from cashcycle.operators.joins import last_per_key
from cashcycle.operators.reshaping import union_all
from cashcycle.sources.schemas import HEADER_FIELDS, ORDER_ID
from cashcycle.sources.tables import read_table, read_tables

ACCEPTED = "accepted"
NOT_FOUND = "missing"


def screen_status() -> Column:
    """Return a reading's first validation failure, or ``accepted`` if it has none."""
    return (
        when(~col("order_found"), NOT_FOUND)
        .when(is_blank("client_number"), "no_client")
        .when(trimmed("incoterms") == "", "empty_incoterms")
        .when(is_blank("net_value"), "no_net_value")
        .when(is_blank("so_date"), "no_order_date")
        .otherwise(ACCEPTED)
    )


def get_latest_readings(screens: DataFrame) -> DataFrame:
    """Return the latest raw reading for each order, with its ``status``."""
    readings = screens.select(ORDER_ID, "capture_id", "order_found", *HEADER_FIELDS)
    return last_per_key(readings, [ORDER_ID], "capture_id").withColumn(
        "status", screen_status()
    )


def clean_headers(readings: DataFrame) -> DataFrame:
    """Strip OCR noise from header fields, setting them to null unless the status is accepted."""
    fields = {name: trimmed(name) for name in HEADER_FIELDS}
    # The payment code is followed by its caption, and the net value by a space and its currency.
    fields["terms_of_payment"] = substring(fields["terms_of_payment"], 1, 4)
    fields["net_value"] = regexp_replace(fields["net_value"], "[ ,](?=[^ ]* )", "")
    for name in ("so_date", "req_deliv_date"):
        fields[name] = replace(fields[name], lit(" "))
    is_accepted = col("status") == ACCEPTED
    return readings.select(
        ORDER_ID,
        "status",
        *[
            when(is_accepted, null_if_empty(value)).alias(name)
            for name, value in fields.items()
        ],
    )


def find_pending_orders(
    opportunities: DataFrame,
    screens: DataFrame,
    loaded_ids: DataFrame,
    minimum_id: int | None = None,
) -> DataFrame:
    """Return CRM or captured order ids that are neither loaded nor known to be missing.

    If ``minimum_id`` is set, numeric ids below it are excluded as too old to fetch.
    """
    capture = struct("capture_id", "order_found").alias("capture")
    candidates = union_all(
        [
            opportunities.select(
                col("sap_so_num").alias(ORDER_ID), lit(1).alias("crm")
            ),
            screens.select(ORDER_ID, capture),
            loaded_ids.select(ORDER_ID, lit(1).alias("loaded")),
        ]
    ).filter(col(ORDER_ID) != "")
    if minimum_id is not None:
        is_too_old = col(ORDER_ID).try_cast("long") < minimum_id
        candidates = candidates.filter(~is_too_old.eqNullSafe(True))
    order_flags = candidates.groupBy(ORDER_ID).agg(
        (count("crm") > 0).alias("in_crm"),
        (count("capture") > 0).alias("was_captured"),
        (count("loaded") > 0).alias("is_loaded"),
        max_by("capture.order_found", "capture.capture_id")
        .eqNullSafe(False)
        .alias("is_missing"),
    )
    pending = order_flags.filter(~col("is_loaded") & ~col("is_missing"))
    return pending.select(ORDER_ID, "in_crm", "was_captured")


def read_loaded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order ids in ``order_headers`` and ``sales_orders``, without deduplicating."""
    tables = read_tables(spark, data_dir, "order_headers", "sales_orders")
    return union_all([table.select(ORDER_ID) for table in tables])


def order_header_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured order's cleaned header or its rejection reason."""
    return clean_headers(
        get_latest_readings(read_table(spark, data_dir, "order_screens"))
    )


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of orders that still need to be fetched."""
    opportunities, screens = read_tables(
        spark, data_dir, "opportunities", "order_screens"
    )
    return find_pending_orders(opportunities, screens, read_loaded_ids(spark, data_dir))
