"""Load per-order CSV files, each with its own header row, into a header table and a line table.

::

    so-<order>/so_info.csv
    so-<order>/sales_invoices/<invoice>-raw.csv
    so-<order>/purchase_orders/<purchase order>/<item>-raw.csv
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    get,
    isnull,
    map_from_entries,
    posexplode,
    size,
    split,
    when,
)

from cashcycle.functions.arrays import index_of, prevent_filter_pushdown
from cashcycle.functions.csv_text import csv_fields, has_unclosed_quote
from cashcycle.functions.text import first_match, null_if_empty
from cashcycle.operators.joins import first_per_key, salted_lookup_join
from cashcycle.runtime import create_scratch_dir
from cashcycle.sources.filesystem import Location
from cashcycle.sources.order_folders import read_folder_tree
from cashcycle.sources.schemas import HEADER_FIELDS, LINE_KEY, ORDER_ID
from cashcycle.sources.snapshots import Snapshot, publish
from cashcycle.sources.tables import read_table

HEADER = "header"
SALES = "sales"
PURCHASE = "purchase"

# Maps each line table column to its source column in (sales files, purchase files).
LINE_FIELDS = {
    "doc_type": ("doc_type", "doc_type"),
    "doc_no": ("doc_no", "material_document"),
    "doc_date": ("on", "document_date"),
    "amount": ("ref_value", "amount"),
    "clearing_date": ("clearing_date", "clearing_date"),
    "supplier_num": ("supplier_num", "supplier_num"),
    "reference": ("reference", "reference"),
}

# Purchase history columns that were only needed to filter for invoice receipts.
EXCLUDED_FIELDS = ("mvt", "sh_text", "trans_event_type")

_ORDER_PATH_PATTERN = "(?s)^so-([^/]+)/(.+)"


def classify_files(files: DataFrame) -> DataFrame:
    """Add the order id, the folder-relative ``file_name`` and ``side`` (null for ignored files)."""
    file_name = col("file_name")
    is_raw = file_name.endswith("-raw.csv")
    side = (
        when(file_name == "so_info.csv", HEADER)
        .when(is_raw & file_name.startswith("sales_invoices/"), SALES)
        .when(is_raw & file_name.startswith("purchase_orders/"), PURCHASE)
    )
    path_columns = {
        ORDER_ID: first_match("file_path", _ORDER_PATH_PATTERN, 1),
        "file_name": first_match("file_path", _ORDER_PATH_PATTERN, 2),
    }
    return files.withColumns(path_columns).withColumn("side", side)


def load_headers(files: DataFrame) -> DataFrame:
    """Return each order's header fields from the first valid record in its header file."""
    records = _parse_records(files, HEADER).filter(col("reason").isNull())
    fields = [_get_field(name).alias(name) for name in HEADER_FIELDS]
    headers = first_per_key(
        records.select(ORDER_ID, "line_no", *fields), [ORDER_ID], "line_no"
    )
    return headers.drop("line_no")


def load_lines(files: DataFrame) -> DataFrame:
    """Map sales and purchase lines to one schema, with extra columns in ``other_fields``."""
    is_sales = col("side") == SALES
    fields = [
        _get_field(when(is_sales, sales_label).otherwise(purchase_label)).alias(name)
        for name, (sales_label, purchase_label) in LINE_FIELDS.items()
    ]
    records = _parse_records(files, SALES, PURCHASE).filter(col("reason").isNull())
    return records.select(
        *LINE_KEY,
        "side",
        *fields,
        col("modified_at").alias("captured_at"),
        _other_fields().alias("other_fields"),
    )


def rejected_lines(files: DataFrame) -> DataFrame:
    """Return the raw text of each malformed line with its rejection ``reason``."""
    records = _parse_records(files, HEADER, SALES, PURCHASE).filter(
        col("reason").isNotNull()
    )
    return records.select(*LINE_KEY, "line", "reason")


def count_lines(files: DataFrame) -> DataFrame:
    """Count valid (``n_lines``) and malformed (``n_rejected``) records in each file with data."""
    per_file = _parse_records(files, HEADER, SALES, PURCHASE).groupBy("file_path")
    n_lines = count_if(isnull("reason")).alias("n_lines")
    return per_file.agg(n_lines, count("reason").alias("n_rejected"))


def skipped_files(files: DataFrame) -> DataFrame:
    """Return the files that produced no records, with the ``reason``.

    The reason is ``ignored`` for an unrecognised path, or ``empty`` for a file with no data rows.
    """
    has_records = col("file_text").rlike(r"\n(?!\r?(?:\n|\z))")
    reason = when(isnull("side"), "ignored").when(~has_records, "empty")
    return classify_files(files).select("file_path", reason.alias("reason")).dropna()


def read_order_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``order_files`` table in ``input_dir``, falling back to its directory tree."""
    if (Location(spark, input_dir) / "order_files.parquet").exists():
        return read_table(spark, input_dir, "order_files")
    return read_folder_tree(spark, input_dir)


def run_folder_load(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Publish ``order_headers``, ``invoice_lines``, ``rejected_lines`` and ``skipped_files``.

    ``input_dir`` either contains an ``order_files`` table or is the root of the directory tree.
    """
    files = read_order_files(spark, input_dir)
    with publish(spark, output_dir) as output:
        output.write_all(
            {
                "order_headers": load_headers(files),
                "invoice_lines": load_lines(files),
                "rejected_lines": rejected_lines(files),
                "skipped_files": skipped_files(files),
            }
        )
    return output


def order_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order folders and return valid sales and purchase lines with their client number."""
    output = run_folder_load(spark, data_dir, create_scratch_dir(spark))
    lines = output.read("invoice_lines").drop(
        "reference", "captured_at", "other_fields"
    )
    clients = output.read("order_headers").select(ORDER_ID, "client_number")
    return salted_lookup_join(lines, clients, [ORDER_ID], LINE_KEY)


def _parse_records(files: DataFrame, *sides: str) -> DataFrame:
    """Parse each non-empty data line into ``labels``, ``fields`` and any rejection ``reason``."""
    lines = split("file_text", r"\r?\n|\r\z")
    csv_files = classify_files(files).filter(col("side").isin(*sides))
    csv_files = csv_files.withColumn("first_line", get(lines, 0))
    csv_files = csv_files.withColumn("labels", csv_fields(col("first_line")))
    line = col("line")
    records = (
        csv_files.select("*", posexplode(lines).alias("line_no", "line"))
        .filter((col("line_no") > 0) & (line != ""))
        .withColumn("fields", prevent_filter_pushdown(csv_fields(line)))
    )
    reason = when(has_unclosed_quote(line), "open_quote").when(
        size("fields") != size("labels"), "wrong_field_count"
    )
    return records.withColumn("reason", reason)


def _get_field(label: Column | str) -> Column:
    return null_if_empty(get("fields", index_of(col("labels"), label)))


def _other_fields() -> Column:
    mapped_labels = {label for labels in LINE_FIELDS.values() for label in labels}

    def is_extra_field(entry: Column, position: Column) -> Column:
        label = entry["labels"]
        is_index = (label == "") | label.startswith("Unnamed:")
        is_first = index_of(col("labels"), label) == position
        return (
            ~label.isin(*sorted(mapped_labels), *EXCLUDED_FIELDS) & ~is_index & is_first
        )

    return map_from_entries(F.filter(arrays_zip("labels", "fields"), is_extra_field))
