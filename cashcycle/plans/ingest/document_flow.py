"""Extract each order's documents from the OCR captions of its document list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part, when

from cashcycle.functions.dates import DOTTED_DATE
from cashcycle.functions.documents import document_type
from cashcycle.functions.text import extract_document_number, first_match
from cashcycle.operators.joins import first_per_key
from cashcycle.sources.schemas import ORDER_ID
from cashcycle.sources.tables import read_table

DOCUMENT_KEY = [ORDER_ID, "doc_number"]
SALES_ROUTE = "sales"
PURCHASING_ROUTE = "purchasing"


def extract_documents(captions: DataFrame) -> DataFrame:
    """Extract the number, type, date and route of each document.

    Scrolling captures a document more than once, so captions are deduplicated by keeping the first
    occurrence. If that occurrence has no date, the document is dropped.
    """
    numbered_captions = captions.select(
        ORDER_ID,
        extract_document_number("caption").alias("doc_number"),
        "line_no",
        "caption",
    ).filter(col("doc_number").isNotNull())
    caption_prefix = split_part("caption", "doc_number", lit(1))
    documents = first_per_key(numbered_captions, DOCUMENT_KEY, "line_no").select(
        *DOCUMENT_KEY,
        "line_no",
        document_type(caption_prefix).alias("doc_type"),
        first_match("caption", DOTTED_DATE).alias("doc_date"),
    )
    route = (
        when(col("doc_type").contains("inv"), SALES_ROUTE)
        .when(col("doc_type") == "purchase_order", PURCHASING_ROUTE)
        .otherwise("none")
    )
    return documents.filter(col("doc_date").isNotNull()).withColumn("route", route)


def document_flow_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order's dated documents with their sales or purchasing route."""
    return extract_documents(read_table(spark, data_dir, "document_flow"))
