"""Data quality metrics for missing or invalid dates in invoice files and order headers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, try_divide

from cashcycle.operators.reshaping import aggregate_to_rows
from cashcycle.plans.cleaning.headers import repair_headers
from cashcycle.plans.cleaning.invoices import with_repaired_dates
from cashcycle.sources.schemas import ORDER_ID
from cashcycle.sources.tables import read_tables


def measure_date_quality(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return failure counts and rates per ``subject`` and ``problem``, including empty subjects.

    The ``sales`` and ``purchase`` subjects count files; a file fails if any of its lines fails.
    """
    files = (
        with_repaired_dates(lines)
        .groupBy("side", ORDER_ID, "file_name")
        .agg(
            bool_or(isnull("clearing_date")).alias("no_clearing"),
            bool_or("is_early").alias("early_clearing"),
        )
    )
    is_missing = col("no_clearing")
    is_early = col("early_clearing")
    file_counts = _count_problems(
        files,
        {side: col("side") == side for side in ("sales", "purchase")},
        {
            "no_clearing": is_missing,
            "early_clearing": is_early,
            "either": is_missing | is_early,
        },
    )
    header_counts = _count_problems(
        repair_headers(headers),
        {"header": lit(True)},
        {
            "no_order_date": isnull("so_date"),
            "no_delivery_date": isnull("req_deliv_date"),
        },
    )
    counts = file_counts.unionByName(header_counts)
    return counts.withColumn("affected_share", try_divide("n_affected", "n_items"))


def date_quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of files with missing or early clearing dates and headers missing dates."""
    return measure_date_quality(
        *read_tables(spark, data_dir, "invoice_lines", "order_headers")
    )


def _count_problems(
    df: DataFrame, subjects: Mapping[str, Column], problems: Mapping[str, Column]
) -> DataFrame:
    counts = [
        {
            "subject": lit(subject),
            "problem": lit(problem),
            "n_items": count_if(subject_filter),
            "n_affected": count_if(subject_filter & has_problem),
        }
        for subject, subject_filter in subjects.items()
        for problem, has_problem in problems.items()
    ]
    return aggregate_to_rows(df, counts)
