"""Import the CRM report: standardise its column names and store it as UTF-8."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, monotonically_increasing_id

from cashcycle.operators.ranking import with_rank
from cashcycle.runtime import materialize
from cashcycle.sources.crm_labels import CRM_LABELS
from cashcycle.sources.crm_report import (
    CRM_ENCODING,
    create_legacy_charset_session,
    read_crm_report,
)
from cashcycle.sources.snapshots import Snapshot, publish


def rename_columns(
    report: DataFrame, labels: Mapping[str, str] = CRM_LABELS
) -> DataFrame:
    """Rename columns using ``labels`` (case-sensitive), leaving unmapped columns unchanged."""
    return report.toDF(*[labels.get(label, label) for label in report.columns])


def run_crm_import(
    spark: SparkSession,
    report_path: str,
    output_dir: str,
    labels: Mapping[str, str] = CRM_LABELS,
    encoding: str = CRM_ENCODING,
    file_format: str = "csv",
) -> Snapshot:
    """Publish the report as ``opportunities``, replacing the previous import.

    If the report has no ``row_no`` column, rows are numbered by file name and position in the file.
    """
    with publish(spark, output_dir) as output:
        report = rename_columns(
            read_crm_report(
                create_legacy_charset_session(spark), report_path, encoding
            ),
            labels,
        )
        if "row_no" not in report.columns:
            report = _with_row_numbers(report)
        output.write("opportunities", report, file_format)
    return output


def _with_row_numbers(report: DataFrame) -> DataFrame:
    # Multiline CSV files are never split across partitions, so ids follow each file's row order.
    sort_columns = {"_file": input_file_name(), "_row": monotonically_increasing_id()}
    ranked = with_rank(
        materialize(report.withColumns(sort_columns)), [], list(sort_columns)
    )
    return ranked.withColumnRenamed("rank", "row_no").drop("group_size", *sort_columns)
