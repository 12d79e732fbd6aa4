"""Reader for the CRM opportunity report, a CSV export encoded in Windows-1252."""

from pyspark.sql import DataFrame, SparkSession

from cashcycle.session import clone_session
from cashcycle.sources.filesystem import Location
from cashcycle.sources.formats import read_csv_by_header
from cashcycle.sources.schemas import LONG, schema_of
from cashcycle.sources.snapshots import MissingInputError

CRM_ENCODING = "windows-1252"


def create_legacy_charset_session(spark: SparkSession) -> SparkSession:
    """Clone the session and enable Windows-1252, which Spark's CSV source rejects by default."""
    return clone_session(spark, {"spark.sql.legacy.javaCharsets": "true"})


def read_crm_report(
    spark: SparkSession, path: str, encoding: str = CRM_ENCODING
) -> DataFrame:
    """Read a report file, or a directory of files with the same header, keeping the header names.

    All columns except ``row_no`` are read as strings to preserve values such as ``007`` and ``NA``.
    Files are not split, which preserves row order. Pass a session from
    :func:`create_legacy_charset_session`.
    """
    if not Location(spark, path).exists():
        raise MissingInputError(f"There is no CRM report at {path}.")
    declared_schema = schema_of(row_no=LONG)
    return read_csv_by_header(
        spark, path, declared_schema, encoding=encoding, multiLine="true"
    )
