"""Parquet, CSV and JSON readers and writers, configured for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count
from pyspark.sql.types import StringType, StructField, StructType

from cashcycle.session import fits_one_task

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which strips NULs from quoted fields. U+FFFF is a Unicode noncharacter.
    "charToEscapeQuoteEscaping": "\uffff",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT,
    "json": {"ignoreNullFields": "false"},
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": "true", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``df`` to a new directory, failing if it already exists."""
    writer = df.write.format(file_format).options(
        **{**_WRITE_OPTIONS[file_format], **options}
    )
    writer.save(path, partitionBy=list(partition_by) or None)


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read files with an explicit schema to preserve letters and leading zeros in IDs."""
    if (
        file_format == "csv"
        and "multiLine" not in options
        and _should_split_csv(spark, paths)
    ):
        options["multiLine"] = "false"
    reader = spark.read.format(file_format).options(
        **{**_READ_OPTIONS[file_format], **options}
    )
    return reader.schema(schema).load(paths)


def read_csv_by_header(
    spark: SparkSession, path: str, declared_schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files that share the same header, which may list columns in any order.

    Columns not in ``declared_schema`` are read as strings. A mismatched header raises an error.
    """
    header = spark.read.options(**{**_READ_OPTIONS["csv"], **options}).csv(path).columns
    types = {field.name: field.dataType for field in declared_schema}
    schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in header]
    )
    return read_files(spark, path, "csv", schema, enforceSchema="false", **options)


def _should_split_csv(spark: SparkSession, paths: str | list[str]) -> bool:
    """Return whether the CSV input exceeds one partition and has no multiline fields.

    A file with multiline fields must be read by a single task. The check itself runs in parallel.
    """
    lines = spark.read.text(paths)
    has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
    return not fits_one_task(lines) and lines.filter(has_unbalanced_quotes).isEmpty()
