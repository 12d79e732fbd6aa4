"""Read named tables from an input folder.

The folder either contains ``<name>.parquet`` or ``<name>.csv`` files or directories, or is the
output folder of another job, in which case that job's published tables are read.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cashcycle.sources.filesystem import Location
from cashcycle.sources.formats import read_csv_by_header
from cashcycle.sources.schemas import SCHEMAS
from cashcycle.sources.snapshots import (
    MissingInputError,
    list_committed_snapshots,
    get_latest_snapshot,
    read_published,
)


class SchemaMismatchError(ValueError):
    """Raised when a stored table lacks a required column or has a column of the wrong type."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared or published schema, without schema inference."""
    return _load_table(spark, folder, name, trust_declaration=True)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from one folder, in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_combined(
    spark: SparkSession, folders: str | Sequence[str], name: str
) -> DataFrame:
    """Read a table from one or more folders and union the results."""
    return reduce(
        DataFrame.unionByName,
        [read_table(spark, folder, name) for folder in _as_folder_list(folders)],
    )


def read_validated(
    spark: SparkSession, folder: str, name: str, required: Sequence[str] | None = None
) -> DataFrame:
    """Read a table with its stored schema and validate it against the declared schema.

    The ``required`` columns (all declared columns by default) must exist, and every declared column
    that exists must have its declared type. Extra columns pass through.
    """
    df = _load_table(spark, folder, name, trust_declaration=False)
    expected = {field.name: field.dataType.simpleString() for field in SCHEMAS[name]}
    actual = dict(df.dtypes)
    errors = [
        f"{column} is missing"
        for column in required or expected
        if column not in actual
    ]
    errors += [
        f"{column} is {actual[column]}, not {data_type}"
        for column, data_type in expected.items()
        if actual.get(column, data_type) != data_type
    ]
    if errors:
        raise SchemaMismatchError(f"{name} in {folder}: {'; '.join(errors)}.")
    return df


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a Parquet table's existing and new files using its declared schema."""
    location = Location(spark, folder) / f"{name}.parquet"
    if not location.exists():
        raise MissingInputError(f"There is no {name}.parquet to follow in {folder}.")
    # The file source requires a directory or a glob, so express a single file as a glob.
    path = (
        location.path
        if location.is_folder()
        else f"{location.path[:-1]}[{location.path[-1]}]"
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns)


def find_table_folder(
    spark: SparkSession, folders: str | Sequence[str], name: str
) -> str:
    """Return the folder that contains the table, raising unless exactly one does."""
    matches = [
        folder
        for folder in _as_folder_list(folders)
        if _find_table(spark, folder, name)
    ]
    if not matches:
        raise MissingInputError(
            f"There is no table {name} in {', '.join(_as_folder_list(folders))}."
        )
    if len(matches) > 1:
        raise ValueError(
            f"The table {name} is in more than one input: {', '.join(matches)}."
        )
    return matches[0]


def locate_table(
    spark: SparkSession, folders: str | Sequence[str], name: str
) -> Location:
    """Return the location of the table, or of its latest increment if it is append-only."""
    return _find_table(spark, find_table_folder(spark, folders, name), name)


def _load_table(
    spark: SparkSession, folder: str, name: str, trust_declaration: bool
) -> DataFrame:
    if snapshots := list_committed_snapshots(spark, folder):
        return read_published(snapshots, name)
    location = _find_unversioned_table(spark, folder, name)
    if location is None:
        raise MissingInputError(f"There is no table {name} in {folder}.")
    if location.path.endswith(".csv"):
        return read_csv_by_header(spark, location.path, SCHEMAS[name])
    reader = spark.read.schema(SCHEMAS[name]) if trust_declaration else spark.read
    return reader.parquet(location.path)


def _find_table(spark: SparkSession, folder: str, name: str) -> Location | None:
    snapshot = get_latest_snapshot(spark, folder)
    if snapshot is None:
        return _find_unversioned_table(spark, folder, name)
    return Location(spark, snapshot.path_of(name)) if name in snapshot.tables else None


def _find_unversioned_table(
    spark: SparkSession, folder: str, name: str
) -> Location | None:
    candidates = (
        Location(spark, folder) / f"{name}.{ext}" for ext in ("parquet", "csv")
    )
    return next((location for location in candidates if location.exists()), None)


def _as_folder_list(folders: str | Sequence[str]) -> Sequence[str]:
    return [folders] if isinstance(folders, str) else folders
