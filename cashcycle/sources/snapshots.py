"""Publish a job's tables and reports atomically.

An output folder contains one subfolder per run::

    output/snapshot-0000000002-1f3a9c0e/invoices.parquet/
    output/snapshot-0000000002-1f3a9c0e/report.json
    output/snapshot-0000000002-1f3a9c0e/_COMMITTED

The commit marker is written last, and the highest-numbered committed snapshot is the job's output.
A rerun therefore replaces the previous output atomically, an interrupted run has no effect, and a
job can read its previous output while writing the next. Snapshots are never deleted. Concurrent
writers to the same folder are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashcycle.runtime import run_concurrently_by_name
from cashcycle.sources.filesystem import Location
from cashcycle.sources.formats import read_files, write_files

MAX_REPORT_ROWS = 10_000

_COMMIT_MARKER = "_COMMITTED"
_MANIFEST = "_tables.json"


class MissingInputError(FileNotFoundError):
    """Raised when a required table or report does not exist."""


class Snapshot:
    """The output of a single job run."""

    def __init__(self, location: Location):
        self.location = location
        self.spark = location.spark

    @property
    def number(self) -> int:
        return int(self.location.path.rsplit("-", 2)[1])

    @cached_property
    def tables(self) -> dict[str, dict[str, Any]]:
        """Layout and schema by table name, stored because an empty table has no data files."""
        return json.loads((self.location / _MANIFEST).read_text())

    def path_of(self, name: str) -> str:
        if name not in self.tables:
            raise MissingInputError(
                f"There is no table {name} in {self.location.path}."
            )
        return (self.location / f"{name}.{self.tables[name]['format']}").path

    def schema_of(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str) -> DataFrame:
        """Read a table with its original schema and column order."""
        path = self.path_of(name)
        schema = self.schema_of(name)
        metadata = self.tables[name]
        df = read_files(self.spark, path, metadata["format"], schema)
        if not metadata["partition_by"]:
            return df
        # Spark moves partition columns to the end and reads empty partition values as null.
        return df.fillna("", metadata["partition_by"]).to(schema.toNullable())

    def read_report(self, name: str = "report") -> dict[str, Any]:
        return json.loads((self.location / f"{name}.json").read_text())


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot that is still being written."""

    def __init__(self, location: Location):
        super().__init__(location)
        self.tables = {}

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and read it back so that downstream steps do not recompute it.

        The output is partitioned by the ``partition_by`` columns, which must not contain nulls.
        """
        self.tables[name] = {
            "format": file_format,
            "partition_by": list(partition_by),
            "schema": df.schema.jsonValue(),
        }
        write_files(df, self.path_of(name), file_format, partition_by)
        return self.read(name)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        write_tasks = {
            name: partial(self.write, name, df, file_format, partition_by)
            for name, df in tables.items()
        }
        return run_concurrently_by_name(self.spark, write_tasks)

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Like :meth:`write_all`, but append to the rows of all earlier snapshots."""
        appended = self.write_all(tables)
        for name in tables:
            self.tables[name]["appends"] = True
        return appended

    def write_report(self, content: Mapping[str, Any], name: str = "report") -> None:
        """Write summary metrics to a single indented JSON file."""
        text = json.dumps(content, indent=2, ensure_ascii=False, default=str)
        (self.location / f"{name}.json").write_text(text + "\n")


@contextmanager
def publish(
    spark: SparkSession, folder: str, number: int | None = None
) -> Iterator[PendingSnapshot]:
    """Yield the next snapshot in ``folder`` and commit it if the block exits without an error."""
    if number is None:
        previous = get_latest_snapshot(spark, folder)
        number = previous.number + 1 if previous else 1
    pending = PendingSnapshot(
        Location(spark, folder) / f"snapshot-{number:010d}-{uuid.uuid4().hex[:8]}"
    )
    yield pending
    (pending.location / _MANIFEST).write_text(json.dumps(pending.tables))
    (pending.location / _COMMIT_MARKER).write_text("")


def list_committed_snapshots(spark: SparkSession, folder: str) -> list[Snapshot]:
    """Return all committed snapshots in ``folder``, oldest first."""
    markers = (Location(spark, folder) / "snapshot-*" / _COMMIT_MARKER).glob()
    return [
        Snapshot(Location(spark, marker.removesuffix(f"/{_COMMIT_MARKER}")))
        for marker in markers
    ]


def iter_snapshots_newest_first(spark: SparkSession, folder: str) -> Iterator[Snapshot]:
    """Yield committed snapshots, newest first, checking commit markers lazily."""
    for path in (Location(spark, folder) / "snapshot-*").glob_backwards():
        if (Location(spark, path) / _COMMIT_MARKER).exists():
            yield Snapshot(Location(spark, path))


def get_latest_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the latest committed snapshot in ``folder``, or ``None`` if there is none."""
    return next(iter_snapshots_newest_first(spark, folder), None)


def read_published(snapshots: Sequence[Snapshot], name: str) -> DataFrame:
    """Read a table from the latest snapshot, or from all snapshots if it is append-only."""
    latest = snapshots[-1]
    is_append_only = latest.tables.get(name, {}).get("appends")
    return read_increments(snapshots, name) if is_append_only else latest.read(name)


def read_increments(snapshots: Sequence[Snapshot], name: str) -> DataFrame:
    """Read the union of the rows that each snapshot added to a Parquet table."""
    latest = snapshots[-1]
    paths = [(snapshot.location / f"{name}.parquet").path for snapshot in snapshots]
    return read_files(latest.spark, paths, "parquet", latest.schema_of(name))


def to_report_section(summary: DataFrame, by: str) -> dict[Any, dict[str, Any]]:
    """Collect a summary table into a report section keyed by the ``by`` column."""
    rows = summary.limit(MAX_REPORT_ROWS + 1).collect()
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(
            f"More than {MAX_REPORT_ROWS} values of {by} do not fit in a report."
        )
    records = [
        row.asDict(recursive=True) for row in sorted(rows, key=lambda row: row[by])
    ]
    return {record.pop(by): record for record in records}
