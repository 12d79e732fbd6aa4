"""Read a tree of per-order folders into a DataFrame with one row per file.

Spark's built-in file sources hold the full listing on the driver and skip empty files and names
starting with ``_`` or ``.``. This module instead lists the tree breadth-first and reads the files
on the executors, keeping the listing in a DataFrame throughout.
"""

from collections.abc import Iterator

import pyarrow
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8

from cashcycle.operators.reshaping import union_all
from cashcycle.runtime import materialize
from cashcycle.session import get_shuffle_partitions
from cashcycle.sources.filesystem import Location
from cashcycle.sources.snapshots import MissingInputError

_ENTRY_SCHEMA = "file_path string, modified_ns long, is_folder boolean"
_CONTENT_SCHEMA = "file_path string, modified_at timestamp, content binary"
_BATCH_BYTES = 8 << 20


def list_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files under ``root`` with their relative ``file_path`` and ``modified_at``."""
    filesystem = _get_filesystem(spark, root)

    def list_folders(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for folder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            # Skip broken symlinks, which are neither files nor directories.
            file_infos = filesystem.get_file_info(FileSelector(folder))
            entries = [
                info
                for info in file_infos
                if info.type in (FileType.File, FileType.Directory)
            ]
            yield pyarrow.record_batch(
                {
                    "file_path": pyarrow.array(
                        [entry.path for entry in entries], "string"
                    ),
                    "modified_ns": pyarrow.array(
                        [entry.mtime_ns for entry in entries], "int64"
                    ),
                    "is_folder": pyarrow.array(
                        [not entry.is_file for entry in entries], "bool"
                    ),
                }
            )

    folders = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    levels = []
    while not levels or not levels[-1].filter("is_folder").isEmpty():
        levels.append(materialize(folders.mapInArrow(list_folders, _ENTRY_SCHEMA)))
        folders = _repartition_paths(levels[-1].filter("is_folder").select("file_path"))
    files = union_all(levels).filter("NOT is_folder")
    return files.selectExpr(
        "file_path", "timestamp_micros(modified_ns div 1000) AS modified_at"
    )


def read_folder_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read each file from :func:`list_files_recursively` once, using the ``order_files`` schema."""
    filesystem = _get_filesystem(spark, root)

    def read_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            contents, n_bytes = [], 0
            for n_read, path in enumerate(batch["file_path"].to_pylist(), 1):
                with filesystem.open_input_stream(path, compression=None) as stream:
                    contents.append(stream.read())
                n_bytes += len(contents[-1])
                if n_bytes >= _BATCH_BYTES or n_read == len(batch):
                    batch_slice = batch[n_read - len(contents) : n_read]
                    yield batch_slice.append_column(
                        "content", pyarrow.array(contents, "binary")
                    )
                    contents, n_bytes = [], 0

    files = _repartition_paths(list_files_recursively(spark, root)).mapInArrow(
        read_files, _CONTENT_SCHEMA
    )
    text = make_valid_utf8(col("content").cast("string")).alias("file_text")
    return materialize(files.select("file_path", "modified_at", text))


def _get_filesystem(spark: SparkSession, root: str) -> FileSystem:
    root_dir = Location(spark, root)
    if not root_dir.exists():
        raise MissingInputError(f"There is no folder tree at {root}.")
    return root_dir.for_tasks()


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition explicitly so AQE does not coalesce these small but I/O-bound partitions."""
    return paths.repartition(get_shuffle_partitions(paths.sparkSession), "file_path")
