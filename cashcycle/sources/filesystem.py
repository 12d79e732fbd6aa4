"""File listing and small-file I/O on any storage that Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _filesystem(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def for_tasks(self) -> FileSystem:
        """Return an Arrow filesystem rooted at this directory, for Python tasks on executors.

        Arrow supports local and mounted directories, HDFS, S3, GCS and Azure, using credentials
        from the environment. It raises ``ArrowInvalid`` for other storage.
        """
        uri = self._filesystem.makeQualified(self._hadoop_path).toUri()
        scheme = _ARROW_SCHEMES.get(uri.getScheme(), uri.getScheme())
        arrow_uri = f"{scheme}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"
        filesystem, path = FileSystem.from_uri(arrow_uri)
        return SubTreeFileSystem(path, filesystem)

    def exists(self) -> bool:
        return self._filesystem.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._filesystem.getFileStatus(self._hadoop_path).isDirectory()

    def glob(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(self.glob_backwards())

    def glob_backwards(self) -> Iterator[str]:
        """Iterate over glob matches in reverse. Listing is eager, but paths are yielded lazily."""
        matches = self._filesystem.globStatus(self._hadoop_path) or []
        return (
            matches[index].getPath().toString()
            for index in reversed(range(len(matches)))
        )

    def fingerprint(self) -> str:
        """Return a string that changes when files at this path are added, removed or rewritten."""
        summary = self._filesystem.getContentSummary(self._hadoop_path)
        modified_at = self._filesystem.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return (
            f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def read_text(self) -> str:
        stream = self._filesystem.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._filesystem.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._filesystem.mkdirs(self._hadoop_path)
        self._filesystem.deleteOnExit(self._hadoop_path)

    def remove_temporary_folder(self) -> None:
        """Delete the directory now if :meth:`make_temporary_folder` created it in this run."""
        if self._filesystem.cancelDeleteOnExit(self._hadoop_path):
            self._filesystem.delete(self._hadoop_path, True)
