"""Directory operations missing from the DataFrame API, for any file system Spark can read.

This is the only module that calls Hadoop directly. It handles file metadata, never file contents.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename, join
from urllib.parse import unquote

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from farelake.session import shared_folder
from farelake.sources.task_files import Entry

# Maximum number of concurrent list or rename requests per process.
PARALLEL_REQUESTS = 16

# Spark's directory name for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Store:
    """Wrapper around the Hadoop file system that contains `location`."""

    renames_folders = True

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._files.exists(self._path(path))

    def entry(self, path: str) -> Entry | None:
        """Return the entry at `path`, or None if it does not exist."""
        if not self.exists(path):
            return None
        return _entry_from_status(path, self._files.getFileStatus(self._path(path)))

    def entries(self, folder: str) -> list[Entry]:
        """List the immediate children of a directory."""
        statuses = self._files.listStatus(self._path(folder))
        return list(
            map(
                _entry_from_status,
                [join(folder, name) for name in self._names(statuses)],
                statuses,
            )
        )

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted child names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(self._names(self._files.listStatus(self._path(folder))))

    def partitions(self, folder: str, column: str) -> list[str]:
        """Return the partition values of the immediate `column=value` subdirectories as strings."""
        prefix = f"{column}="
        values = [
            name.removeprefix(prefix)
            for name in self.names(folder)
            if name.startswith(prefix)
        ]
        return [
            "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
            for value in values
        ]

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(folder))

    def touch(self, path: str) -> None:
        """Create an empty file if `path` does not exist."""
        self._files.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> bool:
        """Rename `source` to `target`. Return False without changes if `target` already exists."""
        destination = self._path(target)
        if self._files.exists(destination):
            return False
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not rename {source} to {target}")
        return True

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Yield a new working directory that Spark's readers ignore. Delete it only on success."""
        folder = f"{parent}/_work-{uuid.uuid4().hex}"
        self.make_folder(folder)
        yield folder
        self._files.delete(self._path(folder), True)

    def _names(self, statuses: JavaArray) -> list[str]:
        """Extract file names in bulk, since each JVM call costs as much as listing many files."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [basename(path) for path in joined_paths.split("\0") if path]


def _entry_from_status(path: str, status: JavaObject) -> Entry:
    return Entry(path, None if status.isDirectory() else status.getLen())


@contextmanager
def temporary_path(spark: SparkSession) -> Iterator[str]:
    """Yield an unused path in the shared directory, and delete its contents on success."""
    shared_dir = shared_folder(spark)
    with Store(spark, shared_dir).work_folder(shared_dir) as work_dir:
        yield f"{work_dir}/data"
