"""Storage access for Python tasks, which cannot call Hadoop and use Arrow file systems instead."""

import re
import sys
from posixpath import basename, join
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCATION_PATTERN = re.compile(
    r"(?s)(?P<scheme>[^:]+):(?://(?P<host>[^/]*))?(?P<path>.*)"
)
_OBJECT_STORES = ("s3", "gcs")


class Entry(NamedTuple):
    """A file or directory. `size` is None for directories."""

    path: str
    size: int | None

    @property
    def name(self) -> str:
        return basename(self.path)

    @property
    def is_file(self) -> bool:
        return self.size is not None


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location, which is not URL-encoded, to an Arrow file system and path."""
    scheme, host, path = _LOCATION_PATTERN.fullmatch(location).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )


def exists(fs: FileSystem, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    return fs.get_file_info(path).type != FileType.NotFound


def is_arrow_accessible(location: str) -> bool:
    """Return whether Arrow can access an existing file or directory by its fully qualified path."""
    try:
        return exists(*resolve_file_system(location))
    except (OSError, pa.ArrowException):
        return False


class ArrowStore:
    """Arrow counterpart of `Store` for the file system of `location`. Paths include its scheme."""

    def __init__(self, location: str):
        self._files, path = resolve_file_system(location)
        self.renames_folders = self._files.type_name not in _OBJECT_STORES
        self._bucket = path.removesuffix(
            _LOCATION_PATTERN.fullmatch(location)["path"].rstrip("/")
        )

    def exists(self, path: str) -> bool:
        return exists(self._files, self._native(path))

    def entry(self, path: str) -> Entry | None:
        file_info = self._files.get_file_info(self._native(path))
        return (
            None if file_info.type == FileType.NotFound else Entry(path, file_info.size)
        )

    def entries(self, folder: str) -> list[Entry]:
        file_infos = self._files.get_file_info(FileSelector(self._native(folder)))
        return [
            Entry(join(folder, file_info.base_name), file_info.size)
            for file_info in file_infos
        ]

    def make_folder(self, folder: str) -> None:
        self._files.create_dir(self._native(folder))

    def move(self, source: str, target: str) -> None:
        self._files.move(self._native(source), self._native(target))

    def _native(self, path: str) -> str:
        return self._bucket + _LOCATION_PATTERN.fullmatch(path)["path"]
