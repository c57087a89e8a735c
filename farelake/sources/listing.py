"""Batch file discovery by path.

Spark's built-in listing skips empty files and names starting with `_` or `.`, and would include
part files from incomplete commits. Like Spark's, this listing keeps each file's name and size in
memory.
"""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from posixpath import join, split
from typing import NamedTuple

from pyspark.sql import SparkSession

from farelake.errors import UnreadableBatchError
from farelake.functions.batch_names import BATCH_SUFFIX
from farelake.sources.pieces import select_committed_files
from farelake.sources.store import PARALLEL_REQUESTS, Store
from farelake.sources.task_files import ArrowStore, Entry, is_arrow_accessible

# Marker files, checksums and temporary paths created by this library, Hadoop and Spark.
_NON_DATA_PATTERN = re.compile(
    r"(?s)_SUCCESS|_temporary|_spark_metadata|_work-[0-9a-f]{32}|\.spark-staging-.*"
    r"|\..*\.(?:crc|tmp)|.*\._COPYING_"
)


class BatchFile(NamedTuple):
    """A data file in a batch. `batch` is the path of either the file or its parent directory."""

    batch: str
    entry: Entry


def batch_files(spark: SparkSession, paths: Sequence[str]) -> list[BatchFile]:
    """List the files of all committed batches at or under `paths`, which must share a file system.

    Raises `UnreadableBatchError` if a path does not exist or points to an incomplete batch.
    """
    store = Store(spark, paths[0])
    # Cache the results because many batches share a directory and JVM calls are slow.
    qualify = cache(store.qualify)
    requested_paths = dict.fromkeys(
        (
            join(qualify(parent or "."), name)
            if name.endswith(BATCH_SUFFIX)
            else qualify(path)
        )
        for path, (parent, name) in zip(paths, map(split, paths), strict=True)
    )
    first_path = next(iter(requested_paths))
    file_store = ArrowStore(first_path) if is_arrow_accessible(first_path) else store

    discovered_files = []
    with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
        pending_entries = list(pool.map(file_store.entry, requested_paths))
        if None in pending_entries:
            raise UnreadableBatchError(
                f"Nothing lies at {list(requested_paths)[pending_entries.index(None)]}"
            )
        while pending_entries:
            discovered_files += [
                BatchFile(entry.path, entry)
                for entry in pending_entries
                if entry.is_file
            ]
            folders, pending_entries = [
                entry.path for entry in pending_entries if not entry.is_file
            ], []
            for folder, entries in zip(
                folders, pool.map(file_store.entries, folders), strict=True
            ):
                data_entries = [
                    entry
                    for entry in entries
                    if not _NON_DATA_PATTERN.fullmatch(entry.name)
                ]
                part_files = select_committed_files(
                    entry for entry in data_entries if _is_part_file(folder, entry)
                )
                if (
                    not part_files
                    and folder in requested_paths
                    and folder.endswith(BATCH_SUFFIX)
                ):
                    raise UnreadableBatchError(f"{folder} has not landed completely")
                discovered_files += [
                    BatchFile(folder, part_file) for part_file in part_files
                ]
                pending_entries += [
                    entry for entry in data_entries if not _is_part_file(folder, entry)
                ]
    return discovered_files


def _is_part_file(folder: str, entry: Entry) -> bool:
    """Return whether `entry` is a part file of `folder`, using the same rule as `batch_path`."""
    has_part_file_name = entry.name.startswith("part-") and not entry.name.endswith(
        BATCH_SUFFIX
    )
    return entry.is_file and (folder.endswith(BATCH_SUFFIX) or has_part_file_name)
