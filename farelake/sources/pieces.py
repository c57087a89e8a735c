"""Executor-side commit protocol for batches: stage lines as part files and rename them into place.

Object stores cannot rename directories, so the part files of a large batch appear one at a time.
Each file name therefore includes a commit ID and total part count, and a commit is valid only once
all its parts exist. Interrupted commits are ignored, and the next attempt completes the batch
without deleting anything.
"""

import hashlib
import re
import sys
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from posixpath import dirname
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from farelake.sources.task_files import ArrowStore, Entry, resolve_file_system

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PART_FILE_PATTERN = re.compile(r"part-([0-9a-f]{16})-\d+-of-(\d+)")


class FileStore(Protocol):
    """The file system interface shared by `Store` and `ArrowStore`."""

    renames_folders: bool

    def exists(self, path: str) -> bool: ...

    def entry(self, path: str) -> Entry | None: ...

    def entries(self, folder: str) -> list[Entry]: ...

    def make_folder(self, folder: str) -> None: ...

    def move(self, source: str, target: str) -> object: ...


def write(work: str, lines: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stage consecutive `text` rows with the same `path` as one part file (`piece`).

    File names are unique, so task retries cannot collide.
    """
    fs, staging_dir = resolve_file_system(work)
    paths, part_files = [], []
    for path, blocks in groupby(_join_lines_by_path(lines), key=itemgetter(0)):
        file_name = uuid.uuid4().hex
        paths.append(path)
        part_files.append(f"{work}/{file_name}")
        with fs.open_output_stream(f"{staging_dir}/{file_name}") as stream:
            for _, text in blocks:
                stream.write(text.as_buffer())
    if paths:
        yield pa.record_batch({"path": paths, "piece": part_files})


def publish(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Commit each batch's part files (`pieces`) under `folder`, yielding `path` and `landed`."""
    store = ArrowStore(folder)
    for record_batch in batches:
        landed_flags = [
            publish_batch(store, row["pieces"], f"{folder}/{row['path']}")
            for row in record_batch.to_pylist()
        ]
        yield pa.record_batch({"path": record_batch["path"], "landed": landed_flags})


def publish_batch(files: FileStore, pieces: Sequence[str], target: str) -> bool:
    """Rename a batch's part files to `target`. Return False if another batch is committed there.

    Moves completed by an earlier attempt are skipped, so a failed task is safe to retry.
    """

    def move_if_exists(source: str, destination: str) -> None:
        if files.exists(source):
            files.make_folder(dirname(destination))
            files.move(source, destination)

    existing_entry = files.entry(target)
    staging_dir = f"{pieces[0]}-gathered"
    if existing_entry and (
        existing_entry.is_file or select_committed_files(files.entries(target))
    ):
        return not (files.exists(pieces[-1]) or files.exists(staging_dir))
    if len(pieces) == 1 and not existing_entry:
        move_if_exists(pieces[0], target)
        return True
    commit_id = hashlib.sha256(pieces[0].encode()).hexdigest()[:16]
    output_dir = staging_dir if files.renames_folders and not existing_entry else target
    for part_number, part_file in enumerate(pieces, start=1):
        move_if_exists(
            part_file,
            f"{output_dir}/part-{commit_id}-{part_number:05d}-of-{len(pieces):05d}",
        )
    move_if_exists(staging_dir, target)
    return True


def select_committed_files(entries: Iterable[Entry]) -> list[Entry]:
    """Filter a batch directory's entries to one complete commit plus files from other writers."""
    files_by_commit = defaultdict(list)
    for entry in entries:
        match = _PART_FILE_PATTERN.fullmatch(entry.name)
        files_by_commit[match and match.groups()].append(entry)
    external_files = [
        entry
        for entry in files_by_commit.pop(None, [])
        if not entry.name.startswith(("_", "."))
    ]
    complete_commits = [
        parts
        for (_, expected_count), parts in sorted(files_by_commit.items())
        if len(parts) == int(expected_count)
    ]
    return external_files + (complete_commits[0] if complete_commits else [])


def _join_lines_by_path(
    lines: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.StringScalar]]:
    """Concatenate consecutive lines with the same path within each record batch."""
    for record_batch in lines:
        runs = pc.run_end_encode(record_batch["path"])
        lines_by_run = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], record_batch["text"]
        )
        joined_text = pc.binary_join(
            lines_by_run, pa.scalar("", record_batch["text"].type)
        )
        yield from zip(runs.values.to_pylist(), joined_text, strict=True)
