"""Executor-side functions to write, list and read Parquet files in Spark's `column=value` partition
layout. Paths are relative to the table's `root`, and partition values are strings.
"""

import hashlib
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from operator import itemgetter
from posixpath import dirname

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

from farelake.sources.store import HIVE_DEFAULT_PARTITION
from farelake.sources.task_files import Entry, exists, resolve_file_system

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RecordBatches = Iterable[pa.RecordBatch]

# Characters that Spark escapes in partition directory names.
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

# Below this row count, dictionary encoding and column statistics cost more than they save.
_LARGE_ROW_COUNT = 1000

# Row and byte thresholds at which the reader flushes its buffer to Spark.
_CHUNK_ROWS, _CHUNK_BYTES = 2048, 16 * 1024 * 1024

# Partitions larger than this are overwritten without comparing their contents.
_MAX_COMPARE_BYTES = 4 * 1024 * 1024


def write(work: str, columns: Sequence[str], rows: RecordBatches) -> RecordBatches:
    """Stage consecutive rows with the same values in `columns` as one Parquet file.

    Yields each file's destination (`path`) and staging location (`piece`).
    """
    fs, base_path = resolve_file_system(work)
    task_dir = f"{base_path}/{uuid.uuid4().hex}"
    fs.create_dir(task_dir)
    staged_files = []
    for partition_values, group in groupby(
        _split_by_partition(rows, columns), key=itemgetter(0)
    ):
        file_name = f"part-{uuid.uuid4().hex}.parquet"
        record_batches = map(itemgetter(1), group)
        first_batch = next(record_batches)
        is_large = len(first_batch) >= _LARGE_ROW_COUNT
        with (
            fs.open_output_stream(
                f"{task_dir}/{file_name}", None, buffer_size=2**16
            ) as stream,
            pq.ParquetWriter(
                stream,
                first_batch.schema,
                use_dictionary=is_large,
                write_statistics=is_large,
                write_page_checksum=True,
                store_schema=False,
            ) as writer,
        ):
            for record_batch in chain([first_batch], record_batches):
                writer.write_batch(record_batch)
        partition_spec = dict(zip(columns, partition_values, strict=True))
        staged_files.append(
            {
                "path": f"{_folder(partition_spec)}/{file_name}",
                "piece": f"{task_dir}/{file_name}",
            }
        )
        if len(staged_files) == _CHUNK_ROWS:
            yield pa.RecordBatch.from_pylist(staged_files)
            staged_files = []
    if staged_files:
        yield pa.RecordBatch.from_pylist(staged_files)


def publish(root: str, written: RecordBatches) -> RecordBatches:
    """Rename each staged file (`piece`) to its unique `path`, unless an earlier task attempt did."""
    fs, base_path = resolve_file_system(root)
    for record_batch in written:
        for file in record_batch.to_pylist():
            if not exists(fs, target := f"{base_path}/{file['path']}"):
                fs.create_dir(dirname(target))
                fs.move(file["piece"], target)
        yield record_batch.select(["path"])


def compare(root: str, columns: Sequence[str], folders: RecordBatches) -> RecordBatches:
    """Compare the existing files of each partition, keyed by `columns`, with its `new` files.

    `is_current` is true if their contents are identical, and null if the partition has no data.
    """
    fs, base_path = resolve_file_system(root)

    def hash_file(path: str) -> bytes:
        with fs.open_input_file(path) as stream:
            length = min(stream.size(), _MAX_COMPARE_BYTES + 1)
            return hashlib.sha256(stream.read(length)).digest()

    def is_current(row: dict) -> bool | None:
        existing_files = _list_data_files(
            fs, base_path, _folder({name: row[name] for name in columns})
        )
        if not existing_files:
            return None
        if (
            len(existing_files) != len(row["new"])
            or sum(size for _, size in existing_files) > _MAX_COMPARE_BYTES
        ):
            return False
        existing_hashes = sorted(
            (dirname(path), hash_file(f"{base_path}/{path}"))
            for path, _ in existing_files
        )
        return existing_hashes == sorted(
            (dirname(file["path"]), hash_file(file["piece"])) for file in row["new"]
        )

    for record_batch in folders:
        is_current_flags = pa.array(
            map(is_current, record_batch.to_pylist()), pa.bool_()
        )
        yield record_batch.select(list(columns)).append_column(
            "is_current", is_current_flags
        )


def children(root: str, folders: RecordBatches) -> RecordBatches:
    """List the immediate subdirectories of each `path`."""
    fs, base_path = resolve_file_system(root)
    for folder in _iter_paths(folders):
        subdirs = [
            entry.path
            for entry in _list_visible_entries(fs, base_path, folder)
            if not entry.is_file
        ]
        yield pa.record_batch({"path": pa.array(subdirs, pa.string())})


def leaves(root: str, folders: RecordBatches) -> RecordBatches:
    """Recursively list the data files under each `path`."""
    fs, base_path = resolve_file_system(root)
    for record_batch in folders:
        file_paths = [
            file.path
            for path in _iter_paths([record_batch])
            for file in _list_data_files(fs, base_path, path)
        ]
        yield pa.record_batch({"path": pa.array(file_paths, pa.string())})


def read(root: str, schema: pa.Schema, listed: RecordBatches) -> RecordBatches:
    """Read the Parquet file at each `path`, adding its partition directory as `_folder`."""
    fs, base_path = resolve_file_system(root)
    buffered_batches = []
    folders = []
    buffered_bytes = 0
    for path in _iter_paths(listed):
        with fs.open_input_file(f"{base_path}/{path}") as file:
            for record_batch in pq.ParquetFile(file).iter_batches(
                _CHUNK_ROWS, use_threads=False
            ):
                schema_matches = record_batch.schema == schema
                buffered_batches.append(
                    record_batch
                    if schema_matches
                    else record_batch.select(schema.names).cast(schema)
                )
                folders += [dirname(path)] * len(record_batch)
                buffered_bytes += record_batch.get_total_buffer_size()
                if len(folders) >= _CHUNK_ROWS or buffered_bytes >= _CHUNK_BYTES:
                    yield from _gathered(buffered_batches, folders)
                    buffered_batches, folders, buffered_bytes = [], [], 0
    if folders:
        yield from _gathered(buffered_batches, folders)


def _gathered(record_batches: RecordBatches, folders: Sequence[str]) -> RecordBatches:
    table = pa.Table.from_batches(record_batches).combine_chunks()
    return table.append_column("_folder", pa.array(folders, pa.string())).to_batches()


def _split_by_partition(
    rows: RecordBatches, columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split each record batch wherever the values in `columns` change, and drop those columns."""
    for record_batch in rows:
        data_batch = record_batch.drop_columns(list(columns))
        offset = 0
        for partition_values, group in groupby(
            zip(*[record_batch[name].to_pylist() for name in columns])
        ):
            length = sum(1 for _ in group)
            yield partition_values, data_batch.slice(offset, length)
            offset += length


def _folder(partition_spec: Mapping[str, str | None]) -> str:
    return "/".join(
        f"{name}={_ESCAPE_CHARS_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value or HIVE_DEFAULT_PARTITION)}"
        for name, value in partition_spec.items()
    )


def _iter_paths(record_batches: RecordBatches) -> Iterator[str]:
    return chain.from_iterable(
        record_batch["path"].to_pylist() for record_batch in record_batches
    )


def _list_data_files(fs: FileSystem, base_path: str, folder: str) -> list[Entry]:
    return [
        entry
        for entry in _list_visible_entries(fs, base_path, folder, recursive=True)
        if entry.size
    ]


def _list_visible_entries(
    fs: FileSystem, base_path: str, folder: str, recursive: bool = False
) -> list[Entry]:
    """List entries under `folder`, skipping names that start with `_` or `.` as Spark does."""
    selector = FileSelector(
        f"{base_path}/{folder}", allow_not_found=True, recursive=recursive
    )
    file_infos = fs.get_file_info(selector)
    entries = [
        Entry(info.path.removeprefix(f"{base_path}/"), info.size) for info in file_infos
    ]
    return [
        entry for entry in entries if "/_" not in entry.path and "/." not in entry.path
    ]
