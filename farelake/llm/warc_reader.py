"""Parallel WARC reader that verifies the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a page's content.
Each task therefore emits every candidate record in its split, with a pointer to the offset of the
next record. A candidate is valid only if it is reachable through these pointers from the start of
the file. Reachability is computed by pointer jumping: first within each split, then across splits
using joins, which takes log2(n) iterations for a file of n splits. Only offsets are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

from farelake.errors import LakeError
from farelake.llm.batches import BATCH_BYTES, ColumnBatch, iter_rows, map_batches
from farelake.llm.warc_records import Split, parse_record
from farelake.session import materialize
from farelake.sources.store import escape_glob
from farelake.sources.task_files import resolve_file_system

SPLIT_BYTES = 4 * 1024 * 1024

_TASK_BYTES = 128 * 1024 * 1024
_RECORD_KEY_COLUMNS = ["path", "offset"]


def read_warc(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the `path`, `offset`, `headers` and `block` of each record in a folder of archives.

    Archives must be named `*.warc`, or `*.warc.gz` with one gzip member per record. Header names
    are lowercased. Empty files and folders yield no records. If a record chain breaks before the
    end of its file, `strict` mode raises an error; otherwise the preceding records are returned.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    archives = materialize(
        reader.load(escape_glob(folder)).select("path", "length").filter("length > 0")
    )
    total_bytes, max_bytes = (
        size or 0 for size in archives.agg(F.sum("length"), F.max("length")).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )

    def build_splits(starts: DataFrame) -> DataFrame:
        stop = least(col("start") - col("start") % split_bytes + split_bytes, "length")
        return starts.select("path", "start", stop.alias("stop")).repartition(
            num_partitions
        )

    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = build_splits(archives.withColumn("start", split_starts))
    pointers = materialize(
        map_batches(splits, _find_pointers, "path string, offset long, ahead long")
    )
    reachable = _find_reachable_offsets(
        archives, pointers, -(-max_bytes // split_bytes)
    ).join(archives, "path")
    if strict:
        _validate_record_chains(reachable)

    in_bounds = reachable.filter("offset < length")
    by_split = in_bounds.groupBy("path", "length", expr(f"offset DIV {split_bytes}"))
    aligned_splits = build_splits(by_split.agg(F.min("offset").alias("start")))
    schema = "path string, offset long, headers map<string, string>, block binary"
    return map_batches(aligned_splits, _read_records, schema)


def _find_reachable_offsets(
    archives: DataFrame, pointers: DataFrame, max_splits: int
) -> DataFrame:
    """Return the offsets where each file's record chain enters a split, plus its final offset."""
    reachable = archives.select("path", lit(0).cast("long").alias("offset"))
    targets = (
        pointers.select("path", "ahead")
        .union(reachable)
        .toDF(*_RECORD_KEY_COLUMNS)
        .distinct()
    )
    jumps = pointers.join(targets, _RECORD_KEY_COLUMNS, "left_semi")
    for _ in range(max_splits.bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(
                reachable.join(jumps, _RECORD_KEY_COLUMNS).select("path", "ahead")
            )
        )
        two_hop_jumps = jumps.join(
            jumps.toDF("path", "ahead", "onward"), ["path", "ahead"]
        )
        jumps = two_hop_jumps.select(*_RECORD_KEY_COLUMNS, col("onward").alias("ahead"))
    return reachable


def _validate_record_chains(reachable: DataFrame) -> None:
    chain_ends = reachable.groupBy("path", "length").agg(F.max("offset").alias("end"))
    if broken_chain := chain_ends.filter("end < length").first():
        raise LakeError(
            f"{broken_chain.path} holds no whole WARC record at byte {broken_chain.end}"
        )


def _open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Split]]:
    for row in iter_rows(batches):
        fs, path = resolve_file_system(row["path"])
        with fs.open_input_file(path) as file:
            yield row["path"], Split(file, row["start"], row["stop"])


def _find_pointers(splits: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Yield each candidate with the offset (`ahead`) where its chain exits the split or breaks."""
    for path, split in _open_splits(splits):
        offsets, next_offsets = (
            np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
        )
        has_next = np.isin(next_offsets, offsets)
        tail_idx = np.where(
            has_next, offsets.searchsorted(next_offsets), np.arange(len(offsets))
        )
        while not np.array_equal(tail_idx[tail_idx], tail_idx):
            tail_idx = tail_idx[tail_idx]
        yield {
            "path": [path] * len(offsets),
            "offset": offsets,
            "ahead": next_offsets[tail_idx],
        }


def _read_records(splits: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    columns = ("path", "offset", "headers", "block")
    rows, buffered_bytes = [], 0
    for path, split in _open_splits(splits):
        for offset, record in split.records():
            rows.append((path, offset, *parse_record(record)))
            buffered_bytes += len(record)
            if buffered_bytes >= BATCH_BYTES:
                yield dict(zip(columns, zip(*rows, strict=True), strict=True))
                rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(columns, zip(*rows, strict=True), strict=True))
