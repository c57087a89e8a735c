"""Bronze readers for raw JSON Lines batches, stored as files or archived in a table."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)

from farelake.functions.batch_names import BATCH_SUFFIX, extract_batch_id
from farelake.operators.quality import bronze_records, with_event_date
from farelake.relational.joins import join_lookup
from farelake.schemas import LONG, STRING, TRIP_FIELDS, struct_of
from farelake.session import file_settings, create_df_from_rows
from farelake.sources.hidden import is_hidden, read_hidden_lines
from farelake.sources.listing import batch_files
from farelake.sources.store import Store, escape_glob
from farelake.sources.task_files import Entry


class BronzeSource(Protocol):
    """A source of raw batches for a lake."""

    @property
    def prefix(self) -> str:
        """The required prefix of every batch path."""

    def listing(self) -> DataFrame:
        """Return the `path` of every landed batch, including those with invalid names."""

    def scans(
        self, batches: DataFrame, newest_first: bool = False
    ) -> Iterator[DataFrame]:
        """Yield the raw lines for the distinct `path` values in `batches`, in load order.

        Each scan contains complete batches, with at least one (possibly blank) line per batch.
        """


@dataclass(frozen=True)
class BronzeFolder:
    """A file-based Bronze source in which each batch is a file or a directory of files.

    Spark needs a scan's paths up front, so a backlog is read `scan_size` batches at a time.
    """

    spark: SparkSession
    folder: str
    scan_size: int = 50_000

    @property
    def prefix(self) -> str:
        return f"{self.folder.rstrip('/')}/"

    def listing(self) -> DataFrame:
        return batch_manifest(self.spark, self.folder).select("path")

    def scans(
        self, batches: DataFrame, newest_first: bool = False
    ) -> Iterator[DataFrame]:
        batch_id = col("batch_id")
        order_by = batch_id.desc() if newest_first else batch_id.asc()
        remaining_df = batches.select(
            extract_batch_id("path").alias("batch_id"), "path"
        )
        while (
            len(head := remaining_df.orderBy(order_by).take(self.scan_size))
            == self.scan_size
        ):
            # Split on batch ID, in case the limit fell between two paths of the same batch.
            in_scan = (
                batch_id >= head[-1].batch_id
                if newest_first
                else batch_id <= head[-1].batch_id
            )
            scan_df, remaining_df = remaining_df.filter(in_scan), remaining_df.filter(
                ~in_scan
            )
            yield read_lines(self.spark, [row.path for row in scan_df.collect()])
        if head:
            yield read_lines(self.spark, [row.path for row in head])


@dataclass(frozen=True)
class BronzeArchive:
    """Batches archived in a table of `lines` by `path`, much faster to read than many small files.

    `inventory` lists the landed batches. A listed batch with no lines is treated as empty.
    """

    lines: DataFrame
    inventory: DataFrame
    prefix: str

    def listing(self) -> DataFrame:
        return self.inventory

    def scans(
        self, batches: DataFrame, newest_first: bool = False
    ) -> Iterator[DataFrame]:
        # The range filter is pushed down, so a single-batch run skips nearly all of the archive.
        min_path, max_path = batches.agg(F.min("path"), F.max("path")).first()
        lines = self.lines.filter(col("path").between(min_path, max_path))
        if min_path != max_path:
            lines = join_lookup(lines, batches.select("path"), ["path"], "left_semi")
        yield lines.select("path", "raw_line").union(batches.select("path", lit("")))


def batch_path(file_path: Column) -> Column:
    """Return a file's batch path: the parent directory for a part file, otherwise its own path.

    A part file is in a directory named like a batch file, or is named like Spark's output.
    """
    file_name = substring_index(file_path, "/", -1)
    in_batch_dir = file_path.endswith(concat(lit(f"{BATCH_SUFFIX}/"), file_name))
    is_part_file = in_batch_dir | (
        file_name.startswith("part-") & ~file_name.endswith(BATCH_SUFFIX)
    )
    parent_dir = left(file_path, length(file_path) - length(file_name) - 1)
    return when(is_part_file, parent_dir).otherwise(file_path)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every `raw_line` under the given batches or directories, with its batch `path`.

    Large files are split across tasks, so one bulk batch does not become a straggler. An empty file
    yields one blank line, which is not a record but ensures its batch is audited. An unreadable
    path raises `UnreadableBatchError`.
    """
    files = batch_files(spark, paths)
    placeholder_rows = [(file.batch, "") for file in files if file.entry.size == 0]
    lines = create_df_from_rows(
        spark, placeholder_rows, struct_of(path=STRING, raw_line=STRING)
    )
    non_empty_files = [file.entry for file in files if file.entry.size > 0]
    if visible_files := [entry for entry in non_empty_files if not is_hidden(entry)]:
        lines = _read_visible_lines(spark, visible_files).union(lines)
    if hidden_files := list(filter(is_hidden, non_empty_files)):
        lines = lines.union(read_hidden_lines(spark, hidden_files))
    return lines


def _read_visible_lines(spark: SparkSession, files: Sequence[Entry]) -> DataFrame:
    reader = spark.read.schema("raw_line string").options(
        recursiveFileLookup=True, lineSep="\n"
    )
    with file_settings(spark):
        lines = reader.text([escape_glob(file.path) for file in files])
    # Spark reports the path as a URI, where a plus sign is literal rather than an encoded space.
    uri = col("_metadata.file_path")
    decoded_path = url_decode(replace(uri, lit("+"), lit("%2B")))
    lines_with_file = lines.withColumn(
        "file", when(uri.contains("%"), decoded_path).otherwise(uri)
    )
    return lines_with_file.select(batch_path(col("file")).alias("path"), "raw_line")


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read typed records from a batch or a directory of batches. Malformed input yields nulls."""
    records = with_event_date(bronze_records(read_lines(spark, [path])))
    return records.select("source_batch_id", *TRIP_FIELDS, "event_date")


def batch_manifest(spark: SparkSession, base_path: str) -> DataFrame:
    """List the `path`, `batch_id` and `size_bytes` of each complete batch at or under `base_path`.

    Files are not opened and names are not validated. Paths start with `base_path` as given. The
    result is empty if `base_path` does not exist yet.
    """
    base_path, store, sizes = base_path.rstrip("/"), Store(spark, base_path), Counter()
    location = store.qualify(f"{base_path}/")
    for file in batch_files(spark, [location]) if store.exists(location) else []:
        sizes[
            base_path + file.batch.removeprefix(location.rstrip("/"))
        ] += file.entry.size
    manifest_df = create_df_from_rows(
        spark, sizes.items(), struct_of(path=STRING, size_bytes=LONG)
    )
    return manifest_df.select(
        "path", extract_batch_id("path").alias("batch_id"), "size_bytes"
    )
