"""Reader for hidden batch files, which Spark skips because their names start with `_` or `.`."""

import io
import sys
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from farelake.errors import UnreadableBatchError
from farelake.schemas import LONG, STRING, struct_of
from farelake.session import create_df_from_rows
from farelake.sources.task_files import Entry, is_arrow_accessible, resolve_file_system

# Pickle these functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TASK_BYTES = 16 * 1024 * 1024


def is_hidden(file: Entry) -> bool:
    """Check whether Spark would skip the file even when given its explicit path."""
    return file.name.startswith(("_", "."))


def read_hidden_lines(spark: SparkSession, files: Sequence[Entry]) -> DataFrame:
    """Read each `raw_line` with its file `path`. Large files are split across tasks."""
    if not is_arrow_accessible(files[0].path):
        raise UnreadableBatchError(
            f"Neither Spark nor Arrow can open {files[0].path}; rename it"
        )
    splits = [
        (file.path, start, min(start + _TASK_BYTES, file.size))
        for file in files
        for start in range(0, file.size, _TASK_BYTES)
    ]
    splits_df = create_df_from_rows(
        spark, splits, struct_of(path=STRING, start=LONG, stop=LONG)
    )
    lines = splits_df.repartition(len(splits)).mapInArrow(
        _read_splits, "path string, line binary"
    )
    return lines.selectExpr("path", "string(line) AS raw_line")


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the lines of each file split. A line belongs to the split in which it starts."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        fs, path = resolve_file_system(split["path"])
        with io.BufferedReader(fs.open_input_file(path), 2**20) as file:
            if split["start"]:
                file.seek(split["start"] - 1)
                file.readline()
            offset, lines = file.tell(), []
            while offset < split["stop"] and (line := file.readline()):
                offset += len(line)
                lines.append(line.removesuffix(b"\n"))
        if lines:
            yield pa.record_batch({"path": [split["path"]] * len(lines), "line": lines})
