"""Utilities for running NumPy and Arrow code on batches of rows with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.llm.columns import with_struct_fields

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Intermediate arrays use about 20 times as much memory as the text in a batch.
BATCH_BYTES = 2 * 1024 * 1024

Built = TypeVar("Built")

# Maps column names to Arrow arrays, NumPy arrays or lists of equal length.
ColumnBatch = Mapping[str, Any]


class WorkerLocal(Generic[Built]):
    """An object that is lazily built once per Python worker and cached while a job uses it."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: object
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Add the columns that `batch_fn` computes from each batch of `input_col`.

    Only `input_col` is sent to Python. The other columns stay in the JVM.
    """
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_batch(batch: pa.Array) -> pa.Array:
        return _to_record_batch(batch_fn(batch), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that filtering on its output does not evaluate it twice.
    return with_struct_fields(df, compute_batch.asNondeterministic()(input_col))


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `partition_fn` to the batches of each partition, producing any number of rows."""
    _limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema) for columns in partition_fn(batches)
        )

    return df.mapInArrow(map_partition, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless the caller has already configured one.

    The setting is not restored afterward, because Spark reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of a partition as dicts, for tasks that do substantial work per row."""
    for batch in batches:
        yield from batch.to_pylist()


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting `data` at the element offsets `bounds`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at the element offsets `bounds`."""
    return pa.LargeListArray.from_arrays(bounds, values)
