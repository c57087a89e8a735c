"""Spark session setup, scoped configuration and the checkpoint directory for intermediate data."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.errors import LakeError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run compiles more than the default 100 classes and reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "farelake", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. None of them affects results."""
    conf = {**DEFAULT_SETTINGS, **(extra_conf or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for listing, reading and writing many files."""
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    return settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_parallelism
            ),
            # Unlike the default INT96, these timestamps have statistics that enable data skipping.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Pack a few hundred small batch files into each task instead of thirty.
            "spark.sql.files.openCostInBytes": "512k",
            # Writes have per-file overhead, so even a small load into many partitions needs all cores.
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        },
    )


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently, so that straggler tasks do not leave cores idle."""
    # Scope the settings to the whole pool, so one thread finishing does not revert them for others.
    with file_settings(spark), ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return _local_temp_dir().name
    raise LakeError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
    )


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="farelake-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from rows on the driver, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()
