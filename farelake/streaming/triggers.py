"""Helpers for reading file streams and starting queries with a `foreachBatch` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from farelake.session import file_settings, settings
from farelake.sources.revisions import MergeOnReadTable

# Use RocksDB because state never expires and can outgrow the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    `checkpoint` is the checkpoint location on shared storage. With a trigger `interval` such as
    "1 minute" the query runs until stopped; otherwise it processes the available data and ends.
    `state_partitions` is fixed by the first run and defaults to the session's shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


def file_stream(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a reader for new files of any age. By default Spark skips files over a week old."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def parquet_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files that arrive under `path` as a stream."""
    with file_settings(spark):
        return file_stream(spark, schema).parquet(path)


def start(
    stream_df: DataFrame, sink: Callable[[DataFrame, int], None], options: StreamOptions
) -> StreamingQuery:
    """Start a query that calls `sink` with each micro-batch's new or updated rows and its ID."""
    trigger_options = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger_options)
        .foreachBatch(sink)
    )
    state_conf = dict(_STATE_SETTINGS)
    if options.state_partitions:
        state_conf["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    # The query copies the session configuration at startup.
    with file_settings(stream_df.sparkSession), settings(
        stream_df.sparkSession, state_conf
    ):
        return writer.option("checkpointLocation", options.checkpoint).start()


def revise(
    table: MergeOnReadTable,
    rows: DataFrame,
    trigger: int,
    removed: DataFrame | None = None,
) -> None:
    """Write a micro-batch's changes as revision number `trigger`. Call from within `foreachBatch`.

    The revision is tagged with the query ID from the checkpoint, so a retried micro-batch replaces
    its own revision, while a query with a different checkpoint fails instead of overwriting it.
    """
    query_id = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    table.put(rows, trigger, removed, writer=f"stream {query_id}")


def run_until_terminated(
    spark: SparkSession, start_stream: Callable[[], StreamingQuery]
) -> None:
    """Start a query and await termination. Its file sources keep reading this session's config."""
    with file_settings(spark):
        start_stream().awaitTermination()
