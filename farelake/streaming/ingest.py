"""Streaming queries over Bronze: ingest batches as they land and track data quality counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, substr
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.instants import utc_now
from farelake.operators import quality
from farelake.operators.audit import ingest_status
from farelake.plans.ingest import ingest_batches
from farelake.plans.runs import Clock
from farelake.schemas import FILE, LONG, STRING, struct_of
from farelake.session import file_settings, materialize
from farelake.sources.bronze import batch_manifest, batch_path
from farelake.sources.lake import Lake
from farelake.sources.revisions import MergeOnReadTable
from farelake.sources.store import Store, escape_glob
from farelake.streaming.triggers import StreamOptions, file_stream, revise, start

BATCH_QUALITY = struct_of(
    source_batch_id=STRING,
    bronze_records=LONG,
    valid_records=LONG,
    invalid_records=LONG,
    status=STRING,
)


def start_ingest(
    lake: Lake, options: StreamOptions, clock: Clock = utc_now
) -> StreamingQuery:
    """Start a query that ingests every batch that lands in the lake's Bronze directory.

    The stream contains file paths, and each micro-batch ingests the corresponding Bronze batches
    once they are complete. Event IDs are deduplicated against Silver, so there is no state to
    expire, and a micro-batch retried after a crash only adds another audit row.
    """
    spark = lake.spark
    bronze_dir = Store(spark, lake.bronze.prefix).qualify(lake.bronze.prefix)
    reader = file_stream(spark, FILE).format("binaryFile")
    with file_settings(spark):
        files_df = reader.option("recursiveFileLookup", True).load(
            escape_glob(bronze_dir)
        )
    # The heartbeat triggers a micro-batch even when Spark's file source ignores all new files.
    heartbeat_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    discovered_df = files_df.select(batch_path(col("path")).alias("path")).union(
        heartbeat_df.select(lit(""))
    )

    def ingest_micro_batch(paths_df: DataFrame, _epoch_id: int) -> None:
        ingest_batches(
            lake,
            materialize(_find_batches_to_ingest(lake, bronze_dir, paths_df)),
            clock(),
        )

    return start(discovered_df, ingest_micro_batch, options)


def _find_batches_to_ingest(
    lake: Lake, bronze_dir: str, discovered_df: DataFrame
) -> DataFrame:
    """Return complete batches that the file source discovered, plus unaudited ones it ignores."""
    complete_df = batch_manifest(lake.spark, bronze_dir)
    is_hidden = substr("path", lit(len(bronze_dir) + 1)).rlike("/[_.]")
    ignored_df = complete_df.filter(is_hidden | (col("size_bytes") == 0))
    unaudited_df = ignored_df.join(lake.audit.read(), "batch_id", "left_anti").select(
        "path"
    )
    return (
        complete_df.select("path")
        .join(discovered_df, "path", "left_semi")
        .union(unaudited_df)
        .distinct()
    )


def batch_quality(lines_df: DataFrame) -> DataFrame:
    """Count total, valid and invalid records per batch from static or streaming Bronze lines."""
    records_df = quality.bronze_records(lines_df, quality.CHECKED_FIELDS)
    counts_df = records_df.groupBy("source_batch_id").agg(
        count("*").alias("bronze_records"),
        count_if(quality.is_valid()).alias("valid_records"),
    )
    metrics_df = counts_df.withColumn(
        "invalid_records", expr("bronze_records - valid_records")
    )
    return metrics_df.withColumn("status", ingest_status())


def batch_quality_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the sink table for `start_batch_quality`."""
    return MergeOnReadTable(spark, path, BATCH_QUALITY, ("source_batch_id",))


def start_batch_quality(
    lines_df: DataFrame, table: MergeOnReadTable, options: StreamOptions
) -> StreamingQuery:
    """Start a query that upserts `batch_quality` into `table` as each batch's lines arrive."""
    return start(batch_quality(lines_df), partial(revise, table), options)
