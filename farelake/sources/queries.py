"""Storage round-trip queries that write snapshot data to a sandbox and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from farelake.functions.instants import instant
from farelake.session import materialize, scratch_path
from farelake.sources import bronze
from farelake.sources.landing import land_bronze, land_lines
from farelake.sources.sandbox import bronze_files, restore
from farelake.sources.snapshot import PUBLISHED_AT, read_table


def land_bronze_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the producer's events to Bronze as JSON Lines and read them back."""
    bronze_dir = scratch_path(spark, "bronze")
    land_bronze(read_table(spark, snapshot, "trip_events"), bronze_dir)
    return bronze.read_bronze(spark, bronze_dir).drop("event_date")


def read_bronze(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return typed records from all pending batch files, each tagged with its source batch."""
    bronze_dir = scratch_path(spark, "bronze")
    land_lines(read_table(spark, snapshot, "bronze_lines"), bronze_dir)
    return bronze.read_bronze(spark, bronze_dir)


def list_landed_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the path, ID and size of every pending batch in storage."""
    with bronze_files(spark, snapshot) as root:
        manifest_df = materialize(bronze.batch_manifest(spark, root))
    return manifest_df.select(
        substr("path", lit(len(f"{root}/") + 1)).alias("path"),
        col("batch_id").alias("source_batch_id"),
        "size_bytes",
    )


def register_silver_partitions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Register the latest Silver loads and return per-date statistics queried through SQL."""
    lake = restore(spark, snapshot)
    silver_df = read_table(spark, snapshot, "silver_trips")
    ingested_before_publish = col("ingestion_timestamp") < instant(PUBLISHED_AT)
    lake.silver.append(silver_df.filter(ingested_before_publish))
    lake.register_silver()
    lake.silver.append(silver_df.filter(~ingested_before_publish))
    return spark.sql(f"""
        SELECT event_date,
               count(*) AS trip_count,
               count(DISTINCT event_id) AS event_count,
               max(ingestion_timestamp) AS last_ingested_at
        FROM {lake.register_silver()}
        GROUP BY event_date
    """)
