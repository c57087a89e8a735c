"""Readers for snapshots: point-in-time exports of a lake as a directory of `<table>.parquet`.

Reports read a snapshot directly. Jobs that write are dry-run against a copy (see `sandbox`).
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas

# Default timestamps for when the snapshot was taken and when its metrics were last published.
TAKEN_AT = datetime(2024, 3, 1, tzinfo=UTC)
PUBLISHED_AT = datetime(2024, 2, 22, tzinfo=UTC)

# Landing prefix for Bronze batches. Paths in a snapshot are relative to the storage root.
BRONZE_PREFIX = "lake/bronze/trips/"

TABLES = {
    "trip_events": schemas.TRIP,
    "bronze_lines": schemas.BRONZE_LINE,
    "bronze_listing": schemas.BRONZE_LISTING,
    "silver_trips": schemas.SILVER,
    "quarantine_trips": schemas.QUARANTINE,
    "published_metrics": schemas.GOLD,
    "batch_audit": schemas.AUDIT,
    "batch_attempts": schemas.ATTEMPT,
    "attempt_starts": schemas.ATTEMPT_START,
    "attempt_outcomes": schemas.ATTEMPT_OUTCOME,
}


def read_table(spark: SparkSession, snapshot: str, table_name: str) -> DataFrame:
    """Read a table from the `snapshot` directory using its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{snapshot}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, snapshot: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from a snapshot."""
    return [read_table(spark, snapshot, name) for name in table_names]


def read_lines_for_parsing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the snapshot's Bronze lines with enough partitions to parse them in parallel.

    The lines compress so well that a single input split can take seconds to parse. The shuffle is
    skipped if the table already has enough splits.
    """
    lines_df = read_table(spark, snapshot, "bronze_lines")
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * lines_df.rdd.getNumPartitions() > parallelism:
        return lines_df
    return lines_df.repartition(parallelism, "path", "line_no")
