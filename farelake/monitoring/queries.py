"""Monitoring reports that run against the snapshot in the `snapshot` directory."""

from pyspark.sql import DataFrame, SparkSession

from farelake.monitoring import bronze, layers, runs
from farelake.sources.snapshot import (
    BRONZE_PREFIX,
    TAKEN_AT,
    read_lines_for_parsing,
    read_table,
    read_tables,
)

_BATCH_TABLES = ("bronze_listing", "batch_attempts", "batch_audit")


def bronze_line_outcomes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report whether each Bronze line would be loaded into Silver and, if not, why."""
    silver = read_table(spark, snapshot, "silver_trips")
    return bronze.classify_ingest_outcomes(
        read_lines_for_parsing(spark, snapshot), silver
    )


def reject_rule_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count rejected records by batch and validation rule."""
    return bronze.count_rejects_by_rule(read_lines_for_parsing(spark, snapshot))


def bronze_schema_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the keys and JSON types that producers send, and when each first appeared."""
    return bronze.detect_schema_drift(read_lines_for_parsing(spark, snapshot))


def bronze_batch_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile each Bronze batch's time range and records with a mismatched batch ID."""
    return bronze.profile_batches(read_lines_for_parsing(spark, snapshot))


def conflicting_replays(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find replayed events that differ from their stored version."""
    silver = read_table(spark, snapshot, "silver_trips")
    return bronze.find_conflicting_replays(
        read_lines_for_parsing(spark, snapshot), silver
    )


def sample_rejects_for_review(spark: SparkSession, snapshot: str) -> DataFrame:
    """Randomly sample up to 100 rejected lines per rule for manual review."""
    return bronze.sample_rejects(read_lines_for_parsing(spark, snapshot))


def batch_status_board(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the state of every known batch."""
    tables = read_tables(spark, snapshot, *_BATCH_TABLES)
    return runs.batch_status_board(*tables, BRONZE_PREFIX, TAKEN_AT)


def partial_failure_diagnosis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find runs that wrote data but did not complete, or succeeded without an audit row."""
    return runs.partial_failures(
        *read_tables(spark, snapshot, "batch_attempts", "batch_audit")
    )


def overlapping_attempts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find attempts that ran concurrently on the same batch."""
    return runs.overlapping_attempts(read_table(spark, snapshot, "batch_attempts"))


def failure_streaks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each batch's streaks of consecutive failures and their recovery times."""
    return runs.failure_streaks(read_table(spark, snapshot, "batch_attempts"))


def daily_backlog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the landed batches still awaiting their first success at the end of each day."""
    return runs.daily_backlog(
        *read_tables(spark, snapshot, *_BATCH_TABLES), BRONZE_PREFIX
    )


def daily_run_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize run counts, outcomes and durations by day."""
    return runs.daily_run_summary(read_table(spark, snapshot, "batch_attempts"))


def failure_reason_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count failures by error message pattern."""
    return runs.failure_reason_groups(read_table(spark, snapshot, "batch_attempts"))


def reject_rate_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare each day's reject rate with the rate over the preceding week."""
    return runs.reject_rate_trend(read_table(spark, snapshot, "batch_audit"))


def silver_integrity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report data integrity issues in each Silver partition."""
    return layers.audit_silver_integrity(read_table(spark, snapshot, "silver_trips"))


def audit_storage_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find batches whose audit counts do not match the stored row counts."""
    tables = read_tables(
        spark, snapshot, "batch_audit", "silver_trips", "quarantine_trips"
    )
    return layers.find_audit_storage_mismatches(*tables)


def quarantine_resolution(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the resolution status of each batch's quarantined rows."""
    quarantine, silver = read_tables(
        spark, snapshot, "quarantine_trips", "silver_trips"
    )
    return layers.quarantine_resolution(
        quarantine, silver, read_lines_for_parsing(spark, snapshot)
    )


def late_arrival_curve(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report Silver ingestion lag in days, to show when a date can be considered complete."""
    return layers.late_arrival_curve(read_table(spark, snapshot, "silver_trips"))


def gold_version_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report how each day's zone metrics were restated as late trips arrived."""
    return layers.gold_version_history(read_table(spark, snapshot, "silver_trips"))


def zone_freshness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each zone's data freshness and how far the published metrics lag behind."""
    silver, published = read_tables(
        spark, snapshot, "silver_trips", "published_metrics"
    )
    return layers.zone_freshness(silver, published, TAKEN_AT)


def zone_spellings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find spelling variants of each pickup zone, with their trip counts and revenue."""
    return layers.find_zone_spelling_variants(
        read_table(spark, snapshot, "silver_trips")
    )
