"""Read-only queries that apply the core operators to the snapshot in the `snapshot` directory."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import (
    attempts,
    audit,
    incremental,
    manifest,
    metrics,
    quality,
    reconciliation,
)
from farelake.schemas import TRIP_FIELDS
from farelake.session import materialize
from farelake.sources.snapshot import (
    BRONZE_PREFIX,
    TAKEN_AT,
    read_lines_for_parsing,
    read_table,
    read_tables,
)


def classify_records(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify each Bronze record as valid or invalid and list its failed rules."""
    records = quality.bronze_records(
        read_lines_for_parsing(spark, snapshot), quality.CHECKED_FIELDS
    )
    return quality.classify(records.select("source_batch_id", *quality.CHECKED_FIELDS))


def valid_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the Bronze records that pass validation, including duplicates."""
    return quality.valid_trips(_read_bronze_records(spark, snapshot))


def invalid_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the Bronze records that an ingest would quarantine, with their failed rules."""
    return quality.invalid_trips(_read_bronze_records(spark, snapshot))


def check_classification(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute audit counts for each Bronze batch and check that they account for every record."""
    classified = quality.classify_lines(
        read_lines_for_parsing(spark, snapshot), quality.CHECKED_FIELDS
    )
    return audit.check_classification(audit.batch_counts(classified))


def dedupe_within_batch(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate valid records by batch and event, with the original row count in `copies`."""
    return incremental.dedupe_batch(valid_trips(spark, snapshot))


def new_events(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the records that a full Bronze ingest would add to Silver, with their source batch."""
    valid_records = materialize(valid_trips(spark, snapshot))
    return incremental.new_events(
        valid_records, read_table(spark, snapshot, "silver_trips")
    )


def daily_zone_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute trip count, revenue and averages per date and pickup zone from Silver."""
    return metrics.daily_zone_metrics(read_table(spark, snapshot, "silver_trips"))


def top_zone_days(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top 20 daily zone metric rows by latest date, then highest trip count."""
    return metrics.top_zone_days(daily_zone_metrics(spark, snapshot))


def layer_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the row counts of Silver and the published Gold table."""
    return metrics.layer_counts(
        *read_tables(spark, snapshot, "silver_trips", "published_metrics")
    )


def check_gold(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check that the published table is non-empty and its revenue is finite and non-negative."""
    return metrics.check_gold(read_table(spark, snapshot, "published_metrics"))


def unmatched_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find groups that exist only in Silver or only in the published table."""
    return reconciliation.unmatched_groups(_load_aligned_metrics(spark, snapshot))


def metric_mismatches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find published groups whose metrics differ from Silver's by more than a cent."""
    return reconciliation.metric_mismatches(_load_aligned_metrics(spark, snapshot))


def mismatch_sample(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the first 20 mismatches between Silver and the published table."""
    return reconciliation.mismatch_sample(
        reconciliation.mismatch_report(_load_aligned_metrics(spark, snapshot))
    )


def check_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report whether the published table reconciles with Silver, with supporting counts."""
    return reconciliation.check_reconciliation(_load_aligned_metrics(spark, snapshot))


def latest_audits(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the latest audit row for each batch."""
    return audit.latest_audits(read_table(spark, snapshot, "batch_audit"))


def check_audits(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate the latest audit row of every batch that has run, reporting its first error."""
    audits, runs = read_tables(spark, snapshot, "batch_audit", "batch_attempts")
    return audit.check_audits(
        audits.select("batch_id").union(runs.select("batch_id")), audits
    )


def latest_attempts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the latest attempt for each batch."""
    return attempts.latest_attempts(read_table(spark, snapshot, "batch_attempts"))


def stale_attempts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find batches whose latest attempt had been RUNNING for over two hours, oldest first."""
    return attempts.stale_attempts(
        read_table(spark, snapshot, "batch_attempts"), TAKEN_AT
    )


def refused_outcomes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the outcomes that would be rejected after adding the start requests to the ledger."""
    table_names = ("batch_attempts", "attempt_starts", "attempt_outcomes")
    ledger, starts, outcomes = read_tables(spark, snapshot, *table_names)
    new_attempts = attempts.build_new_attempts(ledger, starts, BRONZE_PREFIX)
    return attempts.rejected_outcomes(ledger.unionByName(new_attempts), outcomes)


def validate_batch_paths(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the batch ID or the first naming error for each listed path."""
    paths = read_table(spark, snapshot, "bronze_listing").select("path")
    return manifest.validate_batch_paths(paths, BRONZE_PREFIX)


def eligible_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the listing rows that have a valid batch path."""
    return manifest.eligible_batches(
        read_table(spark, snapshot, "bronze_listing"), BRONZE_PREFIX
    )


def audit_only_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find batches that were ingested successfully but have no recorded attempt."""
    audits, runs = read_tables(spark, snapshot, "batch_audit", "batch_attempts")
    return manifest.audit_only_batches(audits, runs)


def processed_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the batches that automatic selection skips because they are complete or running."""
    runs, audits = read_tables(spark, snapshot, "batch_attempts", "batch_audit")
    return manifest.processed_batches(runs, audits)


def pending_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the pending batches with their position in the processing queue."""
    return manifest.with_queue_position(_load_pending_batches(spark, snapshot))


def next_batch(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the batch that the next automatic run would process."""
    return manifest.next_batch(_load_pending_batches(spark, snapshot))


def _read_bronze_records(spark: SparkSession, snapshot: str) -> DataFrame:
    records = quality.bronze_records(read_lines_for_parsing(spark, snapshot))
    return records.select("source_batch_id", *TRIP_FIELDS)


def _load_aligned_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    published = read_table(spark, snapshot, "published_metrics")
    return reconciliation.align_metrics(daily_zone_metrics(spark, snapshot), published)


def _load_pending_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    tables = read_tables(
        spark, snapshot, "bronze_listing", "batch_attempts", "batch_audit"
    )
    return manifest.pending_batches(*tables, BRONZE_PREFIX)
