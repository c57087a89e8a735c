"""The audit ledger: counts of records read, rejected and accepted by each batch ingest."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    size,
    struct,
    when,
)

from farelake.functions.instants import instant
from farelake.schemas import AUDIT, AUDIT_COUNTS, SUCCESS, SUCCESS_WITH_REJECTIONS

# Sort key for a batch's audit rows. The row with the maximum key is the latest.
AUDIT_RECENCY_ORDER = ("processed_at", "status", *AUDIT_COUNTS)


def batch_counts(classified: DataFrame) -> DataFrame:
    """Compute the four audit counts per batch of classified lines; zeros if all lines are blank.

    `silver_records` counts the batch's distinct valid events, including those already in Silver.
    Valid and invalid records use separate predicates so `check_classification` can reconcile them.
    """
    event_counts = classified.groupBy(
        col("source_batch_id").alias("batch_id"), "event_id"
    ).agg(
        count_if("is_record").alias("records"),
        count_if("is_valid").alias("valid"),
        count_if(col("is_record") & (size("failed_rules") > 0)).alias("invalid"),
    )
    return event_counts.groupBy("batch_id").agg(
        F.sum("records").alias("bronze_records"),
        F.sum("valid").alias("valid_records"),
        F.sum("invalid").alias("invalid_records"),
        count_if(col("valid") > 0).alias("silver_records"),
    )


def check_classification(counts: DataFrame) -> DataFrame:
    """Add `balanced`, which is true when the valid and invalid counts sum to the Bronze count."""
    return counts.withColumn(
        "balanced", expr("bronze_records = valid_records + invalid_records")
    )


def ingest_status() -> Column:
    """Derive a batch's status from `invalid_records`. A fully rejected batch still succeeds."""
    return when(col("invalid_records") == 0, SUCCESS).otherwise(SUCCESS_WITH_REJECTIONS)


def batch_audit(counts: DataFrame, now: datetime) -> DataFrame:
    """Build audit rows from batch counts."""
    return counts.withColumns({"status": ingest_status(), "processed_at": instant(now)})


def is_successful(status_col: str = "status") -> Column:
    """Check whether an audit status is one of the two success statuses (case-insensitive)."""
    return col(status_col).rlike(rf"(?iu)\A({SUCCESS}|{SUCCESS_WITH_REJECTIONS})\z")


def latest_audits(audit: DataFrame) -> DataFrame:
    """Return the latest audit row for each batch, with its audit row count in `audit_rows`."""
    return (
        audit.groupBy("batch_id")
        .agg(
            F.max(struct(*AUDIT_RECENCY_ORDER)).alias("latest"),
            count("*").alias("audit_rows"),
        )
        .select("batch_id", "latest.*", "audit_rows")
        .select(*AUDIT.names, "audit_rows")
    )


def audit_for_batch(audit: DataFrame, batch_id: str) -> DataFrame:
    """Return a batch's latest audit row, if any. The filter is pushed down to the scan."""
    return latest_audits(audit.filter(col("batch_id") == batch_id))


def audit_error() -> Column:
    """Return an audit row's first validation error, or null if the row is valid."""
    return (
        when(isnull("status"), "missing_audit")
        .when(~is_successful(), "bad_status")
        .when(least(*AUDIT_COUNTS) < 0, "negative_count")
        # Subtract rather than add to avoid overflow on implausibly large counts.
        .when(expr("bronze_records - valid_records != invalid_records"), "unbalanced")
        .when(expr("silver_records > valid_records"), "silver_exceeds_valid")
    )


def check_audits(batches: DataFrame, audit: DataFrame) -> DataFrame:
    """Validate the latest audit row for each `batch_id` in `batches`."""
    return (
        batches.select("batch_id")
        .distinct()
        .join(latest_audits(audit), "batch_id", "left")
        .withColumn("error", audit_error())
        .select("batch_id", isnull("error").alias("passed"), "error")
    )
