"""Find pending batches from the Bronze listing and the attempt and audit ledgers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from farelake.functions.batch_names import extract_batch_id, get_path_error
from farelake.operators.audit import AUDIT_RECENCY_ORDER, is_successful, latest_audits
from farelake.relational.ordered import (
    WindowAggregate,
    WindowFrame,
    with_window_aggregates,
)
from farelake.schemas import RUNNING, SUCCESS
from farelake.session import materialize


def validate_batch_paths(listing: DataFrame, prefix: str) -> DataFrame:
    """Validate each `path`, adding either its `batch_id` or its first naming `error`."""
    validated = listing.withColumn("error", get_path_error(col("path"), prefix))
    batch_id = when(isnull("error"), extract_batch_id("path"))
    return validated.select(*listing.columns, batch_id.alias("batch_id"), "error")


def eligible_batches(listing: DataFrame, prefix: str) -> DataFrame:
    """Return the listing rows that have a valid batch path, with their `batch_id`."""
    valid_paths = listing.filter(get_path_error(col("path"), prefix).isNull())
    return valid_paths.select(extract_batch_id("path").alias("batch_id"), "*")


def is_running_or_succeeded(status_col: str = "status") -> Column:
    """Check whether the latest attempt is RUNNING or SUCCESS, either of which blocks new runs."""
    return col(status_col).isin(SUCCESS, RUNNING)


def audit_only_batches(audit: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find batches that were ingested successfully but have no recorded attempt."""
    ingested_batches = latest_audits(audit).filter(is_successful()).select("batch_id")
    return ingested_batches.join(
        attempts.select("batch_id").distinct(), "batch_id", "left_anti"
    )


def processed_batches(attempts: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the batches that automatic selection skips, with the source ledger in `evidence`.

    Attempts take precedence over audits, because a run can ingest its batch and still fail before
    Gold is verified.
    """
    attempt_rows = attempts.selectExpr(
        "batch_id", "struct(started_at, attempt_id, status) AS attempt"
    )
    audit_rows = audit.select("batch_id", struct(*AUDIT_RECENCY_ORDER).alias("audit"))
    latest = (
        attempt_rows.unionByName(audit_rows, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(F.max("attempt").alias("attempt"), F.max("audit").alias("audit"))
    )
    source_ledger = when(is_running_or_succeeded("attempt.status"), "attempt").when(
        isnull("attempt") & is_successful("audit.status"), "audit"
    )
    return latest.select("batch_id", source_ledger.alias("evidence")).dropna(
        subset="evidence"
    )


def pending_batches(
    listing: DataFrame, attempts: DataFrame, audit: DataFrame, prefix: str
) -> DataFrame:
    """Return the `batch_id` and `path` of every eligible, unprocessed batch."""
    eligible = eligible_batches(listing.select("path"), prefix)
    return eligible.join(processed_batches(attempts, audit), "batch_id", "left_anti")


def next_batch(pending: DataFrame) -> DataFrame:
    """Return the newest pending batch, if any. Batch IDs sort chronologically."""
    return pending.orderBy(desc("batch_id")).limit(1)


def with_queue_position(pending: DataFrame) -> DataFrame:
    """Add a 1-based `queue_position` in automatic processing order (newest first)."""
    reverse_running_count = WindowAggregate("sum", lit(1), WindowFrame.FROM_HERE)
    return with_window_aggregates(
        materialize(pending), [], ["batch_id"], queue_position=reverse_running_count
    )
