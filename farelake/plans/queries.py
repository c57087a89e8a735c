"""Queries that each run one job on a sandbox copy of the snapshot and return the result."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.errors import DataQualityError
from farelake.functions.instants import instant
from farelake.operators.audit import latest_audits
from farelake.operators.incremental import dedupe_silver
from farelake.operators.metrics import daily_zone_metrics, gold_totals
from farelake.plans import drills, gold, ingest, ledger, maintenance, runs
from farelake.schemas import AUDIT_COUNTS, GOLD_KEYS, QUARANTINE
from farelake.session import materialize
from farelake.sources.lake import Lake
from farelake.sources.sandbox import (
    HISTORY_TABLES,
    bronze_files,
    with_silver_overlay,
    restore,
)
from farelake.sources.snapshot import (
    BRONZE_PREFIX,
    PUBLISHED_AT,
    TAKEN_AT,
    read_lines_for_parsing,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)

# The bulk replay batch, which `process_named_batch` processes by default.
BULK_REPLAY_PATH = f"{BRONZE_PREFIX}batch_20240227_030000.jsonl"

_LEDGER_BY_STATUS_SQL = """
    WITH per_batch AS (
        SELECT batch_id, status,
               count(*) AS attempts,
               count(failure_reason) AS with_reason,
               max(finished_at) AS finished_at,
               max(struct(started_at, attempt_id)) AS latest
        FROM IDENTIFIER(:ledger)
        GROUP BY batch_id, status
    ), marked AS (
        SELECT *, latest = max(latest) OVER (PARTITION BY batch_id) AS is_current FROM per_batch
    )
    SELECT :stage AS stage, status,
           sum(attempts) AS attempts,
           sum(with_reason) AS with_reason,
           max(finished_at) AS last_finished_at,
           count_if(is_current) AS current_batches
    FROM marked
    GROUP BY status
"""


def bronze_to_silver(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest all incoming batches, oldest first, and return Silver."""
    lake = restore(spark, snapshot, "silver_trips", "quarantine_trips", "batch_audit")
    with bronze_files(spark, snapshot) as bronze_dir:
        ingest.bronze_to_silver(lake, bronze_dir, TAKEN_AT)
    return lake.silver.read()


def bronze_to_silver_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest all incoming batches and return the appended audit rows with new record counts."""
    lake = with_silver_overlay(restore(spark, snapshot, "batch_audit"), snapshot)
    summary = ingest.ingest_lines(
        lake, read_lines_for_parsing(spark, snapshot), TAKEN_AT
    )
    return summary.select(
        "batch_id", *AUDIT_COUNTS, "new_records", "status", "processed_at"
    )


def replace_quarantine(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replace incoming batches' rejects and return the quarantine, partitioned by batch and date."""
    lake = restore(
        spark, snapshot, "quarantine_trips", quarantine_layout="batch_and_date"
    )
    ingest.rebuild_quarantine(lake, read_lines_for_parsing(spark, snapshot), TAKEN_AT)
    return lake.quarantine.read().select(*QUARANTINE.names)


def silver_to_gold(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild Gold from all of Silver and return the published table."""
    lake = restore(spark, snapshot, "silver_trips", "published_metrics")
    gold.silver_to_gold(lake)
    return lake.published.read()


def first_load_to_gold(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load Bronze into an empty lake and return the published table."""
    lake = restore(spark, snapshot)
    with bronze_files(spark, snapshot) as bronze_dir, _log_and_suppress_check_failure():
        runs.load_to_gold(lake, bronze_dir, TAKEN_AT)
    return lake.published.read()


def reconcile_gold(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the groups that are missing, unexpected or incorrect in the published table."""
    return gold.reconcile(
        *read_tables(spark, snapshot, "silver_trips", "published_metrics")
    ).report


def upsert_gold_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert groups with new trips since the last publish and return the published table."""
    lake = with_silver_overlay(restore(spark, snapshot, "published_metrics"), snapshot)
    gold.upsert_gold_groups(lake, PUBLISHED_AT)
    return lake.published.read()


def repair_published_gold(spark: SparkSession, snapshot: str) -> DataFrame:
    """Repair the published table and return the applied inserts, replacements and deletes."""
    lake = with_silver_overlay(restore(spark, snapshot, "published_metrics"), snapshot)
    changes, _ = gold.repair_published(lake)
    return changes


def compact_silver(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return Silver after compaction, with one row per event."""
    lake = restore(spark, snapshot, "silver_trips")
    maintenance.compact_silver(lake)
    return lake.silver.read()


def upsert_corrected_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a compacted Silver after upserting the latest version of each incoming event."""
    lake = _restore_with_compacted_silver(spark, snapshot)
    maintenance.upsert_corrections(
        lake, read_lines_for_parsing(spark, snapshot), TAKEN_AT
    )
    return lake.silver.read()


def backfill_corrections_to_gold(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill incoming corrections and return the published table with restated groups flagged."""
    lake = _restore_with_compacted_silver(spark, snapshot)
    lake.publish(daily_zone_metrics(lake.silver.read()))
    groups = maintenance.backfill_corrections(
        lake, read_lines_for_parsing(spark, snapshot), TAKEN_AT
    )
    with _log_and_suppress_check_failure():
        gold.verify_published(lake)
    restated = groups.withColumn("restated", lit(True))
    return (
        lake.published.read()
        .join(restated, list(GOLD_KEYS), "left")
        .fillna({"restated": False})
    )


def open_attempts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Open attempts for the requested runs and return the attempt ledger."""
    return _restore_with_opened_attempts(spark, snapshot).attempts.read()


def finalize_attempts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Open the requested attempts, apply the reported outcomes and return the attempt ledger."""
    lake = _restore_with_opened_attempts(spark, snapshot)
    rejected = ledger.finalize_attempts(
        lake, read_table(spark, snapshot, "attempt_outcomes")
    )
    for reason, count in rejected.groupBy("reason").count().collect():
        log.info("Refused %d outcomes: %s", count, reason)
    return lake.attempts.read()


def register_attempt_ledger(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize the ledger via SQL initially, after opening attempts and after finalizing them."""
    lake = restore(spark, snapshot, "batch_attempts")
    table_name = lake.register_attempts()

    def summarize_by_status(stage: str) -> DataFrame:
        return materialize(
            spark.sql(_LEDGER_BY_STATUS_SQL, {"stage": stage, "ledger": table_name})
        )

    initial = summarize_by_status("initial")
    ledger.open_attempts(lake, read_table(spark, snapshot, "attempt_starts"))
    opened = summarize_by_status("opened")
    ledger.finalize_attempts(lake, read_table(spark, snapshot, "attempt_outcomes"))
    return initial.union(opened).union(summarize_by_status("finalized"))


def expire_stale_attempts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Mark stale attempts as FAILED so their batches can be retried, and return the ledger."""
    lake = restore(spark, snapshot, "batch_attempts")
    ledger.expire_stale_attempts(lake, TAKEN_AT)
    return lake.attempts.read()


def process_named_batch(
    spark: SparkSession, snapshot: str, path: str = BULK_REPLAY_PATH
) -> DataFrame:
    """Process the batch at `path` through to Gold and return the published table."""
    lake = restore(spark, snapshot, *HISTORY_TABLES)
    _execute_sandbox_run(runs.build_named_batch_run(lake, path, _clock))
    return lake.published.read()


def process_next_batch(spark: SparkSession, snapshot: str) -> DataFrame:
    """Process the next pending batch and return a run summary, empty if nothing is pending."""
    lake = restore(spark, snapshot, *HISTORY_TABLES)
    run = _execute_sandbox_run(runs.build_next_batch_run(lake, _clock))
    audits = latest_audits(
        lake.audit.read().filter(col("processed_at") == instant(TAKEN_AT))
    )
    totals = gold_totals(lake.published.read()).first()
    return (
        run.recorded()
        .selectExpr("batch_id", "attempt_id", "status AS attempt_status")
        .join(
            audits.selectExpr("batch_id", "status AS audit_status", *AUDIT_COUNTS),
            "batch_id",
        )
        .withColumn("silver_rows", lit(lake.silver.read().count()).cast("long"))
        .withColumn("gold_rows", lit(totals.gold_rows).cast("long"))
        .withColumn("total_revenue", lit(totals.total_revenue))
    )


def drain_pending_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Process all pending batches through to Gold, newest first, and return a summary per batch."""
    run = _execute_sandbox_run(
        runs.build_backlog_run(restore(spark, snapshot, *HISTORY_TABLES), _clock)
    )
    return run.ingested.selectExpr(
        "batch_id",
        "status AS audit_status",
        *AUDIT_COUNTS,
        "new_records",
        "new_revenue",
    )


def resume_stopped_ingest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return row counts after an ingest that fails between writes, a retry and a rerun."""
    lake = restore(spark, snapshot, "silver_trips", "quarantine_trips", "batch_audit")
    return drills.stop_and_resume_ingest(
        lake, read_lines_for_parsing(spark, snapshot), TAKEN_AT
    )


def resume_stopped_publish(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the published table after an interrupted publish and after a successful retry."""
    lake = restore(spark, snapshot, "published_metrics")
    return drills.stop_and_resume_publish(with_silver_overlay(lake, snapshot))


def fail_and_retry_batch(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the lake state after a run that fails at Gold and the next run ten minutes later."""
    lake = restore(spark, snapshot, *HISTORY_TABLES)
    return drills.fail_and_retry_run(lake, TAKEN_AT, timedelta(minutes=10))


@contextmanager
def _log_and_suppress_check_failure() -> Iterator[None]:
    """Log and suppress `DataQualityError` so a query can still return the resulting lake state."""
    try:
        yield
    except DataQualityError as error:
        log.warning("The job stopped at a check: %s", error)


def _execute_sandbox_run(run: runs.Run) -> runs.Run:
    with _log_and_suppress_check_failure():
        run.execute()
    return run


def _restore_with_compacted_silver(spark: SparkSession, snapshot: str) -> Lake:
    lake = restore(spark, snapshot)
    lake.silver.append(dedupe_silver(read_table(spark, snapshot, "silver_trips")))
    return lake


def _restore_with_opened_attempts(spark: SparkSession, snapshot: str) -> Lake:
    lake = restore(spark, snapshot, "batch_attempts")
    ledger.open_attempts(lake, read_table(spark, snapshot, "attempt_starts"))
    return lake


def _clock() -> datetime:
    return TAKEN_AT
