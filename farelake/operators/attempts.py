"""The attempt ledger: each run of a batch starts as RUNNING and is closed exactly once."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    format_string,
    isnotnull,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    when,
)

from farelake.functions.batch_names import extract_batch_id, get_path_error
from farelake.functions.instants import instant, minutes_between
from farelake.relational.joins import join_lookup
from farelake.relational.ranking import first_per_key
from farelake.schemas import ATTEMPT, FAILED, RUNNING
from farelake.session import materialize

# A RUNNING attempt is considered stale after this many minutes.
STALE_MINUTES = 120

# Maximum length, in characters, of a failure reason stored in the ledger.
REASON_LENGTH = 4000

# Ascending sort keys for deduplicating an attempt's start requests and outcomes (first row kept).
START_ORDER = ("started_at", "path")
OUTCOME_ORDER = ("finished_at", "status", "error_type", "error_message")


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the most recently started attempt for each batch, regardless of status."""
    return first_per_key(
        attempts, ["batch_id"], [desc("started_at"), desc("attempt_id")]
    )


def is_stale(now: datetime, stale_minutes: int = STALE_MINUTES) -> Column:
    """Check whether an attempt has been RUNNING for more than `stale_minutes` whole minutes."""
    is_overdue = minutes_between("started_at", instant(now)) > stale_minutes
    return (col("status") == RUNNING) & is_overdue


def stale_attempts(
    attempts: DataFrame, now: datetime, stale_minutes: int = STALE_MINUTES
) -> DataFrame:
    """Return stale attempts, oldest first, considering only the latest attempt per batch."""
    age = minutes_between("started_at", instant(now)).alias("age_minutes")
    return (
        latest_attempts(attempts)
        .filter(is_stale(now, stale_minutes))
        .select("batch_id", "attempt_id", "status", "started_at", age)
        .orderBy("started_at", "batch_id")
    )


def build_timeout_outcomes(stale: DataFrame, now: datetime) -> DataFrame:
    """Build a FAILED outcome for each row returned by `stale_attempts`."""
    return stale.select(
        "attempt_id",
        lit(FAILED).alias("status"),
        instant(now).alias("finished_at"),
        lit("StaleAttempt").alias("error_type"),
        format_string("no outcome after %d minutes", "age_minutes").alias(
            "error_message"
        ),
    )


def filter_valid_starts(starts: DataFrame, prefix: str) -> DataFrame:
    """Return the start requests that have a valid Bronze path."""
    return starts.filter(get_path_error(col("path"), prefix).isNull())


def build_new_attempts(ledger: DataFrame, starts: DataFrame, prefix: str) -> DataFrame:
    """Build one RUNNING row per valid attempt in `starts` that is not already in the ledger."""
    return (
        first_per_key(filter_valid_starts(starts, prefix), ["attempt_id"], START_ORDER)
        .join(ledger, "attempt_id", "left_anti")
        .select(
            "attempt_id",
            extract_batch_id("path").alias("batch_id"),
            lit(RUNNING).alias("status"),
            "started_at",
            lit(None).cast("timestamp").alias("finished_at"),
            lit(None).cast("string").alias("failure_reason"),
        )
    )


def failure_reason() -> Column:
    """Return `Type: message`, truncated to `REASON_LENGTH`, for a FAILED outcome, else null."""
    reason = expr("concat(coalesce(error_type, ''), ': ', coalesce(error_message, ''))")
    return when(col("status") == FAILED, left(reason, lit(REASON_LENGTH)))


class ValidatedOutcomes:
    """Outcomes validated against a ledger. Only the first for each RUNNING attempt is accepted.

    The ranking and join are materialized once, so later ledger changes do not affect the result.
    """

    def __init__(self, ledger: DataFrame, outcomes: DataFrame):
        # Row IDs distinguish duplicate outcomes. Materialize to keep the IDs stable across reads.
        self._reports = materialize(
            outcomes.withColumn("report", monotonically_increasing_id())
        )
        first_outcomes = first_per_key(
            self._reports, ["attempt_id"], [*OUTCOME_ORDER, "report"]
        )
        attempts = ledger.selectExpr(
            "attempt_id", "batch_id", "started_at", "status AS ledger_status"
        )
        with_reason = first_outcomes.withColumn("failure_reason", failure_reason())
        joined = with_reason.join(attempts, "attempt_id", "left")
        self._firsts = materialize(
            joined.select(*ATTEMPT.names, "ledger_status", "report")
        )

    def closed(self) -> DataFrame:
        """Return the updated ledger rows for attempts closed by these outcomes."""
        return self._firsts.filter(col("ledger_status") == RUNNING).select(
            *ATTEMPT.names
        )

    def refused(self) -> DataFrame:
        """Return the rejected outcomes, each with its `reason`."""
        first_outcomes = self._firsts.selectExpr(
            "attempt_id", "ledger_status", "report AS first_report"
        )
        reason = (
            when(isnull("ledger_status"), "unknown_attempt")
            .when(col("ledger_status") != RUNNING, "not_running")
            .when(expr("report != first_report"), "second_outcome")
        )
        return (
            join_lookup(self._reports, first_outcomes, ["attempt_id"])
            .select("attempt_id", "status", "finished_at", reason.alias("reason"))
            .filter(isnotnull("reason"))
        )


def rejected_outcomes(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that cannot be applied to the ledger, each with its `reason`."""
    return ValidatedOutcomes(ledger, outcomes).refused()
