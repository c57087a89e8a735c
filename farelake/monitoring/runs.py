"""Run status, failure and trend reports from the Bronze listing and attempt and audit ledgers."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    regexp_replace,
    sequence,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from farelake.functions import instants
from farelake.operators.attempts import STALE_MINUTES, is_stale, latest_attempts
from farelake.operators.audit import audit_error, is_successful, latest_audits
from farelake.operators.manifest import is_running_or_succeeded, eligible_batches
from farelake.relational.intervals import count_overlaps
from farelake.relational.ordered import (
    WindowAggregate,
    WindowFrame,
    exact_percentiles,
    window_aggregates_by_position,
    with_window_aggregates,
)
from farelake.schemas import FAILED, RUNNING, SUCCESS
from farelake.session import materialize

_MAX_TIMESTAMP_MICROS = 2**62


def batch_status_board(
    listing: DataFrame,
    attempts: DataFrame,
    audit: DataFrame,
    prefix: str,
    now: datetime,
) -> DataFrame:
    """Classify each listed or recorded batch as `stale`, `running`, `done`, `retry` or `new`."""
    attempt_stats = attempts.groupBy("batch_id").agg(
        count("*").alias("attempts"),
        count_if(col("status") == FAILED).alias("failed_attempts"),
        F.max(struct("started_at", "attempt_id", "status")).alias("latest"),
    )
    audit_statuses = latest_audits(audit).selectExpr(
        "batch_id", "status AS audit_status"
    )
    listed_batches = eligible_batches(listing, prefix).selectExpr(
        "batch_id", "true AS listed"
    )
    state = (
        when(is_stale(now), "stale")
        .when(col("status") == RUNNING, "running")
        .when(
            coalesce(is_running_or_succeeded(), is_successful("audit_status")), "done"
        )
        .when(coalesce("status", "audit_status").isNotNull(), "retry")
        .otherwise("new")
    )
    return (
        attempt_stats.select("*", "latest.*")
        .join(audit_statuses, "batch_id", "full")
        .join(listed_batches, "batch_id", "full")
        .select(
            "batch_id",
            isnotnull("listed").alias("listed"),
            state.alias("state"),
            zeroifnull("attempts").alias("attempts"),
            zeroifnull("failed_attempts").alias("failed_attempts"),
            col("status").alias("attempt_status"),
            "audit_status",
        )
    )


def partial_failures(attempts: DataFrame, audit: DataFrame) -> DataFrame:
    """Find attempts whose status is inconsistent with the audit rows written while they ran."""
    audited_at = "unix_micros(processed_at)"
    audits = audit.selectExpr(
        "batch_id", f"{audited_at} AS first", f"{audited_at} AS last"
    )
    counts = count_overlaps(
        materialize(_attempt_intervals(attempts)), audits, ["batch_id"], "attempt_id"
    )
    status = col("status")
    has_audit = col("overlaps") > 0
    finding = (
        when((status == SUCCESS) & ~has_audit, "success_without_audit")
        .when((status == FAILED) & has_audit, "failed_after_ingest")
        .when((status == RUNNING) & has_audit, "running_after_ingest")
    )
    return (
        attempts.join(counts, "attempt_id")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .selectExpr(
            "attempt_id",
            "batch_id",
            "started_at",
            "`overlaps` AS audit_rows",
            "finding",
        )
    )


def _attempt_intervals(attempts: DataFrame) -> DataFrame:
    """Return each attempt's inclusive `first` and `last` bounds in epoch microseconds.

    An unfinished attempt ends just before the batch's next later start, if there is one.
    """
    intervals = attempts.selectExpr(
        "batch_id",
        "attempt_id",
        "unix_micros(started_at) first",
        "unix_micros(finished_at) last",
    )
    # Add a marker one microsecond before each start to close any earlier open intervals.
    end_markers = intervals.selectExpr(
        "batch_id", "first - 1 AS first", "true AS is_mark"
    )
    timeline = window_aggregates_by_position(
        intervals.filter("last IS NULL").unionByName(
            end_markers, allowMissingColumns=True
        ),
        ["batch_id"],
        ["first", "is_mark", "attempt_id"],
        next_mark=WindowAggregate(
            "min", expr("IF(is_mark, first, NULL)"), WindowFrame.FROM_HERE
        ),
    )
    open_intervals = timeline.filter("is_mark IS NULL").withColumn(
        "last", coalesce("next_mark", lit(_MAX_TIMESTAMP_MICROS))
    )
    return intervals.filter("last IS NOT NULL").unionByName(
        open_intervals.select(*intervals.columns)
    )


def overlapping_attempts(
    attempts: DataFrame, timeout_minutes: int = STALE_MINUTES
) -> DataFrame:
    """Find concurrent attempts on the same batch, which may have written duplicate events.

    `rival_attempts` is the number of other attempts that each one overlaps. An unfinished attempt
    is assumed to have lasted `timeout_minutes`.
    """
    ended_at = coalesce(
        "finished_at", instants.add_minutes("started_at", lit(timeout_minutes))
    )
    attempt_times = attempts.select(
        "attempt_id", "batch_id", "started_at", ended_at.alias("ended_at")
    )
    intervals = attempt_times.filter("ended_at > started_at").selectExpr(
        "attempt_id",
        "batch_id",
        "unix_micros(started_at) first",
        "unix_micros(ended_at) - 1 last",
    )
    counts = count_overlaps(intervals, intervals, ["batch_id"], "attempt_id")
    concurrent_counts = counts.selectExpr(
        "attempt_id", "`overlaps` - 1 AS rival_attempts"
    )
    return attempt_times.join(
        concurrent_counts.filter("rival_attempts > 0"), "attempt_id"
    )


def failure_streaks(attempts: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures on a batch, and when the batch next succeeded."""
    is_failed = col("status") == FAILED
    attempt = struct("started_at", "attempt_id", "finished_at")
    # Gaps and islands: failures with the same running count of non-failed attempts form a streak.
    timeline = with_window_aggregates(
        attempts,
        ["batch_id"],
        ["started_at", "attempt_id"],
        streak=WindowAggregate("sum", (~is_failed).cast("int"), WindowFrame.UP_TO_HERE),
        next_success=WindowAggregate(
            "min", when(col("status") == SUCCESS, attempt), WindowFrame.FROM_HERE
        ),
    )
    streaks = (
        timeline.filter(is_failed)
        .groupBy("batch_id", "streak")
        .agg(
            F.min(struct("started_at", "attempt_id")).alias("opener"),
            count("*").alias("failures"),
            F.min("next_success.finished_at").alias("recovered_at"),
        )
    )
    return streaks.select(
        "batch_id",
        col("opener.attempt_id").alias("first_attempt_id"),
        col("opener.started_at").alias("first_failed_at"),
        "failures",
        "recovered_at",
        instants.minutes_between("opener.started_at", "recovered_at").alias(
            "recovery_minutes"
        ),
    )


def daily_backlog(
    listing: DataFrame, attempts: DataFrame, audit: DataFrame, prefix: str
) -> DataFrame:
    """Count landed, newly processed and pending batches per day, including inactive days."""
    daily_counts = (
        _pending_intervals(eligible_batches(listing, prefix), attempts, audit)
        .selectExpr(
            "stack(2, landed_on, 1, 0, cleared_on, 0, 1) AS (day, landed, cleared)"
        )
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(F.sum("landed").alias("landed"), F.sum("cleared").alias("cleared"))
    )
    # An unpartitioned window is safe: there is at most one row per day, regardless of batch count.
    day_window = Window.orderBy("day")
    return (
        daily_counts.withColumn(
            "backlog", F.sum(expr("landed - cleared")).over(day_window)
        )
        .withColumn("next_day", lead("day").over(day_window))
        .withColumn("backlog_date", explode(instants.date_range("day", "next_day")))
        .selectExpr(
            "backlog_date",
            "IF(backlog_date = day, landed, 0) AS landed",
            "IF(backlog_date = day, cleared, 0) AS cleared",
            "backlog",
        )
    )


def _pending_intervals(
    batches: DataFrame, attempts: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return the dates on which each batch landed and first succeeded.

    Attempts take precedence over audit rows.
    """
    attempt_summary = attempts.groupBy("batch_id").agg(
        F.min(when(col("status") == SUCCESS, col("finished_at"))).alias("succeeded_at"),
        lit(True).alias("attempted"),
    )
    successful_audits = audit.filter(is_successful())
    audit_summary = successful_audits.groupBy("batch_id").agg(
        F.min("processed_at").alias("audited_at")
    )
    completed_at = expr("IF(attempted, succeeded_at, audited_at)")
    cleared_at = when(completed_at.isNotNull(), greatest(completed_at, "landed_at"))
    history = batches.join(attempt_summary, "batch_id", "left").join(
        audit_summary, "batch_id", "left"
    )
    return history.select(
        instants.utc_date("landed_at").alias("landed_on"),
        instants.utc_date(cleared_at).alias("cleared_on"),
    )


def daily_run_summary(attempts: DataFrame) -> DataFrame:
    """Count runs by start date and status, with duration percentiles for successful runs."""
    runs = attempts.withColumn("run_date", instants.utc_date("started_at"))
    status = col("status")
    counts = runs.groupBy("run_date").agg(
        count("*").alias("attempts"),
        count_distinct("batch_id").alias("batches"),
        count_if(status == SUCCESS).alias("succeeded"),
        count_if(status == FAILED).alias("failed"),
        count_if(status == RUNNING).alias("running"),
    )
    seconds = (
        instants.micros_between("started_at", "finished_at")
        / instants.MICROS_PER_SECOND
    )
    successful_runs = runs.withColumn("seconds", seconds).filter(
        (status == SUCCESS) & (seconds >= 0)
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    durations = exact_percentiles(successful_runs, ["run_date"], "seconds", percentiles)
    return counts.join(durations, "run_date", "left")


def failure_reason_groups(attempts: DataFrame) -> DataFrame:
    """Group failed attempts by the first line of the failure reason, with numbers masked."""
    first_line = substring_index(coalesce("failure_reason", lit("")), "\n", 1)
    with_pattern = attempts.withColumn(
        "pattern", regexp_replace(first_line, "[0-9]+", "#")
    )
    is_failed = col("status") == FAILED
    failure_stats = (
        with_pattern.filter(is_failed)
        .groupBy("pattern")
        .agg(
            count("*").alias("failures"),
            count_distinct("batch_id").alias("batches"),
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
        )
    )
    blocked_counts = (
        latest_attempts(with_pattern).filter(is_failed).groupBy("pattern").count()
    )
    return failure_stats.join(blocked_counts, "pattern", "left").select(
        "pattern",
        "failures",
        "batches",
        zeroifnull("count").alias("blocked_batches"),
        "first_seen_at",
        "last_seen_at",
    )


def reject_rate_trend(audit: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each day's reject rate with the rate over the preceding `lookback_days`.

    Only the latest audit row of each batch is counted, and only if it passes validation.
    """
    valid_audits = latest_audits(audit).filter(audit_error().isNull())
    daily_totals = valid_audits.groupBy(
        instants.utc_date("processed_at").alias("day")
    ).agg(
        count("*").alias("batches"),
        F.sum("bronze_records").alias("records"),
        F.sum("invalid_records").alias("rejects"),
    )
    # Fan out each day's totals to that day and every later day whose lookback window includes it.
    exploded = daily_totals.withColumn(
        "age", explode(sequence(lit(0), lit(lookback_days)))
    )
    current = "FILTER (WHERE age = 0)"
    prior = "FILTER (WHERE age > 0)"
    return (
        exploded.groupBy(date_add("day", "age").alias("audit_date"))
        .agg(
            expr(f"sum(batches) {current} AS batches"),
            expr(f"sum(records) {current} AS bronze_records"),
            expr(f"sum(rejects) {current} AS invalid_records"),
            expr(
                f"try_divide(sum(rejects) {current}, sum(records) {current}) AS reject_rate"
            ),
            expr(
                f"try_divide(sum(rejects) {prior}, sum(records) {prior}) AS prior_rate"
            ),
        )
        .filter("batches IS NOT NULL")
    )
