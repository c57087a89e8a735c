"""Tests for batch path validation, the attempt and audit ledgers, and next-batch selection."""

from datetime import timedelta

from farelake import schemas
from farelake.operators import attempts, audit, manifest
from farelake.plans import ledger, runs
from tests import rows

PREFIX = "store/bronze/"

PATH_ERRORS = {
    f"{PREFIX}batch_20240229_235959.jsonl": None,
    f"{PREFIX}batch_00010101_000000.jsonl": None,
    "other/batch_20240229_235959.jsonl": "wrong_prefix",
    PREFIX: "not_direct_child",
    f"{PREFIX}old/batch_20240229_235959.jsonl": "not_direct_child",
    f"{PREFIX}old\\batch_20240229_235959.jsonl": "not_direct_child",
    f"{PREFIX}batch_20240229_235959.csv": "not_jsonl",
    f"{PREFIX}batch_20240229_235959.jsonl\n": "not_jsonl",
    f"{PREFIX}trips_20240229_235959.jsonl": "not_batch",
    f"{PREFIX}batch_latest.jsonl": "bad_stamp_format",
    f"{PREFIX}batch_20240229_23595.jsonl": "bad_stamp_format",
    f"{PREFIX}batch_20240229_235959_copy.jsonl": "bad_stamp_format",
    f"{PREFIX}batch_2024022\uff19_235959.jsonl": "bad_stamp_format",
    f"{PREFIX}batch_20241301_000000.jsonl": "bad_stamp_value",
    f"{PREFIX}batch_20230229_000000.jsonl": "bad_stamp_value",
    f"{PREFIX}batch_20240229_250000.jsonl": "bad_stamp_value",
}


def listing(spark, paths):
    return rows.frame(spark, [{"path": path} for path in paths], schemas.BRONZE_LISTING)


def test_path_validation_returns_first_error_or_batch_id(spark):
    results = manifest.validate_batch_paths(
        listing(spark, PATH_ERRORS), PREFIX
    ).collect()
    assert {row.path: row.error for row in results} == PATH_ERRORS
    valid_batch_ids = {"batch_20240229_235959", "batch_00010101_000000"}
    assert {row.batch_id for row in results} == {None, *valid_batch_ids}


def test_pending_batches_uses_latest_attempt_and_falls_back_to_audit(spark):
    done, running, failed, audited, audit_failed, new = batches = [
        *map(rows.batch, range(6))
    ]
    later = rows.at(hours=1)
    attempt_history = [
        rows.attempt("1", done, "FAILED"),
        rows.attempt("2", done, "SUCCESS", later),
        rows.attempt("3", running, "RUNNING"),
        rows.attempt("4", failed, "SUCCESS"),
        rows.attempt("5", failed, "FAILED"),
    ]
    audits = [
        rows.audit(failed),
        rows.audit(audited, "success_with_rejections"),
        rows.audit(audit_failed),
        rows.audit(audit_failed, "FAILED", processed_at=later),
    ]
    pending = manifest.pending_batches(
        listing(
            spark,
            [f"{PREFIX}{name}.jsonl" for name in (*batches, "batch_99999999_99999")],
        ),
        rows.frame(spark, attempt_history, schemas.ATTEMPT),
        rows.frame(spark, audits, schemas.AUDIT),
        PREFIX,
    )
    queue = rows.values(
        manifest.with_queue_position(pending), "queue_position", "batch_id"
    )
    assert queue == [(1, new), (2, audit_failed), (3, failed)]
    assert rows.values(manifest.next_batch(pending), "batch_id") == [new]


def test_audit_check_reports_first_error_per_batch(spark):
    audits = [
        rows.audit("sound", "FAILED", processed_at=rows.at(days=-1)),
        rows.audit("sound", counts=(10, 8, 2, 8)),
        rows.audit("bad_status", "FAILED", counts=(-1, 0, 0, 0)),
        rows.audit("negative_count", counts=(-1, 0, 0, 0)),
        rows.audit("unbalanced", counts=(10, 2**63 - 1, 2**63 - 1, 8)),
        rows.audit("silver_exceeds_valid", counts=(10, 8, 2, 9)),
    ]
    audit_df = rows.frame(spark, audits, schemas.AUDIT)
    batches = rows.frame(spark, [*audits, {"batch_id": "missing_audit"}], schemas.AUDIT)
    results = audit.check_audits(batches, audit_df).collect()
    assert len(results) == 6
    for batch_id, passed, error in results:
        assert (passed, error) == (
            (True, None) if batch_id == "sound" else (False, batch_id)
        )
    latest_audit = audit.audit_for_batch(audit_df, "sound")
    assert rows.values(latest_audit, "status", "audit_rows") == [("SUCCESS", 2)]


def test_attempt_is_stale_only_if_latest_running_and_past_timeout_in_whole_minutes(
    spark,
):
    def make_running_attempt(name: str, **age: int) -> dict:
        return rows.attempt(name, name, "RUNNING", rows.NOW - timedelta(**age))

    attempt_history = [
        make_running_attempt("just in time", minutes=120, seconds=59),
        make_running_attempt("stale", minutes=121),
        make_running_attempt("ancient", days=1),
        make_running_attempt("superseded", days=2),
        rows.attempt("retry", "superseded", "FAILED", rows.NOW),
    ]
    stale = attempts.stale_attempts(
        rows.frame(spark, attempt_history, schemas.ATTEMPT), rows.NOW
    )
    actual = [(row.batch_id, row.age_minutes) for row in stale.collect()]
    assert actual == [("ancient", 1440), ("stale", 121)]


def test_opening_and_finalizing_attempts_is_idempotent(spark, lake):
    path = f"{lake.bronze.prefix}{rows.batch(1)}.jsonl"
    start_rows = [
        {"attempt_id": "a", "path": path, "started_at": rows.at(hours=1)},
        {"attempt_id": "a", "path": path, "started_at": rows.START},
        {"attempt_id": "badly named", "path": "elsewhere", "started_at": rows.START},
    ]
    failure = rows.outcome("a", "FAILED", rows.at(hours=2), error_message="x" * 5000)
    outcome_rows = [
        rows.outcome("a", "SUCCESS"),
        failure,
        failure,
        rows.outcome("nobody", "SUCCESS"),
    ]
    starts = rows.frame(spark, start_rows, schemas.ATTEMPT_START)
    outcomes = rows.frame(spark, outcome_rows, schemas.ATTEMPT_OUTCOME)

    for expected_reasons in (["second_outcome"] * 2, ["not_running"] * 3):
        ledger.open_attempts(lake, starts)
        rejected_df = ledger.finalize_attempts(lake, outcomes)
        assert rows.values(rejected_df, "reason") == [
            *expected_reasons,
            "unknown_attempt",
        ]
        (attempt,) = lake.attempts.read().collect()
        assert attempt[:4] == (
            "a",
            rows.batch(1),
            "FAILED",
            rows.to_naive_utc(rows.START),
        )
        assert attempt.failure_reason == ": " + "x" * 3998


def test_expiring_stale_attempt_makes_its_batch_pending_again(spark, lake):
    stale, active = rows.batch(1), rows.batch(2)
    for batch_id in (stale, active):
        rows.land(lake, batch_id, rows.line())
    running = [
        rows.attempt("1", stale, "RUNNING"),
        rows.attempt("2", active, "RUNNING", rows.NOW),
    ]
    lake.attempts.put(rows.frame(spark, running, schemas.ATTEMPT))

    assert rows.values(ledger.expire_stale_attempts(lake, rows.NOW), "attempt_id") == [
        "1"
    ]
    assert rows.values(runs.find_pending_batches(lake), "batch_id") == [stale]
