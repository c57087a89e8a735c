"""Tests for stage ordering and outcome recording in a pipeline run, using stubbed stages."""

from pathlib import Path

import pytest

from farelake.errors import InvalidBatchPathError, OutcomeRejectedError
from farelake.plans import gold, ingest, ledger, runs
from farelake.sources.lake import Lake
from tests import rows

STAGES = {
    "ingest_batches": ingest,
    "register_silver": Lake,
    "register_audit": Lake,
    "silver_to_gold": gold,
    "verify_published": gold,
    "verify_audits": ingest,
    "verify_totals": gold,
}


@pytest.fixture(autouse=True)
def called(monkeypatch) -> list[str]:
    called_stages = []
    for stage, target in STAGES.items():
        monkeypatch.setattr(
            target, stage, lambda *_, stage=stage, **__: called_stages.append(stage)
        )
    return called_stages


@pytest.fixture
def run(lake) -> runs.Run:
    path = f"{lake.bronze.prefix}{rows.batch(1)}.jsonl"
    return runs.build_named_batch_run(lake, path, lambda: rows.START)


def recorded(lake: Lake) -> list[tuple]:
    return rows.values(lake.attempts.read(), "status", "failure_reason")


def test_stages_run_in_order_and_success_is_recorded(lake, run, called):
    assert run.execute()
    assert called == list(STAGES)
    assert recorded(lake) == [("SUCCESS", None)]


def test_first_failure_aborts_run_and_is_recorded(lake, run, called, monkeypatch):
    monkeypatch.setattr(gold, "silver_to_gold", rows.make_failing_stub("disk full"))
    with pytest.raises(OSError, match="disk full"):
        run.execute()
    assert called == ["ingest_batches", "register_silver", "register_audit"]
    assert recorded(lake) == [("FAILED", "OSError: disk full")]


def test_original_error_is_raised_when_failure_cannot_be_recorded(
    lake, run, monkeypatch
):
    monkeypatch.setattr(ingest, "ingest_batches", rows.make_failing_stub("disk full"))
    monkeypatch.setattr(
        ledger, "finalize_attempts", rows.make_failing_stub("ledger down")
    )
    with pytest.raises(OSError, match="disk full") as exc_info:
        run.execute()
    assert "ledger down" in exc_info.value.__notes__[0]
    assert recorded(lake) == [("RUNNING", None)]


def test_run_fails_when_success_cannot_be_recorded(lake, run, monkeypatch):
    monkeypatch.setattr(
        ledger, "finalize_attempts", rows.make_failing_stub("ledger down")
    )
    with pytest.raises(OSError, match="ledger down"):
        run.execute()
    assert recorded(lake) == [("RUNNING", None)]


def test_run_fails_when_attempt_is_expired_concurrently(lake, run, monkeypatch):
    def expire_attempts(_lake):
        ledger.expire_stale_attempts(lake, rows.NOW)

    monkeypatch.setattr(gold, "verify_totals", expire_attempts)
    with pytest.raises(OutcomeRejectedError, match="not_running"):
        run.execute()
    assert recorded(lake)[0][0] == "FAILED"


def test_invalid_batch_path_fails_before_any_write(lake):
    with pytest.raises(InvalidBatchPathError, match="bad_stamp_format"):
        runs.build_named_batch_run(lake, f"{lake.bronze.prefix}batch_latest.jsonl")
    assert not Path(lake.root).exists()


def test_run_is_noop_without_pending_batches(lake, called):
    rows.land(lake, "notes", "not a batch")
    assert not runs.build_next_batch_run(lake).execute()
    assert called == []
    assert rows.list_data_files(lake.root) == set()
