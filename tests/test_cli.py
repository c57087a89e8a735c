"""Test the CLI from event landing through Gold reconciliation, including failure recovery."""

from pathlib import Path
from unittest.mock import patch

import pytest

from farelake import catalog, cli, schemas
from farelake.plans import gold, ingest, ledger, maintenance, runs
from tests import rows


@pytest.fixture
def farelake(lake):
    return lambda *args: cli.main([*args, "--lake", lake.root])


def test_next_run_retries_failed_batch(
    spark, lake, farelake, tmp_path, monkeypatch, capsys
):
    older_batch = rows.batch(1)
    newer_batch = rows.batch(2)
    events = [
        rows.trip("a", batch_id=older_batch),
        rows.trip("b", batch_id=newer_batch, fare_inr=50.0),
    ]
    rows.frame(spark, events, schemas.TRIP).write.parquet(str(tmp_path / "events"))
    assert farelake("land", str(tmp_path / "events")) == 0

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(gold, "silver_to_gold", rows.make_failing_stub())
        farelake("run")
    assert rows.values(lake.silver.read(), "event_id") == ["b"]
    assert not lake.published.exists()

    assert farelake("run", "--all") == 0
    attempts = rows.values(lake.attempts.read(), "batch_id", "status")
    assert attempts == [
        (older_batch, "SUCCESS"),
        (newer_batch, "FAILED"),
        (newer_batch, "SUCCESS"),
    ]
    published_df = spark.table(f"{lake.database}.published_metrics")
    assert rows.values(published_df, "trip_count", "total_revenue") == [(2, 150.0)]
    assert spark.table(f"{lake.database}.silver_trips").count() == 2

    capsys.readouterr()
    assert farelake("status") == 0
    assert capsys.readouterr().out.count("done") == 2


def test_reconciliation_fails_until_gold_is_repaired(spark, lake, farelake, caplog):
    assert farelake("reconcile") == 1
    assert "Silver is empty" in caplog.text

    lake.silver.append(rows.silver(spark, [rows.stored()]))
    lake.published.append(rows.frame(spark, [rows.gold("Invented")], schemas.GOLD))
    assert farelake("reconcile") == 1
    assert "1 groups expected, 1 published, 2 mismatched" in caplog.text
    assert "Invented" in caplog.text

    assert farelake("repair") == 0
    assert [row.asDict() for row in lake.published.read().collect()] == [rows.gold()]


def test_corrections_propagate_to_gold_incrementally(spark, lake, farelake, capsys):
    lake.silver.append(rows.silver(spark, [rows.stored()]))
    lake.published.append(rows.frame(spark, [rows.gold()], schemas.GOLD))
    correction = rows.line(event_timestamp=rows.at(days=1), fare_inr=123.45)
    assert farelake("correct", rows.land(lake, "fixes", correction)) == 0
    assert farelake("gold", "--since", rows.NOW.isoformat()) == 0
    assert "123.45" in capsys.readouterr().out
    assert rows.values(lake.published.read(), "event_date") == [rows.at(days=1).date()]


def test_run_returns_distinct_exit_code_per_outcome(spark, lake, farelake):
    assert farelake("run") == 4
    rows.land(lake, "notes", "not a batch")
    assert farelake("run") == 4
    rows.land(lake, rows.batch(1))
    assert farelake("run") == 1
    lake.silver.append(rows.silver(spark, [rows.stored()]))
    assert farelake("run") == 0
    assert farelake("run") == 3

    assert rows.values(lake.audit.read(), "bronze_records") == [0, 0]
    catalog_attempts_df = spark.table(f"{lake.database}.batch_attempts")
    assert rows.table(catalog_attempts_df) == rows.table(lake.attempts.read())
    assert rows.values(catalog_attempts_df, "status") == ["FAILED", "SUCCESS"]


@pytest.mark.parametrize(
    ("command", "module", "job"),
    [
        (["load"], runs, "load_to_gold"),
        (["ingest", "batches"], ingest, "bronze_to_silver"),
        (["gold"], gold, "silver_to_gold"),
        (["compact"], maintenance, "compact_silver"),
        (["expire", "--minutes", "5"], ledger, "expire_stale_attempts"),
        (["audit", "batch"], cli, "audit_for_batch"),
        (["stream"], cli, "start_ingest"),
    ],
)
def test_command_dispatches_to_job(farelake, command, module, job):
    with patch.object(module, job, autospec=True) as mock_job:
        assert farelake(*command) == 0
    mock_job.assert_called_once()


def test_stale_command_is_read_only(spark, lake, farelake, capsys):
    lake.attempts.put(
        rows.frame(spark, [rows.attempt("dead", "b", "RUNNING")], schemas.ATTEMPT)
    )
    paths_before = set(Path(lake.root).rglob("*"))
    assert farelake("stale") == 0
    assert "dead" in capsys.readouterr().out
    assert set(Path(lake.root).rglob("*")) == paths_before


def test_record_command_prints_rejected_outcomes(spark, farelake, tmp_path, capsys):
    outcomes_df = rows.frame(
        spark, [rows.outcome("nobody", "SUCCESS")], schemas.ATTEMPT_OUTCOME
    )
    outcomes_df.write.parquet(str(tmp_path / "outcomes"))
    assert farelake("record", "--outcomes", str(tmp_path / "outcomes")) == 0
    assert "unknown_attempt" in capsys.readouterr().out


def test_run_fails_on_invalid_batch_name(farelake):
    assert farelake("run", "--bronze-path", "elsewhere/batch.jsonl") == 1


def test_query_command_writes_full_result_to_parquet(
    spark, realistic_snapshot, tmp_path
):
    output_dir = str(tmp_path / "counts")
    assert (
        cli.main(
            ["query", "layer_counts", str(realistic_snapshot), "--output", output_dir]
        )
        == 0
    )
    assert rows.values(spark.read.parquet(output_dir), "layer") == ["gold", "silver"]


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.queries().keys()
