"""Tests that streams handle late data and replay micro-batches idempotently after a crash."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelake import schemas
from farelake.sources.lake import Lake
from farelake.sources.revisions import MergeOnReadTable
from farelake.streaming import ingest, ledger, trips
from farelake.streaming.triggers import StreamOptions, parquet_stream
from tests import rows


@pytest.fixture
def options(tmp_path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that runs a stream and crashes it after a given method, before the micro-batch commits."""

    def run_and_crash(target_class: type, method_name: str, start_query) -> None:
        original = getattr(target_class, method_name)
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(
                target_class,
                method_name,
                lambda *a, **k: rows.make_failing_stub()(original(*a, **k)),
            )
            start_query().awaitTermination()

    return run_and_crash


def append_to_silver(lake: Lake, *records: dict) -> None:
    lake.silver.append(rows.silver(lake.spark, records))


def read_silver_stream(lake: Lake):
    return parquet_stream(lake.spark, lake.silver.path, schemas.SILVER)


def test_late_trip_merges_two_shifts_exactly_once(
    spark, lake, tmp_path, options, crash_after
):
    table = trips.driver_shifts_table(spark, str(tmp_path / "shifts"))

    def start_query():
        return trips.start_driver_shifts(read_silver_stream(lake), table, options)

    append_to_silver(
        lake, rows.stored(), rows.stored(event_timestamp=rows.at(minutes=160))
    )
    start_query().awaitTermination()
    assert rows.values(table.read(), "trip_count") == [1, 1]

    append_to_silver(lake, rows.stored(event_timestamp=rows.at(minutes=80)))
    crash_after(MergeOnReadTable, "put", start_query)
    start_query().awaitTermination()
    shifts = rows.values(table.read(), "shift_start", "shift_end", "trip_count")
    assert shifts == [
        (rows.to_naive_utc(rows.START), rows.to_naive_utc(rows.at(minutes=180)), 3)
    ]


def test_micro_batch_reads_only_shifts_near_its_trips(spark, lake, tmp_path, options):
    table = trips.driver_shifts_table(spark, str(tmp_path / "shifts"))

    def append_and_process(*days: int) -> None:
        start_times = {str(day): rows.at(days=day) for day in days}
        append_to_silver(
            lake,
            *[
                rows.stored(driver_id=key, event_timestamp=start_times[key])
                for key in start_times
            ],
        )
        parallel_options = replace(options, state_partitions=8)
        trips.start_driver_shifts(
            read_silver_stream(lake), table, parallel_options
        ).awaitTermination()

    append_and_process(*range(40))
    # Corrupt the row data in every file that the next micro-batch should skip.
    unrelated_files = [
        file
        for file in rows.list_data_files(table.path)
        if not {"0", "39"} & set(pq.ParquetFile(file).read()["driver_id"].to_pylist())
    ]
    for file in unrelated_files:
        file.write_bytes(b"PAR1" + b"\xff" * 60 + file.read_bytes()[64:])
        file.with_name(f".{file.name}.crc").unlink()
    append_and_process(0, 39)

    changes_df = table.history().filter("revision = 1 AND NOT removed")
    assert unrelated_files and rows.values(changes_df, "driver_id", "trip_count") == [
        ("0", 2),
        ("39", 2),
    ]


def test_trip_is_counted_in_both_overlapping_windows(spark, lake, tmp_path, options):
    table = trips.zone_demand_table(spark, str(tmp_path / "demand"))
    for start_time in (rows.at(minutes=30), rows.at(minutes=30, microseconds=-1)):
        append_to_silver(
            lake, rows.stored(event_timestamp=start_time, passenger_count=3)
        )
        trips.start_zone_demand(
            read_silver_stream(lake), table, options
        ).awaitTermination()
    assert rows.table(table.read()) == [
        (
            "North",
            datetime(2024, 2, 1, 7, 30),
            datetime(2024, 2, 1, 8, 30),
            1,
            3,
            100.0,
        ),
        ("North", datetime(2024, 2, 1, 8), datetime(2024, 2, 1, 9), 2, 6, 200.0),
        (
            "North",
            datetime(2024, 2, 1, 8, 30),
            datetime(2024, 2, 1, 9, 30),
            1,
            3,
            100.0,
        ),
    ]


def test_batch_quality_accumulates_line_counts_across_micro_batches(
    spark, tmp_path, options
):
    table = ingest.batch_quality_table(spark, str(tmp_path / "quality"))
    input_dir = tmp_path / "lines"
    initial_batches = {
        "b": [rows.line(), ""],
        "blank": [" "],
        "clean": [rows.line(passenger_count=4)],
    }
    for batches in (
        initial_batches,
        {"b": [rows.line(), rows.line(passenger_count=5), "{"]},
    ):
        rows.bronze(spark, batches).write.parquet(str(input_dir), "append")
        lines_df = parquet_stream(spark, str(input_dir), schemas.BRONZE_LINE)
        ingest.start_batch_quality(lines_df, table, options).awaitTermination()
    expected = [
        ("b", 4, 2, 2, "SUCCESS_WITH_REJECTIONS"),
        ("clean", 1, 1, 0, "SUCCESS"),
    ]
    assert rows.table(table.read()) == expected


def test_stream_never_overwrites_revisions_from_another_writer(
    spark, lake, tmp_path, options
):
    lake.attempts.put(
        rows.frame(spark, [rows.attempt("old", "b", "SUCCESS")], schemas.ATTEMPT)
    )
    start_event = {
        "attempt_id": "new",
        "path": f"bronze/{rows.batch(1)}.jsonl",
        "started_at": rows.START,
    }
    rows.frame(spark, [start_event], schemas.ATTEMPT_START).write.parquet(
        str(tmp_path / "starts")
    )
    (tmp_path / "outcomes").mkdir()
    starts_df = parquet_stream(spark, str(tmp_path / "starts"), schemas.ATTEMPT_START)
    outcomes_df = parquet_stream(
        spark, str(tmp_path / "outcomes"), schemas.ATTEMPT_OUTCOME
    )

    def run_stream(table: MergeOnReadTable, checkpoint: str) -> None:
        stream_options = replace(options, checkpoint=str(tmp_path / checkpoint))
        ledger.start_attempt_ledger(
            starts_df, outcomes_df, "bronze/", table, stream_options
        ).awaitTermination()

    streamed_table = replace(lake.attempts, path=str(tmp_path / "streamed"))
    run_stream(streamed_table, "first")
    for table, existing_id in ((lake.attempts, "old"), (streamed_table, "new")):
        with pytest.raises(StreamingQueryException, match="another writer"):
            run_stream(table, f"after {existing_id}")
        assert rows.values(table.read(), "attempt_id") == [existing_id]


def test_gold_counts_late_trips_exactly_once_and_rounds_only_output(
    lake, options, crash_after
):
    def start_query():
        return trips.start_gold_metrics(read_silver_stream(lake), lake, options)

    append_to_silver(
        lake,
        rows.stored(fare_inr=0.004),
        rows.stored(event_timestamp=rows.at(days=400)),
    )
    start_query().awaitTermination()
    append_to_silver(lake, rows.stored(fare_inr=0.004))
    crash_after(Lake, "register_published", start_query)
    start_query().awaitTermination()

    published = rows.values(lake.published.read(), "trip_count", "total_revenue")
    assert published == [(1, 100.0), (2, 0.01)]


def test_outcome_is_buffered_across_restart_until_start_event_arrives(
    spark, lake, tmp_path, options
):
    input_schemas = {
        "starts": schemas.ATTEMPT_START,
        "outcomes": schemas.ATTEMPT_OUTCOME,
    }
    for name in input_schemas:
        (tmp_path / name).mkdir()

    def append_and_process(name: str, row: dict) -> list:
        rows.frame(spark, [row], input_schemas[name]).write.mode("append").parquet(
            str(tmp_path / name)
        )
        streams = [
            parquet_stream(spark, str(tmp_path / n), schema)
            for n, schema in input_schemas.items()
        ]
        ledger.start_attempt_ledger(
            *streams, "bronze/", lake.attempts, options
        ).awaitTermination()
        return rows.values(lake.attempts.read(), "batch_id", "status", "failure_reason")

    assert (
        append_and_process(
            "outcomes", rows.outcome("a", "FAILED", error_type="Timeout")
        )
        == []
    )
    start_event = {
        "attempt_id": "a",
        "path": f"bronze/{rows.batch(1)}.jsonl",
        "started_at": rows.START,
    }
    assert append_and_process("starts", start_event) == [
        (rows.batch(1), "FAILED", "Timeout: ")
    ]


def test_ingest_processes_each_batch_once_regardless_of_file_age(lake, options):
    rows.land(lake, rows.batch(2), rows.line("a"))
    ingest.start_ingest(lake, options).awaitTermination()
    # Simulate a batch restored from a backup, with one synthetic malformed line.
    restored_file = rows.land(
        lake, rows.batch(1), rows.line("a"), rows.line("b"), "not json"
    )
    os.utime(restored_file, (1, 1))
    ingest.start_ingest(lake, options).awaitTermination()

    assert rows.values(lake.silver.read(), "event_id") == ["a", "b"]
    assert rows.values(lake.audit.read(), "batch_id") == [rows.batch(1), rows.batch(2)]
    assert rows.values(lake.quarantine.read(), "source_batch_id") == [rows.batch(1)]


def test_ingest_processes_hidden_and_empty_batches_once_and_defers_incomplete_batches(
    lake, options
):
    def ingest_and_read_audit() -> list[tuple]:
        ingest.start_ingest(lake, options).awaitTermination()
        return rows.values(lake.audit.read(), "batch_id", "bronze_records")

    def write_part_file(number: int) -> None:
        path = Path(
            lake.bronze.prefix, "bulk.jsonl", f"part-{'0' * 16}-0000{number}-of-00002"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(rows.line(f"e{number}"))

    write_part_file(1)
    assert ingest_and_read_audit() == []
    rows.land(lake, "_late", rows.line("late"))
    rows.land(lake, "empty")
    assert ingest_and_read_audit() == [("_late", 1), ("empty", 0)]
    write_part_file(2)
    assert ingest_and_read_audit() == [("_late", 1), ("bulk", 2), ("empty", 0)]
