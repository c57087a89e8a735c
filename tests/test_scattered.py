"""Tests for tables with many small partitions. Edge-case names and corruption are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from farelake.plans import ingest, runs
from farelake.schemas import DATE, INT, STRING, struct_of
from farelake.sources import small_files
from farelake.sources.lake import Lake
from farelake.sources.scattered import NestedPartitionTable
from farelake.sources.store import Store
from farelake.sources.tables import Table
from tests import rows

SCHEMA = struct_of(number=INT, name=STRING, day=DATE)
EDGE_CASE_NAMES = [
    "plain",
    "007",
    "a b+c",
    "50%2F",
    "../up",
    "_x",
    "=:#?*[{^}]\\'\"\n",
    "Café",
    None,
]


@pytest.fixture
def table(spark, tmp_path) -> NestedPartitionTable:
    return NestedPartitionTable(
        spark, str(tmp_path / "odd [table]"), SCHEMA, ("name", "day")
    )


def test_rejects_are_written_and_read_without_driver_commit_or_file_index(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "_save", rows.make_failing_stub())
    monkeypatch.setattr(Table, "_load", rows.make_failing_stub())
    lake = Lake.at(spark, str(tmp_path), quarantine_layout="batch_and_date")
    batches = {"a": [rows.line(fare_inr=0), "not json"], "b": ["not json"]}

    ingest.rebuild_quarantine(lake, rows.bronze(spark, batches), rows.NOW)

    stored_rejects = rows.values(
        lake.quarantine.read(), "source_batch_id", "event_date"
    )
    assert stored_rejects == [("a", None), ("a", rows.START.date()), ("b", None)]
    (dated_file,) = (
        file
        for file in rows.list_data_files(lake.root)
        if "event_date=2024-02-01" in str(file)
    )
    dated_file.write_text("made-up damage")
    assert rows.values(lake.quarantine.read("b"), "raw_line") == ["not json"]
    with pytest.raises(PythonException, match="Parquet"):
        lake.quarantine.read().collect()


def test_partition_layout_is_compatible_with_spark(spark, table):
    days = (date(2024, 2, 1), None)
    records = [
        {"number": 1, "name": name, "day": day}
        for name in EDGE_CASE_NAMES
        for day in days
    ]
    input_df = rows.frame(spark, records * 2, SCHEMA)
    native_table = Table(spark, f"{table.path}-plain", SCHEMA, table.partition_by)

    table.append(input_df)
    native_table.append(input_df)

    def list_partition_dirs(root: str) -> set[Path]:
        return {file.parent.relative_to(root) for file in rows.list_data_files(root)}

    assert list_partition_dirs(table.path) == list_partition_dirs(native_table.path)
    for reader in (
        table,
        Table(**vars(table)),
        NestedPartitionTable(**vars(native_table)),
    ):
        assert rows.table(reader.read()) == rows.table(input_df)


def test_large_partition_preserves_all_rows(spark, table):
    table.append(
        spark.range(25_000).selectExpr("int(id) number", "'a' name", "date(null) day")
    )
    assert rows.values(table.read(), "number") == list(range(25_000))


def test_file_publish_task_is_idempotent(tmp_path):
    (staged_file := tmp_path / "piece").write_text("rows")
    manifest = pa.record_batch({"path": ["a=1/b=2/part"], "piece": [str(staged_file)]})
    for _ in range(2):
        list(small_files.publish(f"file:{tmp_path}", [manifest]))
    assert (tmp_path / "a=1/b=2/part").read_text() == "rows"


def test_repeated_rebuild_rewrites_only_batches_with_changed_rejects(spark, lake):
    unchanged_lines = [rows.line("free", fare_inr=0), "not json", "not json"]
    before = {
        "same": unchanged_lines,
        "": unchanged_lines,
        "changed": ["cut 1"],
        "halved": ["cut"] * 2,
    }
    after = {
        "same": unchanged_lines[::-1],
        "": unchanged_lines,
        "changed": ["cut 2"],
        "halved": ["cut"],
    }
    ingest.rebuild_quarantine(lake, rows.bronze(spark, before), rows.NOW)
    initial_files = rows.list_data_files(lake.root)

    ingest.rebuild_quarantine(lake, rows.bronze(spark, after), rows.NOW)

    assert len(initial_files & rows.list_data_files(lake.root)) == 2
    expected = sorted(
        (batch_id, line) for batch_id, lines in after.items() for line in lines
    )
    assert (
        rows.values(lake.quarantine.read(), "source_batch_id", "raw_line") == expected
    )

    later_timestamp = rows.at(days=99)
    ingest.rebuild_quarantine(lake, rows.bronze(spark, after), later_timestamp)
    assert (
        rows.values(lake.quarantine.read(), "ingestion_timestamp")
        == [rows.to_naive_utc(later_timestamp)] * 8
    )


def test_backlog_run_does_not_list_stored_batches_on_driver(lake, monkeypatch):
    listed_paths, original_names = [], Store.names
    monkeypatch.setattr(
        Store,
        "names",
        lambda store, path: listed_paths.append(path) or original_names(store, path),
    )
    for number in (1, 2):
        rows.land(lake, rows.batch(number), rows.line(), "not json")

    runs.build_backlog_run(lake, lambda: rows.NOW).execute()

    assert rows.values(lake.quarantine.read(), "source_batch_id") == [
        rows.batch(1),
        rows.batch(2),
    ]
    assert not any("batch_day=" in path for path in listed_paths)
