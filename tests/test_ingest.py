"""Tests for file-based Bronze-to-Silver ingestion and Silver maintenance. Bad data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from farelake import schemas
from farelake.errors import DataQualityError, LakeError
from farelake.operators import quality
from farelake.plans import gold, ingest, maintenance
from farelake.sources import store
from farelake.sources.lake import Lake
from farelake.sources.landing import land_bronze
from farelake.sources.quarantine import Quarantine
from tests import rows

COUNT_COLUMNS = (*schemas.AUDIT_COUNTS, "new_records")


def test_rerun_completes_interrupted_ingest(lake, monkeypatch):
    malformed_line = rows.line("unreadable", distance_km="unknown")
    lines = (
        f"\ufeff{rows.line('fine')}",
        rows.line("null", distance_km=None),
        malformed_line,
    )
    path = rows.land(lake, rows.batch(1), *lines)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Quarantine, "replace", rows.make_failing_stub())
        ingest.bronze_to_silver(lake, path, rows.NOW)
    assert not lake.audit.exists()

    summary = ingest.bronze_to_silver(lake, path, rows.at(days=99))

    assert rows.values(summary, *COUNT_COLUMNS) == [(3, 1, 2, 1, 0)]
    silver = rows.values(
        lake.silver.read(), "event_id", "ingestion_timestamp", "event_date"
    )
    assert silver == [("fine", rows.to_naive_utc(rows.NOW), rows.START.date())]
    rejects = rows.values(
        lake.quarantine.read(), "event_id", "failed_rules", "raw_line"
    )
    assert rejects[1:] == [("unreadable", ["distance_km"], malformed_line)]
    audit_rows = rows.values(lake.audit.read(), "batch_id", "status")
    assert audit_rows == [(rows.batch(1), "SUCCESS_WITH_REJECTIONS")]


def test_lake_supports_hadoop_only_filesystem(spark, monkeypatch):
    monkeypatch.setattr(
        store, "shared_folder", lambda _spark: "viewfs://remote/data/shared"
    )
    lake = Lake.at(spark, "viewfs://remote/data/lake")
    events = rows.frame(
        spark, [rows.trip("fine"), rows.trip("free", fare_inr=0.0)], schemas.TRIP
    )
    for landed in (True, False):
        assert rows.values(land_bronze(events, lake.bronze.prefix), "landed") == [
            landed
        ]

    ingest.ingest_batches(lake, lake.bronze.listing(), rows.NOW)

    assert rows.values(spark.table(lake.register_silver()), "event_id") == ["fine"]
    assert rows.values(lake.quarantine.read(), "source_batch_id") == [rows.batch(0)]


def test_unclassified_record_fails_ingest_before_any_write(lake, monkeypatch):
    monkeypatch.setattr(quality, "is_valid", lambda _rules: lit(False))
    with pytest.raises(DataQualityError, match="1 records, but 0 valid and 0 invalid"):
        ingest.bronze_to_silver(
            lake, rows.land(lake, rows.batch(1), rows.line()), rows.NOW
        )
    assert rows.list_data_files(lake.root) == set()


def test_empty_file_is_audited_with_zero_counts(lake):
    ingest.bronze_to_silver(lake, rows.land(lake, rows.batch(1)), rows.NOW)
    audit_rows = rows.values(lake.audit.read(), "status", *schemas.AUDIT_COUNTS)
    assert audit_rows == [("SUCCESS", 0, 0, 0, 0)]


def test_multi_scan_ingest_preserves_batch_order_and_empty_files(spark, lake):
    lake = replace(lake, bronze=replace(lake.bronze, scan_size=2))
    paths = [
        rows.land(
            lake, rows.batch(1), rows.line("shared", fare_inr=1), rows.line("own")
        ),
        rows.land(lake, rows.batch(2), rows.line("shared", fare_inr=2)),
        rows.land(lake, rows.batch(3)),
    ]
    batches = rows.frame(
        spark, [{"path": path} for path in paths], schemas.BRONZE_LISTING
    )

    summary = ingest.ingest_batches(lake, batches, rows.NOW, newest_first=True)

    assert rows.values(summary, "batch_id", *COUNT_COLUMNS) == [
        (rows.batch(1), 2, 2, 0, 2, 1),
        (rows.batch(2), 1, 1, 0, 1, 1),
        (rows.batch(3), 0, 0, 0, 0, 0),
    ]
    assert rows.values(lake.silver.read(), "event_id", "fare_inr") == [
        ("own", 100),
        ("shared", 2),
    ]


@pytest.mark.parametrize(
    ("layout", "other"), [(None, "batch_and_date"), ("batch_and_date", "batch")]
)
def test_quarantine_rebuild_overwrites_only_input_batches(
    spark, tmp_path, layout, other
):
    lake = Lake.at(spark, str(tmp_path), quarantine_layout=layout)
    fixed = rows.batch(1)
    changed = "odd name=50%"
    unchanged = rows.batch(3)
    before = dict.fromkeys(
        (fixed, changed, unchanged, ""), [rows.line("old", fare_inr=0)]
    )
    after = {fixed: [rows.line()], changed: ["not json"] * 2, "": ["not json"]}

    ingest.rebuild_quarantine(lake, rows.bronze(spark, before), rows.NOW)
    unchanged_files = {
        path for path in rows.list_data_files(lake.root) if unchanged in str(path)
    }
    ingest.rebuild_quarantine(lake, rows.bronze(spark, after), rows.NOW)

    assert unchanged_files and unchanged_files <= rows.list_data_files(lake.root)
    quarantine_df = Lake.at(spark, str(tmp_path)).quarantine.read()
    expected = [("", None), (unchanged, "old"), (changed, None), (changed, None)]
    assert rows.values(quarantine_df, "source_batch_id", "event_id") == expected
    with pytest.raises(LakeError, match="laid out by"):
        Lake.at(spark, str(tmp_path), quarantine_layout=other)


def test_compaction_rewrites_only_partitions_with_duplicates_or_small_files(
    spark, lake
):
    def make_trip(day: int, event_id: str) -> dict:
        return rows.stored(event_id, event_timestamp=rows.at(days=day))

    def list_partition_files(day: int) -> set:
        return rows.list_data_files(
            f"{lake.silver.path}/event_date={rows.at(days=day).date()}"
        )

    lake.silver.append(
        rows.silver(
            spark, [make_trip(0, "twice"), make_trip(2, "a"), make_trip(3, "sound")]
        )
    )
    lake.silver.append(rows.silver(spark, [make_trip(1, "twice"), make_trip(2, "b")]))
    clean_partition_files = list_partition_files(3)

    maintenance.compact_silver(lake)

    assert rows.values(lake.silver.read(), "event_id") == ["a", "b", "sound", "twice"]
    assert [len(list_partition_files(day)) for day in range(3)] == [1, 0, 1]
    assert list_partition_files(3) == clean_partition_files


def test_upsert_moves_corrected_trip_to_new_partition_and_ignores_unchanged_replay(
    spark, lake
):
    lake.silver.append(rows.silver(spark, [rows.stored("moved"), rows.stored("same")]))
    batches = {
        "b1": [
            rows.line("moved", fare_inr=1),
            rows.line("same", batch_id="relabelled"),
        ],
        "b2": [
            rows.line("moved", event_timestamp=rows.at(days=1)),
            rows.line("same", fare_inr=0),
        ],
    }

    maintenance.upsert_corrections(lake, rows.bronze(spark, batches), rows.NOW)

    assert rows.values(
        lake.silver.read(), "event_id", "event_date", "ingestion_timestamp"
    ) == [
        ("moved", rows.at(days=1).date(), rows.to_naive_utc(rows.NOW)),
        ("same", rows.START.date(), rows.to_naive_utc(rows.at(hours=1))),
    ]


def test_gold_upsert_completes_interrupted_backfill_without_rebuild(
    spark, lake, monkeypatch
):
    lake.silver.append(rows.silver(spark, [rows.stored()]))
    gold.silver_to_gold(lake)
    lines = rows.bronze(spark, {"b": [rows.line(pickup_zone="East")]})
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(gold, "restate_groups", rows.make_failing_stub())
        maintenance.backfill_corrections(lake, lines, rows.NOW)

    gold.upsert_gold_groups(lake, rows.NOW)

    assert [row.asDict() for row in lake.published.read().collect()] == [
        rows.gold("East")
    ]
    assert maintenance.backfill_corrections(lake, lines, rows.NOW).isEmpty()
