"""Tests for table reads, merges, recovery, revisions and SQL catalog registration."""

from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from farelake.errors import LakeError
from farelake.schemas import INT, STRING, struct_of
from farelake.sources.revisions import MergeOnReadTable
from farelake.sources.sandbox import with_silver_overlay
from farelake.sources.tables import Table, staged
from farelake.sources.versions import VersionedTable
from tests import rows
from tests.hostile import write_snapshot

SCHEMA = struct_of(key=STRING, part=INT)


@pytest.fixture
def frame(spark):
    return lambda **parts_by_key: rows.frame(
        spark,
        [{"key": key, "part": part} for key, part in parts_by_key.items()],
        SCHEMA,
    )


@pytest.fixture
def table(spark, tmp_path, frame) -> Table:
    partitioned_table = Table(spark, str(tmp_path / "table"), SCHEMA, ("part",))
    partitioned_table.append(frame(a=1, b=1, c=2, d=3, e=None))
    return partitioned_table


def content(table) -> dict:
    return dict(table.read().collect())


def test_missing_table_reads_as_empty_but_corrupt_table_raises(table):
    assert content(replace(table, path=f"{table.path}-missing")) == {}
    Path(table.path, "part=1", "damaged.parquet").write_text("made-up damage")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        content(table)


def test_merge_rewrites_only_affected_partitions(table, frame):
    untouched_files = rows.list_data_files(f"{table.path}/part=3")
    table.merge(removed=frame(a=1, c=2, e=None), added=frame(f=1, g=4))
    assert content(table) == {"b": 1, "f": 1, "d": 3, "g": 4}
    assert rows.list_data_files(f"{table.path}/part=3") == untouched_files
    assert rows.values(table.files(), "part") == [1, 3, 4]


def test_interrupted_rewrite_recovers_without_data_loss(table, frame, monkeypatch):
    def fail_between_delete_and_rename(*_args, **_kwargs):
        table.clear_partitions(frame(a=1))
        raise OSError("made-up outage")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Table, "_save", fail_between_delete_and_rename)
        table.merge(removed=frame(a=1), added=frame(f=1))
    assert "b" not in content(table)

    table.recover()
    table.append(frame(later=1))
    table.recover()
    assert content(table) == {"b": 1, "f": 1, "later": 1, "c": 2, "d": 3, "e": None}


def test_read_partitions_prunes_other_partitions(table, frame):
    Path(table.path, "part=3", "damaged.parquet").write_text("made-up damage")
    assert dict(table.read_partitions(frame(x=2, y=None)).collect()) == {
        "c": 2,
        "e": None,
    }


@pytest.mark.parametrize("stopped_step", ["switch_to", "register"])
def test_interrupted_replace_is_atomic_for_readers(
    spark, table, frame, monkeypatch, stopped_step
):
    versioned_table = VersionedTable(**vars(table))
    table_name = f"stopped_at_{stopped_step}"
    versioned_table.register(table_name)
    original_rows = content(table)
    reader_session = spark.newSession()

    def fail_replace_at(step: str, **parts_by_key: int) -> dict:
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(VersionedTable, step, rows.make_failing_stub())
            versioned_table.replace(frame(**parts_by_key), table_name)
        return dict(reader_session.table(table_name).collect())

    assert fail_replace_at(stopped_step, first=1) == original_rows
    assert (
        fail_replace_at("switch_to", second=2)
        == content(versioned_table)
        in (original_rows, {"first": 1})
    )
    for parts_by_key in ({"x": 1, "y": 9}, {"z": None}):
        versioned_table.replace(frame(**parts_by_key), table_name)
        assert (
            dict(reader_session.table(table_name).collect())
            == content(versioned_table)
            == parts_by_key
        )
    with pytest.raises(LakeError, match="already exists"):
        replace(versioned_table, path=f"{table.path}-other").register(table_name)


def test_new_partitions_are_visible_to_sql_after_registration(spark, table, frame):
    table.register("parts")
    table.append(frame(late=1, new=7))
    assert "new" not in rows.values(spark.table("parts"), "key")
    table.register("parts")
    assert dict(spark.table("parts").collect()) == content(table)

    with pytest.raises(LakeError, match="already exists"):
        replace(table, path=f"{table.path}-other").register("parts")


def test_silver_overlay_allows_appends_but_rejects_snapshot_rewrites(
    spark, lake, tmp_path
):
    snapshot = write_snapshot(tmp_path, {"silver_trips": [rows.stored("old")]})
    silver = with_silver_overlay(lake, str(snapshot)).silver
    new_df = rows.silver(spark, [rows.stored("new")])

    silver.append(new_df)

    assert rows.values(silver.read(), "event_id") == ["new", "old"]
    assert rows.values(lake.silver.read(), "event_id") == ["new"]
    with pytest.raises(LakeError, match="lies in the snapshot"):
        silver.rewrite_partitions(new_df, new_df)


def test_staged_files_are_deleted_on_exit(frame):
    with staged(frame(a=1)) as staged_df:
        assert dict(staged_df.collect()) == {"a": 1}
        files = [Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()]
    assert files and not any(file.exists() for file in files)


def test_compaction_preserves_rows_and_allows_replaying_latest_revision(
    spark, tmp_path, frame
):
    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, ("key",), most_revisions=3)
    table.put(frame(a=1, b=1, c=1))
    table.put(frame(a=2), removed=frame(a=1, b=1))
    table.put(frame(d=3))
    table.put(frame(a=4), removed=frame(c=1))
    assert content(table) == {"a": 4, "d": 3}
    assert set(rows.values(table.history(), "revision")) == {2, 3}

    table.put(frame(e=5), revision=3)
    table.put(frame(d=6))
    assert content(table) == {"a": 2, "c": 1, "d": 6, "e": 5}


def test_merge_on_read_view_reflects_every_revision(spark, tmp_path, frame):
    table = MergeOnReadTable(
        spark, str(tmp_path / "odd [name]"), SCHEMA, ("key",), most_revisions=2
    )
    for _ in range(2):
        table.register("revised")
        assert spark.table("revised").isEmpty()
    changes = [(frame(a=1, b=1), None), (frame(a=2), frame(b=1)), (frame(c=3), None)]
    for (upserts_df, deletes_df), expected in zip(
        changes, [{"a": 1, "b": 1}, {"a": 2}, {"a": 2, "c": 3}]
    ):
        table.put(upserts_df, removed=deletes_df)
        assert dict(spark.table("revised").collect()) == expected
