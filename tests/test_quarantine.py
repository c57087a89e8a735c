"""Tests for multi-batch loads whose rejects are pooled in shared files. Rejects and corruption are synthetic."""

from pathlib import Path

import pytest

from farelake.errors import LakeError
from farelake.plans import runs
from farelake.schemas import STRING, struct_of
from farelake.session import create_df_from_rows
from farelake.sources.quarantine import Quarantine
from farelake.sources.tables import Table
from tests import rows

REJECT_SCHEMA = struct_of(source_batch_id=STRING, raw_line=STRING)
FIRST_DAY, SECOND_DAY = (
    [f"batch_{day}_00{number // 60:02d}{number % 60:02d}" for number in range(250)]
    for day in ("00070101", "20240102")
)


@pytest.fixture
def quarantine(spark, tmp_path) -> Quarantine:
    return Quarantine.at(spark, str(tmp_path))


def make_reject_rows(batch_ids: list, raw_line: str) -> list[tuple]:
    return [(batch_id, raw_line) for batch_id in batch_ids]


def load(quarantine: Quarantine, batch_ids: list, rejects: list[tuple]) -> None:
    spark = quarantine.table.spark
    batch_ids_df = create_df_from_rows(
        spark, zip(batch_ids), struct_of(batch_id=STRING)
    )
    quarantine.replace(batch_ids_df, create_df_from_rows(spark, rejects, REJECT_SCHEMA))


def stored(quarantine: Quarantine, batch_id: str | None = None) -> list[tuple]:
    return sorted(rows.values(quarantine.read(batch_id), *REJECT_SCHEMA.names))


def test_backlog_run_pools_rejects_into_one_file(lake):
    for batch_id in SECOND_DAY:
        rows.land(lake, batch_id, rows.line(), "not json")

    runs.build_backlog_run(lake, lambda: rows.NOW).execute()

    assert stored(lake.quarantine) == make_reject_rows(SECOND_DAY, "not json")
    assert len(rows.list_data_files(f"{lake.root}/quarantine")) == 1


@pytest.mark.parametrize("remote", [None, "viewfs://remote/data/pooled"])
def test_batches_keep_latest_rejects_when_moving_into_and_out_of_pool(
    spark, tmp_path, remote
):
    quarantine = Quarantine.at(spark, remote or str(tmp_path))
    clean_id, moved_id, *other_ids = FIRST_DAY
    load(
        quarantine,
        [clean_id, moved_id, "left"],
        make_reject_rows([clean_id, moved_id, "left"], "first"),
    )

    load(quarantine, FIRST_DAY, make_reject_rows([moved_id, *other_ids], "second") * 2)
    assert stored(quarantine) == sorted(
        [*make_reject_rows([moved_id, *other_ids], "second") * 2, ("left", "first")]
    )

    load(quarantine, [moved_id, other_ids.pop()], [(moved_id, "third")])
    expected = [
        (moved_id, "third"),
        *make_reject_rows(other_ids, "second") * 2,
        ("left", "first"),
    ]
    assert stored(quarantine) == sorted(expected)


def test_backlog_replaces_pooled_rejects_only_for_loaded_batches(
    spark, quarantine, either_size
):
    unchanged_id, clean_id, *changed_ids = [*FIRST_DAY, "odd name=50%", ""]
    old_rejects = make_reject_rows(
        [unchanged_id, clean_id, *changed_ids, *SECOND_DAY, None], "old"
    )
    quarantine.append(create_df_from_rows(spark, old_rejects, REJECT_SCHEMA))
    untouched_files = rows.list_data_files(f"{quarantine.pool.path}/batch_day=20240102")

    load(quarantine, [clean_id, *changed_ids] * 2, make_reject_rows(changed_ids, "new"))

    expected = [
        *make_reject_rows([unchanged_id, *SECOND_DAY, ""], "old"),
        *make_reject_rows(changed_ids, "new"),
    ]
    assert stored(quarantine) == sorted(expected)
    assert untouched_files and untouched_files <= rows.list_data_files(
        quarantine.pool.path
    )
    untouched_files.pop().write_text("made-up damage")
    assert stored(quarantine, unchanged_id) == [(unchanged_id, "old")]
    assert stored(quarantine, "") == [("", "new"), ("", "old")]

    load(quarantine, [unchanged_id, *changed_ids, None], [])
    assert stored(quarantine, unchanged_id) == stored(quarantine, "") == []


def test_interrupted_pool_rewrite_preserves_other_batches(
    quarantine, tmp_path, monkeypatch
):
    unchanged_id, *changed_ids = SECOND_DAY
    load(quarantine, SECOND_DAY, make_reject_rows(SECOND_DAY, "old"))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Table, "_apply_rewrite", rows.make_failing_stub())
        load(quarantine, changed_ids, make_reject_rows(changed_ids, "new"))
    # Simulate a swap interrupted after the day's partition directory was removed.
    Path(quarantine.pool.path, "batch_day=20240102").rename(tmp_path / "_aside")

    load(quarantine, changed_ids, make_reject_rows(changed_ids, "new"))

    assert stored(quarantine) == [
        (unchanged_id, "old"),
        *make_reject_rows(changed_ids, "new"),
    ]


def test_pooled_quarantine_rejects_layout_change(spark, quarantine, tmp_path):
    load(quarantine, FIRST_DAY, make_reject_rows(FIRST_DAY, "cut"))
    with pytest.raises(LakeError, match="laid out by batch,"):
        Quarantine.at(spark, str(tmp_path), "batch_and_date")


def test_batch_and_date_layout_is_never_pooled(spark, tmp_path):
    load(
        Quarantine.at(spark, str(tmp_path), "batch_and_date"),
        FIRST_DAY,
        make_reject_rows(FIRST_DAY, "cut"),
    )
    assert len(rows.list_data_files(tmp_path)) == len(FIRST_DAY)
