"""Test landing, listing and reading Bronze batches. Edge-case text and names are synthetic."""

import json
import math
from pathlib import Path

import pytest
from pyspark import TaskContext

from farelake import schemas
from farelake.errors import InvalidBatchPathError, UnreadableBatchError
from farelake.session import settings
from farelake.sources import hidden, landing, pieces
from farelake.sources.bronze import batch_manifest, read_bronze, read_lines
from farelake.sources.landing import land_bronze, land_lines
from farelake.sources.task_files import ArrowStore
from tests import rows
from tests.compare import assert_same_table


def test_events_round_trip_through_bronze(spark, tmp_path):
    events = [
        rows.trip(
            '"quoted" \\ \n\r\u2028 \U0001f695', event_timestamp=rows.at(microseconds=1)
        ),
        rows.trip("", fare_inr=math.nan, distance_km=-math.inf, batch_id=rows.batch(1)),
        *[{"batch_id": rows.batch(1)}] * 2,
    ]
    invalid_batch_events = [
        rows.trip(batch_id=name) for name in ("latest", "../up", f"{rows.batch(0)}\n")
    ]
    bronze_dir = str(tmp_path / "odd [name] 100%+")

    land_bronze(
        rows.frame(spark, events + invalid_batch_events, schemas.TRIP), bronze_dir
    )

    actual = read_bronze(spark, bronze_dir).toArrow()
    assert_same_table(
        actual.select(schemas.TRIP_FIELDS), rows.arrow(events, schemas.TRIP)
    )
    assert actual["source_batch_id"] == actual["batch_id"]
    payload = json.loads(Path(bronze_dir, f"{rows.batch(0)}.jsonl").read_bytes())
    assert list(payload) == list(schemas.TRIP_FIELDS)
    assert (payload["event_timestamp"], payload["fare_inr"]) == (
        "2024-02-01T08:00:00.000001+00:00",
        100,
    )


def test_existing_batch_is_not_overwritten(spark, tmp_path):
    land_lines(rows.bronze(spark, {"old": ["first"]}), str(tmp_path))
    result_df = land_lines(
        rows.bronze(spark, {"old": ["second"], "new": ["third"]}), str(tmp_path)
    )

    assert dict(result_df.collect()) == {
        "bronze/old.jsonl": False,
        "bronze/new.jsonl": True,
    }
    file_contents = {
        path.name: path.read_text() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert file_contents == {"old.jsonl": "first\n", "new.jsonl": "third\n"}


def test_large_batch_is_split_into_part_files_and_read_as_one_batch(spark, tmp_path):
    bulk_lines = [rows.line(f"e{i}") for i in range(2000)]
    lines_df = rows.bronze(spark, {"bulk": bulk_lines, "small": [" "]}).repartition(8)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        land_lines(lines_df, str(tmp_path))

    assert len(list(tmp_path.glob("bronze/bulk.jsonl/*"))) > 1
    manifest = rows.values(batch_manifest(spark, str(tmp_path)), "path", "size_bytes")
    assert manifest == [
        (f"{tmp_path}/bronze/bulk.jsonl", sum(len(line) + 1 for line in bulk_lines)),
        (f"{tmp_path}/bronze/small.jsonl", 2),
    ]
    records = rows.values(
        read_bronze(spark, str(tmp_path)), "source_batch_id", "event_id"
    )
    assert records == sorted(("bulk", f"e{i}") for i in range(2000))


def test_path_traversal_fails_without_landing_any_batch(spark, tmp_path):
    with pytest.raises(InvalidBatchPathError):
        land_lines(
            rows.bronze(spark, {"../../out": ["x"], "fine": ["y"]}),
            str(tmp_path / "in"),
        )
    assert not list(tmp_path.rglob("*.jsonl"))


def test_task_retries_do_not_create_duplicates(spark, tmp_path, monkeypatch):
    def fail_once_after(task_fn):
        def wrapper(*args):
            yield from task_fn(*args)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

        return wrapper

    for step in ("write", "publish"):
        monkeypatch.setattr(pieces, step, fail_once_after(getattr(pieces, step)))

    result_df = land_lines(rows.bronze(spark, {"a": ["once"]}), str(tmp_path))

    assert dict(result_df.collect()) == {"bronze/a.jsonl": True}
    assert [path.read_text() for path in tmp_path.rglob("*") if path.is_file()] == [
        "once\n"
    ]


class FailingStore(ArrowStore):
    """Store that fails after `max_moves` moves. Can simulate an object store (no directory renames)."""

    def __init__(
        self, directory: Path, max_moves: float = math.inf, renames_folders: bool = True
    ):
        super().__init__(directory.as_uri())
        self.moves_left = max_moves
        self.renames_folders = renames_folders

    def move(self, source: str, target: str) -> None:
        assert self.renames_folders or self.entry(source).is_file
        if self.moves_left == 0:
            raise OSError("made-up loss of an executor")
        self.moves_left -= 1
        super().move(source, target)


def write_part_files(directory: Path, names: str) -> list[str]:
    for name in names:
        (directory / name).write_text(name)
    return [(directory / name).as_uri() for name in names]


@pytest.mark.parametrize("moves_before_loss", range(3))
def test_interrupted_publish_can_be_retried_idempotently(tmp_path, moves_before_loss):
    target = tmp_path / "batch.jsonl"
    publish_args = (write_part_files(tmp_path, "ab"), target.as_uri())

    with pytest.raises(OSError):
        pieces.publish_batch(FailingStore(tmp_path, moves_before_loss), *publish_args)
    assert not target.exists()
    for _ in range(2):
        assert pieces.publish_batch(FailingStore(tmp_path), *publish_args)
        assert [part.read_text() for part in sorted(target.iterdir())] == ["a", "b"]


@pytest.mark.parametrize(
    ("moves_before_stop", "second"), [(0, "xy"), (1, "x"), (2, "xyz")]
)
def test_partial_batch_on_object_store_is_invisible_until_republished(
    spark, tmp_path, moves_before_stop, second
):
    bronze_dir = tmp_path / "bronze"
    target = (bronze_dir / "batch.jsonl").as_uri()

    def publish_parts(names: str, max_moves: float = math.inf) -> bool:
        store = FailingStore(tmp_path, max_moves, renames_folders=False)
        return pieces.publish_batch(store, write_part_files(tmp_path, names), target)

    with pytest.raises(OSError):
        publish_parts("abc", moves_before_stop)
    assert batch_manifest(spark, str(bronze_dir)).isEmpty()
    with pytest.raises(UnreadableBatchError):
        read_lines(spark, [target])

    assert publish_parts(second)
    assert not publish_parts("pq")
    assert rows.values(batch_manifest(spark, str(bronze_dir)), "size_bytes") == [
        len(second)
    ]
    assert rows.values(read_lines(spark, [str(bronze_dir)]), "raw_line") == list(second)


def test_batch_renames_are_paginated_without_arrow_filesystem(spark, monkeypatch):
    monkeypatch.setattr(landing, "_BATCHES_PER_PAGE", 2)
    output_dir = "viewfs://remote/data/paged"
    batches = {"007": ["a"], "odd=50% name": ["b"], "bulk": list(map(str, range(3000)))}
    land_lines(rows.bronze(spark, {"007": ["a"]}), output_dir)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        result_df = land_lines(rows.bronze(spark, batches).repartition(4), output_dir)

    assert dict(result_df.collect()) == {
        f"bronze/{name}.jsonl": name != "007" for name in batches
    }
    actual = rows.values(read_lines(spark, [output_dir]), "raw_line")
    assert actual == sorted(line for lines in batches.values() for line in lines)


def test_hidden_and_empty_batches_are_listed_and_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hidden, "_TASK_BYTES", 4)
    data_files = {
        "_late.jsonl": "one\ntwo and more\n\n3",
        ".x.jsonl/part-0": "x\n",
        "empty.jsonl": "",
    }
    ignored_files = [
        "_SUCCESS",
        ".empty.jsonl.crc",
        "b._COPYING_",
        "_temporary/b.jsonl",
        ".x.jsonl/_ok",
    ]
    for name, content in (data_files | dict.fromkeys(ignored_files, "no data")).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)

    manifest = rows.values(
        batch_manifest(spark, str(tmp_path)), "batch_id", "size_bytes"
    )
    assert manifest == [(".x", 2), ("_late", 19), ("empty", 0)]
    lines = rows.table(read_lines(spark, [str(tmp_path)]))
    assert [(Path(path).stem, line) for path, line in lines] == [
        (".x", "x"),
        *[("_late", line) for line in ("", "3", "one", "two and more")],
        ("empty", ""),
    ]
