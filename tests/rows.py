"""Builders for small test inputs. All trips, batches and errors are synthetic."""

import json
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake import schemas
from farelake.sources.lake import Lake

START = datetime(2024, 2, 1, 8, tzinfo=UTC)
NOW = datetime(2024, 3, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to naive UTC, as Spark returns it to a process running in UTC."""
    return timestamp.astimezone(UTC).replace(tzinfo=None)


def batch(number: int) -> str:
    """Return a valid batch ID. Higher numbers give newer batches."""
    return f"batch_{at(minutes=number):%Y%m%d_%H%M%S}"


def trip(event_id: str | None = "e1", **overrides) -> dict:
    """Build a trip event from valid defaults and the given field overrides."""
    return {
        "event_id": event_id,
        "event_timestamp": START,
        "pickup_zone": "North",
        "dropoff_zone": "South",
        "distance_km": 5.0,
        "duration_min": 20,
        "fare_inr": 100.0,
        "passenger_count": 1,
        "payment_method": "Wallet",
        "vehicle_type": "Standard",
        "driver_id": "DRV_1",
        "batch_id": batch(0),
    } | overrides


def stored(event_id: str = "e1", **overrides) -> dict:
    """Build a Silver row, ingested one hour after its event timestamp by default."""
    row = trip(event_id, **overrides)
    event_time = row["event_timestamp"]
    return {
        "ingestion_timestamp": event_time + timedelta(hours=1),
        "event_date": event_time.date(),
    } | row


def line(event_id: str | None = "e1", **overrides) -> str:
    """Build a trip event serialized as a JSON line, as a producer would send it."""
    return json.dumps(
        trip(event_id, **overrides), default=datetime.isoformat, ensure_ascii=False
    )


def attempt(
    attempt_id: str, batch_id: str, status: str, started_at=START, **extra_fields
) -> dict:
    """Build an attempt ledger row."""
    base_fields = {
        "attempt_id": attempt_id,
        "batch_id": batch_id,
        "started_at": started_at,
    }
    return base_fields | {"status": status} | extra_fields


def outcome(attempt_id: str, status: str, finished_at=NOW, **extra_fields) -> dict:
    """Build an attempt outcome row."""
    return {
        "attempt_id": attempt_id,
        "status": status,
        "finished_at": finished_at,
    } | extra_fields


def gold(zone: str | None = "North", **overrides) -> dict:
    """Build the Gold row for a single default `trip` from the given pickup zone."""
    metrics = (START.date(), zone, 1, 100.0, 100.0, 5.0, 20.0)
    return dict(zip(schemas.GOLD.names, metrics, strict=True)) | overrides


def audit(
    batch_id: str, status: str = "SUCCESS", counts=(1, 1, 0, 1), processed_at=START
) -> dict:
    """Build an audit ledger row."""
    return dict(
        zip(schemas.AUDIT.names, (batch_id, *counts, status, processed_at), strict=True)
    )


def arrow(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from rows. Missing fields are null."""
    return spark.createDataFrame(arrow(rows, schema), schema)


def silver(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the Silver schema."""
    return frame(spark, rows, schemas.SILVER)


def bronze(spark: SparkSession, batches: Mapping[str, Iterable[str]]) -> DataFrame:
    """Create a Bronze DataFrame from a mapping of batch IDs to raw lines."""
    rows = [
        {"path": f"bronze/{batch_id}.jsonl", "line_no": line_no, "raw_line": text}
        for batch_id, lines in batches.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return frame(spark, rows, schemas.BRONZE_LINE)


def land(lake: Lake, batch_id: str, *lines: str) -> str:
    """Write a batch file to the lake's Bronze directory and return its path."""
    path = Path(lake.bronze.prefix, f"{batch_id}.jsonl")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns."""
    records = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in records] if len(columns) == 1 else records


def table(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples."""
    return values(df, *df.columns)


def list_data_files(directory: str) -> set[Path]:
    """List the Parquet files under a directory. A rewrite always produces new file names."""
    return set(Path(directory).rglob("part-*.parquet"))


def make_failing_stub(message: str = "made-up outage") -> Callable[..., None]:
    """Return a stub that accepts any arguments and raises `OSError`."""

    def fail(*_args, **_kwargs) -> None:
        raise OSError(message)

    return fail
