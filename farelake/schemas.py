"""Explicit schemas for every table, so that no read depends on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType([*schema.fields, *struct_of(**types).fields])


TRIP_TYPES = {
    "event_id": STRING,
    "event_timestamp": TIMESTAMP,
    "pickup_zone": STRING,
    "dropoff_zone": STRING,
    "distance_km": DOUBLE,
    "duration_min": INT,
    "fare_inr": DOUBLE,
    "passenger_count": INT,
    "payment_method": STRING,
    "vehicle_type": STRING,
    "driver_id": STRING,
    "batch_id": STRING,
}
TRIP_FIELDS = tuple(TRIP_TYPES)

# Trip payload columns, excluding the event and batch identifiers.
TRIP_FACTS = tuple(name for name in TRIP_FIELDS if name not in ("event_id", "batch_id"))

TRIP = struct_of(**TRIP_TYPES)
SILVER = struct_of(**TRIP_TYPES, ingestion_timestamp=TIMESTAMP, event_date=DATE)
QUARANTINE = struct_of(
    source_batch_id=STRING, **TRIP_TYPES, ingestion_timestamp=TIMESTAMP, event_date=DATE
)

GOLD = struct_of(
    event_date=DATE,
    pickup_zone=STRING,
    trip_count=LONG,
    total_revenue=DOUBLE,
    avg_fare=DOUBLE,
    avg_distance_km=DOUBLE,
    avg_duration_min=DOUBLE,
)
GOLD_KEYS = ("event_date", "pickup_zone")
GOLD_METRICS = tuple(name for name in GOLD.names if name not in GOLD_KEYS)
CORRECTED_GROUP = struct_of(event_date=DATE, pickup_zone=STRING, corrected_at=TIMESTAMP)

AUDIT = struct_of(
    batch_id=STRING,
    bronze_records=LONG,
    valid_records=LONG,
    invalid_records=LONG,
    silver_records=LONG,
    status=STRING,
    processed_at=TIMESTAMP,
)
AUDIT_COUNTS = ("bronze_records", "valid_records", "invalid_records", "silver_records")

ATTEMPT = struct_of(
    attempt_id=STRING,
    batch_id=STRING,
    status=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    failure_reason=STRING,
)
ATTEMPT_START = struct_of(attempt_id=STRING, path=STRING, started_at=TIMESTAMP)
ATTEMPT_OUTCOME = struct_of(
    attempt_id=STRING,
    status=STRING,
    finished_at=TIMESTAMP,
    error_type=STRING,
    error_message=STRING,
)

BRONZE_LINE = struct_of(path=STRING, line_no=LONG, raw_line=STRING)
BRONZE_LISTING = struct_of(path=STRING, landed_at=TIMESTAMP)

# Schema of Spark's `binaryFile` source. A file is only opened if `content` is selected.
FILE = struct_of(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)

# Status values for the audit and attempt ledgers.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
SUCCESS_WITH_REJECTIONS = "SUCCESS_WITH_REJECTIONS"
FAILED = "FAILED"
