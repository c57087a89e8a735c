"""Parsing and validation of Bronze batch paths: `<prefix>batch_YYYYMMDD_HHMMSS.jsonl`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
)

# Components of a batch file name.
BATCH_PREFIX = "batch_"
TIMESTAMP_PATTERN = "[0-9]{8}_[0-9]{6}"
BATCH_SUFFIX = ".jsonl"


def extract_batch_id(path: Column | str) -> Column:
    """Return the last path segment without its `.jsonl` extension."""
    name = substring_index(path, "/", -1)
    stem = left(name, length(name) - len(BATCH_SUFFIX))
    return when(name.endswith(BATCH_SUFFIX), stem).otherwise(name)


def matches_batch_id_format(batch_id: Column) -> Column:
    """Check whether an ID matches `batch_YYYYMMDD_HHMMSS`, without validating the date or time."""
    return batch_id.rlike(rf"\A{BATCH_PREFIX}{TIMESTAMP_PATTERN}\z")


def batch_day(batch_id: Column | str) -> Column:
    """Return the `YYYYMMDD` part of a batch ID, or `undated` if it has none."""
    day = regexp_extract(batch_id, rf"\A{BATCH_PREFIX}([0-9]{{8}})_", 1)
    return when(day == "", "undated").otherwise(day)


def get_path_error(path: Column, prefix: str) -> Column:
    """Return the first validation error, or null for a valid batch path directly under `prefix`."""
    name = substr(path, lit(len(prefix) + 1))
    batch_id = extract_batch_id(path)
    return (
        when(~path.startswith(prefix), "wrong_prefix")
        .when(~name.rlike(r"\A[^/\\]++\z"), "not_direct_child")
        .when(~name.endswith(BATCH_SUFFIX), "not_jsonl")
        .when(~name.startswith(BATCH_PREFIX), "not_batch")
        .when(~matches_batch_id_format(batch_id), "bad_stamp_format")
        .when(
            ~_is_valid_timestamp(substr(name, lit(len(BATCH_PREFIX) + 1))),
            "bad_stamp_value",
        )
    )


def _is_valid_timestamp(timestamp_str: Column) -> Column:
    """Check whether a leading `YYYYMMDD_HHMMSS` is a valid timestamp in year 1 or later."""
    day = regexp_replace(
        left(timestamp_str, lit(8)), "(....)(..)(..)", "$1-$2-$3"
    ).try_cast("date")
    return day.isNotNull() & timestamp_str.rlike(
        r"\A(?!0000)\d{8}_([01]\d|2[0-3])[0-5]\d[0-5]\d"
    )
