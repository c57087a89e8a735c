"""Parse raw JSON lines into typed trip records and validate them."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, expr, inline, struct, when
from pyspark.sql.types import DataType

from farelake.functions.batch_names import extract_batch_id
from farelake.functions.instants import instant, utc_date
from farelake.functions.parsing import cast_string, is_blank, with_json_string_fields
from farelake.schemas import TRIP_FIELDS, TRIP_TYPES

# Validation rules for loading a trip into Silver, as SQL predicates keyed by the field they check.
# A predicate that evaluates to null counts as a failure.
TRIP_RULES = {
    "event_id": "event_id IS NOT NULL",
    "event_timestamp": "event_timestamp IS NOT NULL",
    "pickup_zone": "pickup_zone IS NOT NULL",
    "dropoff_zone": "dropoff_zone IS NOT NULL",
    "distance_km": "distance_km > 0",
    "duration_min": "duration_min > 0",
    "fare_inr": "fare_inr > 0",
    "passenger_count": "passenger_count BETWEEN 1 AND 4",
}
CHECKED_FIELDS = tuple(TRIP_RULES)


def with_source_batch_id(lines: DataFrame) -> DataFrame:
    """Add `source_batch_id` from each line's `path`, ignoring any batch ID in the payload."""
    return lines.withColumn("source_batch_id", extract_batch_id("path"))


def coerce_types(lines: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Add a typed column for each top-level JSON key of `raw_line` listed in `types`.

    Values are parsed as strings before casting, so an invalid value only nulls its own field. A
    line that is not a single JSON object yields null for every field.
    """
    typed_cols = [
        cast_string(col(f"_text.{name}"), dtype).alias(name)
        for name, dtype in types.items()
    ]
    parsed = with_json_string_fields(lines, "_text", col("raw_line"), types)
    # Use a generator to block predicate pushdown. With a plain projection, each pushed-down
    # predicate would parse the JSON again.
    return parsed.select(*lines.columns, inline(array(struct(*typed_cols))))


def parse_lines(lines: DataFrame, fields: Sequence[str] = TRIP_FIELDS) -> DataFrame:
    """Add the source batch ID and the trip `fields` to every line. Fewer fields parse faster."""
    return coerce_types(
        with_source_batch_id(lines), {name: TRIP_TYPES[name] for name in fields}
    )


def bronze_records(lines: DataFrame, fields: Sequence[str] = TRIP_FIELDS) -> DataFrame:
    """Parse each non-blank line into a typed record, keeping malformed and duplicate lines."""
    return parse_lines(lines.filter(~is_blank(col("raw_line"))), fields)


def with_event_date(records: DataFrame) -> DataFrame:
    """Add `event_date`, the UTC date on which the trip began."""
    return records.withColumn("event_date", utc_date("event_timestamp"))


def with_ingestion_columns(records: DataFrame, now: datetime) -> DataFrame:
    """Add `ingestion_timestamp` and the `event_date` partition column."""
    return with_event_date(records.withColumn("ingestion_timestamp", instant(now)))


def is_valid(rules: Mapping[str, str] = TRIP_RULES) -> Column:
    """Check whether a record passes every rule. Never null."""
    return expr(" AND ".join(f"({condition}) IS TRUE" for condition in rules.values()))


def failed_rules(rules: Mapping[str, str] = TRIP_RULES) -> Column:
    """Return the names of the rules that a record fails, in rule order. Never null."""
    failures = [
        when(expr(condition), "").otherwise(name) for name, condition in rules.items()
    ]
    return array_remove(array(*failures), "")


def classify(records: DataFrame, rules: Mapping[str, str] = TRIP_RULES) -> DataFrame:
    """Add `is_valid` and `failed_rules` to every record."""
    return records.withColumns(
        {"is_valid": is_valid(rules), "failed_rules": failed_rules(rules)}
    )


def classify_lines(lines: DataFrame, fields: Sequence[str] = TRIP_FIELDS) -> DataFrame:
    """Parse and classify every line. Blank lines are kept, with `is_record` set to false."""
    classified = classify(parse_lines(lines, fields))
    return classified.withColumn("is_record", ~is_blank(col("raw_line")))


def valid_trips(records: DataFrame, rules: Mapping[str, str] = TRIP_RULES) -> DataFrame:
    """Return the records that pass every rule."""
    return records.filter(is_valid(rules))


def invalid_trips(
    records: DataFrame, rules: Mapping[str, str] = TRIP_RULES
) -> DataFrame:
    """Return exactly the records that `valid_trips` excludes, with their `failed_rules`."""
    return records.filter(~is_valid(rules)).withColumn(
        "failed_rules", failed_rules(rules)
    )
