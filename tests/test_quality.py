"""Tests for record validation and event deduplication. Bad data is synthetic."""

import math

import pytest

from farelake.operators import audit, incremental, quality
from farelake.relational.joins import BROADCAST_LIMIT_SETTING
from farelake.session import materialize, settings
from tests import rows

# (overrides applied to a valid trip, expected failed rules)
VALIDATION_CASES = [
    ({}, []),
    ({"pickup_zone": "", "payment_method": None, "driver_id": None}, []),
    ({"passenger_count": 4.9}, []),
    ({"fare_inr": math.nan, "distance_km": math.inf}, []),
    ({"distance_km": None}, ["distance_km"]),
    ({"distance_km": "unknown"}, ["distance_km"]),
    ({"duration_min": 0.9}, ["duration_min"]),
    ({"passenger_count": 0}, ["passenger_count"]),
    ({"passenger_count": 5}, ["passenger_count"]),
    ({"fare_inr": 0, "dropoff_zone": None}, ["dropoff_zone", "fare_inr"]),
    ({"event_id": None, "event_timestamp": "soon"}, ["event_id", "event_timestamp"]),
]


def create_bronze_records(spark, **batches):
    return quality.bronze_records(rows.bronze(spark, batches))


@pytest.fixture(scope="module")
def records(spark):
    return create_bronze_records(
        spark, b=[rows.line(**overrides) for overrides, _ in VALIDATION_CASES]
    )


def test_finds_new_events_when_hashes_exceed_broadcast_limit(spark, capsys):
    silver = rows.silver(spark, [rows.stored(f"e{i}") for i in range(0, 9000, 2)])
    lines = rows.bronze(spark, {"b": [rows.line(f"e{i}") for i in range(3000)]})
    with settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        new_df = incremental.new_events(
            materialize(quality.bronze_records(lines)), silver
        )
    assert rows.values(new_df, "event_id") == sorted(f"e{i}" for i in range(1, 3000, 2))
    new_df.explain()
    assert "_words" in capsys.readouterr().out


def test_classify_lists_failed_rules_per_record(records):
    classified = quality.classify(records).orderBy("line_no").collect()
    expected = [
        (not failed_rules, failed_rules) for _, failed_rules in VALIDATION_CASES
    ]
    assert [(record.is_valid, record.failed_rules) for record in classified] == expected


def test_every_record_is_either_valid_or_invalid(records):
    valid = rows.values(quality.valid_trips(records), "line_no")
    invalid = rows.values(quality.invalid_trips(records), "line_no")
    assert sorted(valid + invalid) == list(range(1, len(VALIDATION_CASES) + 1))


def test_supports_custom_validation_rules(spark):
    records = create_bronze_records(
        spark, b=[rows.line("paid"), rows.line("unpaid", payment_method=None)]
    )
    rules = quality.TRIP_RULES | {"paid": "payment_method != ''"}
    actual = rows.values(
        quality.invalid_trips(records, rules), "event_id", "failed_rules"
    )
    assert actual == [("unpaid", ["paid"])]


def test_batch_counts_treat_duplicates_as_valid_and_skip_blank_lines(spark):
    mixed = [rows.line("a"), rows.line("a"), rows.line("b", fare_inr=0), "not json", ""]
    classified = quality.classify_lines(
        rows.bronze(spark, {"blank": [" "], "mixed": mixed})
    )
    counts = audit.check_classification(audit.batch_counts(classified))
    assert rows.values(counts, *counts.columns) == [
        ("blank", 0, 0, 0, 0, True),
        ("mixed", 4, 2, 2, 1, True),
    ]


def test_dedupe_batch_keeps_earliest_valid_record_without_merging_fields(spark):
    duplicates = [
        rows.line(event_timestamp=rows.at(hours=1), fare_inr=1.0),
        rows.line(fare_inr=7.0, vehicle_type="Van"),
        rows.line(fare_inr=7.0, vehicle_type=None),
        rows.line(event_timestamp=rows.at(hours=-1), fare_inr=-1.0),
    ]
    deduped_df = incremental.dedupe_batch(
        quality.valid_trips(create_bronze_records(spark, b=duplicates))
    )
    assert rows.values(deduped_df, "fare_inr", "vehicle_type", "copies") == [
        (7.0, None, 3)
    ]


@pytest.mark.parametrize(("newest_first", "winner"), [(False, "b1"), (True, "b2")])
def test_new_events_dedupes_across_batches_and_partitions(
    spark, either_size, newest_first, winner
):
    valid = create_bronze_records(
        spark, b1=[rows.line("new"), rows.line("old")], b2=[rows.line("new")]
    )
    silver = rows.silver(spark, [rows.stored("old", event_timestamp=rows.at(days=-30))])
    new_df = incremental.new_events(valid, silver, newest_first)
    assert rows.values(new_df, "event_id", "source_batch_id") == [("new", winner)]


def test_dedupe_silver_keeps_first_ingested_record(spark, either_size):
    first_load = rows.stored("twice", fare_inr=9.0)
    replay = rows.stored(
        "twice", event_timestamp=rows.at(days=-2), ingestion_timestamp=rows.NOW
    )
    silver = rows.silver(spark, [replay, first_load, first_load, rows.stored("once")])
    deduped_df = incremental.dedupe_silver(silver)
    assert rows.values(deduped_df, "event_id", "fare_inr") == [
        ("once", 100.0),
        ("twice", 9.0),
    ]
