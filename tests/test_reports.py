"""Hand-computed boundary cases where a report and its SQL equivalent could both be wrong."""

from farelake import schemas
from farelake.analytics import fleet, routes
from farelake.monitoring import bronze, runs
from tests import rows


def make_stored_trip(
    event_id: str = "e1", minutes: int = 20, **start_offset: float
) -> dict:
    return rows.stored(
        event_id, event_timestamp=rows.at(**start_offset), duration_min=minutes
    )


def make_attempt(
    attempt_id: str, status: str, start_minute: int, end_minute: int | None
) -> dict:
    finished_at = None if end_minute is None else rows.at(minutes=end_minute)
    return rows.attempt(
        attempt_id, "b", status, rows.at(minutes=start_minute), finished_at=finished_at
    )


def test_shift_splits_when_gap_since_latest_trip_end_exceeds_one_hour(spark):
    trips = [
        make_stored_trip(minutes=300),
        make_stored_trip(hours=1),
        make_stored_trip(hours=6, minutes=60),
    ]
    silver_df = rows.silver(
        spark, [*trips, make_stored_trip(hours=8, microseconds=1, minutes=-5)]
    )
    shifts = rows.values(
        fleet.sessionize_driver_shifts(silver_df),
        "shift_end",
        "trip_count",
        "driving_minutes",
    )
    assert shifts == [
        (rows.to_naive_utc(rows.at(hours=7)), 3, 380),
        (rows.to_naive_utc(rows.at(hours=8, microseconds=1)), 1, 0),
    ]


def test_peak_concurrency_carries_over_midnight_and_adjacent_trips_do_not_overlap(
    spark,
):
    adjacent_trips = [make_stored_trip(minutes=60), make_stored_trip(hours=1)]
    multi_day_trip = make_stored_trip(hours=15, minutes=49 * 60)
    silver_df = rows.silver(
        spark,
        [*adjacent_trips, multi_day_trip, make_stored_trip(hours=15.5, minutes=60)],
    )
    assert rows.values(
        fleet.compute_peak_concurrent_trips(silver_df), "peak_at", "peak_trips"
    ) == [
        (rows.to_naive_utc(rows.at(hours=15.5)), 2),
        (rows.to_naive_utc(rows.at(hours=16)), 2),
        (rows.to_naive_utc(rows.at(hours=40)), 1),
    ]


def test_resent_trips_are_grouped_when_consecutive_gaps_are_at_most_one_minute(spark):
    offsets = {"b": 0, "a": 0, "c": 60, "d": 120, "apart": 180.000001}
    silver_df = rows.silver(
        spark,
        [
            make_stored_trip(event_id, seconds=offset)
            for event_id, offset in offsets.items()
        ],
    )
    actual = rows.values(
        routes.find_resent_trips(silver_df),
        "event_id",
        "original_event_id",
        "group_size",
    )
    assert actual == [("b", "a", 4), ("c", "a", 4), ("d", "a", 4)]


def test_each_line_gets_first_matching_ingest_outcome(spark):
    first_batch = [
        "",
        rows.line("x", fare_inr=0),
        rows.line("x"),
        rows.line("x"),
        rows.line("stored"),
    ]
    bronze_df = rows.bronze(spark, {"b1": first_batch, "b2": [rows.line("x")]})
    outcomes_df = bronze.classify_ingest_outcomes(
        bronze_df, rows.silver(spark, [rows.stored("stored")])
    )
    assert [
        outcome for *_, outcome in rows.values(outcomes_df, "path", "line_no", "fate")
    ] == [
        "blank",
        "rejected",
        "new",
        "repeat_in_batch",
        "in_silver",
        "in_earlier_batch",
    ]


def test_schema_drift_classifies_quoted_literals_as_strings(spark):
    line = r'{"n": 1, "s": "1", "t": "true\\", "twice": [], "twice": null, "o": {"inner": 1}}'
    drift_df = bronze.detect_schema_drift(rows.bronze(spark, {"b": [line]}))
    assert rows.values(drift_df, "field", "json_type") == [
        ("n", "number"),
        ("o", "object"),
        ("s", "string"),
        ("t", "string"),
        ("twice", "null"),
    ]


def test_failure_streak_ends_on_any_other_status_but_recovers_only_on_success(spark):
    statuses = ["FAILED", "FAILED", "RUNNING", "FAILED", "SUCCESS", "FAILED"]
    attempts = [
        make_attempt(str(n), status, 10 * n, 10 * n + 5)
        for n, status in enumerate(statuses)
    ]
    streaks_df = runs.failure_streaks(rows.frame(spark, attempts, schemas.ATTEMPT))
    actual = rows.values(streaks_df, "first_attempt_id", "failures", "recovery_minutes")
    assert actual == [("0", 2, 45), ("3", 1, 15), ("5", 1, None)]


def test_audit_rows_are_attributed_to_running_attempt_until_next_attempt_starts(spark):
    attempts = [
        make_attempt("open", "RUNNING", 0, None),
        make_attempt("failed", "FAILED", 10, 20),
        make_attempt("hollow", "SUCCESS", 30, 40),
    ]
    audits = [
        rows.audit("b", processed_at=rows.at(minutes=minute)) for minute in (0, 10, 20)
    ]
    findings_df = runs.partial_failures(
        rows.frame(spark, attempts, schemas.ATTEMPT),
        rows.frame(spark, audits, schemas.AUDIT),
    )
    assert rows.values(findings_df, "audit_rows", "finding") == [
        (0, "success_without_audit"),
        (1, "running_after_ingest"),
        (2, "failed_after_ingest"),
    ]
