"""Boundary tests for monitoring reports, with hand-computed results. Bad data is synthetic."""

import math
from datetime import date, datetime

from farelake import schemas
from farelake.monitoring import bronze, layers, runs
from farelake.operators.quality import CHECKED_FIELDS
from tests import rows
from tests.rows import table

PREFIX = "bronze/"


def february_date(day: int) -> date:
    return date(2024, 2, day)


def create_ledgers(spark, attempts: list[dict], audits: list[dict]):
    return rows.frame(spark, attempts, schemas.ATTEMPT), rows.frame(
        spark, audits, schemas.AUDIT
    )


def listing(spark, landing_times: dict[str, datetime]):
    files = [
        {"path": f"{PREFIX}{name}.jsonl", "landed_at": ts}
        for name, ts in landing_times.items()
    ]
    return rows.frame(spark, files, schemas.BRONZE_LISTING)


def test_rejected_record_is_counted_under_each_failed_rule(spark):
    two_violations = rows.line(fare_inr=0, passenger_count=5)
    mixed = ["", rows.line(), rows.line(fare_inr=0), two_violations, two_violations]
    batches = {"broken": ["{"], "clean": [rows.line(passenger_count=4)], "mixed": mixed}
    assert table(bronze.count_rejects_by_rule(rows.bronze(spark, batches))) == [
        *[("broken", rule, 1, 0, 1.0) for rule in sorted(CHECKED_FIELDS)],
        ("mixed", "fare_inr", 3, 1, 0.75),
        ("mixed", "passenger_count", 2, 0, 0.5),
    ]


def test_batch_profile_uses_utc_dates_and_case_sensitive_batch_ids(spark):
    lines = [
        rows.line(event_timestamp="2024-02-02T05:29:59+05:30", batch_id="b"),
        rows.line(event_timestamp="2024-02-02T00:00:00Z", batch_id="B", fare_inr=0),
        "{",
    ]
    profile = bronze.profile_batches(
        rows.bronze(spark, {"b": lines, "blank": [" "], "cut": ["{"]})
    )
    assert table(profile) == [
        ("b", 3, datetime(2024, 2, 1, 23, 59, 59), datetime(2024, 2, 2), 2, 1, 1),
        ("cut", 1, None, None, 0, 1, 0),
    ]


def test_replay_conflicts_only_when_parsed_trip_field_differs_from_first_load(spark):
    missing = {"fare_inr": math.nan, "driver_id": None}
    later_load = rows.stored("changed", fare_inr=7.0, ingestion_timestamp=rows.NOW)
    silver = rows.silver(
        spark, [rows.stored("same", **missing), rows.stored("changed"), later_load]
    )
    lines = [
        rows.line(
            "same",
            event_timestamp="2024-02-01T13:30+05:30",
            batch_id="other",
            **missing,
        ),
        rows.line("changed", event_timestamp=rows.at(days=1), fare_inr=7),
        rows.line("unknown"),
    ]
    assert table(
        bronze.find_conflicting_replays(rows.bronze(spark, {"b": lines}), silver)
    ) == [
        (
            "b",
            "changed",
            ["event_timestamp", "fare_inr"],
            february_date(1),
            february_date(2),
            100.0,
            7.0,
        )
    ]


def test_status_board_assigns_first_matching_state_per_batch(spark):
    stale, running, done, retry, audited, audit_failed, new = map(rows.batch, range(7))
    attempts = [
        rows.attempt("a", stale, "RUNNING", rows.at(minutes=-121)),
        rows.attempt("b", running, "RUNNING", rows.at(minutes=-121, microseconds=1)),
        rows.attempt("c", done, "FAILED"),
        rows.attempt("d", done, "SUCCESS"),
        rows.attempt("e", retry, "success"),
    ]
    audits = [
        rows.audit(retry),
        rows.audit(audited, "success"),
        rows.audit(audit_failed, "FAILED"),
    ]
    listing_df = listing(spark, dict.fromkeys([done, new, "notes"], rows.START))
    board = runs.batch_status_board(
        listing_df, *create_ledgers(spark, attempts, audits), PREFIX, rows.START
    )
    assert table(board) == [
        (stale, False, "stale", 1, 0, "RUNNING", None),
        (running, False, "running", 1, 0, "RUNNING", None),
        (done, True, "done", 2, 1, "SUCCESS", None),
        (retry, False, "retry", 1, 0, "success", "SUCCESS"),
        (audited, False, "done", 0, 0, None, "success"),
        (audit_failed, False, "retry", 0, 0, None, "FAILED"),
        (new, True, "new", 0, 0, None, None),
    ]


def test_adjacent_and_zero_duration_attempts_do_not_overlap(spark):
    intervals = {
        "open": (0, None),
        "twin": (0, 1),
        "last": (119, 120),
        "next": (120, 130),
    }
    attempts = [
        rows.attempt(
            name,
            "b",
            "FAILED",
            rows.at(minutes=start),
            finished_at=end and rows.at(minutes=end),
        )
        for name, (start, end) in (intervals | {"instant": (5, 5)}).items()
    ]
    ledger, _ = create_ledgers(
        spark, [*attempts, rows.attempt("elsewhere", "B", "RUNNING")], []
    )
    result = runs.overlapping_attempts(ledger)
    assert rows.values(result, "attempt_id", "ended_at", "rival_attempts") == [
        ("last", datetime(2024, 2, 1, 10), 1),
        ("open", datetime(2024, 2, 1, 10), 2),
        ("twin", datetime(2024, 2, 1, 8, 1), 1),
    ]


def test_backlog_fills_date_gaps_and_never_clears_batch_before_landing(spark):
    slow, failed, audited, early = map(rows.batch, range(4))
    landing_times = {
        slow: rows.START,
        failed: rows.START,
        audited: rows.START,
        early: rows.at(days=1),
    }
    attempts = [
        rows.attempt("a", slow, "SUCCESS", finished_at=rows.at(days=2, hours=16)),
        rows.attempt("b", slow, "SUCCESS", finished_at=rows.at(days=9)),
        rows.attempt("c", failed, "FAILED", finished_at=rows.START),
        rows.attempt("d", early, "SUCCESS", finished_at=rows.at(days=-5)),
    ]
    ledgers = create_ledgers(
        spark, attempts, [rows.audit(failed), rows.audit(audited, "success")]
    )
    assert table(
        runs.daily_backlog(listing(spark, landing_times), *ledgers, PREFIX)
    ) == [
        (february_date(1), 3, 1, 2),
        (february_date(2), 1, 1, 2),
        (february_date(3), 0, 0, 2),
        (february_date(4), 0, 1, 1),
    ]


def test_run_summary_uses_exact_duration_percentiles_of_successful_attempts(spark):
    end_times = [
        rows.at(seconds=seconds)
        for seconds in (-1, 0, *[n + 0.5 for n in range(1, 20)])
    ]
    attempts = [
        rows.attempt(str(end), "b", "SUCCESS", finished_at=end) for end in end_times
    ]
    attempts += [
        rows.attempt(s, s, s, rows.at(hours=16))
        for s in ("FAILED", "RUNNING", "success")
    ]
    assert table(runs.daily_run_summary(create_ledgers(spark, attempts, [])[0])) == [
        (february_date(1), 21, 1, 21, 0, 0, 9.5, 18.5),
        (february_date(2), 3, 3, 0, 1, 1, None, None),
    ]


def test_failure_reasons_are_grouped_by_first_line_with_numbers_masked(spark):
    attempts = [
        rows.attempt("a", "x", "FAILED", failure_reason="Timeout: 12.5 s\nat 3"),
        rows.attempt("b", "x", "SUCCESS"),
        rows.attempt(
            "c", "y", "FAILED", rows.at(hours=1), failure_reason="Timeout: 7.0 s"
        ),
        rows.attempt("d", "z", "FAILED"),
        rows.attempt("e", "w", "failed", failure_reason="Ignored"),
    ]
    first_seen = datetime(2024, 2, 1, 8)
    last_seen = datetime(2024, 2, 1, 9)
    assert table(
        runs.failure_reason_groups(create_ledgers(spark, attempts, [])[0])
    ) == [
        ("", 1, 1, 1, first_seen, first_seen),
        ("Timeout: #.# s", 2, 2, 1, first_seen, last_seen),
    ]


def test_prior_reject_rate_uses_seven_day_lookback_window(spark):
    audits = [
        rows.audit("a", counts=(9, 0, 9, 0), processed_at=rows.at(days=-1)),
        rows.audit("a", counts=(4, 3, 1, 3)),
        rows.audit("unbalanced", counts=(9, 1, 1, 1)),
        rows.audit("b", counts=(2, 1, 1, 1), processed_at=rows.at(days=7)),
        rows.audit("empty", counts=(0, 0, 0, 0), processed_at=rows.at(days=8)),
    ]
    assert table(runs.reject_rate_trend(create_ledgers(spark, [], audits)[1])) == [
        (february_date(1), 1, 4, 1, 0.25, None),
        (february_date(8), 1, 2, 1, 0.5, 0.25),
        (february_date(9), 1, 0, 0, None, 0.5),
    ]


def test_silver_integrity_counts_each_violation_type_independently(spark):
    trips = [
        rows.stored("sound", ingestion_timestamp=rows.START, passenger_count=4),
        rows.stored("twice", fare_inr=math.inf),
        rows.stored("twice", event_date=february_date(2)),
        rows.stored(
            "Twice", ingestion_timestamp=rows.at(microseconds=-1), vehicle_type=""
        ),
        rows.stored("crowded", passenger_count=5, driver_id=None),
    ]
    assert table(layers.audit_silver_integrity(rows.silver(spark, trips))) == [
        (february_date(1), 4, 1, 2, 0, 1, 2),
        (february_date(2), 1, 1, 0, 1, 0, 0),
    ]


def test_audit_mismatches_include_silver_surplus_but_not_shortfall(spark):
    audit_counts = {"exact": (2, 1, 1, 1), "fewer": (5, 5, 0, 5)}
    audit_counts |= {"lost": (1, 0, 1, 0), "more": (1, 1, 0, 1)}
    trips = [
        rows.stored(batch_id=name) for name in ("exact", "lost", "more", "more", None)
    ]
    rejects = [{"source_batch_id": name} for name in ("exact", "unknown")]
    mismatches = layers.find_audit_storage_mismatches(
        create_ledgers(
            spark,
            [],
            [rows.audit(name, counts=counts) for name, counts in audit_counts.items()],
        )[1],
        rows.silver(spark, trips),
        rows.frame(spark, rejects, schemas.QUARANTINE),
    )
    assert table(mismatches) == [
        ("lost", "rejects_differ", 0, 1, 1, 0),
        ("more", "silver_surplus", 1, 2, 0, 0),
        ("unknown", "no_audit", None, 0, None, 1),
    ]


def test_each_reject_has_exactly_one_resolution(spark):
    event_ids = (None, "stored", "stored", "waiting", "still bad", "Stored")
    rejects = [{"source_batch_id": "b", "event_id": event_id} for event_id in event_ids]
    lines = [
        rows.line("stored"),
        *[rows.line("waiting")] * 2,
        rows.line("still bad", fare_inr=0),
    ]
    result = layers.quarantine_resolution(
        rows.frame(spark, rejects, schemas.QUARANTINE),
        rows.silver(spark, [rows.stored("stored")] * 2),
        rows.bronze(spark, {"other": lines}),
    )
    assert table(result) == [("b", 6, 1, 2, 1, 2)]


def test_lateness_is_counted_in_calendar_days(spark):
    load_times = [
        rows.at(hours=-9),
        rows.START,
        rows.at(hours=16, microseconds=-1),
        rows.at(hours=16),
    ]
    silver = rows.silver(
        spark, [rows.stored(ingestion_timestamp=ts) for ts in load_times]
    )
    assert table(layers.late_arrival_curve(silver)) == [
        (february_date(1), -1, 1, 100.0, 0.25),
        (february_date(1), 0, 2, 200.0, 0.75),
        (february_date(1), 1, 1, 100.0, 1.0),
    ]


def test_each_gold_version_is_rounded_from_exact_cumulative_total(spark):
    trips = [
        rows.stored(fare_inr=0.002, ingestion_timestamp=rows.at(days=d))
        for d in (0, 0, 3)
    ]
    assert table(layers.gold_version_history(rows.silver(spark, trips))) == [
        (february_date(1), "North", 1, february_date(1), february_date(4), 2, 0.0),
        (february_date(1), "North", 2, february_date(4), None, 3, 0.01),
    ]


def test_freshness_truncates_to_minutes_and_treats_any_gold_row_as_published(spark):
    trips = [rows.stored(event_timestamp=rows.at(days=day)) for day in (-2, -1, -1, 0)]
    silver = rows.silver(spark, [*trips, rows.stored(pickup_zone="north")])
    published = [
        rows.gold(trip_count=None),
        rows.gold(event_date=None),
        rows.gold("Gone"),
    ]
    now = rows.at(minutes=62, microseconds=-1)
    latest_timestamps = (datetime(2024, 2, 1, 8), datetime(2024, 2, 1, 9))
    result = layers.zone_freshness(
        silver, rows.frame(spark, published, schemas.GOLD), now
    )
    assert table(result) == [
        ("North", *latest_timestamps, 1, february_date(1), 2),
        ("north", *latest_timestamps, 1, None, 1),
    ]
