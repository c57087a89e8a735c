"""Tests for Gold metric aggregation, sanity checks and reconciliation."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from farelake.operators import metrics, reconciliation
from farelake.plans.gold import reconcile
from farelake.schemas import GOLD
from tests import rows


def rounded(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def compute_fare_metrics(
    spark, fares_by_zone: dict[str, list[float]]
) -> dict[str, tuple[float, float]]:
    trips = [
        rows.stored(pickup_zone=zone, fare_inr=fare)
        for zone, fares in fares_by_zone.items()
        for fare in fares
    ]
    gold = metrics.daily_zone_metrics(rows.silver(spark, trips).repartition(5))
    return {
        row.pickup_zone: (row.total_revenue, row.avg_fare) for row in gold.collect()
    }


def build_aligned_metrics(spark, expected: list[dict], published: list[dict]):
    metric_dfs = [rows.frame(spark, records, GOLD) for records in (expected, published)]
    return reconciliation.align_metrics(*metric_dfs)


def test_single_trip_produces_one_gold_row(spark):
    gold = metrics.daily_zone_metrics(rows.silver(spark, [rows.stored()]))
    assert [row.asDict() for row in gold.collect()] == [rows.gold()]


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(3)
    fares_by_zone = {
        "half a cent": [1.005],
        "mean on half a cent": [0.01, 0.02],
        "negative half": [-1.005],
        "rounded twice": [0.0049995],
        "cancelling": [9e11, 0.015, -9e11],
        "cancelling beyond doubles": [7e21, 1.0, 0.005, -3.5e21, -3.5e21],
        "ones that doubles would drop": [2.0**53, *[1.0] * 9, 1e9 + 0.75, -1e9 - 0.125],
    } | {
        f"zone {i}": [round(rng.uniform(-50, 900), i % 9) for _ in range(1 + i % 7)]
        for i in range(200)
    }
    actual = compute_fare_metrics(spark, fares_by_zone)
    for zone, fares in fares_by_zone.items():
        total = sum(rounded(Decimal(repr(fare)), 6) for fare in fares)
        assert actual[zone] == (
            float(rounded(total, 2)),
            float(rounded(total / len(fares), 2)),
        )


def test_totals_are_exact_around_decimal_fallback_threshold(spark):
    fares_by_zone = {
        f"{sign} {count} {last_fare}": [*[sign * 5e8] * count, sign * last_fare]
        for sign in (1, -1)
        for count in (0, 1999, 2000, 2001)
        for last_fare in (0.004999, 0.005, 1.005)
    }
    actual = compute_fare_metrics(spark, fares_by_zone)
    for zone, fares in fares_by_zone.items():
        total = sum(Decimal(repr(fare)) for fare in fares)
        assert actual[zone] == (
            float(rounded(total, 2)),
            float(rounded(total / len(fares), 2)),
        )


def test_non_finite_and_very_large_fares_propagate_to_aggregates(spark):
    extreme_fares = {"nan": math.nan, "infinite": math.inf, "huge": 4e15}
    actual = compute_fare_metrics(
        spark, {zone: [2.0, fare] for zone, fare in extreme_fares.items()}
    )
    assert all(map(math.isnan, actual["nan"]))
    assert actual["infinite"] == (math.inf, math.inf)
    assert actual["huge"] == (4e15 + 2, 2e15 + 1)


def test_gold_aggregation_prunes_columns_and_shuffles_once(realistic_silver, capsys):
    metrics.daily_zone_metrics(realistic_silver).explain("formatted")
    plan = capsys.readouterr().out
    assert "event_id" not in plan
    assert plan.count("hashpartitioning") == 1


def test_top_zone_days_includes_earlier_dates_to_fill_limit(spark):
    day_zones = [(0, "A"), (-1, "B"), (-1, "C"), (-1, "C"), (-9, "D")]
    trips = [
        rows.stored(event_timestamp=rows.at(days=d), pickup_zone=zone)
        for d, zone in day_zones
    ]
    top = metrics.top_zone_days(
        metrics.daily_zone_metrics(rows.silver(spark, trips)), n=2
    )
    assert rows.values(top, "position", "pickup_zone", "trip_count") == [
        (1, "A", 1),
        (2, "C", 2),
    ]


@pytest.mark.parametrize(
    ("revenues", "passed"),
    [([5.0, -5.0, None], True), ([], False), ([-0.01], False), ([math.nan], False)],
)
def test_gold_check_requires_rows_and_non_negative_total_revenue(
    spark, revenues, passed
):
    gold = rows.frame(
        spark, [rows.gold(total_revenue=revenue) for revenue in revenues], GOLD
    )
    assert metrics.check_gold(gold).first().passed is passed


def test_reconciliation_reports_mismatch_types_and_repair_actions(spark, either_size):
    published = [
        rows.gold("a cent off", total_revenue=100.01),
        rows.gold("two cents off", avg_fare=100.02),
        rows.gold("miscounted", trip_count=2),
        rows.gold("without a mean", avg_duration_min=None),
        rows.gold("without a count", trip_count=None),
        *[rows.gold("doubled")] * 2,
    ]
    expected = [
        rows.gold(zone)
        for zone in {"absent", *[row["pickup_zone"] for row in published]}
    ]
    aligned = build_aligned_metrics(
        spark, expected, [*published, rows.gold("invented"), rows.gold(None)]
    )

    assert dict(
        rows.values(reconciliation.mismatch_report(aligned), "pickup_zone", "problem")
    ) == {
        "two cents off": "different",
        "miscounted": "different",
        "without a mean": "different",
        "without a count": "missing",
        "absent": "missing",
        "invented": "unexpected",
        None: "unexpected",
    }
    replaced = (
        "two cents off",
        "miscounted",
        "without a mean",
        "without a count",
        "doubled",
    )
    assert dict(
        rows.values(reconciliation.repair_actions(aligned), "pickup_zone", "action")
    ) == {
        **dict.fromkeys(replaced, "replace"),
        "absent": "insert",
        "invented": "delete",
        None: "delete",
    }


def test_matching_duplicate_row_passes_reconciliation_but_is_counted(spark):
    aligned = build_aligned_metrics(spark, [rows.gold()], [rows.gold()] * 2)
    result = reconciliation.check_reconciliation(aligned).first()
    assert (result.passed, result.actual_groups, result.repeated_keys) == (True, 2, 1)


def test_mismatches_are_reported_at_default_log_level(spark, caplog):
    caplog.set_level("WARNING", logger="farelake")
    published = rows.frame(spark, [rows.gold(f"Zone {i}") for i in range(30)], GOLD)
    result = reconcile(rows.silver(spark, [rows.stored()]), published)
    assert caplog.messages[0] == "1 groups expected, 30 published, 31 mismatched"
    assert len(caplog.messages[1:]) == len(result.sample) == 20
    assert '"pickup_zone":"North","problem":"missing"' in caplog.messages[1]


def test_reconciliation_fails_on_empty_inputs(spark):
    assert (
        not reconciliation.check_reconciliation(build_aligned_metrics(spark, [], []))
        .first()
        .passed
    )
