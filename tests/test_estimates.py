"""Test sketches, samples and other reports with no SQL equivalent against exact results."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, count_if, lit

from farelake.analytics import sketches
from farelake.analytics.network import compute_zone_pagerank
from farelake.monitoring.bronze import sample_rejects
from farelake.monitoring.layers import find_zone_spelling_variants
from farelake.session import materialize
from tests import rows


@pytest.fixture(scope="module")
def trips() -> list[dict]:
    rng = random.Random(2)
    random_trips = [
        rows.stored(
            f"e{i}",
            event_timestamp=rows.at(days=rng.randrange(20)),
            pickup_zone=rng.choice(["Hub", "", f"zone {rng.randrange(60)}"]),
            driver_id=rng.choice([None, "", *[f"DRV_{rng.randrange(9000)}"] * 8]),
            fare_inr=rng.choice([math.nan, math.inf, *[rng.lognormvariate(5, 1)] * 30]),
        )
        for i in range(20_000)
    ]
    return [
        *random_trips,
        rows.stored(pickup_zone="Nobody", driver_id=None, fare_inr=math.nan),
    ]


@pytest.fixture(scope="module")
def silver(spark, trips):
    return materialize(rows.silver(spark, trips).repartition(8))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, silver):
    events_df = spark.range(10_000, 30_000).select(
        "id", concat(lit("e"), "id").alias("event_id")
    )
    probed_df = sketches.probe_event_id_bloom_filter(
        events_df, materialize(sketches.build_event_id_bloom_filter(silver))
    )
    hit_counts_df = probed_df.groupBy(col("id") < 20_000).agg(count_if("maybe_seen"))
    hits_by_membership = dict(hit_counts_df.collect())
    assert hits_by_membership[True] == 10_000
    assert hits_by_membership[False] <= 100


def test_active_driver_estimates_are_within_five_percent(silver, trips):
    drivers_by_group = defaultdict(list)
    for trip in trips:
        week_start = trip["event_date"] - timedelta(trip["event_date"].weekday())
        for week in (week_start, None):
            for zone in (trip["pickup_zone"], None):
                drivers_by_group[week, zone].append(trip["driver_id"])

    actual = sketches.estimate_active_drivers(silver).collect()
    assert len(actual) == len(drivers_by_group)
    for week, zone, trip_count, estimated_count in actual:
        exact_count = len(set(drivers_by_group[week, zone]) - {None})
        assert trip_count == len(drivers_by_group[week, zone])
        assert abs(estimated_count - exact_count) <= 0.05 * exact_count


def test_quantiles_are_observed_values_within_one_percent_rank_error(silver, trips):
    fares_by_zone = defaultdict(list)
    for trip in trips:
        if math.isfinite(trip["fare_inr"]):
            bisect.insort(fares_by_zone[trip["pickup_zone"]], trip["fare_inr"])

    actual = (
        sketches.estimate_zone_quantiles(silver)
        .filter("measure = 'fare_inr'")
        .collect()
    )
    assert {row.pickup_zone for row in actual} == fares_by_zone.keys()
    for row in actual:
        fares = fares_by_zone[row.pickup_zone]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(fares),
            fares[0],
            fares[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                abs(fares.index(estimate) - quantile * len(fares))
                <= 0.01 * len(fares) + 1
            )


def test_hot_keys_match_exact_counts_at_one_percent_threshold(silver, trips):
    counts = Counter(
        (field, trip[field]) for trip in trips for field in sketches.KEY_FIELDS
    )
    assert set(map(tuple, sketches.find_hot_keys(silver).collect())) == {
        (field, value, count, len(trips))
        for (field, value), count in counts.items()
        if value is not None and count >= len(trips) / 100
    }


def test_reject_sample_is_uniform_and_independent_of_row_order(spark):
    raw_lines = (
        [rows.line(fare_inr=0)] * 1000
        + [rows.line()]
        + [rows.line(None, fare_inr=0)] * 3
    )
    lines_df = rows.bronze(spark, {"b": raw_lines})
    sample = rows.values(sample_rejects(lines_df), "rule", "rule_lines", "line_no")

    assert sample[:3] == [("event_id", 3, line_no) for line_no in (1002, 1003, 1004)]
    line_numbers = {line_no for *rule, line_no in sample if rule == ["fare_inr", 1000]}
    assert len(line_numbers) == 100 == len(sample) - 3
    assert 400 < sum(line_numbers) / 100 < 600
    repartitioned_sample_df = sample_rejects(lines_df.repartition(5, "line_no"))
    assert (
        rows.values(repartitioned_sample_df, "rule", "rule_lines", "line_no") == sample
    )


def test_pagerank_scores_dropoff_zone_above_pickup_zone(spark):
    ranks_df = compute_zone_pagerank(rows.silver(spark, [rows.stored()] * 2))
    # Teleportation adds equally to both zones. South also gets North's score times 0.85 (damping).
    assert rows.values(ranks_df, "zone", "departures", "arrivals", "score") == [
        ("North", 2, 0, pytest.approx(1 / 2.85, rel=1e-3)),
        ("South", 0, 2, pytest.approx(1.85 / 2.85, rel=1e-3)),
    ]


def test_spelling_variants_differ_only_in_case_whitespace_or_unicode_form(spark):
    canonical = "Caf\u00e9 Row"
    variants = ["CAF\u00c9 ROW", "Cafe\u0301 Row", " Caf\u00e9\u00a0 Row\t"]
    zones = [canonical, canonical, *variants, "Cafe Row", "Caf\u00e9Row", ""]
    actual_df = find_zone_spelling_variants(
        rows.silver(spark, [rows.stored(pickup_zone=zone) for zone in zones])
    )
    assert set(map(tuple, actual_df.collect())) == {
        (zone, canonical, 1, 100.0) for zone in variants
    }
