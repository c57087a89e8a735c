"""Test trip analytics edge cases on small inputs with hand-computed expected values."""

import math
from datetime import date

from farelake.analytics import fleet, network, revenue, routes
from tests import rows
from tests.rows import table


def leg(route: str, minutes: int = 20, **changes) -> dict:
    return rows.stored(
        pickup_zone=route[0], dropoff_zone=route[1], duration_min=minutes, **changes
    )


def test_revenue_cube_distinguishes_nulls_from_subtotals(spark):
    january_trip = rows.stored(
        event_date=date(2024, 1, 31), vehicle_type=None, fare_inr=50.0
    )
    trips = [january_trip, rows.stored()]
    cube = table(revenue.build_revenue_cube(rows.silver(spark, trips)))
    assert len(cube) == 28
    assert [row for row in cube if row[0] in (7, 14, 15)] == [
        (7, date(2024, 1, 1), None, None, None, 1, 50.0, 50.0),
        (7, date(2024, 2, 1), None, None, None, 1, 100.0, 100.0),
        (14, None, None, None, None, 1, 50.0, 50.0),
        (14, None, None, None, "Standard", 1, 100.0, 100.0),
        (15, None, None, None, None, 2, 150.0, 75.0),
    ]


def test_revenue_trend_fills_date_gaps_and_resets_month_to_date(spark):
    trips = [
        rows.stored(event_date=date(2024, 1, 31)),
        rows.stored(event_date=date(2024, 2, 7)),
    ]
    assert table(
        revenue.compute_zone_revenue_trend(rows.silver(spark, [*trips, trips[1]]))
    ) == [
        ("North", date(2024, 1, 31), 1, 100.0, 100.0, 100.0, None),
        *[
            ("North", date(2024, 2, day), 0, 0.0, 100.0, 0.0, None)
            for day in range(1, 7)
        ],
        ("North", date(2024, 2, 7), 2, 200.0, 200.0, 200.0, 1),
    ]


def test_top_drivers_rank_by_rounded_revenue_per_week_starting_monday(spark):
    sunday = date(2024, 2, 4)
    monday = date(2024, 2, 5)
    tied_trips = [
        rows.stored(driver_id=f"D{n}", fare_inr=100 + n / 10_000) for n in range(10)
    ]
    days = (date(2024, 1, 29), sunday, sunday, monday)
    top_driver_trips = [rows.stored(driver_id="Z", event_date=day) for day in days]
    unknown_driver_trips = [
        rows.stored(driver_id=driver_id, fare_inr=900.0)
        for driver_id in (None, "DRV_00000")
    ]
    assert table(
        revenue.get_top_drivers_by_week(
            rows.silver(spark, tied_trips + top_driver_trips + unknown_driver_trips)
        )
    ) == [
        (date(2024, 1, 29), "Standard", 1, "Z", 3, 2, 300.0),
        *[
            (date(2024, 1, 29), "Standard", n + 2, f"D{n}", 1, 1, 100.0)
            for n in range(9)
        ],
        (monday, "Standard", 1, "Z", 1, 1, 100.0),
    ]


def test_route_metrics_use_lower_median_and_break_ties_by_name(spark):
    trips = [
        leg("AC", 30, distance_km=7.0),
        leg("AC", 10),
        leg("AB"),
        leg("AA"),
        leg("CA"),
    ]
    assert table(routes.compute_route_metrics(rows.silver(spark, trips))) == [
        ("A", "A", 1, 100.0, 5.0, 20, 0.25, 2),
        ("A", "B", 1, 100.0, 5.0, 20, 0.25, 3),
        ("A", "C", 2, 200.0, 6.0, 10, 0.5, 1),
        ("C", "A", 1, 100.0, 5.0, 20, 1.0, 1),
    ]


def test_fare_outliers_require_five_fares_and_over_2x_deviation_from_median(spark):
    fares = {
        "AB": [49.99, 100.0, 100.0, 100.0, 200.01],
        "AC": [50.0, 100.0, 100.0, 100.0, 200.0],
        "AD": [1.0, 100.0, 100.0, 100.0, math.nan],
    }
    trips = [
        leg(route, fare_inr=fare, vehicle_type=None)
        for route in fares
        for fare in fares[route]
    ]
    assert table(routes.find_fare_outliers(rows.silver(spark, trips))) == [
        ("e1", "A", "B", None, 49.99, 100.0, 5, "low"),
        ("e1", "A", "B", None, 200.01, 100.0, 5, "high"),
    ]


def test_hourly_flow_assigns_midnight_arrival_to_next_day(spark):
    sunday_night = {
        "event_timestamp": rows.at(days=3, hours=15.5),
        "passenger_count": 3,
    }
    trips = [leg("AB", 30, **sunday_night), leg("AA", 29, **sunday_night)]
    assert table(fleet.compute_hourly_zone_flow(rows.silver(spark, trips))) == [
        ("A", 7, 23, 2, 1, 6, -1),
        ("B", 1, 0, 0, 1, 0, 1),
    ]


def test_service_areas_follow_most_frequent_destination_excluding_self_loops(spark):
    trips = map(leg, ["DC", "DE", "CA", "CB", "CB", "AA", "EE", "EE", "EF"])
    assert table(network.find_zone_service_areas(rows.silver(spark, trips))) == [
        ("A", None, "A", 1),
        ("B", None, "B", 3),
        ("C", "B", "B", 3),
        ("D", "C", "B", 3),
        ("E", "F", "E", 2),
        ("F", None, "E", 2),
    ]


def test_travel_times_prefer_fastest_path_then_fewest_hops(spark):
    route_durations = [
        ("AB", 10),
        ("AB", 99),
        ("AC", 15),
        ("AD", 30),
        ("BC", 5),
        ("CD", 1),
        ("AF", 0),
    ]
    trips = [leg(*route) for route in [*route_durations, *[("EA", 1)] * 4]]
    assert table(network.compute_travel_times_from_hub(rows.silver(spark, trips))) == [
        ("A", 0, 0),
        ("B", 10, 1),
        ("C", 15, 1),
        ("D", 16, 2),
        ("E", None, None),
    ]
