"""Fleet analytics: demand by zone, trip concurrency and driver shifts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    make_interval,
    max_by,
    session_window,
    struct,
    when,
)

from farelake.functions import instants
from farelake.relational.ordered import (
    WindowAggregate,
    WindowFrame,
    window_aggregates_by_position,
)
from farelake.relational.skew import build_hot_key_predicate, salt
from farelake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_of

# Session gap: a longer idle period ends a shift.
BREAK_MINUTES = 60

SHIFT_SCHEMA = struct_of(
    driver_id=STRING,
    shift_start=TIMESTAMP,
    shift_end=TIMESTAMP,
    trip_count=LONG,
    driving_minutes=LONG,
    revenue=DOUBLE,
)


def _with_end_time(trips: DataFrame) -> DataFrame:
    ended_at = instants.add_minutes("event_timestamp", col("duration_min"))
    return trips.withColumn("ended_at", ended_at)


def compute_hourly_zone_flow(silver: DataFrame) -> DataFrame:
    """Count departures and arrivals per zone, weekday and hour.

    A negative `net_inflow` means that departures exceed arrivals.
    """
    movements = _with_end_time(silver).selectExpr("""stack(2,
            pickup_zone, event_timestamp, 1, 0, passenger_count,
            dropoff_zone, ended_at, 0, 1, 0
        ) AS (zone, at, departures, arrivals, passengers)""")
    weekday = instants.utc_weekday("at")
    hour = instants.utc_hour("at")
    return (
        movements.groupBy("zone", weekday.alias("weekday"), hour.alias("hour_of_day"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("departures", "arrivals", "passengers")
            ]
        )
        .withColumn("net_inflow", expr("arrivals - departures"))
    )


def sessionize_driver_shifts(
    silver: DataFrame, gap_minutes: int = BREAK_MINUTES
) -> DataFrame:
    """Sessionize trips into shifts per non-null `driver_id`, split on gaps over `gap_minutes`."""
    return merge_shifts(trips_to_shifts(silver), gap_minutes)


def trips_to_shifts(trips: DataFrame) -> DataFrame:
    """Map each trip with a `driver_id` to a single-trip shift, clamping negative durations to 0."""
    driver_trips = trips.filter("driver_id IS NOT NULL")
    intervals = _with_end_time(
        driver_trips.withColumn("duration_min", greatest("duration_min", lit(0)))
    )
    return intervals.selectExpr(
        "driver_id",
        "event_timestamp AS shift_start",
        "ended_at AS shift_end",
        "1L AS trip_count",
        "bigint(duration_min) AS driving_minutes",
        "fare_inr AS revenue",
    )


def merge_shifts(shifts: DataFrame, gap_minutes: int = BREAK_MINUTES) -> DataFrame:
    """Merge shifts with the same `driver_id` that overlap or are at most `gap_minutes` apart.

    The merge is associative and commutative, so hot keys such as the placeholder driver ID are
    salted and pre-aggregated. Each salt bucket yields at most one shift per `gap_minutes` interval.
    """
    if (is_hot_key := build_hot_key_predicate(shifts, ["driver_id"])) is not None:
        shifts = _merge_sessions(
            shifts.withColumn("part", salt(shifts, is_hot_key)), gap_minutes, "part"
        )
    return _merge_sessions(shifts, gap_minutes)


def _merge_sessions(shifts: DataFrame, gap_minutes: int, *salt_cols: str) -> DataFrame:
    duration_micros = instants.micros_between("shift_start", "shift_end").cast(
        "decimal(18,0)"
    )
    session_gap = make_interval(
        mins=lit(gap_minutes), secs=duration_micros * expr("0.000001BD")
    )
    return (
        shifts.groupBy(
            "driver_id", *salt_cols, session_window("shift_start", session_gap)
        )
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            *[
                F.sum(name).alias(name)
                for name in ("trip_count", "driving_minutes", "revenue")
            ],
        )
        .select(*SHIFT_SCHEMA.names)
    )


def compute_peak_concurrent_trips(silver: DataFrame) -> DataFrame:
    """Compute peak trip concurrency per pickup zone and day, and when it was first reached.

    Concurrency is a running sum over trip start and end events. Each day carries forward the
    closing count of the last day with events, so trips are not exploded across the days they span.
    """
    # Each window partition has at most one row per calendar day, regardless of trip volume.
    zone_window = Window.partitionBy("pickup_zone").orderBy("day")
    service_days = (
        _compute_daily_concurrency(silver)
        .withColumn("opening", lag("closing", default=0).over(zone_window))
        .withColumn("until", when(col("closing") > 0, lead("day").over(zone_window)))
        .withColumn("service_date", explode(instants.date_range("day", "until")))
    )
    midnight = instants.utc_midnight("service_date")
    opening = col("opening")
    highest = col("highest")
    closing = col("closing")
    is_gap_day = col("service_date") > col("day")
    is_carryover = (opening >= highest) & (col("first_change_at") > midnight)
    return service_days.select(
        "pickup_zone",
        "service_date",
        when(is_gap_day, closing)
        .when(is_carryover, opening)
        .otherwise(highest)
        .alias("peak_trips"),
        when(is_gap_day | is_carryover, midnight)
        .otherwise(col("highest_at"))
        .alias("peak_at"),
    ).filter("peak_trips > 0")


def _compute_daily_concurrency(silver: DataFrame) -> DataFrame:
    """Compute peak and closing concurrency for each zone and day on which a trip starts or ends."""
    deltas = _with_end_time(silver.filter("duration_min > 0")).selectExpr(
        "pickup_zone", "stack(2, event_timestamp, 1, ended_at, -1) AS (at, change)"
    )
    running_total = WindowAggregate("sum", col("change"), WindowFrame.UP_TO_HERE)
    return (
        window_aggregates_by_position(
            deltas, ["pickup_zone"], ["at"], level=running_total
        )
        .groupBy("pickup_zone", instants.utc_date("at").alias("day"))
        .agg(
            F.max("level").alias("highest"),
            F.min(struct(-col("level"), "at"))["at"].alias("highest_at"),
            F.min("at").alias("first_change_at"),
            max_by("level", "at").alias("closing"),
        )
    )
