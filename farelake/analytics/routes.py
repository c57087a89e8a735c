"""Route metrics, fare outlier detection and duplicate trip detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    last,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from farelake.functions.instants import MICROS_PER_SECOND, epoch_period_index
from farelake.functions.numbers import is_finite
from farelake.operators.incremental import dedupe_silver
from farelake.relational.joins import (
    LookupJoiner,
    estimate_broadcast_bytes,
    join_lookup,
)
from farelake.relational.ordered import (
    WindowAggregate,
    WindowFrame,
    exact_percentiles,
    with_window_aggregates,
)
from farelake.session import materialize

ROUTE_COLUMNS = ("pickup_zone", "dropoff_zone")


def compute_route_metrics(silver: DataFrame) -> DataFrame:
    """Compute trip count, revenue, average distance and median duration per route.

    Routes are ranked by trip count within each pickup zone.
    """
    sum_exprs = {
        "trip_count": lit(1),
        "revenue": col("fare_inr"),
        "distance": col("distance_km"),
    }
    routes = exact_percentiles(
        silver, ROUTE_COLUMNS, "duration_min", {"median_duration_min": 50}, sum_exprs
    )
    # A hub has a route to every zone, so split its ranking across partitions to avoid skew.
    ranked = with_window_aggregates(
        materialize(routes.withColumn("busiest_first", -col("trip_count"))),
        ["pickup_zone"],
        ["busiest_first", "dropoff_zone"],
        route_rank=WindowAggregate("sum", lit(1), WindowFrame.UP_TO_HERE),
        departures=WindowAggregate("sum", col("trip_count"), WindowFrame.WHOLE_GROUP),
    )
    return ranked.selectExpr(
        *ROUTE_COLUMNS,
        "trip_count",
        "revenue",
        "distance / trip_count AS avg_distance_km",
        "median_duration_min",
        "trip_count / departures AS pickup_share",
        "route_rank",
    )


def find_fare_outliers(
    silver: DataFrame, factor: float = 2.0, min_trips: int = 5
) -> DataFrame:
    """Find trips with a fare above `median * factor` or below `median / factor`.

    Medians are computed per route and vehicle type. Groups smaller than `min_trips` are skipped.
    """
    group_cols = [*ROUTE_COLUMNS, "vehicle_type"]
    trips = silver.filter(is_finite("fare_inr")).select(
        "event_id", *group_cols, "fare_inr"
    )
    median_fares = exact_percentiles(
        trips, group_cols, "fare_inr", {"median_fare": 50}, {"route_trips": lit(1)}
    ).filter(col("route_trips") >= min_trips)
    fare = col("fare_inr")
    median = col("median_fare")
    direction = when(fare > median * factor, "high").when(fare < median / factor, "low")
    return (
        join_lookup(trips, materialize(median_fares), group_cols)
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def find_resent_trips(silver: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Find events that duplicate an earlier trip under a new ID, with the original event ID.

    Matching trips at most `gap_seconds` apart are grouped transitively into sessions. Events are
    first aggregated into time buckets of that length, since matches within a bucket always share
    a session. Sessionizing the buckets avoids a pairwise self-join, and a trip spans few buckets
    regardless of how often it was resent.
    """
    trip_keys = ["driver_id", *ROUTE_COLUMNS, "distance_km", "fare_inr"]
    events = materialize(
        _find_duplicate_candidates(silver, trip_keys).select(
            *trip_keys,
            "event_id",
            "event_date",
            unix_micros("event_timestamp").alias("at"),
            epoch_period_index("event_timestamp", gap_seconds).alias("cell"),
        )
    )
    time_buckets = events.groupBy(*trip_keys, "cell").agg(
        F.min(struct("at", "event_id")).alias("earliest"),
        F.max("at").alias("latest_at"),
        count("*").alias("events"),
    )
    trip_window = Window.partitionBy(*trip_keys).orderBy("cell")
    session_window = Window.partitionBy(*trip_keys, "original_event_id")
    elapsed_micros = col("earliest.at") - lag("latest_at").over(trip_window)
    is_new_session = coalesce(
        elapsed_micros > gap_seconds * MICROS_PER_SECOND, lit(True)
    )
    sessions = (
        time_buckets.withColumn(
            "opener", when(is_new_session, col("earliest.event_id"))
        )
        .withColumn(
            "original_event_id", last("opener", ignorenulls=True).over(trip_window)
        )
        .withColumn("group_size", F.sum("events").over(session_window))
        .filter("group_size > 1")
        .select(*trip_keys, "cell", "original_event_id", "group_size")
    )
    return (
        join_lookup(events, materialize(sessions), [*trip_keys, "cell"])
        .filter("event_id != original_event_id")
        .select("event_id", "original_event_id", "group_size", "event_date", "fare_inr")
    )


def _find_duplicate_candidates(silver: DataFrame, trip_keys: list[str]) -> DataFrame:
    """Return events with a `driver_id` whose `trip_keys` hash is not unique (typically few)."""
    fingerprint = when(isnotnull("driver_id"), xxhash64(*trip_keys))
    hashed_trips = silver.withColumn("fingerprint", fingerprint)
    duplicate_hashes = (
        hashed_trips.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .count()
        .filter("count > 1")
    )
    duplicate_hashes = materialize(duplicate_hashes.drop("count"))
    joiner = LookupJoiner(
        dedupe_silver(hashed_trips),
        ["fingerprint"],
        estimate_broadcast_bytes(duplicate_hashes),
        like=hashed_trips,
    )
    return joiner.join(duplicate_hashes, "left_semi")
