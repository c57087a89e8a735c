"""Weekly demand forecasting and hourly demand clustering for pickup zones."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    floor,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sqrt,
    when,
)

from farelake.functions.instants import utc_hour
from farelake.session import materialize

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24

# Half-life of the exponential decay applied to historical trips.
_HALF_LIFE_DAYS = 56

# Prior strength, in trips, for shrinking a zone's weekly seasonality towards the global pattern.
_PRIOR_TRIPS = 350


def forecast_zone_demand(silver: DataFrame, start_date: date) -> DataFrame:
    """Forecast each zone's daily trips for the seven days from `start_date`, using earlier data.

    The forecast is the zone's recency-weighted mean for that weekday since its first trip.
    Low-volume zones are shrunk towards the global weekly pattern. The output also includes the
    actual trip count and the count for the same day a week earlier.
    """
    weekday_means = materialize(_compute_weekday_means(silver, start_date))
    totals_by_day = dict(weekday_means.groupBy("day").sum("usual").collect())
    total_trips = sum(totals_by_day.values()) or 1.0
    global_share = get(
        lit(
            [totals_by_day.get(day, 0.0) / total_trips for day in range(_DAYS_PER_WEEK)]
        ),
        "day",
    )
    prior_mean = global_share * F.sum("usual").over(Window.partitionBy("pickup_zone"))
    zone_weight = col("evidence") / (col("evidence") + _PRIOR_TRIPS)
    return weekday_means.select(
        "pickup_zone",
        date_add(lit(start_date), "day").alias("forecast_date"),
        (zone_weight * col("usual") + (1 - zone_weight) * prior_mean).alias(
            "forecast_trips"
        ),
        "actual_trips",
        "week_before_trips",
    )


def _compute_weekday_means(silver: DataFrame, start_date: date) -> DataFrame:
    """Compute weighted mean trips (`usual`) for each forecast `day` and each zone with history."""
    decay = 0.5 ** (_DAYS_PER_WEEK / _HALF_LIFE_DAYS)
    offset = datediff("event_date", lit(start_date))
    # Week 0 is the forecast week; week -1 is the last week of history and has weight 1.
    week = floor(offset / _DAYS_PER_WEEK)
    trips = silver.filter(
        col("event_date") < start_date + timedelta(_DAYS_PER_WEEK)
    ).select(
        "pickup_zone",
        offset.alias("offset"),
        pmod(offset, lit(_DAYS_PER_WEEK)).alias("day"),
        when(week < 0, F.pow(decay, -1 - week)).otherwise(0).alias("weighted"),
        (week == 0).cast("int").alias("actual"),
        (week == -1).cast("int").alias("week_before"),
    )

    def sum_by_day(column: str) -> Column:
        sums = [
            expr(f"sum(IF(day = {day}, {column}, 0))") for day in range(_DAYS_PER_WEEK)
        ]
        return array(*sums).alias(column)

    zones = trips.groupBy("pickup_zone").agg(
        F.min("offset").alias("first_offset"),
        *map(sum_by_day, ("weighted", "actual", "week_before")),
    )
    # Count every occurrence of the weekday since the zone's first trip, including days with no trips.
    num_weeks = greatest(
        floor((col("day") - col("first_offset")) / _DAYS_PER_WEEK), lit(1)
    )
    total_weight = (1 - F.pow(decay, num_weeks)) / (1 - decay)
    return (
        zones.filter("first_offset < 0")
        .select("*", posexplode("weighted").alias("day", "weighted_trips"))
        .select(
            "pickup_zone",
            "day",
            (col("weighted_trips") / total_weight).alias("usual"),
            aggregate("weighted", lit(0.0), lambda acc, x: acc + x).alias("evidence"),
            get("actual", "day").alias("actual_trips"),
            get("week_before", "day").alias("week_before_trips"),
        )
    )


def cluster_zones_by_hourly_profile(
    silver: DataFrame, num_clusters: int = 3
) -> DataFrame:
    """Cluster pickup zones by their hourly trip distribution, using trip-weighted k-means.

    MLlib ignores weights when initializing k-means, and misspelt zones with a single trip are the
    most extreme outliers. Here each initial centroid is the zone that maximizes trip count times
    distance to the nearest centroid chosen so far, which also makes the result deterministic.
    Only the centroids are collected to the driver.
    """
    hourly_counts = [count_if(col("hour") == hour) for hour in range(_HOURS_PER_DAY)]
    zones = materialize(
        silver.select("pickup_zone", utc_hour("event_timestamp").alias("hour"))
        .groupBy("pickup_zone")
        .agg(count("*").alias("trip_count"), array(*hourly_counts).alias("hourly"))
        .withColumn("profile", expr("transform(hourly, trips -> trips / trip_count)"))
    )
    centroids = _refine_centroids(zones, _init_centroids(zones, num_clusters))
    peak_hour = expr("int(array_position(hourly, array_max(hourly)) - 1)")
    return zones.withColumn("distances", _squared_distances(centroids)).select(
        "pickup_zone",
        "trip_count",
        peak_hour.alias("peak_hour"),
        _nearest_centroid().alias("cluster_id"),
    )


def _squared_distances(centroids: list[list[float]]) -> Column:
    """Return the squared Euclidean distance from a zone's profile to each centroid."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in centroid)})"
        for centroid in centroids
    )
    squared_diffs = (
        "zip_with(profile, centre, (own, other) -> (own - other) * (own - other))"
    )
    return expr(
        f"transform(array({centroids_sql}), centre -> aggregate({squared_diffs}, 0D, (a, b) -> a + b))"
    )


def _nearest_centroid() -> Column:
    return expr("int(array_position(distances, array_min(distances)) - 1)")


def _init_centroids(zones: DataFrame, num_clusters: int) -> list[list[float]]:
    centroids: list[list[float]] = []
    for _ in range(num_clusters):
        min_distance = (
            sqrt(array_min(_squared_distances(centroids))) if centroids else lit(1)
        )
        zone = zones.orderBy(
            (col("trip_count") * min_distance).desc(), "pickup_zone"
        ).first()
        centroids.append(zone.profile if zone else [0.0] * _HOURS_PER_DAY)
    return centroids


def _refine_centroids(
    zones: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Update each centroid to its cluster's weighted mean until the centroids converge or cycle."""
    hourly_sums = expr(
        f"array({', '.join(f'sum(hourly[{hour}])' for hour in range(_HOURS_PER_DAY))})"
    )
    seen = []
    while centroids not in seen:
        seen.append(centroids)
        grouped = zones.withColumn("distances", _squared_distances(centroids)).groupBy(
            _nearest_centroid()
        )
        updated = {
            cluster: [trips / sum(hourly) for trips in hourly]
            for cluster, hourly in grouped.agg(hourly_sums).collect()
        }
        centroids = [
            updated.get(cluster, centroid) for cluster, centroid in enumerate(centroids)
        ]
    return centroids
