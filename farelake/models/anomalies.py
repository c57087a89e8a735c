"""Anomaly detection for trips that pass validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullif,
    percentile_approx,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from farelake.analytics.revenue import PLACEHOLDER_DRIVER
from farelake.analytics.routes import ROUTE_COLUMNS
from farelake.functions.numbers import safe_log
from farelake.models.durations import time_slot
from farelake.operators.quality import valid_trips
from farelake.relational.joins import join_lookup
from farelake.session import materialize

ASPECTS = ("fare", "distance", "duration", "route", "driver")

# A trip is flagged if it is about e ** 12 times less likely than a completely typical one.
ALERT_SCORE_THRESHOLD = 12.0

# Score contribution of a NaN or infinite measure.
_IMPOSSIBLE_VALUE_SCORE = 50.0

# Lower bound on a peer group's relative spread. The spread is inflated for small groups.
_MIN_SCALE = 0.05
_SMALL_PEER_GROUP_SIZE = 10

# Smaller groups fall back to a broader baseline, because an outlier would dominate their own.
_MIN_PEERS = 8

# Cap rarity so that a rare route and an unusual zone alone never raise an alert, at any table size.
_MAX_RARITY = 3.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Approximate relative width of the distance buckets within which fares are compared.
_DISTANCE_BUCKET_WIDTH = 0.1


def score_trip_anomalies(
    silver: DataFrame, alert_threshold: float = ALERT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each valid trip's surprisal per aspect, their sum as its score, and the main reason.

    Surprisal is the log of how much less likely the trip is than a typical one:
    - fare: price per kilometre, relative to trips of the same vehicle type and distance bucket;
    - distance: relative to trips on the same route;
    - duration: pace, relative to trips at the same time of day;
    - route: destination, relative to trips from the same zone;
    - driver: pickup zone, relative to trips with the same non-null, non-placeholder `driver_id`.

    If a peer group is too small, the baseline falls back to the vehicle type or to all trips.
    """
    log_distance = safe_log("distance_km")
    trips = valid_trips(silver).select(
        "event_id",
        "event_date",
        *ROUTE_COLUMNS,
        "vehicle_type",
        nullif("driver_id", lit(PLACEHOLDER_DRIVER)).alias("person"),
        floor(log_distance / _DISTANCE_BUCKET_WIDTH).alias("band"),
        time_slot().alias("slot"),
        (safe_log("fare_inr") - log_distance).alias("fare"),
        log_distance.alias("distance"),
        (safe_log("duration_min") - log_distance).alias("duration"),
    )
    fare_keys = ("vehicle_type", "band")
    driver_zone_keys = ("person", "pickup_zone")
    driver_zone_counts = (
        trips.filter("person IS NOT NULL").groupBy(*driver_zone_keys).count()
    )
    baselines = {
        fare_keys: _compute_peer_baselines(trips, fare_keys, "fare"),
        ("vehicle_type",): _compute_peer_baselines(
            trips, ("vehicle_type",), "fare", "tariff"
        ),
        ("slot",): _compute_peer_baselines(trips, ("slot",), "duration"),
        ROUTE_COLUMNS: _with_rarity(
            _compute_peer_baselines(trips, ROUTE_COLUMNS, "distance"),
            "pickup_zone",
            "route",
        ),
        driver_zone_keys: _with_rarity(driver_zone_counts, "person", "driver"),
    }
    enriched = trips
    for join_keys, baseline in baselines.items():
        enriched = join_lookup(
            enriched, materialize(baseline.drop("count")), join_keys, "left"
        )

    baseline_prefixes = {
        "fare": ["fare", "tariff"],
        "distance": ["distance"],
        "duration": ["duration"],
    }
    global_stats = trips.agg(
        *[
            array(*_robust_centre_and_scale(name)).alias(name)
            for name in baseline_prefixes
        ]
    ).first()
    aspect_scores = {
        f"{name}_surprise": _deviation_score(name, prefixes, *global_stats[name])
        for name, prefixes in baseline_prefixes.items()
    }
    aspect_scores |= {
        f"{name}_surprise": zeroifnull(name) for name in ("route", "driver")
    }
    top_contributor = greatest(
        *[
            expr(f"struct({name}_surprise AS surprise, '{name}' AS aspect)")
            for name in ASPECTS
        ]
    )
    score = expr(" + ".join(aspect_scores))
    return enriched.withColumns(aspect_scores).select(
        "event_id",
        "event_date",
        score.alias("anomaly_score"),
        (score >= alert_threshold).alias("is_anomaly"),
        top_contributor["aspect"].alias("main_reason"),
        *aspect_scores,
    )


def _robust_centre_and_scale(measure: str) -> tuple[Column, Column]:
    """Estimate a measure's centre and scale from its quartiles, for robustness to outliers."""
    quartiles = percentile_approx(measure, [0.25, 0.5, 0.75], 500)
    scale = greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(_MIN_SCALE))
    return quartiles[1], scale * sqrt(
        1 + try_divide(lit(_SMALL_PEER_GROUP_SIZE), count(measure))
    )


def _compute_peer_baselines(
    trips: DataFrame, group_keys: Sequence[str], measure: str, prefix: str = ""
) -> DataFrame:
    """Compute each peer group's `count`, plus its centre and scale if the group is large enough."""
    has_enough_peers = count(measure) >= _MIN_PEERS
    centre, scale = (
        when(has_enough_peers, stat) for stat in _robust_centre_and_scale(measure)
    )
    return trips.groupBy(*group_keys).agg(
        count("*").alias("count"),
        centre.alias(f"{prefix or measure}_centre"),
        scale.alias(f"{prefix or measure}_spread"),
    )


def _deviation_score(
    measure: str, prefixes: Sequence[str], global_centre: float, global_scale: float
) -> Column:
    """Return surprisal against the first non-null baseline, using a heavy-tailed Student's t (7 df)."""
    centre = coalesce(*[f"{prefix}_centre" for prefix in prefixes], lit(global_centre))
    scale = coalesce(*[f"{prefix}_spread" for prefix in prefixes], lit(global_scale))
    z = (col(measure) - centre) / scale
    return coalesce(4 * log1p(z * z / 7), lit(_IMPOSSIBLE_VALUE_SCORE))


def _with_rarity(groups: DataFrame, parent_key: str, output_col: str) -> DataFrame:
    """Add the capped log ratio of the largest count within `parent_key` to each group's count."""
    groups = materialize(groups)
    max_counts = groups.groupBy(parent_key).agg(F.max("count").alias("most"))
    rarity = least(log(col("most") / col("count")), lit(_MAX_RARITY))
    return (
        join_lookup(groups, max_counts, [parent_key])
        .withColumn(output_col, rarity)
        .drop("most")
    )
