"""Tests for the models, using reference solutions, held-out days and injected anomalies."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from farelake import schemas
from farelake.models import anomalies, demand, drift, durations
from farelake.models.queries import CUTOFF_DATE
from tests import rows


def to_sorted_pandas(df, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def replace_after_cutoff(column: str, replacement):
    return when(col("event_date") >= CUTOFF_DATE, replacement).otherwise(col(column))


def generate_typical_trip_overrides(count: int, seed: int) -> list[dict]:
    """Generate `rows.trip` overrides for trips of about 5 km with a similar fare per km."""
    rng = random.Random(seed)
    distances = [rng.uniform(4, 6) for _ in range(count)]
    return [
        {
            "event_id": f"{seed}-{i}",
            "distance_km": distance,
            "duration_min": round(distance * rng.uniform(3.5, 4.5)),
            "fare_inr": distance * rng.uniform(19, 21),
        }
        for i, distance in enumerate(distances)
    ]


def test_duration_model_beats_mean_pace_baseline_without_data_leakage(realistic_silver):
    result = to_sorted_pandas(
        durations.predict_trip_duration(realistic_silver, CUTOFF_DATE), "event_id"
    )
    errors = (
        result[["predicted_min", "baseline_min"]]
        .sub(result.duration_min, axis=0)
        .abs()
        .median()
    )
    assert errors.predicted_min <= 0.6 * errors.baseline_min

    inflated_duration = replace_after_cutoff("duration_min", col("duration_min") * 9)
    perturbed_result = durations.predict_trip_duration(
        realistic_silver.withColumn("duration_min", inflated_duration), CUTOFF_DATE
    )
    assert to_sorted_pandas(perturbed_result, "event_id").predicted_min.equals(
        result.predicted_min
    )


def test_predicted_durations_are_finite_and_positive_for_any_distance(spark):
    holdout = [
        rows.stored(str(distance), event_timestamp=rows.NOW, distance_km=distance)
        for distance in (-1.0, 0.0, 1e308, math.nan)
    ]
    result = durations.predict_trip_duration(
        rows.silver(spark, [rows.stored(), *holdout]), CUTOFF_DATE
    )
    predictions = rows.values(result, "predicted_min")
    assert len(predictions) == 3
    assert all(0 < minutes < math.inf for minutes in predictions)


@pytest.mark.parametrize("model", [durations.predict_trip_duration])
def test_model_returns_no_predictions_without_training_data(spark, model):
    assert model(
        rows.silver(spark, [rows.stored(event_timestamp=rows.NOW)]), CUTOFF_DATE
    ).isEmpty()


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(realistic_silver):
    sort_columns = ("pickup_zone", "forecast_date")
    result = to_sorted_pandas(
        demand.forecast_zone_demand(realistic_silver, CUTOFF_DATE), *sort_columns
    )
    errors = result[["forecast_trips", "week_before_trips"]].sub(
        result.actual_trips, axis=0
    )
    rmse = np.sqrt((errors**2).mean())
    assert rmse.forecast_trips <= 0.95 * rmse.week_before_trips

    train_df = realistic_silver.filter(col("event_date") < CUTOFF_DATE)
    train_only = to_sorted_pandas(
        demand.forecast_zone_demand(train_df, CUTOFF_DATE), *sort_columns
    )
    assert train_only.forecast_trips.tolist() == pytest.approx(
        result.forecast_trips.tolist()
    )


def test_constant_weekly_pattern_is_forecast_exactly(spark):
    days = [day for day in range(-21, 7) for _ in range(day % 7)]
    silver = rows.silver(
        spark, [rows.stored(event_timestamp=rows.at(days=day)) for day in days]
    )
    result = to_sorted_pandas(
        demand.forecast_zone_demand(silver, rows.START.date()), "forecast_date"
    )
    for column in ("forecast_trips", "actual_trips", "week_before_trips"):
        assert result[column].tolist() == pytest.approx(range(7))


def test_clustering_converges_and_reduces_within_cluster_variance(realistic_silver):
    result = to_sorted_pandas(
        demand.cluster_zones_by_hourly_profile(realistic_silver), "pickup_zone"
    )
    trips = to_sorted_pandas(realistic_silver, "pickup_zone")
    counts = pd.crosstab(trips.pickup_zone, trips.event_timestamp.dt.hour)
    assert result.peak_hour.tolist() == counts.idxmax(axis=1).tolist()
    counts = counts.to_numpy()
    weights = counts.sum(axis=1)

    def squared_distances(members: np.ndarray) -> np.ndarray:
        centroid = members.sum(axis=0) / members.sum()
        return ((counts / weights[:, None] - centroid) ** 2).sum(axis=1)

    distances = np.array(
        [squared_distances(counts[result.cluster_id == i]) for i in range(3)]
    )
    assert distances.argmin(axis=0).tolist() == result.cluster_id.tolist()
    assert weights @ distances.min(axis=0) <= 0.6 * weights @ squared_distances(counts)


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    outliers = [
        {"event_id": "tenfold fare", "fare_inr": 1000.0},
        {"event_id": "no fare", "fare_inr": math.nan},
        {"event_id": "meter left on", "duration_min": 600},
        {
            "event_id": "detour",
            "distance_km": 90.0,
            "duration_min": 360,
            "fare_inr": 1800.0,
        },
    ]
    trips = [
        rows.stored(**overrides)
        for overrides in generate_typical_trip_overrides(500, seed=1) + outliers
    ]
    scored = anomalies.score_trip_anomalies(rows.silver(spark, trips)).collect()

    assert len(scored) == len(trips)
    assert {row.event_id: row.main_reason for row in scored if row.is_anomaly} == {
        "tenfold fare": "fare",
        "no fare": "fare",
        "meter left on": "duration",
        "detour": "distance",
    }


def test_flags_isolated_outlier_but_not_typical_trip_on_rare_route(spark):
    typical_df = rows.silver(
        spark,
        [
            rows.stored(**overrides)
            for overrides in generate_typical_trip_overrides(500, seed=1)
        ],
    )
    replicated_df = typical_df.withColumn(
        "copy", explode(sequence(lit(1), lit(400)))
    ).drop("copy")
    outlier_overrides = {"distance_km": 900.0, "duration_min": 3600, "fare_inr": 9e6}
    injected_trips = [
        rows.stored(
            "wild", pickup_zone="Far", dropoff_zone="Away", **outlier_overrides
        ),
        rows.stored(
            "wild and new",
            pickup_zone="Far",
            vehicle_type="Rocket",
            **outlier_overrides,
        ),
        rows.stored("rare route", dropoff_zone="Quiet"),
        rows.stored("rare zone", pickup_zone="Quiet"),
    ]
    scored = anomalies.score_trip_anomalies(
        replicated_df.union(rows.silver(spark, injected_trips))
    )
    flagged_or_rare = scored.filter("is_anomaly OR event_id LIKE 'rare%'")
    assert rows.values(flagged_or_rare, "event_id", "is_anomaly", "main_reason") == [
        ("rare route", False, "route"),
        ("rare zone", False, "driver"),
        ("wild", True, "fare"),
        ("wild and new", True, "fare"),
    ]


def test_only_batches_that_drift_from_history_raise_alerts(spark):
    history = {
        f"past {seed}": generate_typical_trip_overrides(50 + seed, seed)
        for seed in range(20)
    }
    silver = [
        rows.stored(**trip, batch_id=name) for name in history for trip in history[name]
    ]
    audits = [
        rows.audit(name, counts=(len(t) + 1, len(t), 1, len(t)))
        for name, t in history.items()
    ]
    typical_trips = generate_typical_trip_overrides(60, seed=99)
    pending_batches = {
        "usual": typical_trips,
        "in cents": [
            trip | {"fare_inr": trip["fare_inr"] * 100} for trip in typical_trips
        ],
        "half broken": typical_trips[:30] + [{"fare_inr": None}] * 30,
        "sent twice": typical_trips[:30] * 2,
    }
    lines = {
        name: [rows.line(**trip) for trip in trips]
        for name, trips in pending_batches.items()
    }
    lines["blank"] = ["", " "]

    result = drift.detect_batch_drift(
        rows.bronze(spark, lines),
        rows.silver(spark, silver),
        rows.frame(spark, audits, schemas.AUDIT),
    )

    assert rows.values(result.filter("alert"), "source_batch_id", "metric") == [
        ("blank", "log_size"),
        ("half broken", "reject_share"),
        ("in cents", "log_fare_per_km"),
        ("sent twice", "repeat_share"),
    ]
