"""Queries that run the models on the snapshot in the `snapshot` folder.

Predictive models are trained on the days before the last publication and evaluated on the rest.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.models import anomalies, demand, drift, durations
from farelake.sources.snapshot import PUBLISHED_AT, read_lines_for_parsing, read_table

CUTOFF_DATE = PUBLISHED_AT.date()


def predict_trip_duration(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return predicted and actual durations for trips on or after the cutoff date."""
    return durations.predict_trip_duration(_silver(spark, snapshot), CUTOFF_DATE)


def forecast_zone_demand(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each zone's forecast and actual daily trip counts for one week."""
    return demand.forecast_zone_demand(_silver(spark, snapshot), CUTOFF_DATE)


def cluster_zone_rhythms(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group pickup zones into three clusters by their hourly trip distribution."""
    return demand.cluster_zones_by_hourly_profile(_silver(spark, snapshot))


def score_trip_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each valid trip's anomaly score, with a breakdown by aspect."""
    return anomalies.score_trip_anomalies(_silver(spark, snapshot))


def detect_batch_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return drift metrics and alerts for each pending batch, relative to historical batches."""
    lines = read_lines_for_parsing(spark, snapshot)
    audit = read_table(spark, snapshot, "batch_audit")
    return drift.detect_batch_drift(lines, _silver(spark, snapshot), audit)


def _silver(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "silver_trips")
