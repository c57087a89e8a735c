"""Trip analytics queries that read from the directory `snapshot`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from farelake.analytics import fleet, network, revenue, routes, sketches
from farelake.operators import quality
from farelake.session import materialize, scratch_path
from farelake.sources.snapshot import read_lines_for_parsing, read_table
from farelake.sources.tables import Table


def revenue_cube(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a cube of trips and revenue by month, zone, payment method and vehicle type."""
    return revenue.build_revenue_cube(_silver(spark, snapshot))


def zone_revenue_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute gap-filled daily revenue per zone, with rolling 7-day and month-to-date totals."""
    return revenue.compute_zone_revenue_trend(_silver(spark, snapshot))


def top_drivers_by_week(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top ten drivers by revenue for each week and vehicle type."""
    return revenue.get_top_drivers_by_week(_silver(spark, snapshot))


def route_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute trip metrics for each origin-destination pair."""
    return routes.compute_route_metrics(_silver(spark, snapshot))


def fare_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find fares above twice or below half the median for their route and vehicle type."""
    return routes.find_fare_outliers(_silver(spark, snapshot))


def resent_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find duplicate trips ingested into Silver under different event IDs."""
    return routes.find_resent_trips(_silver(spark, snapshot))


def hourly_zone_flow(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count departures and arrivals per zone, weekday and hour."""
    return fleet.compute_hourly_zone_flow(_silver(spark, snapshot))


def driver_shifts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sessionize trips into driver shifts, with driving time and revenue per shift."""
    return fleet.sessionize_driver_shifts(_silver(spark, snapshot))


def peak_concurrent_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute peak trip concurrency per pickup zone and day."""
    return fleet.compute_peak_concurrent_trips(_silver(spark, snapshot))


def zone_flow_rank(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the PageRank of each zone, with routes weighted by trip count."""
    return network.compute_zone_pagerank(_silver(spark, snapshot))


def zone_service_areas(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group zones into service areas by their most frequent destinations."""
    return network.find_zone_service_areas(_silver(spark, snapshot))


def travel_times_from_hub(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the shortest travel time from the busiest zone to every zone."""
    return network.compute_travel_times_from_hub(_silver(spark, snapshot))


def approx_replay_screen(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check pending events against a persisted Bloom filter of Silver event IDs."""
    bloom_table = Table(
        spark, scratch_path(spark, "event-id-summary"), sketches.BLOOM_FILTER_SCHEMA
    )
    bloom_table.append(sketches.build_event_id_bloom_filter(_silver(spark, snapshot)))
    records = quality.bronze_records(
        read_lines_for_parsing(spark, snapshot), quality.CHECKED_FIELDS
    )
    events = (
        quality.valid_trips(records).groupBy("event_id").agg(count("*").alias("copies"))
    )
    return sketches.probe_event_id_bloom_filter(materialize(events), bloom_table.read())


def approx_active_drivers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the distinct driver count for each zone, per week and overall."""
    return sketches.estimate_active_drivers(_silver(spark, snapshot))


def approx_zone_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of fare, distance and duration per zone."""
    return sketches.estimate_zone_quantiles(_silver(spark, snapshot))


def approx_hot_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the zones, drivers and batches that each account for at least 1% of all trips."""
    return sketches.find_hot_keys(_silver(spark, snapshot))


def _silver(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "silver_trips")
