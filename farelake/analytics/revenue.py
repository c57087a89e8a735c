"""Revenue aggregations by dimension, time period and driver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    grouping_id,
    lag,
    lead,
    trunc,
)

from farelake.functions.instants import date_range, week_start
from farelake.functions.numbers import exact_sum, rounded_sum
from farelake.relational.ranking import top_per_key

# Sentinel ID that producers send when the driver is unknown.
PLACEHOLDER_DRIVER = "DRV_00000"


def build_revenue_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of trips and revenue by month, pickup zone, payment method and vehicle type.

    `rolled_up` is a bitmask of the aggregated dimensions and distinguishes subtotals from nulls.
    Trips are pre-aggregated at the finest grain before expanding to the 16 grouping sets.
    """
    dimensions = ("month_start", "pickup_zone", "payment_method", "vehicle_type")
    pre_aggregated = (
        silver.withColumn("month_start", trunc("event_date", "month"))
        .groupBy(*dimensions)
        .agg(count("*").alias("trips"), F.sum("fare_inr").alias("fares"))
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("trips").alias("trip_count"),
        F.sum("fares").alias("revenue"),
    )
    return cube.selectExpr(
        "rolled_up",
        *dimensions,
        "trip_count",
        "revenue",
        "revenue / trip_count AS avg_fare"
    )


def compute_zone_revenue_trend(silver: DataFrame) -> DataFrame:
    """Compute a gap-filled daily series of trips and revenue per zone.

    Includes rolling 7-day revenue, month-to-date revenue and the trip count seven days earlier.
    """
    daily_totals = silver.groupBy("pickup_zone", col("event_date").alias("day")).agg(
        count("*").alias("trips"), F.sum("fare_inr").alias("fares")
    )
    # Each window partition has at most one row per calendar day, regardless of trip volume.
    zone_window = Window.partitionBy("pickup_zone")
    daily_series = (
        daily_totals.withColumn(
            "next_day", lead("day").over(zone_window.orderBy("day"))
        )
        .withColumn("event_date", explode(date_range("day", "next_day")))
        .selectExpr(
            "pickup_zone",
            "event_date",
            "IF(event_date = day, trips, 0) AS trip_count",
            "IF(event_date = day, fares, 0) AS revenue",
        )
    )
    date_window = zone_window.orderBy("event_date")
    month_window = Window.partitionBy(
        "pickup_zone", trunc("event_date", "month")
    ).orderBy("event_date")
    return daily_series.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rowsBetween(-6, 0)),
            "revenue_month_to_date": F.sum("revenue").over(month_window),
            "trips_week_before": lag("trip_count", 7).over(date_window),
        }
    )


def get_top_drivers_by_week(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` known drivers by revenue for each week and vehicle type."""
    group_cols = ("week_start", "vehicle_type")
    earnings = (
        silver.filter(col("driver_id") != PLACEHOLDER_DRIVER)
        .withColumn("week_start", week_start("event_date"))
        .groupBy(*group_cols, "driver_id")
        .agg(
            count("*").alias("trip_count"),
            # Count distinct days with a weekday bitmask to avoid a second shuffle.
            expr(
                "bigint(bit_count(bit_or(shiftleft(1, weekday(event_date))))) AS active_days"
            ),
            exact_sum("fare_inr").alias("fares"),
        )
        .withColumn("revenue", rounded_sum("fares"))
    )
    return top_per_key(
        earnings, group_cols, [desc("revenue"), "driver_id"], n, "position"
    ).select(
        *group_cols, "position", "driver_id", "trip_count", "active_days", "revenue"
    )
