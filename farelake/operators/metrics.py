"""Gold layer: daily trip and revenue metrics per pickup zone, and derived summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, coalesce, count, desc, expr, lit, row_number

from farelake.functions.numbers import (
    exact_sum,
    exact_integer_sum,
    is_finite,
    rounded_mean,
    rounded_sum,
)
from farelake.schemas import GOLD_KEYS

TOP_ZONE_DAYS = 20


def daily_zone_metrics(silver: DataFrame) -> DataFrame:
    """Compute trip count, revenue and mean fare, distance and duration per date and pickup zone.

    Uses a single hash aggregation, which also supports streaming. Results are exact to the cent.
    """
    totals = silver.groupBy(*GOLD_KEYS).agg(
        count("*").alias("trip_count"),
        exact_sum("fare_inr").alias("fares"),
        exact_sum("distance_km").alias("distances"),
        exact_integer_sum("duration_min").alias("durations"),
    )
    return totals.select(
        *GOLD_KEYS,
        "trip_count",
        rounded_sum("fares").alias("total_revenue"),
        rounded_mean("fares", "trip_count").alias("avg_fare"),
        rounded_mean("distances", "trip_count").alias("avg_distance_km"),
        rounded_mean("durations", "trip_count").alias("avg_duration_min"),
    )


def top_zone_days(gold: DataFrame, n: int = TOP_ZONE_DAYS) -> DataFrame:
    """Return the top `n` Gold rows by latest date, then highest trip count, with a `position`."""
    order = [desc("event_date"), desc("trip_count"), asc("pickup_zone")]
    position = row_number().over(Window.orderBy(*order))
    return gold.orderBy(*order).limit(n).select(position.alias("position"), "*")


def gold_totals(gold: DataFrame) -> DataFrame:
    """Return one row with the Gold row count and total revenue to the cent (0 if empty)."""
    totals = gold.agg(
        count("*").alias("gold_rows"), exact_sum("total_revenue").alias("fares")
    )
    revenue = coalesce(rounded_sum("fares"), lit(0.0))
    return totals.select("gold_rows", revenue.alias("total_revenue"))


def check_gold(gold: DataFrame) -> DataFrame:
    """Return `gold_totals` plus `passed`: Gold is non-empty with finite, non-negative revenue."""
    is_valid = expr("gold_rows > 0 AND total_revenue >= 0") & is_finite("total_revenue")
    return gold_totals(gold).withColumn("passed", is_valid)


def layer_counts(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the row counts of the Silver and Gold layers."""

    def count_rows(layer: str, df: DataFrame) -> DataFrame:
        return df.agg(lit(layer).alias("layer"), count("*").alias("row_count"))

    return count_rows("silver", silver).unionByName(count_rows("gold", gold))
