"""Integrity, reconciliation and freshness checks for the stored layers."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lead,
    regexp_replace,
    row_number,
    struct,
    trim,
    when,
    zeroifnull,
)

from farelake.functions.instants import instant, utc_date, minutes_between
from farelake.functions.numbers import exact_sum, is_finite, rounded_sum, exact_sum_over
from farelake.operators import quality
from farelake.operators.audit import latest_audits
from farelake.operators.incremental import distinct_event_ids
from farelake.relational.joins import join_lookup, prefilter_by_keys
from farelake.schemas import GOLD_KEYS
from farelake.session import materialize

_CATEGORICAL_COLUMNS = (
    "pickup_zone",
    "dropoff_zone",
    "payment_method",
    "vehicle_type",
    "driver_id",
    "batch_id",
)


def audit_silver_integrity(silver: DataFrame) -> DataFrame:
    """Count duplicate, invalid, misdated, future-dated and incomplete Silver rows per date."""
    is_valid = quality.is_valid() & is_finite("distance_km") & is_finite("fare_inr")
    is_incomplete = " OR ".join(
        f"coalesce({column}, '') = ''" for column in _CATEGORICAL_COLUMNS
    )
    checks = {
        "invalid_rows": ~is_valid,
        "misdated_rows": col("event_date") != utc_date("event_timestamp"),
        "future_rows": expr("event_timestamp > ingestion_timestamp"),
        "incomplete_rows": expr(is_incomplete),
    }
    daily_counts = silver.groupBy("event_date").agg(
        count("*").alias("trip_count"),
        *[count_if(condition).alias(name) for name, condition in checks.items()],
    )
    # A non-duplicated event has exactly one date. Counting those avoids joining IDs back to the rows.
    unique_counts = (
        silver.groupBy("event_id")
        .agg(count("*").alias("copies"), F.min("event_date").alias("event_date"))
        .filter("copies = 1")
        .groupBy("event_date")
        .count()
    )
    duplicate_count = (col("trip_count") - zeroifnull("count")).alias("repeated_rows")
    return daily_counts.join(unique_counts, "event_date", "left").select(
        "event_date", "trip_count", duplicate_count, *checks
    )


def find_audit_storage_mismatches(
    audit: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Find batches whose latest audit row does not reconcile with Silver and quarantine counts.

    Fewer stored trips than audited is not a mismatch, because the audit also counts replayed events.
    """
    stored_counts = (
        silver.selectExpr("batch_id", "1 AS trip", "0 AS reject")
        .union(quarantine.selectExpr("source_batch_id", "0", "1"))
        .filter("batch_id IS NOT NULL")
        .groupBy("batch_id")
        .agg(
            F.sum("trip").alias("stored_trips"), F.sum("reject").alias("stored_rejects")
        )
    )
    mismatch_reason = (
        when(isnull("status"), "no_audit")
        .when(expr("stored_rejects != invalid_records"), "rejects_differ")
        .when(expr("stored_trips > silver_records"), "silver_surplus")
    )
    count_columns = (
        "silver_records",
        "stored_trips",
        "invalid_records",
        "stored_rejects",
    )
    return (
        stored_counts.join(latest_audits(audit), "batch_id", "full")
        .fillna(0, ["stored_trips", "stored_rejects"])
        .select("batch_id", mismatch_reason.alias("problem"), *count_columns)
        .filter("problem IS NOT NULL")
    )


def quarantine_resolution(
    quarantine: DataFrame, silver: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count each batch's rejects by status: missing ID, in Silver, valid copy pending or unresolved."""
    pending = quality.valid_trips(quality.bronze_records(lines, quality.CHECKED_FIELDS))
    candidate_ids = silver.selectExpr("event_id", "true AS stored").union(
        pending.selectExpr("event_id", "false")
    )
    rejects_with_id = quarantine.filter("event_id IS NOT NULL")
    matched_ids = (
        prefilter_by_keys(candidate_ids, rejects_with_id, "event_id")
        .groupBy("event_id")
        .agg(F.max("stored").alias("stored"))
        .join(distinct_event_ids(rejects_with_id), "event_id", "left_semi")
    )
    rejects = quarantine.select("source_batch_id", "event_id")
    return (
        join_lookup(rejects, materialize(matched_ids), ["event_id"], "left")
        .groupBy("source_batch_id")
        .agg(
            count("*").alias("rejected_rows"),
            expr("count_if(event_id IS NULL) AS without_id"),
            expr("count_if(stored) AS in_silver"),
            expr("count_if(NOT stored) AS fix_waiting"),
            expr("count_if(event_id IS NOT NULL AND stored IS NULL) AS unresolved"),
        )
    )


def late_arrival_curve(silver: DataFrame) -> DataFrame:
    """Aggregate trips by event date and ingestion lag in days, with the cumulative share ingested."""
    days_late = datediff(utc_date("ingestion_timestamp"), "event_date").alias(
        "days_late"
    )
    arrivals = silver.groupBy("event_date", days_late).agg(
        count("*").alias("trip_count"), F.sum("fare_inr").alias("revenue")
    )
    # Each window partition has only one row per ingestion date, regardless of trip volume.
    date_window = Window.partitionBy("event_date")
    cumulative_trips = F.sum("trip_count").over(date_window.orderBy("days_late"))
    return arrivals.withColumn(
        "arrived_share", cumulative_trips / F.sum("trip_count").over(date_window)
    )


def gold_version_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each Gold group's trip count and revenue by ingestion date."""
    daily_loads = silver.groupBy(
        *GOLD_KEYS, utc_date("ingestion_timestamp").alias("valid_from")
    ).agg(count("*").alias("trips"), exact_sum("fare_inr").alias("fares"))
    version_window = Window.partitionBy(*GOLD_KEYS).orderBy("valid_from")
    cumulative = daily_loads.select(
        *GOLD_KEYS,
        row_number().over(version_window).alias("version"),
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        F.sum("trips").over(version_window).alias("trip_count"),
        exact_sum_over("fares", version_window).alias("so_far"),
    )
    return cumulative.withColumn("total_revenue", rounded_sum("so_far")).drop("so_far")


def zone_freshness(silver: DataFrame, published: DataFrame, now: datetime) -> DataFrame:
    """Report the age of each zone's latest data and how far the published table lags Silver."""
    published_days = published.selectExpr(*GOLD_KEYS, "true AS published")
    zone_days = (
        silver.select(*GOLD_KEYS, "event_timestamp", "ingestion_timestamp")
        .unionByName(published_days, allowMissingColumns=True)
        .groupBy(*GOLD_KEYS)
        .agg(
            F.max("event_timestamp").alias("event_at"),
            F.max("ingestion_timestamp").alias("ingested_at"),
            F.max("published").alias("published"),
        )
    )
    zones = zone_days.groupBy("pickup_zone").agg(
        F.max("event_at").alias("last_event_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        minutes_between(F.max("ingested_at"), instant(now)).alias("age_minutes"),
        expr("max(IF(published, event_date, NULL)) AS last_published_date"),
        expr("count_if(published IS NULL) AS unpublished_days"),
    )
    return zones.filter("last_ingested_at IS NOT NULL")


def find_zone_spelling_variants(silver: DataFrame) -> DataFrame:
    """Find pickup zones that differ from a more common one only in case, whitespace or Unicode form.

    Gold groups by exact zone name, so each variant splits its zone's trips and revenue across rows.
    """
    normalized_zone = trim(regexp_replace("pickup_zone", r"(?U)\s+", " "))
    spellings = materialize(
        silver.groupBy("pickup_zone")
        .agg(count("*").alias("trip_count"), exact_sum("fare_inr").alias("fares"))
        .select("pickup_zone", "trip_count", rounded_sum("fares").alias("revenue"))
    ).withColumn("zone", collate(normalized_zone, "UNICODE_CI"))
    most_frequent = F.min(struct(-col("trip_count"), "pickup_zone"))["pickup_zone"]
    canonical_spellings = spellings.groupBy("zone").agg(
        most_frequent.alias("usual_spelling")
    )
    return (
        spellings.join(canonical_spellings, "zone")
        .filter("pickup_zone != usual_spelling")
        .select("pickup_zone", "usual_spelling", "trip_count", "revenue")
    )
