"""Data drift detection for pending batches against historical baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from farelake.functions.numbers import safe_log
from farelake.operators import audit as audits
from farelake.operators import quality
from farelake.session import materialize

# An absolute z-score at or above this threshold raises an alert.
ALERT_Z_THRESHOLD = 4.0

# Floor on the standard deviation, so a historically constant metric does not alert on tiny changes.
_MIN_DEVIATION = 0.005


def detect_batch_drift(
    lines: DataFrame,
    silver: DataFrame,
    audit: DataFrame,
    z_threshold: float = ALERT_Z_THRESHOLD,
) -> DataFrame:
    """Return the observed value, baseline and `alert` flag for each pending batch and metric.

    Baselines for batch size, reject rate and duplicate rate come from valid audit rows; those for
    price, pace, distance and missing labels come from the batches in Silver. The expected variance
    of a batch's mean is the historical between-batch variance plus its own sampling variance, so a
    small batch needs a larger deviation to raise an alert. An empty batch always raises one.
    """
    records = materialize(quality.classify_lines(lines).drop("raw_line", "path"))
    source_records = records.withColumn("batch_id", col("source_batch_id"))
    pending_metrics = _compute_batch_metrics(
        audits.batch_counts(records), source_records.filter("is_valid")
    )

    valid_audits = audits.latest_audits(audit).filter(audits.audit_error().isNull())
    history = _compute_batch_metrics(
        valid_audits, silver.filter("batch_id IS NOT NULL")
    )
    metric_baselines = _compute_baselines(history)

    expected_variance = col("between_batches") + col("within_batch") / col("records")
    stddev = greatest(sqrt(expected_variance), lit(_MIN_DEVIATION))
    z_score = (col("observed") - col("usual")) / stddev
    is_empty = (col("metric") == "log_size") & (col("observed") == 0)
    return pending_metrics.join(broadcast(metric_baselines), "metric", "left").select(
        col("batch_id").alias("source_batch_id"),
        "metric",
        "records",
        "observed",
        "usual",
        z_score.alias("z_score"),
        coalesce(is_empty | (F.abs(z_score) >= z_threshold), lit(False)).alias("alert"),
    )


def _compute_baselines(history: DataFrame) -> DataFrame:
    """Compute each metric's mean (`usual`) and its within-batch and between-batch variance."""
    record_count = col("records")
    within_variance = zeroifnull(
        try_divide(F.sum(col("variance") * record_count), F.sum(record_count - 1))
    )
    # Subtract the part of the variance of batch means that is due to sampling error.
    between_variance = greatest(
        var_pop("observed") - within_variance * avg(1 / record_count), lit(0.0)
    )
    return history.groupBy("metric").agg(
        avg("observed").alias("usual"),
        within_variance.alias("within_batch"),
        between_variance.alias("between_batches"),
    )


def _compute_batch_metrics(counts: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the count (`records`), mean (`observed`) and `variance` per batch and metric."""
    return (
        _compute_count_metrics(counts)
        .unionByName(_compute_trip_metrics(trips))
        .filter("records > 0")
    )


def _compute_count_metrics(counts: DataFrame) -> DataFrame:
    metrics = counts.selectExpr(
        "batch_id",
        """stack(3,
            'log_size', 1L, log1p(bronze_records),
            'reject_share', bronze_records, try_divide(invalid_records, bronze_records),
            'repeat_share', valid_records, 1 - try_divide(silver_records, valid_records)
        ) AS (metric, records, observed)""",
    )
    return metrics.withColumn(
        "variance", expr("IF(records > 1, observed * (1 - observed), 0)")
    )


def _compute_trip_metrics(trips: DataFrame) -> DataFrame:
    log_distance = safe_log("distance_km")
    has_missing_label = expr(
        "payment_method IS NULL OR vehicle_type IS NULL OR driver_id IS NULL"
    )
    measures = {
        "log_distance": log_distance,
        "log_fare_per_km": safe_log("fare_inr") - log_distance,
        "log_minutes_per_km": safe_log("duration_min") - log_distance,
        "unlabelled_share": has_missing_label.cast("double"),
    }
    summaries = [
        struct(
            lit(name).alias("metric"),
            count(name).alias("records"),
            avg(name).alias("observed"),
            var_pop(name).alias("variance"),
        )
        for name in measures
    ]
    return (
        trips.withColumns(measures)
        .groupBy("batch_id")
        .agg(array(*summaries).alias("summaries"))
        .select("batch_id", inline("summaries"))
    )
