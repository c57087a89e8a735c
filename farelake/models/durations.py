"""Trip duration prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    median,
    pmod,
    rint,
    try_divide,
    zeroifnull,
)

from farelake.functions.instants import SECONDS_PER_DAY, epoch_period_index
from farelake.functions.numbers import is_finite, safe_log
from farelake.operators.incremental import dedupe_silver
from farelake.session import materialize

_SLOTS_PER_DAY = 48

# Prior strength, in trips, for shrinking a slot's pace towards the global pace.
_PRIOR_TRIPS = 0.5

# Quantize paces to 1% steps to keep cardinality low for the exact median.
_PACE_STEP = 0.01

# Durations are stored in minutes as positive 32-bit integers.
_SHORTEST_MINUTES, _LONGEST_MINUTES = 0.5, 2.0**31


def time_slot() -> Column:
    """Return the zero-based half-hour slot of the UTC day in which a trip started."""
    period = epoch_period_index("event_timestamp", SECONDS_PER_DAY // _SLOTS_PER_DAY)
    return pmod(period, lit(_SLOTS_PER_DAY)).cast("int")


def predict_trip_duration(silver: DataFrame, cutoff: date) -> DataFrame:
    """Train on events before `cutoff` and predict the duration of the remaining events.

    Pace depends on traffic, so the prediction is distance times the median minutes per kilometre
    for the half-hour slot. The median is robust to outliers such as a meter left running.
    `baseline_min` uses a single mean pace for all trips, for comparison.
    """
    events = materialize(
        dedupe_silver(silver)
        .filter(is_finite("distance_km"))
        .select(
            "event_id",
            "event_date",
            "distance_km",
            "duration_min",
            time_slot().alias("slot"),
        )
    )
    is_training = col("event_date") < cutoff
    log_pace = safe_log("duration_min") - safe_log("distance_km")
    median_log_pace = median(rint(log_pace / _PACE_STEP)) * _PACE_STEP
    # The model has one row per slot, plus a rollup row for the whole day.
    pace_stats = (
        events.filter(is_training)
        .rollup("slot")
        .agg(
            count(log_pace).alias("trips"),
            zeroifnull(median_log_pace).alias("log_pace"),
            try_divide(F.sum("duration_min"), F.sum("distance_km")).alias("mean_pace"),
        )
    )
    stats_by_slot = {row.slot: row for row in pace_stats.collect()}
    global_stats = stats_by_slot.get(None)

    def smooth_log_pace(slot: int) -> float:
        slot_stats = stats_by_slot.get(slot, global_stats)
        slot_weight = slot_stats.trips / (slot_stats.trips + _PRIOR_TRIPS)
        return (
            slot_weight * slot_stats.log_pace
            + (1 - slot_weight) * global_stats.log_pace
        )

    model = [
        smooth_log_pace(slot) if global_stats else 0.0 for slot in range(_SLOTS_PER_DAY)
    ]
    minutes = col("distance_km") * exp(get(lit(model), "slot"))
    predicted = least(greatest(minutes, lit(_SHORTEST_MINUTES)), lit(_LONGEST_MINUTES))
    return events.filter(~is_training & lit(global_stats is not None)).select(
        "event_id",
        "duration_min",
        (col("distance_km") * lit(global_stats and global_stats.mean_pace)).alias(
            "baseline_min"
        ),
        predicted.alias("predicted_min"),
    )
