"""Streaming queries over valid trips. Input must be append-only: rewritten files are counted again."""

from functools import partial, reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from farelake.analytics.fleet import (
    BREAK_MINUTES,
    SHIFT_SCHEMA,
    merge_shifts,
    trips_to_shifts,
)
from farelake.functions.instants import add_minutes, utc_date
from farelake.operators.metrics import daily_zone_metrics
from farelake.relational.joins import join_lookup
from farelake.schemas import DOUBLE, GOLD_KEYS, LONG, STRING, TIMESTAMP, struct_of
from farelake.session import materialize
from farelake.sources.lake import Lake
from farelake.sources.revisions import MergeOnReadTable
from farelake.streaming.triggers import StreamOptions, revise, start

_MAX_TIME_RANGES = 32

ZONE_DEMAND = struct_of(
    pickup_zone=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    trip_count=LONG,
    passengers=LONG,
    revenue=DOUBLE,
)


def start_gold_metrics(
    trips_df: DataFrame, lake: Lake, options: StreamOptions
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated groups into the published table.

    State holds exact totals and only the output is rounded, so rounding errors never accumulate.
    """

    def upsert_metrics(metrics_df: DataFrame, _epoch_id: int) -> None:
        updates_df = materialize(metrics_df)
        lake.published.recover()
        lake.published.merge(updates_df.select(*GOLD_KEYS), updates_df)
        lake.register_published()

    return start(daily_zone_metrics(trips_df), upsert_metrics, options)


def zone_demand(
    trips_df: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "30 minutes",
) -> DataFrame:
    """Total trips, passengers and revenue per pickup zone and sliding window (static or streaming)."""
    totals_df = trips_df.groupBy(
        "pickup_zone", window("event_timestamp", window_duration, slide_duration)
    ).agg(
        count("*").alias("trip_count"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("fare_inr").alias("revenue"),
    )
    window_bounds = {
        "window_start": col("window.start"),
        "window_end": col("window.end"),
    }
    return totals_df.withColumns(window_bounds).select(*ZONE_DEMAND.names)


def zone_demand_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the sink table for `start_zone_demand`."""
    return MergeOnReadTable(spark, path, ZONE_DEMAND, ("pickup_zone", "window_start"))


def start_zone_demand(
    trips_df: DataFrame, table: MergeOnReadTable, options: StreamOptions
) -> StreamingQuery:
    """Start a query that upserts `zone_demand` into `table`, writing only the updated windows."""
    return start(zone_demand(trips_df), partial(revise, table), options)


def driver_shifts_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the sink table for `start_driver_shifts`."""
    return MergeOnReadTable(
        spark, path, SHIFT_SCHEMA, ("driver_id", "shift_start"), sorted_by="shift_start"
    )


def start_driver_shifts(
    trips_df: DataFrame, table: MergeOnReadTable, options: StreamOptions
) -> StreamingQuery:
    """Start a query that sessionizes out-of-order trips, extending and merging driver shifts.

    Spark's session windows either need a watermark or emit all results on every trigger, so the
    table serves as state: each micro-batch replaces the stored shifts near its trips. It reads only
    earlier revisions, which makes retries idempotent. Shifts are sorted by time, so a micro-batch
    opens only the files around its trip dates.
    """

    def upsert_shifts(new_shifts_df: DataFrame, epoch_id: int) -> None:
        time_bounds_df = materialize(
            new_shifts_df.groupBy("driver_id").agg(
                add_minutes(F.min("shift_start"), lit(-BREAK_MINUTES)).alias(
                    "reach_from"
                ),
                add_minutes(F.max("shift_end"), lit(BREAK_MINUTES)).alias("reach_to"),
            )
        )
        history_df = table.history().filter(
            (col("revision") < epoch_id) & _build_time_range_predicate(time_bounds_df)
        )
        # Shifts only grow, so if one version overlaps the time bounds, all newer versions do too.
        overlap_condition = "shift_end >= reach_from AND shift_start <= reach_to"
        candidates_df = materialize(
            table.current(
                join_lookup(history_df, time_bounds_df, ["driver_id"]).filter(
                    overlap_condition
                )
            )
        )
        revise(
            table,
            merge_shifts(candidates_df.unionByName(new_shifts_df)),
            epoch_id,
            removed=candidates_df,
        )

    return start(trips_to_shifts(trips_df), upsert_shifts, options)


def _build_time_range_predicate(time_bounds_df: DataFrame) -> Column:
    """Build a Parquet pushdown predicate for shifts in a few ranges that cover `time_bounds_df`."""
    # Collect only one row per calendar day, regardless of the number of trips.
    daily_bounds_df = time_bounds_df.groupBy(utc_date("reach_from")).agg(
        unix_micros(F.min("reach_from")).alias("first"),
        unix_micros(F.max("reach_to")).alias("last"),
    )
    intervals = sorted(daily_bounds_df.select("first", "last").dropna().collect())
    if not intervals:
        return lit(False)
    starts = [start_micros for start_micros, _ in intervals]
    max_ends = list(accumulate((end_micros for _, end_micros in intervals), max))
    # Split ranges at the largest gaps and merge intervals across all other gaps.
    indices_by_gap = sorted(
        range(1, len(intervals)), key=lambda i: max_ends[i - 1] - starts[i]
    )
    split_points = [0, *sorted(indices_by_gap[: _MAX_TIME_RANGES - 1]), len(intervals)]
    predicates = [
        (col("shift_end") >= timestamp_micros(lit(starts[start_index])))
        & (col("shift_start") <= timestamp_micros(lit(max_ends[end_index - 1])))
        for start_index, end_index in pairwise(split_points)
    ]
    return reduce(or_, predicates)
