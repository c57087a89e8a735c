"""Queries that each replay a snapshot through a stream, with restarts, and return the final table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import GOLD_KEYS
from farelake.session import scratch_path
from farelake.sources.bronze import BronzeFolder
from farelake.sources.sandbox import with_silver_overlay, restore
from farelake.sources.snapshot import (
    BRONZE_PREFIX,
    TAKEN_AT,
    read_lines_for_parsing,
    read_table,
    read_tables,
)
from farelake.sources.store import temporary_path
from farelake.streaming import ingest, ledger, trips
from farelake.streaming.replay import BatchReplaySource, ReplaySource, replay


def stream_bronze_to_silver(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the pending batches in order and return the rows added to Silver."""
    with temporary_path(spark) as landing_dir:
        source = BatchReplaySource(
            read_table(spark, snapshot, "bronze_lines"), landing_dir
        )
        sandbox_lake = replace(
            restore(spark, snapshot), bronze=BronzeFolder(spark, landing_dir)
        )
        lake = with_silver_overlay(sandbox_lake, snapshot)
        replay(
            lambda options: ingest.start_ingest(lake, options, lambda: TAKEN_AT), source
        )
    return sandbox_lake.silver.read()


def stream_batch_quality(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay Bronze lines and return the valid and invalid record counts per batch."""
    source = ReplaySource(read_lines_for_parsing(spark, snapshot))
    table = ingest.batch_quality_table(spark, scratch_path(spark, "batch-quality"))
    replay(
        lambda options: ingest.start_batch_quality(source.stream, table, options),
        source,
    )
    return table.read()


def stream_gold_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay trips out of order and return the published metrics."""
    source = _build_trip_feed(
        spark, snapshot, *GOLD_KEYS, "fare_inr", "distance_km", "duration_min"
    )
    lake = restore(spark, snapshot)
    replay(
        lambda options: trips.start_gold_metrics(source.stream, lake, options), source
    )
    return lake.published.read()


def stream_zone_demand(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay trips and return each zone's trip count and revenue over one-hour sliding windows."""
    source = _build_trip_feed(
        spark, snapshot, "pickup_zone", "event_timestamp", "passenger_count", "fare_inr"
    )
    table = trips.zone_demand_table(spark, scratch_path(spark, "zone-demand"))
    replay(
        lambda options: trips.start_zone_demand(source.stream, table, options), source
    )
    return table.read()


def stream_driver_shifts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay trips out of order and return the incrementally sessionized driver shifts."""
    source = _build_trip_feed(
        spark, snapshot, "driver_id", "event_timestamp", "duration_min", "fare_inr"
    )
    table = trips.driver_shifts_table(spark, scratch_path(spark, "shifts"))
    replay(
        lambda options: trips.start_driver_shifts(source.stream, table, options), source
    )
    return table.read()


def stream_attempt_ledger(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay starts and outcomes out of order and return the attempt ledger."""
    sources = list(
        map(
            ReplaySource,
            read_tables(spark, snapshot, "attempt_starts", "attempt_outcomes"),
        )
    )
    inputs = (*[source.stream for source in sources], BRONZE_PREFIX)
    table = restore(spark, snapshot).attempts
    replay(
        lambda options: ledger.start_attempt_ledger(*inputs, table, options), *sources
    )
    return table.read()


def _build_trip_feed(spark: SparkSession, snapshot: str, *columns: str) -> ReplaySource:
    return ReplaySource(read_table(spark, snapshot, "silver_trips").select(*columns))
