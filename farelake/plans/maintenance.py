"""Maintenance jobs that update Silver in place, rewriting only the affected date partitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, xxhash64

from farelake.functions.instants import instant
from farelake.operators import incremental, quality
from farelake.plans import gold
from farelake.relational.joins import join_lookup
from farelake.schemas import GOLD_KEYS
from farelake.session import materialize
from farelake.sources.lake import Lake

# A partition is fragmented if it has multiple files with an average size below this threshold.
SMALL_FILE_BYTES = 16 * 1024 * 1024


def compact_silver(lake: Lake, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
    """Deduplicate events, keeping the first ingested row, and compact small files left by appends.

    All partitions that contain a duplicated event are rewritten together, so deduplication
    considers every copy.
    """
    lake.silver.recover()
    silver = lake.silver.read()
    duplicate_hashes = incremental.find_duplicate_id_hashes(silver)
    event_dates = silver.select(xxhash64("event_id").alias("id_hash"), "event_date")
    dates_to_dedupe = join_lookup(
        event_dates, duplicate_hashes, ["id_hash"], "left_semi"
    ).select("event_date")
    dates = materialize(
        dates_to_dedupe.union(_fragmented_dates(lake, small_file_bytes)).distinct()
    )
    compacted = incremental.dedupe_silver(
        lake.silver.read_partitions(dates), duplicate_hashes
    )
    lake.silver.rewrite_partitions(compacted, dates)


def _fragmented_dates(lake: Lake, small_file_bytes: int) -> DataFrame:
    is_fragmented = (count("*") > 1) & (avg("length") < small_file_bytes)
    dates = (
        lake.silver.files().groupBy("event_date").agg(is_fragmented.alias("fragmented"))
    )
    return dates.filter("fragmented").select("event_date")


def upsert_corrections(lake: Lake, lines: DataFrame, now: datetime) -> DataFrame:
    """Upsert Bronze `lines` into a compacted Silver, keeping the latest version of each event.

    Regular ingestion skips existing events. This applies the skipped corrections, moving a trip to
    its new date partition if its timestamp changed. Returns the Gold groups that gained or lost
    trips. Silver does not retain a trip's previous group, so groups are recorded before the merge.
    """
    lake.silver.recover()
    valid = quality.valid_trips(quality.bronze_records(lines))
    incoming = materialize(incremental.dedupe_across_batches(valid, newest_first=True))
    corrections = materialize(
        incremental.find_new_or_changed_events(incoming, lake.silver.read())
    )
    changes = quality.with_ingestion_columns(corrections, now)
    previous_groups = changes.select("stored_event_date", "stored_pickup_zone").dropna()
    groups = materialize(changes.select(*GOLD_KEYS).union(previous_groups).distinct())
    lake.corrected_groups.append(groups.withColumn("corrected_at", instant(now)))
    replaced_keys = changes.selectExpr(
        "event_id", "stored_event_date AS event_date"
    ).dropna()
    lake.silver.merge(replaced_keys, changes)
    return groups


def backfill_corrections(lake: Lake, lines: DataFrame, now: datetime) -> DataFrame:
    """Run `upsert_corrections`, then restate the affected groups in the published table.

    If the job fails between the two steps, run `upsert_gold_groups` with `since=now` to finish it.
    """
    groups = upsert_corrections(lake, lines, now)
    gold.restate_groups(lake, groups)
    return groups
